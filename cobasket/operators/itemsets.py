"""Frequent product sets: all sizes and triples, both level by level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.counting import stored_pair_counts
from cobasket.session import write_and_reread


def _grown(held: DataFrame) -> DataFrame:
    """Each set of a basket with each product of ``rest``, and what of ``rest`` comes after that."""
    following = held.select("items", "rest", "n", F.posexplode("rest").alias("_pos", "_item"))
    return following.select(
        F.array_append("items", F.col("_item")).alias("items"),
        F.slice("rest", F.col("_pos") + 2, F.size("rest")).alias("rest"),
        "n",
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """Sets of one more product that are frequent without their last product and without the one before it."""
    size = F.size("items")
    start, last = F.slice("items", 1, size - 1).alias("start"), F.element_at("items", -1)
    left, right = sets.select("items", start), sets.select(start, last.alias("last"))
    longer = left.join(right, "start").where(F.element_at("items", -1) < F.col("last"))
    return longer.select(F.array_append("items", F.col("last")).alias("items"))


def frequent_itemsets(baskets_df: DataFrame, n_orders: int, threshold: int, items_col: str = "items") -> DataFrame:
    """Every product set contained in at least ``threshold`` of the ``n_orders`` baskets: ``items, freq``.

    No set is more frequent than a part of it.  So baskets are cut down to
    frequent products, equal ones become one row with their number, and a set
    only grows by a later product of its basket if it still is frequent without
    either of its last two.  Each row carries the products that may follow, and
    only counts are shuffled.
    """
    baskets_df = baskets_df.select(F.col(items_col).alias("rest"))
    sets = F.array().cast(baskets_df.schema["rest"].dataType).alias("items")
    if n_orders < max(threshold, 1):
        return baskets_df.select(sets, F.lit(0).cast("bigint").alias("freq")).limit(0)
    single = baskets_df.select(F.explode("rest").alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
    single = write_and_reread(single.where(F.col("freq") >= threshold), "frequent-products")
    found = [single.select(F.array("item").alias("items"), "freq")]
    kept = single.agg(F.collect_set("item").alias("kept"))
    kept = baskets_df.join(F.broadcast(kept)).select(F.sort_array(F.array_intersect("rest", "kept")).alias("rest"))
    kept = write_and_reread(kept.groupBy("rest").agg(F.count("*").alias("n")), "frequent-baskets")
    held = _grown(kept.select(sets, "rest", "n"))
    while True:
        held = _grown(held)
        if len(found) > 1:
            held = held.join(_candidates(found[-1]), "items", "left_semi")
        longer = held.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= threshold)
        longer = write_and_reread(longer, "frequent-sets")
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(longer)
        held = held.where(F.size("rest") > 0).join(longer.select("items"), "items", "left_semi")
        held = write_and_reread(held, "held-sets")


def frequent_triples(baskets_df: DataFrame, threshold: int, order_col: str = "order_id", items_col: str = "items") -> DataFrame:
    """Three-product sets in at least ``threshold`` baskets: ``item1 < item2 < item3, count``.

    Level-wise (Apriori) pruning: a set can only be frequent if all its
    subsets are.  Baskets are cut down to frequent products and their pairs
    counted.  Then each frequent pair of a basket is put together with the
    products after it, if they make frequent pairs too.  So triples are made
    where the basket is, and only their counts are shuffled.
    """
    items = baskets_df.select(order_col, F.explode(items_col).alias("item"))
    # Frequent products and pairs are few, however many baskets there are: each has its part of them.
    frequent_items = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold)
    kept = items.join(F.broadcast(frequent_items.select("item")), "item", "left_semi")
    small = kept.groupBy(order_col).agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 2)
    small = write_and_reread(small, "frequent-baskets")
    frequent_pairs = stored_pair_counts(small, order_col).where(F.col("count") >= threshold).select("item1", "item2")
    frequent_pairs = write_and_reread(frequent_pairs, "frequent-pairs")

    def frequent(rows: DataFrame, a: str, b: str) -> DataFrame:
        return rows.join(F.broadcast(frequent_pairs.toDF(a, b)), [a, b], "left_semi")

    rest = F.slice("rest", F.col("_pos") + 2, F.size("rest")).alias("rest")
    first = small.select(F.col("items").alias("rest"), F.posexplode("items").alias("_pos", "item1")).select("item1", rest)
    pairs = frequent(first.select("item1", "rest", F.posexplode("rest").alias("_pos", "item2")), "item1", "item2")
    triples = pairs.select("item1", "item2", F.explode(rest).alias("item3"))
    triples = frequent(frequent(triples, "item1", "item3"), "item2", "item3")
    return triples.groupBy("item1", "item2", "item3").agg(F.count("*").alias("count")).where(F.col("count") >= threshold)
