"""Approximate answers from mergeable sketches: cheap previews of the exact queries.

Each sketch is built per task and merged, so no pair or order is shuffled
individually; the estimates come with the error bounds of the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.ids import pairs_in
from cobasket.operators.counting import basket_pair_counts
from cobasket.operators.pairs import basket_pairs, by_first_product, partitions_for_pairs, partner_lists

# HyperLogLog++ relative standard deviation for one global distinct count.
DISTINCT_RSD = 0.01
# Theta sketch size (log2 of nominal entries): exact below 32768 distinct
# values per group, about 0.55% relative error above, so that estimates of
# tens of thousands of products all stay within 5%.
THETA_LG_ENTRIES = 15


def distinct_pairs_estimate(baskets_df: DataFrame, order_col: str = "order_id") -> DataFrame:
    """One row: ``distinct_pairs_est`` (HyperLogLog++) and exact ``pair_occurrences``.

    Pairs are expanded and folded into a sketch inside each task; only the
    sketches are shuffled.
    """
    pairs = basket_pairs(baskets_df, order_col, "items")
    est = pairs.agg(
        F.approx_count_distinct(F.xxhash64("item1", "item2"), DISTINCT_RSD).cast("double").alias("distinct_pairs_est")
    )
    occ = baskets_df.agg(F.sum(pairs_in(F.size("items"))).cast("bigint").alias("pair_occurrences"))
    merged = est.unionByName(occ, allowMissingColumns=True)
    return merged.agg(
        F.max("distinct_pairs_est").alias("distinct_pairs_est"),
        F.coalesce(F.max("pair_occurrences"), F.lit(0)).cast("bigint").alias("pair_occurrences"),
    ).select(F.coalesce("distinct_pairs_est", F.lit(0.0)).alias("distinct_pairs_est"), "pair_occurrences")


def partner_count_estimates(baskets_df: DataFrame, order_col: str = "order_id") -> DataFrame:
    """Per product of stored baskets, an estimate of its distinct partners (theta sketches).

    Partners with smaller ids and those with greater ones have a sketch each,
    built where all pairs for it are, so that the estimates only need adding.
    Sketches hold hashes, which don't compress; moving ids takes less.
    """
    partitions = partitions_for_pairs(baskets_df)
    lists = by_first_product(partner_lists(baskets_df, order_col).select("item1", "partners"), partitions=partitions)
    pairs = lists.select("item1", F.explode("partners").alias("item2")).distinct()

    def estimates(placed: DataFrame, product: str, partner: str) -> DataFrame:
        sketch = F.theta_sketch_agg(partner, THETA_LG_ENTRIES)
        return placed.groupBy(F.col(product).alias("product_id")).agg(F.theta_sketch_estimate(sketch).alias("partners"))

    greater = estimates(pairs, "item1", "item2")
    smaller = estimates(pairs.repartition(partitions, "item2"), "item2", "item1")
    return greater.unionByName(smaller).groupBy("product_id").agg(F.sum("partners").cast("double").alias("partners_est"))


def heavy_pairs(baskets_df: DataFrame, threshold: int, order_col: str = "order_id") -> DataFrame:
    """Pairs in at least ``threshold`` baskets, counted only among frequent products.

    A pair can reach the threshold only if both of its products do, so
    baskets are first cut down to products in at least ``threshold``
    baskets.  The counting state is then bounded by the pairs of frequent
    products (at most ``sum(basket sizes) / threshold`` products), however
    many rare pairs the data holds.  Returned counts are exact.
    """
    items = baskets_df.select(order_col, F.explode("items").alias("item"))
    frequent = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold)
    kept = items.join(frequent.select("item"), "item", "left_semi")
    small = kept.groupBy(order_col).agg(F.sort_array(F.collect_list("item")).alias("items"))
    counts = basket_pair_counts(small, order_col)
    return counts.where(F.col("count") >= threshold).select(
        "item1", "item2", F.col("count").cast("double").alias("est_count")
    )


def basket_size_quantiles(sizes: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of basket size: ``q, basket_size``.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the orders.
    """
    qs = list(quantiles)
    arr = sizes.agg(F.percentile_approx("basket_size", qs, accuracy).alias("_v"))
    return arr.select(F.posexplode("_v").alias("_i", "basket_size")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("basket_size").cast("bigint"),
    )
