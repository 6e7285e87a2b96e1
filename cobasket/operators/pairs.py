"""Pair expansion: every two-product subset of every basket.

A basket of k distinct products yields k(k-1)/2 pairs.  Most baskets are
small and expand in place, in the task that built them.  A few bulk orders
hold hundreds or thousands of products; expanding one of those in a single
task would put millions of rows on one core.  Such baskets are cut into
blocks of at most ``block_size`` consecutive products of the sorted basket,
and every pair of blocks (b1 <= b2) becomes its own row, hash-distributed
over the cluster before expansion.  The work of one giant basket is then
spread over ``nb(nb+1)/2`` tasks of at most ``block_size**2`` pairs each,
and the data moved to do so is about ``k * nb`` ids, tiny next to the
``k**2 / 2`` pairs it spreads.

Because a basket is sorted and blocks are consecutive slices, every product
of block b1 is smaller than every product of a later block b2, so pairs
come out with ``item1 < item2`` without a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.ids import pairs_in

# Baskets up to this many products expand in place (at most ~32k pairs per
# basket); larger ones are split into blocks of this size.
DEFAULT_BLOCK_SIZE = 256
# A task that counts so many pairs needs a few hundred MB if all are different.
PAIRS_PER_PARTITION = 2_000_000


def _spread_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def partner_lists(
    baskets_df: DataFrame,
    order_col: str = "order_id",
    items_col: str = "items",
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows ``order, item1, partners``: products of a basket with lists of greater ones in it.

    Each pair of a basket is in exactly one list; a list holds at most ``block_size`` products.
    ``baskets_df`` must hold sorted, duplicate-free arrays (as built by
    :func:`cobasket.operators.baskets.baskets`).  ``keep`` names extra
    per-basket columns (a store, a week) to carry onto each row.
    """
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    items = F.col(items_col)
    carried = [order_col, *keep]
    size = F.size(items)

    # Small baskets: pair each product with the products after it.
    small = (
        baskets_df.where(size <= block_size)
        .select(*carried, items, F.posexplode(items).alias("_pos", "item1"))
        .select(*carried, "item1", F.slice(items, F.col("_pos") + 2, size).alias("partners"))
    )

    # Large baskets: one row per pair of blocks, spread before expanding.
    nb = F.ceil(size / F.lit(block_size)).cast("int")
    blocks = (
        baskets_df.where(size > block_size)
        .select(*carried, items, nb.alias("_nb"))
        .select(*carried, items, "_nb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_b1"))
        .select(*carried, items, "_b1", F.explode(F.sequence(F.col("_b1"), F.col("_nb") - 1)).alias("_b2"))
        .select(
            *carried,
            "_b1",
            "_b2",
            F.slice(items, F.col("_b1") * block_size + 1, F.lit(block_size)).alias("_left"),
            F.slice(items, F.col("_b2") * block_size + 1, F.lit(block_size)).alias("_right"),
        )
        .repartition(_spread_partitions(baskets_df), order_col, "_b1", "_b2")
    )
    partners: Column = F.when(
        F.col("_b1") == F.col("_b2"), F.slice(F.col("_left"), F.col("_pos") + 2, F.lit(block_size))
    ).otherwise(F.col("_right"))
    large = (
        blocks.select(*carried, "_b1", "_b2", "_left", "_right", F.posexplode("_left").alias("_pos", "item1"))
        .select(*carried, "item1", partners.alias("partners"))
    )
    return small.unionByName(large)


def labelled_partner_lists(
    baskets_df: DataFrame,
    label: str,
    order_col: str = "order_id",
    items_col: str = "items",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Rows ``label, item1, partners`` for baskets of structs ``id, label``.

    A pair has the greater label of its two products.  Labels stand beside the
    lists and not in them, so that lists stay as small as those of plain ids.
    """
    labelled = baskets_df.withColumn("_labels", F.array_distinct(F.col(items_col)[label]))
    lists = partner_lists(labelled, order_col, items_col, block_size, keep=("_labels",)).withColumnRenamed("item1", "_first")
    own = F.filter("partners", lambda p: F.greatest(p[label], F.col("_first")[label]) == F.col(label))
    ids = F.when(F.size("_labels") == 1, F.col("partners")["id"]).otherwise(own["id"])
    return lists.select("_first", "partners", "_labels", F.explode("_labels").alias(label)).select(
        label, F.col("_first")["id"].alias("item1"), ids.alias("partners")
    )


def partitions_for_pairs(baskets_df: DataFrame, items_col: str = "items") -> int:
    """How many partitions to count the pairs of stored baskets in, so that a task's table of them fits its memory."""
    pairs = baskets_df.agg(F.sum(pairs_in(F.size(items_col)))).first()[0] or 0
    return max(_spread_partitions(baskets_df), -(-pairs // PAIRS_PER_PARTITION))


def by_first_product(lists: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Partner lists moved so that those with equal ``keys`` and ``item1`` are in one partition.

    Pairs expanded from there are counted without another shuffle: the network
    carries lists in place of pairs, and a task counts each of its pairs once
    and for all, in a table of no other pairs than its own.
    """
    return lists.where(F.size("partners") > 0).repartition(partitions or _spread_partitions(lists), *keys, "item1")


def basket_pairs(
    baskets_df: DataFrame,
    order_col: str = "order_id",
    items_col: str = "items",
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Expand sorted baskets into ``order, item1, item2`` rows with ``item1 < item2``.

    Baskets and ``keep`` are as in :func:`partner_lists`.
    """
    lists = partner_lists(baskets_df, order_col, items_col, block_size, keep)
    return lists.select(order_col, *keep, "item1", F.explode("partners").alias("item2"))


def canonical_pairs(df: DataFrame, a: str, b: str, out1: str = "item1", out2: str = "item2") -> DataFrame:
    """Put the smaller id first so mirrored pairs become one: ``(least, greatest)``.

    A null on either side fails the query, since ``least``/``greatest`` skip
    nulls and would turn ``(1, null)`` into ``(1, 1)``.
    """
    from cobasket.functions.ids import require_present

    x = require_present(a, a)
    y = require_present(b, b)
    return df.select(F.least(x, y).alias(out1), F.greatest(x, y).alias(out2))
