"""Pair counting: how many baskets hold each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import baskets
from cobasket.operators.pairs import (
    DEFAULT_BLOCK_SIZE,
    PAIRS_PER_PARTITION,
    by_first_product,
    partitions_for_pairs,
    partner_lists,
)
from cobasket.session import write_and_reread

# The pairs of a product that comes first in more of them than this are spread over all partitions.
CROWDED_PAIRS = PAIRS_PER_PARTITION // 4


def pair_counts(
    pairs_df: DataFrame,
    keys: tuple[str, ...] = (),
    item1: str = "item1",
    item2: str = "item2",
    count_out: str = "count",
) -> DataFrame:
    """Count pair rows per ``(keys..., item1, item2)``.

    A grouped count with a map-side partial step: a hot pair is reduced to
    one row per map task before the shuffle, so skewed pairs cost nothing
    extra at the reducer.
    """
    return pairs_df.groupBy(*keys, item1, item2).agg(F.count(F.lit(1)).alias(count_out))


def basket_pair_counts(
    baskets_df: DataFrame,
    order_col: str = "order_id",
    items_col: str = "items",
    keys: tuple[str, ...] = (),
    count_out: str = "count",
    block_size: int = DEFAULT_BLOCK_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Count the pairs of sorted baskets per ``(keys..., item1, item2)``, in ``partitions`` or as many as the session sets."""
    lists = partner_lists(baskets_df, order_col, items_col, block_size, keep=keys)
    together = by_first_product(lists.select(*keys, "item1", "partners"), *keys, partitions=partitions)
    return pair_counts(together.select(*keys, "item1", F.explode("partners").alias("item2")), keys, count_out=count_out)


def stored_pair_counts(
    baskets_df: DataFrame, order_col: str = "order_id", keys: tuple[str, ...] = (), count_out: str = "count"
) -> DataFrame:
    """As :func:`basket_pair_counts`, for stored baskets of any number: no task counts much more than its share of the pairs."""
    lists = partner_lists(baskets_df, order_col, keep=keys)
    return spread_pair_counts(lists, keys, partitions_for_pairs(baskets_df), count_out)


def spread_pair_counts(lists: DataFrame, keys: tuple[str, ...], partitions: int, count_out: str = "count") -> DataFrame:
    """Count the pairs of partner lists per ``(keys..., item1, item2)`` in ``partitions``.

    Pairs with the same first product are counted together.  A product in most
    baskets has too many for that, so its pairs are dealt out one by one.
    ``lists`` are read up to three times and should come from stored baskets.
    """
    first = [*keys, "item1"]
    lists = lists.select(*first, "partners")
    crowded = lists.groupBy(*first).agg(F.sum(F.size("partners")).alias("pairs")).where(F.col("pairs") > CROWDED_PAIRS)
    crowded = write_and_reread(crowded.select(*first), "crowded-products")
    item2 = F.explode("partners").alias("item2")
    if crowded.isEmpty():
        return pair_counts(by_first_product(lists, *keys, partitions=partitions).select(*first, item2), keys, count_out=count_out)
    # There are few of them: each has its part of all pairs.
    others = lists.join(F.broadcast(crowded), first, "left_anti")
    together = by_first_product(others, *keys, partitions=partitions).select(*first, item2)
    apart = lists.join(F.broadcast(crowded), first, "left_semi").select(*first, item2).repartition(partitions, *first, "item2")
    return pair_counts(together, keys, count_out=count_out).unionByName(pair_counts(apart, keys, count_out=count_out))


def copurchase_counts(
    df: DataFrame,
    order_col: str = "order_id",
    item_col: str = "product_id",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """For every unordered pair of products, the number of orders containing both.

    ``item1 < item2``; ids keep their input type; repeated products in an
    order count once; a null id fails the query.  The plan is: scan two
    columns -> partial collect_set -> shuffle on the order -> sorted basket ->
    partner lists (giant baskets spread first) -> shuffle on the first product
    -> pair expansion -> count.
    """
    b = baskets(df, order_col, item_col)
    return basket_pair_counts(b, order_col, "items", block_size=block_size)
