"""Baskets: the sorted distinct products of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.ids import pairs_in
from cobasket.operators.purchases import distinct_purchases, purchases


def baskets(
    df: DataFrame,
    order_col: str = "order_id",
    item_col: str = "product_id",
    items_out: str = "items",
) -> DataFrame:
    """One row per order with ``items``, its distinct products in ascending order.

    ``collect_set`` runs a partial aggregate before the shuffle, so each map
    task sends every (order, product) at most once; the reducer of an order
    receives already deduplicated partial sets and the basket it builds holds
    each product once.  Repeated rows, re-deliveries and late rows of an order
    all land in the same basket.
    """
    p = purchases(df, order_col, item_col, order_col, item_col)
    return p.groupBy(order_col).agg(F.sort_array(F.collect_set(item_col)).alias(items_out))


def basket_sizes(
    df: DataFrame,
    order_col: str = "order_id",
    item_col: str = "product_id",
    size_out: str = "basket_size",
) -> DataFrame:
    """Number of distinct products per order.

    Deduplicate on (order, product) first, then count per order: both steps
    are partial aggregates, so no task ever holds the rows of one order.
    """
    d = distinct_purchases(df, order_col, item_col)
    return d.groupBy(order_col).agg(F.count(F.lit(1)).alias(size_out))


def basket_size_histogram(df: DataFrame, order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """Orders and pairs per basket size: ``basket_size, orders, pairs``.

    ``pairs = orders * k(k-1)/2`` is the number of pair rows baskets of that
    size will expand into, which sizes the pair expansion before running it.
    """
    sizes = basket_sizes(df, order_col, item_col)
    return (
        sizes.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("pairs", F.col("orders") * pairs_in("basket_size"))
    )
