"""Purchases: the (order, product) rows every co-purchase query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.ids import require_present


def purchases(
    df: DataFrame,
    order_col: str = "order_id",
    item_col: str = "product_id",
    order_out: str = "order_id",
    item_out: str = "product_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project a table to its basket key and product, failing on a null id.

    Ids keep their input type; columns named in ``keep`` stay.  The null guard sits in the id expressions
    *and* in a filter over them, so the query fails even when the caller only
    counts rows or keeps one column (column pruning would otherwise drop an
    unused guard).  The filter is always true when it does not raise, so it
    removes no row.
    """
    order = require_present(order_col, order_col).alias(order_out)
    item = require_present(item_col, item_col).alias(item_out)
    return df.select(order, item, *keep).where(F.col(order_out).isNotNull() & F.col(item_out).isNotNull())


def distinct_purchases(
    df: DataFrame,
    order_col: str = "order_id",
    item_col: str = "product_id",
) -> DataFrame:
    """The distinct (order, product) rows: a product repeated in an order counts once.

    Planned as a hash aggregate on both columns with a map-side partial step,
    so repeated rows are dropped before the shuffle, and a hot order or a hot
    product is spread over partitions by the other column.
    """
    return purchases(df, order_col, item_col, order_col, item_col).dropDuplicates([order_col, item_col])
