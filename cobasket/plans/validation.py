"""Validation and cleaning of ``order_items``: dangling ids, late lines, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.plans.copurchase import order_items
from cobasket.sources.tables import ORDER_HEADERS, PRODUCTS, read_table

ITEM_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "loaded_at"]


def unknown_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose product is not in the catalog (an anti-join on the product)."""
    catalog = read_table(spark, data_dir, PRODUCTS).select("product_id")
    return order_items(spark, data_dir).join(catalog, "product_id", "left_anti").select(*ITEM_COLUMNS)


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose order has no header (an anti-join on the order)."""
    headers = read_table(spark, data_dir, ORDER_HEADERS).select("order_id")
    return order_items(spark, data_dir).join(headers, "order_id", "left_anti").select(*ITEM_COLUMNS)


def late_lines(items: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows loaded more than ``hours`` after the first row of their order.

    The first load per order is a grouped ``min`` with a partial step, joined
    back on the order; no task ever gathers the rows of one order.
    """
    first = items.groupBy("order_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("first_loaded_at")) / F.lit(3_600_000_000.0)
    return (
        items.select("order_id", "product_id", "loaded_at")
        .join(first, "order_id")
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > hours)
        .select("order_id", "product_id", "loaded_at", "first_loaded_at", "delay_hours")
    )


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines loaded more than a day after their order's first line."""
    return late_lines(order_items(spark, data_dir))


def dedup_lines(items: DataFrame) -> DataFrame:
    """One row per (order, product, cart position) at its earliest load.

    Grouping treats two null cart positions as equal, as a repeated delivery
    of the same line should.
    """
    return items.groupBy("order_id", "product_id", "add_to_cart_order").agg(F.min("loaded_at").alias("loaded_at"))


def order_items_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_items`` without repeated deliveries."""
    return dedup_lines(order_items(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the queries above return.

UNKNOWN_PRODUCT_ROWS_SQL = """
SELECT i.* FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
"""

LATE_ORDER_LINES_SQL = """
WITH f AS (SELECT order_id, min(loaded_at) AS first_loaded_at FROM order_items GROUP BY order_id)
SELECT i.order_id, i.product_id, i.loaded_at, f.first_loaded_at,
       (epoch_us(i.loaded_at) - epoch_us(f.first_loaded_at)) / 3600000000.0 AS delay_hours
FROM order_items i JOIN f USING (order_id)
WHERE (epoch_us(i.loaded_at) - epoch_us(f.first_loaded_at)) / 3600000000.0 > 24
"""

ORDER_ITEMS_DEDUP_SQL = """
SELECT order_id, product_id, add_to_cart_order, min(loaded_at) AS loaded_at
FROM order_items GROUP BY order_id, product_id, add_to_cart_order
"""
