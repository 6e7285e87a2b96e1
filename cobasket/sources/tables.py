"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_ITEMS = "order_items"
ORDER_HEADERS = "order_headers"
ORDER_FEED = "order_feed"
PRODUCTS = "products"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps filter pushdown and column pruning: each query reads only
    the columns it uses.
    """
    return spark.read.parquet(table_path(data_dir, name))
