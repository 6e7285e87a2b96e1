"""Co-purchase queries over the ``order_items`` table of a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  Orders are ``order_id`` and
products are ``product_id``; both keep their stored type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.ids import format_count_line, pairs_in
from cobasket.operators import baskets as basket_ops
from cobasket.operators import pairs as pair_ops
from cobasket.operators import purchases as purchase_ops
from cobasket.operators.counting import stored_pair_counts
from cobasket.operators.counting import copurchase_counts as count_pairs
from cobasket.operators.pairs import basket_pairs as expand_pairs
from cobasket.operators.ranking import rank_pairs, top_k
from cobasket.session import write_and_reread
from cobasket.sources.tables import ORDER_ITEMS, read_table

ORDER = "order_id"
ITEM = "product_id"


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_ITEMS)


def copurchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered product pair with the number of orders holding both."""
    return count_pairs(order_items(spark, data_dir), ORDER, ITEM)


def ranked_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pair counts, most frequent first; ties by ``item1``, ``item2``."""
    return rank_pairs(copurchase_counts(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs, in descending count."""
    return top_k(copurchase_counts(spark, data_dir), k)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_id, product_id`` of every row, failing on a null id."""
    return purchase_ops.purchases(order_items(spark, data_dir), ORDER, ITEM)


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two products are put in the cart one right after the other, in either order.

    Copies of a cart entry count once, and entries without a position not at
    all.  A product that follows itself pairs with itself.
    """
    entries = order_items(spark, data_dir).where(F.col("add_to_cart_order").isNotNull())
    entries = entries.select(ORDER, F.col("add_to_cart_order").alias("place"), ITEM).distinct()
    following = entries.select(ORDER, (F.col("place") - 1).alias("place"), F.col(ITEM).alias("next"))
    steps = entries.join(following, [ORDER, "place"])
    return pair_ops.canonical_pairs(steps, ITEM, "next").groupBy("item1", "item2").agg(F.count("*").alias("count"))


def distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (order, product) rows."""
    return purchase_ops.distinct_purchases(order_items(spark, data_dir), ORDER, ITEM)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its sorted distinct products."""
    return basket_ops.baskets(order_items(spark, data_dir), ORDER, ITEM)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-product subset of every basket, with its order, before counting."""
    return expand_pairs(baskets(spark, data_dir), ORDER, "items")


def pair_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts as ``item1,item2,count`` text lines."""
    counts = copurchase_counts(spark, data_dir)
    return counts.select(format_count_line("item1", "item2", "count").alias("value"))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and pairs per basket size."""
    return basket_ops.basket_size_histogram(order_items(spark, data_dir), ORDER, ITEM)


def heaviest_baskets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` orders that expand into the most pairs, with their raw row counts.

    Finds skew before counting.  The distinct count is planned by Spark as an
    aggregate on (order, product) followed by one on the order, both with
    partial steps; the top-k keeps a bounded heap per task.
    """
    items = order_items(spark, data_dir)
    per_order = (
        purchase_ops.purchases(items, ORDER, ITEM)
        .groupBy(ORDER)
        .agg(F.count_distinct(ITEM).alias("basket_size"), F.count(F.lit(1)).alias("rows"))
        .withColumn("pairs", pairs_in("basket_size"))
        .select(ORDER, "basket_size", "pairs", "rows")
    )
    return per_order.orderBy(F.col("pairs").desc(), F.col(ORDER).asc()).limit(k)


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge single-row aggregates into one row without a join.

    Each part fills some columns and leaves the rest null; a union and a
    global ``max`` per column put them side by side.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def pair_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals: rows, distinct purchases, orders, products, pairs, max count."""
    items = order_items(spark, data_dir)
    p = purchase_ops.purchases(items, ORDER, ITEM)
    b = write_and_reread(basket_ops.baskets(items, ORDER, ITEM), "baskets")
    sizes = b.select(F.size("items").alias("k"))
    counts = stored_pair_counts(b, ORDER)
    parts = [
        p.agg(F.count(F.lit(1)).alias("purchase_rows")),
        sizes.agg(
            F.sum("k").cast("bigint").alias("distinct_purchases"),
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("k") >= 2, True)).alias("multi_product_orders"),
            F.sum(pairs_in("k")).cast("bigint").alias("pair_occurrences"),
        ),
        b.select(F.explode("items")).distinct().agg(F.count(F.lit(1)).alias("products")),
        counts.agg(F.count(F.lit(1)).alias("distinct_pairs"), F.max("count").alias("max_count")),
    ]
    row = _one_row(parts)
    cols = ["purchase_rows", "distinct_purchases", "orders", "multi_product_orders", "products",
            "pair_occurrences", "distinct_pairs", "max_count"]
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def sampled_pair_counts(spark: SparkSession, data_dir: str, modulus: int = 10) -> DataFrame:
    """Pair counts over the fixed sample of orders whose id is divisible by ``modulus``.

    Sampling is the point of this query: a cheap, repeatable preview whose
    sample keeps whole orders, so sampled baskets are complete.
    """
    p = purchase_ops.purchases(order_items(spark, data_dir), ORDER, ITEM)
    sample = p.where(F.pmod(F.col(ORDER), F.lit(modulus)) == 0)
    return count_pairs(sample, ORDER, ITEM)


def named_pair_counts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``name1``/``name2`` from the catalog; unknown ids get null names."""
    names = products.select(F.col("product_id").alias("_pid"), F.col("product_name").alias("_name"))
    n1 = names.select(F.col("_pid").alias("item1"), F.col("_name").alias("name1"))
    n2 = names.select(F.col("_pid").alias("item2"), F.col("_name").alias("name2"))
    return counts.join(n1, "item1", "left").join(n2, "item2", "left")


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT order_id, product_id FROM order_items"

BASKET_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.order_id, a.product_id AS item1, b.product_id AS item2
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
"""

COPURCHASE_COUNTS_SQL = f"""
SELECT item1, item2, count(*) AS "count" FROM ({BASKET_PAIRS_SQL}) x GROUP BY item1, item2
"""

TOP_PAIRS_SQL = f"""
SELECT * FROM ({COPURCHASE_COUNTS_SQL}) c ORDER BY "count" DESC, item1, item2 LIMIT 10
"""

CANONICAL_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT order_id, add_to_cart_order AS place, product_id FROM order_items
           WHERE add_to_cart_order IS NOT NULL)
SELECT least(a.product_id, b.product_id) AS item1, greatest(a.product_id, b.product_id) AS item2, count(*) AS "count"
FROM e a JOIN e b ON a.order_id = b.order_id AND b.place = a.place + 1 GROUP BY 1, 2
"""

PURCHASES_SQL = "SELECT order_id, product_id FROM order_items"

BASKETS_SQL = """
SELECT order_id, list(product_id ORDER BY product_id) AS items
FROM (SELECT DISTINCT order_id, product_id FROM order_items) d GROUP BY order_id
"""

PAIR_COUNT_LINES_SQL = f"""
SELECT concat_ws(',', item1, item2, "count") AS "value" FROM ({COPURCHASE_COUNTS_SQL}) c
"""

BASKET_SIZE_HISTOGRAM_SQL = """
WITH s AS (SELECT order_id, count(DISTINCT product_id) AS k FROM order_items GROUP BY order_id)
SELECT k AS basket_size, count(*) AS orders, count(*) * (k * (k - 1) // 2) AS pairs FROM s GROUP BY k
"""

HEAVIEST_BASKETS_SQL = """
SELECT order_id, count(DISTINCT product_id) AS basket_size,
       count(DISTINCT product_id) * (count(DISTINCT product_id) - 1) // 2 AS pairs, count(*) AS "rows"
FROM order_items GROUP BY order_id ORDER BY pairs DESC, order_id LIMIT 100
"""

PAIR_COUNT_SUMMARY_SQL = f"""
WITH s AS (SELECT order_id, count(DISTINCT product_id) AS k FROM order_items GROUP BY order_id),
     c AS ({COPURCHASE_COUNTS_SQL})
SELECT (SELECT count(*) FROM order_items) AS purchase_rows,
       (SELECT sum(k) FROM s)::BIGINT AS distinct_purchases,
       (SELECT count(*) FROM s) AS orders,
       (SELECT count(*) FROM s WHERE k >= 2) AS multi_product_orders,
       (SELECT count(DISTINCT product_id) FROM order_items) AS products,
       (SELECT sum(k * (k - 1) // 2) FROM s)::BIGINT AS pair_occurrences,
       (SELECT count(*) FROM c) AS distinct_pairs,
       (SELECT coalesce(max("count"), 0) FROM c) AS max_count
"""

SAMPLED_PAIR_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id % 10 = 0)
SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS "count"
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

STREAMING_BASKET_SIZES_SQL = """
SELECT k AS basket_size, count(*) AS orders
FROM (SELECT order_id, count(DISTINCT product_id) AS k FROM order_items GROUP BY order_id) s GROUP BY k
"""
