"""Questions of merchandising and store data teams, answered from pairs bought together.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Repeated rows of an order count once in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.operators.counting import basket_pair_counts, copurchase_counts
from cobasket.operators.feed import VALID, classify_lines
from cobasket.operators.pairs import by_first_product, labelled_partner_lists
from cobasket.operators.purchases import distinct_purchases
from cobasket.plans.copurchase import order_items
from cobasket.plans.feed import FEED_INGEST_CSV_QUARANTINE_SQL, FEED_INGEST_TEXT_QUARANTINE_SQL, order_feed
from cobasket.session import write_and_reread
from cobasket.sources.tables import ORDER_HEADERS, PRODUCTS, read_table


def repeat_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that a shopper bought together in two or more orders: a sign of habit.

    ``repeat_shoppers`` did so, in ``repeat_orders`` orders of theirs.  Guest
    orders and orders without a header are left out.  Only products that the
    shopper bought in two or more orders can be in such a pair, so no others
    are paired.
    """
    headers = read_table(spark, data_dir, ORDER_HEADERS).where("shopper_id IS NOT NULL")
    owned = distinct_purchases(order_items(spark, data_dir)).join(headers.select("order_id", "shopper_id"), "order_id")
    times = F.count("*").over(Window.partitionBy("shopper_id", "product_id"))
    again = owned.withColumn("times", times).where("times >= 2")
    orders = again.groupBy("shopper_id", "order_id").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    repeated = basket_pair_counts(orders, keys=("shopper_id",)).where("count >= 2")
    return repeated.groupBy("item1", "item2").agg(
        F.count("*").alias("repeat_shoppers"), F.sum("count").alias("repeat_orders")
    )


def net_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts before (``bought``) and after (``kept``) cancelled and returned products leave their orders."""
    returned = read_table(spark, data_dir, "order_returns").select("order_id", "product_id").distinct()
    purchases = distinct_purchases(order_items(spark, data_dir)).join(
        returned.withColumn("returned", F.lit(True)), ["order_id", "product_id"], "left"
    )
    item = F.struct(F.col("product_id").alias("id"), F.col("returned").isNotNull().alias("returned"))
    orders = purchases.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    lists = by_first_product(labelled_partner_lists(write_and_reread(orders, "orders-with-returns"), "returned"))
    pairs = lists.select("returned", "item1", F.explode("partners").alias("item2"))
    return pairs.groupBy("item1", "item2").agg(F.count("*").alias("bought"), F.count_if(~F.col("returned")).alias("kept"))


def pair_lift_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often two departments meet in an order than chance would have it."""
    catalog = read_table(spark, data_dir, PRODUCTS).select("product_id", "department")
    # Orders without any department stay, with an empty set: they count in the total.
    orders = (
        order_items(spark, data_dir)
        .join(catalog, "product_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("department")).alias("items"))
    )
    total = orders.agg(F.count("*")).scalar()
    sizes = orders.select(F.explode("items").alias("department")).groupBy("department").agg(F.count("*").alias("n"))
    first = sizes.select(F.col("department").alias("item1"), F.col("n").alias("orders1"))
    second = sizes.select(F.col("department").alias("item2"), F.col("n").alias("orders2"))
    return basket_pair_counts(orders).join(first, "item1").join(second, "item2").select(
        F.col("item1").alias("department1"), F.col("item2").alias("department2"), "count", "orders1", "orders2",
        (F.col("count").cast("double") * total / (F.col("orders1").cast("double") * F.col("orders2"))).alias("lift"),
    )


def substitute_products(spark: SparkSession, data_dir: str, least_expected: int = 5) -> DataFrame:
    """Products of one aisle that meet in fewer orders than chance would have it.

    Only products of the same aisle are paired, in the orders as in the
    catalog, and only where chance alone gives ``least_expected`` orders.
    """
    aisles = read_table(spark, data_dir, PRODUCTS).where("aisle IS NOT NULL").select("product_id", "aisle")
    purchases = distinct_purchases(order_items(spark, data_dir))
    total = purchases.agg(F.count_distinct("order_id")).scalar()
    shelved = purchases.join(aisles, "product_id")
    per_aisle = shelved.groupBy("order_id", "aisle").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    together = basket_pair_counts(per_aisle)
    sold = shelved.groupBy("aisle", "product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least_expected)
    first = sold.select("aisle", F.col("product_id").alias("item1"), F.col("n").alias("n1"))
    second = sold.select("aisle", F.col("product_id").alias("item2"), F.col("n").alias("n2"))
    expected = F.col("n1").cast("double") * F.col("n2") / total
    likely = first.join(second, "aisle").where("item1 < item2").withColumn("expected", expected)
    return (
        likely.where(F.col("expected") >= least_expected)
        .join(together, ["item1", "item2"], "left")
        .select("item1", "item2", F.coalesce("count", F.lit(0)).alias("count"), "expected")
        .where("count < expected")
        .withColumn("lift", F.col("count") / F.col("expected"))
    )


def dialect_pair_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose counts over the feed depend on the dialect its lines are read in."""
    feed = order_feed(spark, data_dir)

    def counts(dialect: str, name: str) -> DataFrame:
        valid = classify_lines(feed, dialect).where(F.col("outcome") == VALID)
        return copurchase_counts(valid).withColumnRenamed("count", name)

    both = counts("csv", "csv_count").unionByName(counts("text", "text_count"), allowMissingColumns=True)
    return (
        both.groupBy("item1", "item2")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("csv_count", "text_count")])
        .where("csv_count <> text_count")
    )


# Reference SQL (DuckDB dialect) stating what the queries above return.

_D = "(SELECT DISTINCT order_id, product_id FROM order_items)"

REPEAT_BASKET_PAIRS_SQL = f"""
WITH d AS (SELECT * FROM {_D} i JOIN order_headers h USING (order_id) WHERE shopper_id IS NOT NULL),
p AS (SELECT a.shopper_id, a.product_id AS item1, b.product_id AS item2, count(*) AS n
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2, 3)
SELECT item1, item2, count(*) AS repeat_shoppers, sum(n)::BIGINT AS repeat_orders FROM p WHERE n >= 2 GROUP BY 1, 2
"""

NET_BASKET_PAIRS_SQL = f"""
WITH d AS (SELECT *, (order_id, product_id) NOT IN (SELECT (order_id, product_id) FROM order_returns) AS k FROM {_D} i)
SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS bought, count(*) FILTER (a.k AND b.k) AS kept
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
"""

PAIR_LIFT_BY_DEPARTMENT_SQL = """
WITH d AS (SELECT DISTINCT order_id, department FROM order_items JOIN products USING (product_id)
           WHERE department IS NOT NULL),
s AS (SELECT department, count(*) AS n FROM d GROUP BY 1),
p AS (SELECT a.department AS department1, b.department AS department2, count(*) AS "count"
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.department < b.department GROUP BY 1, 2)
SELECT department1, department2, "count", x.n AS orders1, y.n AS orders2,
       "count"::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_items) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN s x ON x.department = department1 JOIN s y ON y.department = department2
"""

SUBSTITUTE_PRODUCTS_SQL = f"""
WITH d AS {_D},
s AS (SELECT product_id, aisle, count(*) AS n FROM d JOIN products USING (product_id)
      WHERE aisle IS NOT NULL GROUP BY 1, 2),
e AS (SELECT a.product_id AS item1, b.product_id AS item2,
             a.n::DOUBLE * b.n / (SELECT count(DISTINCT order_id) FROM d) AS expected
      FROM s a JOIN s b ON a.aisle = b.aisle AND a.product_id < b.product_id),
c AS (SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS n
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT item1, item2, coalesce(n, 0) AS "count", expected, coalesce(n, 0) / expected AS lift
FROM e LEFT JOIN c USING (item1, item2) WHERE expected >= 5 AND coalesce(n, 0) < expected
"""


def _feed_counts_sql(ingested: str) -> str:
    return f"""(WITH d AS (SELECT DISTINCT order_id, product_id FROM ({ingested}) i)
    SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS n
    FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)"""


DIALECT_PAIR_COUNT_DIFFERENCES_SQL = f"""
SELECT item1, item2, coalesce(c.n, 0) AS csv_count, coalesce(t.n, 0) AS text_count
FROM {_feed_counts_sql(FEED_INGEST_CSV_QUARANTINE_SQL)} c
FULL JOIN {_feed_counts_sql(FEED_INGEST_TEXT_QUARANTINE_SQL)} t USING (item1, item2)
WHERE coalesce(c.n, 0) <> coalesce(t.n, 0)
"""
