"""What to offer next: products for shoppers, and how well such advice holds on later orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.counting import copurchase_counts
from cobasket.operators.metrics import top_partners
from cobasket.operators.purchases import distinct_purchases
from cobasket.operators.ranking import top_k_per_group
from cobasket.operators.reorders import reorder_chances
from cobasket.plans.analytics import association_rules
from cobasket.plans.copurchase import ITEM, ORDER, order_items
from cobasket.session import write_and_reread
from cobasket.sources.tables import ORDER_HEADERS, read_table

#: Orders placed from here on test what earlier ones suggest.
TEST_FROM = "2026-03-09T00:00:00Z"


def shopper_recommendations(spark: SparkSession, data_dir: str, k: int = 10, per_thousand: int = 1) -> DataFrame:
    """For each shopper the ``k`` products not bought yet that most surely follow from one they bought.

    A rule's confidence is the share of the baskets with its first product
    that hold its second.  Only pairs in 0.1% of the orders make rules, so
    there are few of them, however many orders there are.
    """
    rules = association_rules(spark, data_dir, per_thousand)
    headers = read_table(spark, data_dir, ORDER_HEADERS).where("shopper_id IS NOT NULL").select(ORDER, "shopper_id")
    bought = order_items(spark, data_dir).join(headers, ORDER)
    return recommend(bought, rules, k)


def recommend(bought: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """The ``k`` best new products for each shopper of ``bought`` by ``rules``: ``shopper_id, product_id, score``.

    Each product's rules come as one list, best first.  Of such a list only the
    first ``k`` products that the shopper doesn't own can be among their best
    ``k``, since those before any other one are at least as good.  So few rows
    are made for a shopper, and all in the task that holds what they own.
    """
    rule = F.struct((-F.col("confidence")).alias("order"), F.col("consequent").alias("id"))
    rules = write_and_reread(rules, "rules")
    lists = write_and_reread(
        rules.groupBy("antecedent").agg(F.sort_array(F.collect_list(rule)).alias("rules")), "rule-lists"
    )
    ruled = rules.select(F.explode(F.array("antecedent", "consequent")).alias(ITEM)).distinct()
    ruled = write_and_reread(ruled, "ruled-products")
    owners = bought.join(F.broadcast(ruled), ITEM, "left_semi").groupBy("shopper_id").agg(F.collect_set(ITEM).alias("owned"))
    # At most as many rules as the shopper owns products are passed over.
    first = F.slice("rules", 1, F.size("owned") + k)
    new = F.slice(F.filter(first, lambda r: ~F.array_contains("owned", r["id"])), 1, k)
    suggested = (
        owners.select("shopper_id", "owned", F.explode("owned").alias("antecedent"))
        .join(F.broadcast(lists), "antecedent")
        .select("shopper_id", F.inline(new))
        .groupBy("shopper_id", F.col("id").alias(ITEM))
        .agg((-F.min("order")).alias("score"))
    )
    return top_k_per_group(suggested, ["shopper_id"], [F.desc("score"), F.asc(ITEM)], k)


def partner_backtest(spark: SparkSession, data_dir: str, test_from: str = TEST_FROM, k: int = 5) -> DataFrame:
    """How often a product's ``k`` top partners of the past, or else ``k`` popular products, are in its later baskets.

    ``tests`` counts the later baskets in which a product with partners is
    not alone; the hits count those that hold at least one suggestion.
    """
    headers = read_table(spark, data_dir, ORDER_HEADERS)
    later = headers.select(ORDER, (F.col("placed_at") >= F.lit(test_from).cast("timestamp")).alias("later"))
    dated = distinct_purchases(order_items(spark, data_dir), ORDER, ITEM).join(later, ORDER)
    dated = write_and_reread(dated, "dated-purchases")
    past, test = dated.where("NOT later"), dated.where("later").select(ORDER, ITEM)
    partners = top_partners(copurchase_counts(past, ORDER, ITEM), k).select(ITEM, "partner_id")
    partners = write_and_reread(partners, "partners")

    # One more than k, because a product is not popular next to itself.
    popular = past.groupBy(ITEM).count().orderBy(F.desc("count"), ITEM).limit(k + 1)
    popular = popular.agg(F.sort_array(F.collect_list(F.struct(-F.col("count"), ITEM)))[ITEM].alias("popular"))
    baskets_of_test = test.groupBy(ORDER).agg(F.count("*").alias("size")).where("size > 1").select(ORDER)
    asked = test.join(baskets_of_test, ORDER).join(partners.select(ITEM).distinct(), ITEM, "left_semi")

    suggested = asked.join(partners, ITEM).select(ORDER, ITEM, F.col("partner_id").alias("found"))
    hits = suggested.join(test.withColumnRenamed(ITEM, "found"), [ORDER, "found"], "left_semi").select(ORDER, ITEM).distinct()
    known = popular.select(F.explode("popular").alias(ITEM))
    held = test.join(F.broadcast(known), ITEM).groupBy(ORDER).agg(F.collect_set(ITEM).alias("held"))
    own = F.slice(F.filter("popular", lambda p: p != F.col(ITEM)), 1, k)
    return (
        asked.join(hits.withColumn("hit", F.lit(True)), [ORDER, ITEM], "left")
        .join(held, ORDER, "left")
        .join(F.broadcast(popular))
        .groupBy(ITEM)
        .agg(
            F.count("*").alias("tests"),
            F.count("hit").alias("partner_hits"),
            F.count_if(F.arrays_overlap("held", own)).alias("popular_hits"),
        )
    )


def reorder_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each product a shopper bought before is in their newest order, and whether it was."""
    return reorder_chances(
        order_items(spark, data_dir).select(ORDER, ITEM), read_table(spark, data_dir, ORDER_HEADERS)
    )


# Reference SQL (DuckDB dialect).

SHOPPER_RECOMMENDATIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM d),
single AS (SELECT product_id, count(*) AS orders FROM d GROUP BY 1),
rules AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) / any_value(s.orders) AS confidence
    FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    JOIN single s ON s.product_id = a.product_id
    GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT n FROM n)
),
bought AS (SELECT DISTINCT shopper_id, product_id FROM d JOIN order_headers USING (order_id) WHERE shopper_id IS NOT NULL)
SELECT shopper_id, r.b AS product_id, max(confidence) AS score
FROM bought JOIN rules r ON r.a = product_id
WHERE (shopper_id, r.b) NOT IN (SELECT (shopper_id, product_id) FROM bought)
GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY score DESC, r.b) <= 10
"""

PARTNER_BACKTEST_SQL = """
WITH d AS (
    SELECT DISTINCT order_id, product_id, placed_at >= TIMESTAMP '2026-03-09' AS later
    FROM order_items JOIN order_headers USING (order_id)
),
pairs AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS n
    FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id <> b.product_id WHERE NOT a.later GROUP BY 1, 2
),
partners AS (
    SELECT product_id, other FROM pairs QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other) <= 5
),
single AS (SELECT product_id, count(*) AS n FROM d WHERE NOT later GROUP BY 1),
asked AS (SELECT DISTINCT product_id FROM partners),
popular AS (
    SELECT a.product_id, s.product_id AS other FROM asked a JOIN single s ON a.product_id <> s.product_id
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY s.n DESC, s.product_id) <= 5
),
tests AS (
    SELECT order_id, product_id FROM d WHERE later AND product_id IN (FROM asked)
    AND order_id IN (SELECT order_id FROM d GROUP BY 1 HAVING count(*) > 1)
),
found AS (
    SELECT DISTINCT t.order_id, t.product_id, 'partner' AS how FROM tests t JOIN partners USING (product_id)
    JOIN d ON d.order_id = t.order_id AND d.product_id = other
    UNION ALL
    SELECT DISTINCT t.order_id, t.product_id, 'popular' FROM tests t JOIN popular USING (product_id)
    JOIN d ON d.order_id = t.order_id AND d.product_id = other
)
SELECT t.product_id, count(DISTINCT t.order_id) AS tests,
       count(CASE WHEN how = 'partner' THEN 1 END) AS partner_hits, count(CASE WHEN how = 'popular' THEN 1 END) AS popular_hits
FROM tests t LEFT JOIN found f ON f.order_id = t.order_id AND f.product_id = t.product_id GROUP BY 1
"""
