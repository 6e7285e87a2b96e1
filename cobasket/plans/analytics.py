"""Analytics over co-purchase counts: metrics, rankings, segments, sketches, models.

Each function takes ``(spark, data_dir)`` and reads ``order_items`` (and
``order_headers`` or ``products`` where it needs them) from ``data_dir``.
Thresholds given as a share of orders are exact integer cuts,
``ceil(share * N)`` with N the number of distinct orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.times import utc_day
from cobasket.operators import embeddings as embedding_ops
from cobasket.operators import itemsets, metrics, sketches
from cobasket.operators.baskets import basket_sizes
from cobasket.operators.baskets import baskets as build_baskets
from cobasket.operators.counting import basket_pair_counts, stored_pair_counts
from cobasket.operators.graph import connected_components
from cobasket.operators.ranking import top_k, top_k_per_group
from cobasket.plans.copurchase import ITEM, ORDER, named_pair_counts, order_items
from cobasket.session import write_and_reread
from cobasket.sources.tables import ORDER_HEADERS, PRODUCTS, read_table


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_baskets(order_items(spark, data_dir), ORDER, ITEM)


def _stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets for queries that read them several times, built once."""
    return write_and_reread(_baskets(spark, data_dir), "baskets")


def _counts_from(b: DataFrame) -> DataFrame:
    return basket_pair_counts(b, ORDER)


def count_orders(b: DataFrame) -> int:
    """N, the number of baskets (distinct orders)."""
    return b.count()


def association_rules(spark: SparkSession, data_dir: str, per_thousand: int = 1) -> DataFrame:
    """Support, confidence and lift of both directions of every pair in >= 0.1% of orders."""
    b = _stored_baskets(spark, data_dir)
    n = count_orders(b)
    orders = write_and_reread(metrics.product_orders(b), "product-orders")
    return metrics.association_rules(_counts_from(b), orders, n, metrics.min_count(n, per_thousand))


def similar_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` partners with the highest cosine of co-occurrence."""
    b = _baskets(spark, data_dir)
    return metrics.cosine_neighbours(_counts_from(b), metrics.product_orders(b), k)


def top_partners_per_product(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` partners bought with it most often."""
    return metrics.top_partners(_counts_from(_baskets(spark, data_dir)), k)


def product_copurchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: orders holding it, distinct partners, total co-purchases."""
    b = _baskets(spark, data_dir)
    per_product = metrics.product_orders(b)
    partners = (
        metrics.directed_pairs(_counts_from(b)).groupBy("product_id").agg(F.count(F.lit(1)).alias("partners"))
    )
    return per_product.join(partners, "product_id", "left").select(
        "product_id", "orders", F.coalesce("partners", F.lit(0)).alias("partners"), "copurchases"
    )


def named_top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs with both catalog names (null for unknown ids).

    The names are joined after the top-k cut, so the join touches ``k`` rows.
    """
    top = top_k(_counts_from(_baskets(spark, data_dir)), k)
    named = named_pair_counts(top, read_table(spark, data_dir, PRODUCTS))
    return named.select("item1", "item2", "count", "name1", "name2")


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_HEADERS)


def _keyed_counts(spark: SparkSession, data_dir: str, key: str, key_expr) -> DataFrame:
    """Pair counts per order attribute taken from the order's header.

    Baskets come out of their aggregate hash-partitioned by order, so the
    join with the headers shuffles only the headers; pairs then carry the
    attribute and are counted per (attribute, pair).  Few of these are equal, so
    the number of partitions follows the number of pairs.
    """
    b = _baskets(spark, data_dir)
    h = _headers(spark, data_dir).select(ORDER, key_expr.alias(key))
    keyed = write_and_reread(b.join(h, ORDER), "keyed-baskets")
    return stored_pair_counts(keyed, ORDER, keys=(key,))


def copurchase_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts per store; orders without a header are left out."""
    return _keyed_counts(spark, data_dir, "store_id", F.col("store_id")).select("store_id", "item1", "item2", "count")


def store_top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each store, its ``k`` most frequent pairs (ties by item ids)."""
    counts = copurchase_by_store(spark, data_dir)
    order = [F.col("count").desc(), F.col("item1").asc(), F.col("item2").asc()]
    return top_k_per_group(counts, ["store_id"], order, k)


def weekly_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts per week of order placement; weeks start on Monday (UTC)."""
    week = F.trunc(utc_day("placed_at"), "week")
    return _keyed_counts(spark, data_dir, "week_start", week).select("week_start", "item1", "item2", "count")


def copurchase_by_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the shopper as basket key: shoppers who ever bought both.

    Guest orders (null shopper) and orders without a header are left out.
    """
    items = order_items(spark, data_dir)
    h = _headers(spark, data_dir).where(F.col("shopper_id").isNotNull()).select(ORDER, "shopper_id")
    from cobasket.operators.purchases import purchases

    p = purchases(items, ORDER, ITEM).join(h, ORDER)
    b = write_and_reread(build_baskets(p, "shopper_id", ITEM), "shopper-baskets")
    counts = stored_pair_counts(b, "shopper_id", count_out="shoppers")
    return counts.select("item1", "item2", "shoppers")


def frequent_itemsets(spark: SparkSession, data_dir: str, per_thousand: int = 10) -> DataFrame:
    """All product sets in at least 1% of orders, with their basket counts."""
    b = _stored_baskets(spark, data_dir)
    n = count_orders(b)
    return itemsets.frequent_itemsets(b, n, metrics.min_count(n, per_thousand))


def frequent_triples(spark: SparkSession, data_dir: str, per_thousand: int = 1) -> DataFrame:
    """Three-product sets in at least 0.1% of orders."""
    b = _stored_baskets(spark, data_dir)
    n = count_orders(b)
    return itemsets.frequent_triples(b, metrics.min_count(n, per_thousand), ORDER)


def product_clusters(spark: SparkSession, data_dir: str, per_thousand: int = 1) -> DataFrame:
    """Connected groups of products linked by pairs in at least 0.1% of orders."""
    b = _baskets(spark, data_dir)
    n = count_orders(b)
    links = _counts_from(b).where(F.col("count") >= metrics.min_count(n, per_thousand))
    return connected_components(links)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector per product from order co-occurrence (implicit ALS)."""
    return embedding_ops.product_embeddings(_counts_from(_baskets(spark, data_dir)))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct pairs, and the exact number of pair occurrences."""
    return sketches.distinct_pairs_estimate(_baskets(spark, data_dir), ORDER)


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the estimated number of distinct partners."""
    return sketches.partner_count_estimates(_stored_baskets(spark, data_dir), ORDER)


def approx_top_pairs(spark: SparkSession, data_dir: str, per_thousand: int = 1) -> DataFrame:
    """Pairs in at least 0.1% of orders, counted among frequent products only."""
    b = _baskets(spark, data_dir)
    n = count_orders(b)
    return sketches.heavy_pairs(b, metrics.min_count(n, per_thousand), ORDER)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate basket-size quantiles 0.5, 0.9, 0.99 and 0.999."""
    return sketches.basket_size_quantiles(basket_sizes(order_items(spark, data_dir), ORDER, ITEM))


# Reference SQL (DuckDB dialect) stating what the exact queries above return.

_D = "(SELECT DISTINCT order_id, product_id FROM order_items)"
_N = f"(SELECT count(DISTINCT order_id) AS n FROM {_D} d)"
_ORDERS = f"(SELECT product_id, count(*) AS orders FROM {_D} d GROUP BY product_id)"
_DIRECTED = f"""(SELECT a.product_id AS x, b.product_id AS y, count(*) AS cnt
  FROM {_D} a JOIN {_D} b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)"""

ASSOCIATION_RULES_SQL = f"""
SELECT c.x AS antecedent, c.y AS consequent, c.cnt AS "count", c.cnt / n.n AS support,
       c.cnt / oa.orders AS confidence, (c.cnt / oa.orders) * n.n / ob.orders AS lift
FROM {_DIRECTED} c, {_N} n, {_ORDERS} oa, {_ORDERS} ob
WHERE oa.product_id = c.x AND ob.product_id = c.y AND c.cnt >= (n.n + 999) // 1000
"""

SIMILAR_PRODUCTS_SQL = f"""
SELECT product_id, partner_id, "count", cosine FROM (
  SELECT c.x AS product_id, c.y AS partner_id, c.cnt AS "count",
         c.cnt / sqrt(oa.orders * ob.orders) AS cosine,
         row_number() OVER (PARTITION BY c.x ORDER BY c.cnt / sqrt(oa.orders * ob.orders) DESC, c.y) AS rn
  FROM {_DIRECTED} c JOIN {_ORDERS} oa ON oa.product_id = c.x JOIN {_ORDERS} ob ON ob.product_id = c.y
) WHERE rn <= 10
"""

TOP_PARTNERS_PER_PRODUCT_SQL = f"""
SELECT product_id, partner_id, "count" FROM (
  SELECT x AS product_id, y AS partner_id, cnt AS "count",
         row_number() OVER (PARTITION BY x ORDER BY cnt DESC, y) AS rn FROM {_DIRECTED} c
) WHERE rn <= 5
"""

PRODUCT_COPURCHASE_TOTALS_SQL = f"""
WITH s AS (SELECT order_id, count(*) AS k FROM {_D} d GROUP BY order_id),
t AS (SELECT d.product_id, count(*) AS orders, sum(k - 1)::BIGINT AS copurchases
      FROM {_D} d JOIN s USING (order_id) GROUP BY d.product_id),
p AS (SELECT x AS product_id, count(*) AS partners FROM {_DIRECTED} c GROUP BY x)
SELECT t.product_id, orders, coalesce(partners, 0) AS partners, copurchases FROM t LEFT JOIN p USING (product_id)
"""

NAMED_TOP_PAIRS_SQL = f"""
WITH c AS (SELECT x AS item1, y AS item2, cnt AS "count" FROM {_DIRECTED} c WHERE x < y
           ORDER BY cnt DESC, x, y LIMIT 10)
SELECT c.item1, c.item2, c."count", p1.product_name AS name1, p2.product_name AS name2
FROM c LEFT JOIN products p1 ON p1.product_id = c.item1 LEFT JOIN products p2 ON p2.product_id = c.item2
"""

_STORE_D = f"(SELECT DISTINCT d.order_id, d.product_id, h.store_id FROM {_D} d JOIN order_headers h USING (order_id))"

COPURCHASE_BY_STORE_SQL = f"""
SELECT a.store_id, a.product_id AS item1, b.product_id AS item2, count(*) AS "count"
FROM {_STORE_D} a JOIN {_STORE_D} b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3
"""

STORE_TOP_PAIRS_SQL = f"""
SELECT store_id, item1, item2, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY "count" DESC, item1, item2) AS rn
  FROM ({COPURCHASE_BY_STORE_SQL}) s
) WHERE rn <= 10
"""

_WEEK_D = f"""(SELECT DISTINCT d.order_id, d.product_id, CAST(date_trunc('week', h.placed_at) AS DATE) AS week_start
  FROM {_D} d JOIN order_headers h USING (order_id))"""

WEEKLY_PAIR_COUNTS_SQL = f"""
SELECT a.week_start, a.product_id AS item1, b.product_id AS item2, count(*) AS "count"
FROM {_WEEK_D} a JOIN {_WEEK_D} b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3
"""

_SHOPPER_D = """(SELECT DISTINCT h.shopper_id, i.product_id FROM order_items i
  JOIN order_headers h USING (order_id) WHERE h.shopper_id IS NOT NULL)"""

COPURCHASE_BY_SHOPPER_SQL = f"""
SELECT a.product_id AS item1, b.product_id AS item2, count(*) AS shoppers
FROM {_SHOPPER_D} a JOIN {_SHOPPER_D} b ON a.shopper_id = b.shopper_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

FREQUENT_TRIPLES_SQL = f"""
WITH d AS {_D}, n AS {_N}
SELECT a.product_id AS item1, b.product_id AS item2, c.product_id AS item3, count(*) AS "count"
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
         JOIN d c ON b.order_id = c.order_id AND b.product_id < c.product_id, n
GROUP BY 1, 2, 3, n.n HAVING count(*) >= (n.n + 999) // 1000
"""
