"""Per-product statistics and pair metrics built on the pair counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.ranking import top_k_per_group


def min_count(n_orders: int, per_thousand: int) -> int:
    """``ceil(n_orders * per_thousand / 1000)`` in exact integer arithmetic."""
    return -(-n_orders * per_thousand // 1000)


def product_orders(baskets_df: DataFrame, items_col: str = "items", item_out: str = "product_id") -> DataFrame:
    """Per product: ``orders`` holding it and ``copurchases`` = sum of (basket size - 1).

    Explodes the baskets and aggregates by product with a partial step, so a
    product present in a third of all orders is pre-summed in every task.
    """
    k = F.size(items_col)
    return (
        baskets_df.select(F.explode(items_col).alias(item_out), (k - 1).cast("bigint").alias("_others"))
        .groupBy(item_out)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_others").alias("copurchases"))
    )


def both_directions() -> Column:
    """A generator of ``product_id, partner_id`` for each order of ``item1`` and ``item2``."""
    there = F.struct(F.col("item1").alias("product_id"), F.col("item2").alias("partner_id"))
    back = F.struct(F.col("item2").alias("product_id"), F.col("item1").alias("partner_id"))
    return F.inline(F.array(there, back))


def directed_pairs(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Both directions of every pair: ``product_id, partner_id, count``.

    Both come out of the same row, so the pairs are counted once.
    """
    return counts.select(both_directions(), count_col).select("product_id", "partner_id", count_col)


def top_partners(counts: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` partners with the highest count (ties by partner id).

    Spark limits each product's partners per task before the shuffle, so a
    product with a huge partner list ships at most ``k`` rows per task.
    """
    d = directed_pairs(counts)
    order = [F.col("count").desc(), F.col("partner_id").asc()]
    return top_k_per_group(d, ["product_id"], order, k)


def with_orders(pairs: DataFrame, orders: DataFrame, a: str, b: str) -> DataFrame:
    """Attach ``orders_a`` and ``orders_b`` (baskets holding each side)."""
    oa = orders.select(F.col("product_id").alias(a), F.col("orders").alias("orders_a"))
    ob = orders.select(F.col("product_id").alias(b), F.col("orders").alias("orders_b"))
    return pairs.join(oa, a).join(ob, b)


def association_rules(counts: DataFrame, orders: DataFrame, n_orders: int, threshold: int) -> DataFrame:
    """Rules a -> b for pairs in at least ``threshold`` baskets, both directions.

    ``support = count / N``, ``confidence = count / orders(a)``,
    ``lift = confidence * N / orders(b)``.
    """
    frequent = counts.where(F.col("count") >= threshold)
    d = directed_pairs(frequent).select(
        F.col("product_id").alias("antecedent"), F.col("partner_id").alias("consequent"), "count"
    )
    j = with_orders(d, orders, "antecedent", "consequent")
    n = F.lit(float(n_orders))
    confidence = F.col("count") / F.col("orders_a")
    return j.select(
        "antecedent",
        "consequent",
        "count",
        (F.col("count") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence * n / F.col("orders_b")).alias("lift"),
    )


def cosine_neighbours(counts: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` partners with the highest cosine of co-occurrence.

    ``cosine = count / sqrt(orders(a) * orders(b))``.
    """
    d = directed_pairs(counts)
    j = with_orders(d, orders, "product_id", "partner_id")
    scored = j.select(
        "product_id",
        "partner_id",
        "count",
        (F.col("count") / F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b"))).alias("cosine"),
    )
    order = [F.col("cosine").desc(), F.col("partner_id").asc()]
    return top_k_per_group(scored, ["product_id"], order, k)
