"""Purchase history, sequences and demand forecasts."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from cobasket.operators.forecast import best_decay, smoothed
from cobasket.sources.tables import read_table


def followed(orders, sequence):
    """Whether the products of ``sequence`` are in ever later ones of ``orders``."""
    left = list(sequence)
    for basket in orders:
        if left and left[0] in basket:
            left.pop(0)
    return not left


def brute_force_sequences(items, headers, one_in):
    baskets = defaultdict(set)
    for order, product in items:
        baskets[order].add(product)
    histories = defaultdict(list)
    for order, shopper, placed in sorted(headers, key=lambda h: (h[2], h[0])):
        if shopper is not None and order in baskets:
            histories[shopper].append(baskets[order])
    products = {p for history in histories.values() for basket in history for p in basket}
    found, level = {}, [()]
    while level:
        counts = Counter(s + (p,) for s in level for p in products for h in histories.values() if followed(h, s + (p,)))
        level = [s for s, n in counts.items() if n * one_in >= len(histories)]
        found |= {s: counts[s] for s in level if len(s) > 1}
    return found


def _weekly_orders(spark, folder):
    read_table(spark, folder, "order_items").createOrReplaceTempView("lines")
    read_table(spark, folder, "order_headers").createOrReplaceTempView("headers")
    return spark.sql(
        "SELECT product_id, string(date(date_trunc('week', placed_at))) AS week, count(DISTINCT order_id) AS n "
        "FROM lines JOIN headers USING (order_id) GROUP BY 1, 2"
    )


def test_smoothing_follows_a_trend_and_averages_noise(spark):
    series = spark.createDataFrame([([1, 2, 4, 8, 16, 32],)], "weeks array<long>")
    assert best_decay(series, 1) == 0.0
    assert best_decay(spark.createDataFrame([([4, 0, 4, 0, 4, 0, 4],)], "weeks array<long>"), 2) > 0.5
    assert best_decay(series.limit(0), 4) == 1.0
    row = series.select(smoothed(F.col("weeks"), F.lit(0.0)), smoothed(F.lit([2, 4]), F.lit(1.0))).first()
    assert tuple(row) == (32.0, 3.0)
