"""Recommendations and their checks on later orders."""

import math

import pytest
from helpers import duck_rows, rows_of
from pyspark.sql import functions as F

from cobasket.operators.reorders import reorder_chances
from cobasket.plans import recommendations
from cobasket.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (recommendations.shopper_recommendations, recommendations.SHOPPER_RECOMMENDATIONS_SQL),
    (recommendations.partner_backtest, recommendations.PARTNER_BACKTEST_SQL),
])
def test_queries_match_their_sql(spark, data_root, folder, query, sql):
    got, expected = rows_of(query(spark, f"{data_root}/{folder}")), duck_rows(f"{data_root}/{folder}", sql)
    assert len(got) > 10 and got == expected


def test_reorder_chances_beat_the_share_of_reorders(spark, data_root):
    rows = recommendations.reorder_predictions(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len({(r.shopper_id, r.product_id) for r in rows}) > 100
    assert all(0 < r.probability < 1 for r in rows)
    share = sum(r.reordered for r in rows) / len(rows)
    constant = -share * math.log(share) - (1 - share) * math.log(1 - share)
    loss = -sum(math.log(r.probability if r.reordered else 1 - r.probability) for r in rows) / len(rows)
    assert loss < constant


def test_held_out_orders_do_not_change_chances(spark, data_root):
    items = read_table(spark, f"{data_root}/sf0.001", "order_items").select("order_id", "product_id")
    headers = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    known = headers.where("shopper_id IS NOT NULL").join(items.select("order_id").distinct(), "order_id")
    last = known.groupBy("shopper_id").agg(F.max_by("order_id", F.struct("placed_at", "order_id")).alias("order_id"))
    marked = items.join(last.select("order_id", F.lit(True).alias("last")), "order_id", "left")
    # Made up: every held-out order holds products 1 and 2 instead.
    changed = marked.where("last IS NULL").drop("last").unionByName(
        last.select("order_id", F.explode(F.lit([1, 2]).cast("array<long>")).alias("product_id"))
    )
    before, after = (
        {(r.shopper_id, r.product_id): r.probability for r in reorder_chances(i, headers).collect()}
        for i in (items, changed)
    )
    assert before and after == pytest.approx(before, abs=1e-6)


def test_too_little_to_learn_from(spark):
    headers = spark.createDataFrame([(i, 1, None) for i in (1, 2)], "order_id long, shopper_id long, placed_at timestamp")
    items = spark.createDataFrame([(1, 5), (2, 5), (1, 6)], "order_id long, product_id long")
    rows = reorder_chances(items, headers).collect()
    assert sorted((r.product_id, r.reordered, r.probability) for r in rows) == [(5, True, 0.5), (6, False, 0.5)]
    assert reorder_chances(items.limit(0), headers).count() == 0


def test_recommendations_pass_over_owned_products_and_break_ties_by_id(spark):
    rules = spark.createDataFrame(
        [(1, 2, 0.9), (1, 3, 0.8), (1, 4, 0.7), (1, 5, 0.7), (1, 6, 0.1), (2, 6, 0.95), (2, 1, 0.5)],
        "antecedent long, consequent long, confidence double",
    )
    bought = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (8, 1), (9, 99)], "shopper_id long, product_id long")
    rows = sorted(tuple(r) for r in recommendations.recommend(bought, rules, 3).collect())
    assert rows == [(7, 3, 0.8), (7, 4, 0.7), (7, 6, 0.95), (8, 2, 0.9), (8, 3, 0.8), (8, 4, 0.7)]
