"""Plan shape of the main query: pruned scan, few exchanges, no Python, no join."""

import re

import pytest
from pyspark.sql import functions as F

from cobasket.operators import counting, pairs
from cobasket.operators.itemsets import frequent_triples
from cobasket.operators.pairs import labelled_partner_lists
from cobasket.operators.reorders import examples
from cobasket.operators.sketches import partner_count_estimates
from cobasket.plans import analytics, copurchase, merchandising


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_count_plan(spark, small_dir):
    df = copurchase.copurchase_counts(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan
    # Baskets by order (read by both the in-place and the spreading branch,
    # and usually reused between them), spreading of giant baskets, and the
    # pair count.
    assert plan.count("ShuffleQueryStage") <= 4


def test_pairs_are_expanded_after_the_last_shuffle(spark, small_dir):
    plan = _plan(copurchase.copurchase_counts(spark, small_dir))
    assert re.search(r"hashpartitioning\(item1#\d+L?, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(item1#\d+L?, item2", plan)


def test_ranked_plan_adds_one_range_exchange(spark, small_dir):
    plan = _plan(copurchase.ranked_pair_counts(spark, small_dir))
    assert plan.count("rangepartitioning") == 1


def test_top_k_plan_has_no_global_sort(spark, small_dir):
    plan = _plan(copurchase.top_pairs(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_pairs_with_returns_are_expanded_after_the_last_shuffle(spark, small_dir):
    plan = _plan(merchandising.net_basket_pairs(spark, small_dir))
    assert re.search(r"hashpartitioning\(item1#\d+L?, \d+\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*, item2", plan)


def test_labelled_lists_hold_each_pair_once_with_its_greater_label(spark):
    baskets = spark.createDataFrame(
        [(1, [(1, "a"), (2, "b"), (3, "a")]), (2, [(4, "c"), (5, "c")])], "order_id long, items array<struct<id long, day string>>"
    )
    for size in (2, 256):
        lists = labelled_partner_lists(baskets, "day", block_size=size)
        pairs = [(r.day, r.item1, p) for r in lists.collect() for p in r.partners]
        assert sorted(pairs) == [("a", 1, 3), ("b", 1, 2), ("b", 2, 3), ("c", 4, 5)]


@pytest.mark.parametrize("query", [analytics.copurchase_by_store, analytics.weekly_pair_counts, analytics.copurchase_by_shopper])
def test_more_pairs_are_counted_in_more_partitions(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(pairs, "PAIRS_PER_PARTITION", 1000)
    (n,) = set(re.findall(r"item1#\d+L?, (\d+)\)", _plan(query(spark, small_dir))))
    assert int(n) > 8


def test_pairs_of_a_product_in_all_baskets_are_counted_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(counting, "CROWDED_PAIRS", 100)
    baskets = spark.range(200).selectExpr("id AS order_id", "array(0L, id % 50 + 1, id % 50 + 2) AS items")
    counts = counting.stored_pair_counts(baskets)
    assert counts.where("item1 = 0").select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(counts.collect()) == sorted(counting.basket_pair_counts(baskets).collect())


def test_partner_estimates_shuffle_no_sketches(spark):
    baskets = spark.createDataFrame([(1, [1, 2, 3]), (2, [2, 3])], "order_id long, items array<long>")
    estimates = partner_count_estimates(baskets)
    assert not re.search(r"Exchange.*\n.*partial_theta_sketch_agg", _plan(estimates))
    assert {tuple(r) for r in estimates.collect()} == {(1, 2.0), (2, 2.0), (3, 2.0)}


def test_only_counts_of_triples_are_shuffled(spark):
    baskets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 4]), (3, [2, 3])], "order_id long, items array<long>")
    triples = frequent_triples(baskets, 2)
    assert _plan(triples).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in triples.collect()] == [(1, 2, 4, 2)]


def test_examples_of_a_shopper_are_made_in_one_place(spark):
    columns = "order_id long, product_id long, shopper_id long, back int, n_orders long"
    numbered = spark.createDataFrame([(3, 7, 1, 1, 3), (2, 7, 1, 2, 3), (1, 8, 1, 3, 3)], columns)
    made = examples(numbered, spark.createDataFrame([(7, 0.5)], "product_id long, share double"), next_order=1)
    assert len(re.findall(r"Exchange hashpartitioning\(shopper_id", _plan(made))) == 1
    assert {(r.product_id, r.reordered) for r in made.collect()} == {(7, True), (8, False)}
