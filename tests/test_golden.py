"""Hand-checkable cases of the co-purchase count and its laws."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cobasket.operators.baskets import baskets
from cobasket.operators.counting import copurchase_counts
from cobasket.operators.pairs import basket_pairs, canonical_pairs
from cobasket.operators.purchases import distinct_purchases, purchases

SCHEMA = "order_id bigint, product_id bigint"


def counts(spark, rows, block_size=256):
    df = spark.createDataFrame(rows, SCHEMA)
    return copurchase_counts(df, block_size=block_size)


GOLDEN = {
    "basic": (
        [(1, 10), (1, 20), (1, 30), (2, 20), (2, 10), (3, 10), (3, 20), (3, 20), (3, 40), (4, 50), (5, 30), (5, 20)],
        [(10, 20, 3), (20, 30, 2), (10, 30, 1), (10, 40, 1), (20, 40, 1)],
    ),
    "repeated_items": ([(1, 7), (1, 7), (1, 8), (1, 8)], [(7, 8, 1)]),
    "identical_baskets": ([(1, 7), (2, 8), (1, 8), (2, 7)], [(7, 8, 2)]),
    "singletons": ([(1, 7), (2, 8), (2, 8)], []),
    "empty": ([], []),
    "numeric_order": (
        [(0, 10), (0, 9), (0, -2), (0, 0)],
        [(-2, 0, 1), (-2, 9, 1), (-2, 10, 1), (0, 9, 1), (0, 10, 1), (9, 10, 1)],
    ),
    "int_limits": ([(1, 2147483647), (1, -2147483648)], [(-2147483648, 2147483647, 1)]),
}


def test_schema_survives_empty_input(spark):
    out = counts(spark, [])
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("item1", "bigint"), ("item2", "bigint"), ("count", "bigint")]


def brute_force(rows):
    by_order = {}
    for o, p in rows:
        by_order.setdefault(o, set()).add(p)
    out = {}
    for items in by_order.values():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)] = out.get((a, b), 0) + 1
    return sorted((a, b, c) for (a, b), c in out.items())


@pytest.mark.parametrize("block_size", [2, 3, 7, 256])
def test_random_baskets_match_brute_force(spark, block_size):
    rng = random.Random(block_size)
    rows = []
    for order in range(60):
        size = rng.choice([1, 2, 3, 5, 9, 20, 40])
        rows += [(order, rng.randint(-5, 60)) for _ in range(size)]
    got = sorted(tuple(r) for r in counts(spark, rows, block_size).collect())
    assert got == brute_force(rows)


def test_laws_duplicate_and_shuffle(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 30), rng.randint(0, 25)) for _ in range(400)]
    base = sorted(tuple(r) for r in counts(spark, rows).collect())
    noisy = rows + rows[:100]
    rng.shuffle(noisy)
    again = sorted(tuple(r) for r in counts(spark, noisy).collect())
    assert base == again
    by_order = {}
    for o, p in rows:
        by_order.setdefault(o, set()).add(p)
    assert sum(c for _, _, c in base) == sum(len(s) * (len(s) - 1) // 2 for s in by_order.values())


def test_giant_basket(spark):
    rows = [(1, i) for i in range(2000)]
    out = counts(spark, rows)
    agg = out.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("lo"), F.max("count").alias("hi")).first()
    assert (agg.n, agg.lo, agg.hi) == (1999000, 1, 1)
    assert out.where(F.col("item1") >= F.col("item2")).count() == 0


@pytest.mark.parametrize("rows", [[(1, 1), (1, 2), (1, None)], [(1, 1), (1, 2), (None, 5), (None, 6)]])
def test_null_ids_fail(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises((Py4JJavaError, PySparkException)):
        copurchase_counts(df).collect()


def test_null_ids_fail_even_when_counting_rows(spark):
    df = spark.createDataFrame([(1, 1), (None, 2)], SCHEMA)
    with pytest.raises((Py4JJavaError, PySparkException)):
        purchases(df).count()
    with pytest.raises((Py4JJavaError, PySparkException)):
        purchases(df).select("product_id").collect()


def test_baskets_and_pairs_keep_the_order(spark):
    df = spark.createDataFrame([(1, 30), (1, 10), (1, 10), (2, 5)], SCHEMA)
    b = {r.order_id: list(r.items) for r in baskets(df).collect()}
    assert b == {1: [10, 30], 2: [5]}
    p = sorted(tuple(r) for r in basket_pairs(baskets(df)).collect())
    assert p == [(1, 10, 30)]
    assert distinct_purchases(df).count() == 3


def test_canonical_pairs(spark):
    df = spark.createDataFrame([(3, 1), (1, 3), (2, 2)], "a bigint, b bigint")
    assert sorted(tuple(r) for r in canonical_pairs(df, "a", "b").collect()) == [(1, 3), (1, 3), (2, 2)]
    bad = spark.createDataFrame([(1, None)], "a bigint, b bigint")
    with pytest.raises((Py4JJavaError, PySparkException)):
        canonical_pairs(bad, "a", "b").collect()
