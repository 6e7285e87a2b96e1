"""Hard negatives against a search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cobasket.llm import hard_negatives as module
from cobasket.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, question string"


def brute_force(rows, positives=5, negatives=5):
    whole = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, vector, label, _ in rows
        if i is not None and vector is not None and label is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    anchors = {}
    for i, label, vector in sorted(whole):
        if i % 10 == 0:
            anchors.setdefault(i, (label, vector))
    result = []
    for anchor, (label, vector) in anchors.items():
        scored = [(-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in whole if i != anchor]
        for p, positive, _ in sorted(x for x in scored if x[2] == label)[:positives]:
            near = sorted(x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p)[:negatives]
            result += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(result)


def made_up_rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 5]], rng.randrange(3), "q") for i in range(400)]
    rows += [(1000 + i, centres[0], i % 3, "q") for i in range(60)]
    rows += [rows[10], rows[11], rows[11], (2000, None, 1, "q"), (2010, centres[1], None, "q"), (None, centres[1], 1, "q"),
             (2020, [float("nan")] * 6, 1, "q"), (2030, [float("inf")] * 6, 1, "q"), (2040, [None] * 6, 1, "q"),
             (2050, [0.0] * 6, 1, None)]
    return rows


@pytest.mark.parametrize("anchors_at_once, tree_rows", [(8192, 1 << 16), (10, 50)])
def test_negatives_are_those_of_a_full_search(spark, monkeypatch, anchors_at_once, tree_rows):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(module, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(module, "PAGE_ROWS", 8)
    vectors = spark.createDataFrame(made_up_rows(), SCHEMA)
    rows = [tuple(r) for r in vectors.collect()]
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), 1.0 / (i + 1)], i % 2, "q") for i in range(30)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_an_empty_table_has_no_negatives(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(vectors, F.lit(True)).count() == 0
