"""Removal of repeated passages against a brute-force version."""

import random
import re

import pytest

from cobasket.llm.passage_dedup import intervals_of, without_repeated_passages

SCHEMA = "doc_id long, text string, key string, n_words string"


def brute_force(docs, width):
    """Kept text by (id, text); documents in order of id, all ids different."""
    seen, kept = set(), {}
    for id, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept[id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return kept


@pytest.mark.parametrize("width", [3, 20])
def test_matches_brute_force(spark, width):
    rng = random.Random(width)
    passage = [f"w{i}" for i in range(45)]
    docs = [(-3, None), (0, ""), (1, " \t\n "), (2, "é\xa0x \x85"), (3, "a " * 100)]
    for id in range(4, 120):
        words = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.randrange(0, 60))]
        cut = rng.randrange(45)
        if id % 3 == 0:
            words[5:5] = passage[cut : cut + 30]
        if id % 10 == 0:
            words = words * 3
        docs.append((id, rng.choice([" ", "\n", " \r\n"]).join(words)))
    docs.append((500, docs[50][1]))
    rng.shuffle(docs)
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA).repartition(3)
    result = without_repeated_passages(rows, width=width).collect()
    assert {r.doc_id: r.kept_text for r in result} == brute_force(docs, width)
    assert len(result) == len(docs) and all(r.key == "x" for r in result)
    for r in result:
        lost = sum(b.end - b.begin for b in r.removed)
        assert r.n_words - lost == len(r.kept_text.encode().split())


def test_repeated_rows_and_shared_ids(spark):
    long = " ".join(map(str, range(30)))
    rows = [(1, long, "a", "b"), (1, long, "a", "b"), (None, "x " + long, None, None), (2, long, None, None)]
    result = without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in result) == [(0, "x " + long), (1, ""), (1, ""), (2, "")]
    only = spark.createDataFrame(rows[:2], SCHEMA)
    assert [r.kept_text for r in without_repeated_passages(only).collect()] == [long, long]
    assert without_repeated_passages(only.limit(0)).count() == 0


def test_intervals_merge():
    import numpy as np

    assert intervals_of(np.array([7, 0, 3, 20]), 4) == [(0, 11), (20, 24)]
