"""Components of similar texts against a brute-force version."""

import random
import re

import pytest

from cobasket.llm import jaccard_join
from cobasket.llm.jaccard_join import keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, key string, size long, set string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs, percent):
    sets = {id: shingles(text) for id, text in docs}
    label = {id: id for id in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {id: (len(sets[id]), root(id)) for id in sets}


@pytest.mark.parametrize("percent", [80, 95])
def test_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def text(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    docs, passage = [], text(80)
    for _ in range(14):
        base = text(rng.randrange(4, 220))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(50)}"
            docs.append(rng.choice([" ", "\n"]).join(copy + passage * (rng.random() < 0.2)))
    docs += ["", None, " \n", "one", "One", "a b c d", "A B  c D", "a b c d e", passage[0], " ".join(passage)]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    rows = spark.createDataFrame([(i, t, "k", 0, "s") for i, t in docs], SCHEMA).repartition(3)
    result = near_duplicates(rows, percent=percent).collect()
    want = brute_force(docs, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == want
    if percent == 80:
        assert sorted(r.doc_id for r in keep_one_of_each(rows).collect()) == sorted({c for _, c in want.values()})


@pytest.mark.parametrize("region_sets, undivided", [(512, 0.7), (6, 0.95)])
def test_a_large_group_of_near_copies_matches_brute_force(spark, monkeypatch, region_sets, undivided):
    monkeypatch.setattr(jaccard_join, "REGION_SETS", region_sets)
    monkeypatch.setattr(jaccard_join, "UNDIVIDED", undivided)
    rng = random.Random(region_sets)
    base = [f"w{i}" for i in range(60)]
    docs = []
    for i in range(240):
        copy = list(base)
        # Some copies are just too far from all others, and some only reach the group through another one.
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 5])):
            copy[rng.randrange(60)] = f"new{i}"
        docs.append((i, " ".join(copy)))
    docs.append((240, " ".join(base * 400)))
    rows = spark.createDataFrame([(i, t, "k", 0, "s") for i, t in docs], SCHEMA)
    want = brute_force(docs, 80)
    assert 2 < len({c for _, c in want.values()}) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows).collect()} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(3, "x y", "k", 0, ""), (3, "x y", "k", 0, ""), (None, "X y", "k", 0, ""), (None, None, "k", 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates(table).collect())
    assert found == [(0, 0, 0), (0, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert near_duplicates(table.limit(0)).count() == 0
