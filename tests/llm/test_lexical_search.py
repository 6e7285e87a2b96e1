"""Ranked search against scores of all documents."""

import math
import random
import re

import pytest

from cobasket.llm import lexical_search as module
from cobasket.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    held = [(i, terms(text)) for i, text in docs]
    held = [(i, t) for i, t in held if t]
    n_terms = sum(len(t) for _, t in held)
    result = []
    for item, text in items:
        scored = []
        for i, own in held:
            m = 25 + 75 * len(own) * len(held) // n_terms
            score = 0
            for t in terms(text):
                tf, df = own.count(t), sum(t in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i, score))
        result += [(item, rank + 1, i, s) for rank, (_, _, i, s) in enumerate(sorted(scored)[:k])]
    return sorted(result)


def made_up_tables():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "Été", "日本", "don't", "a_b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for i in range(150)]
    docs += [(500 + i, docs[3][1]) for i in range(15)] + [(7, docs[7][1]), (None, docs[3][1]), (900, None), (901, ""), (902, " ,;")]
    docs.append((903, "W1 w2 " * 5000))
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)]
    return docs, [*items, (50, None), (51, "..."), (52, "nowhere"), (53, docs[3][1])]


@pytest.mark.parametrize("leaf, tree, item_bytes", [(64, 1 << 13, 1 << 18), (2, 40, 100)])
def test_documents_are_those_with_the_best_scores(spark, monkeypatch, leaf, tree, item_bytes):
    monkeypatch.setattr(module, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(module, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(module, "ITEM_BYTES", item_bytes)
    docs, items = made_up_tables()
    found = ranked_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string"),
    )
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
