"""Scores under the byte model and the word base, checked by definition."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobasket.llm import byte_model
from cobasket.llm.byte_model import ORDER, ByteModel, byte_strings, lowest, scored, totals


def model_of(texts):
    codes, _ = byte_strings(pa.array(texts, pa.string()))
    ones = np.ones(len(codes), np.int64)
    return ByteModel([totals(lowest(codes, m + 1), ones) for m in range(ORDER + 1)])


def test_probabilities_of_all_bytes_add_up_to_one():
    model = model_of(["abracadabra", "", None, "the cat and the hat", "ééé"])
    for context in (b"racad", b"zzzzz", b"\xff\xff\xff\xffa", b"zzthe", b"xxxx "):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp(model.log_probabilities(codes)).sum() == pytest.approx(1)


SCHEMA = "doc_id long, text string, key string, n long, learn boolean"


@pytest.mark.parametrize("carried", [byte_model.MAX_WORDS, 3, 0])
def test_base_score_by_definition(spark, monkeypatch, carried):
    monkeypatch.setattr(byte_model, "MAX_WORDS", carried)
    texts = ["The cat the CAT", None, "", "a b\x0bc é\xa0É", "new words only", "the the", "the the", "x " * 500]
    rows = [(i, t, "k", 1, i % 4 != 0) for i, t in enumerate(texts)]
    rows.append(rows[5])
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [0] for _, t, *_ in rows]
    seen = Counter(w for ws, r in zip(words, rows, strict=True) if r[4] for w in ws)
    total = sum(seen.values())
    result = scored(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()
    want = sorted(
        (r[0], len(ws), sum(w in seen for w in ws), total,
         round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in ws), 6))
        for r, ws in zip(rows, words, strict=True)
    )
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in result) == want
    assert all(r.score < 0 for r in result)


@pytest.mark.parametrize("carried", [byte_model.MAX_CONTEXT_BYTES, 150, 0])
def test_scores_do_not_depend_on_how_many_contexts_tasks_carry(spark, monkeypatch, carried):
    monkeypatch.setattr(byte_model, "MAX_CONTEXT_BYTES", carried)
    texts = ["the cat and the hat", "the bat and a cat", None, "", "that ethic", "zebra é", "the cat sat", "a hat", "quiz"]
    rows = [(i, t, "k", 1, i % 4 != 0) for i, t in enumerate(texts)]
    rows.append(rows[6])
    model = model_of([t for _, t, *_, learned in rows if learned])
    want = []
    for i, t, *_ in rows:
        codes, _ = byte_strings(pa.array([t], pa.string()))
        want.append((i, pytest.approx(model.log_probabilities(codes).sum() / math.log(10))))
    result = scored(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()
    assert sorted((r.doc_id, r.score) for r in result) == sorted(want, key=lambda x: x[0])


def test_held_out_texts_beat_the_word_base(spark):
    texts = [f"the {a}ing {b}er goes {c}ly" for a in ("walk", "talk", "sing") for b in ("bak", "mak") for c in ("slow", "kind")]
    rows = [(i, t, "k", 1, i % 3 != 0) for i, t in enumerate(texts)]
    for r in scored(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect():
        assert r.score > -40
    assert scored(spark.createDataFrame([], SCHEMA), F.col("learn")).count() == 0
