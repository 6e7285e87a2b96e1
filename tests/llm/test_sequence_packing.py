"""Packing: every token of every document once, no gaps, and few sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cobasket.llm.sequence_packing import best_plan, packed_documents, training_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_documents():
    rng = random.Random(2)
    words = ["there", "and", "back", "again", "Don't", "x<|endoftext|>y", "éé", "123"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(300)]
    return [*docs, docs[5], (None, "a b"), (400, None), (401, ""), (402, " \n"), (403, "word " * 1000)]


def test_sequences_hold_all_documents_without_gaps(spark):
    library, capacity = Tokenizer.from_file(FILE), 64
    docs = spark.createDataFrame([(*d, "x") for d in made_up_documents()], "doc_id long, text string, length string")
    packed = packed_documents(docs, FILE, capacity, keep_ids=True)
    rows = packed.collect()
    expected = []
    for i, text in made_up_documents():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(i, n, at, ids[at : at + capacity]) for n, at in enumerate(range(0, len(ids), capacity))]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.piece, r.start, list(r.ids))) for r in rows)
    sequences = {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, list(r.ids)))
    written = {r.sequence_id: list(r.ids) for r in training_sequences(packed).collect()}
    for number, parts in sequences.items():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= capacity
        assert written[number] == [x for p in parts for x in p[2]]
    assert len(sequences) <= 1.02 * -(-sum(r.length for r in rows) // capacity) + 1
    assert packed_documents(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("seed, capacity", [(1, 1), (2, 7), (3, 64), (4, 500)])
def test_plans_place_each_piece_once(seed, capacity):
    histogram = np.random.default_rng(seed).integers(0, 30, capacity + 1)
    histogram[0] = 0
    plan = best_plan(histogram, capacity)
    length = np.repeat(np.arange(capacity + 1), histogram)
    number = np.arange(len(length)) - np.repeat(np.cumsum(histogram) - histogram, histogram)
    sequence, offset = plan.find(length, number)
    order = np.lexsort((offset, sequence))
    same = sequence[order][1:] == sequence[order][:-1]
    ends = (offset + length)[order]
    assert (offset[order][1:] == np.where(same, ends[:-1], 0)).all() and offset[order][0] == 0
    assert ends.max() <= capacity
