"""Token ids of whole text columns, each distinct word encoded once.

The tokenizer must drop white space, so a text's tokens are those of its
words one after the other.  Words are known by a 64-bit hash; a Python worker
hands the library only words that it has not met.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobasket.llm.words import Words, find_words, slices

#: Words whose ids a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000
#: The table that finds words by hash has two to this power places.
PLACE_BITS = 22
#: Words that the library encodes in one text.
WORDS_AT_ONCE = 1000


class WordMemory:
    """Ids of words, found by the words' hashes.

    ``encode`` gives the ids of new words end to end and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.places = np.zeros(1 << PLACE_BITS, np.int32)
        self.hashes = np.zeros(1, np.uint64)
        self.starts = np.zeros(2, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Append the ids of new words."""
        parts = [self.encode(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        sizes = np.concatenate([sizes for _, sizes in parts])
        self.hashes = np.concatenate([self.hashes, hashes])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in parts]])

    def rows(self, words: Words) -> np.ndarray:
        """The row of each word; new ones are learned first."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        hashes = words.hashes()
        places = (hashes & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        rows = self.places[places].astype(np.int64)
        unknown = np.flatnonzero((self.hashes[rows] != hashes) | (rows == 0))
        if len(unknown):
            new, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            data = words.data.tobytes()
            spans = zip(words.starts[unknown[first]].tolist(), words.ends[unknown[first]].tolist(), strict=True)
            begin = len(self.hashes)
            self.learn(new, [data[start:end].decode() for start, end in spans])
            rows[unknown] = begin + which
            self.places[places[unknown]] = rows[unknown]
        return rows

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.starts[rows + 1] - self.starts[rows]

    def ids_of(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``rows`` end to end, and where those of each text begin (one more entry
        than texts); text ``i`` has words ``first[i]:first[i + 1]``."""
        sizes = self.sizes(rows)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        return self.ids[np.repeat(self.starts[rows], sizes) + within], ends[first]


class WordTokens:
    """Encodes text columns and remembers the ids of the words it has met.

    New words go to the library in long texts, which is faster than one by
    one; the string of a special token parts them, as its id is never a word's.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"] if t["special"]]
        self.memory = WordMemory(self.encode_words)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has."""
        apart = self.special[0] if self.special else None
        if apart is None or any(s in word for s in self.special for word in words):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array(list(chain.from_iterable(encoded)), np.uint32), np.array([len(ids) for ids in encoded])
        (encoded,) = self.tokenizer.encode_batch_fast([apart.join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        between = ids == self.tokenizer.token_to_id(apart)
        ends = np.append(np.flatnonzero(between), len(ids))
        return ids[~between], np.diff(ends, prepend=-1) - 1

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        words = find_words(column)
        ends = np.concatenate([[0], np.cumsum(self.memory.sizes(self.memory.rows(words)))])
        return np.diff(ends[words.first])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        words = find_words(column)
        return self.memory.ids_of(self.memory.rows(words), words.first)


@lru_cache(maxsize=1)
def worker_tokens(definition: Broadcast) -> WordTokens:
    """The encoder that all tasks of a Python worker share."""
    return WordTokens(definition.value)


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The definition of a tokenizer for :func:`worker_tokens`; it is as large as the vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_counter(spark: SparkSession, tokenizer_file: str) -> tuple[Column, Broadcast]:
    """A function of a text column that gives its number of tokens, and what it shares with the tasks."""
    shared = share_tokenizer(spark, tokenizer_file)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_tokens(shared)
        for texts in columns:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *[encoder.count(p["text"]) for p in parts]]))

    return count, shared
