"""Token counts of texts under a word-level byte-pair tokenizer.

Most pieces of running text are whole tokens of the vocabulary.  Before the
job starts, every vocabulary string is encoded alone; those that come back as
one token form a table.  Tasks then count a matching piece as one token
without merging anything, and run the merges only for the other pieces.

The tokenizer must drop white space (its split pattern matches none), so a
text's tokens are those of its words one after the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobasket.sources.tables import read_table

#: Words whose counts a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
BATCH_TEXTS = 200
#: str.split() parts words at these characters, the tokenizer does not.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"


def without_normalizer(definition: str) -> Tokenizer:
    """The tokenizer for text that is already normalised, without its added tokens."""
    parts = json.loads(definition)
    return Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "added_tokens": []}))


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that, encoded alone, give exactly one piece and one token."""
    plain = without_normalizer(definition)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    shown = {c: b for b, c in byte_characters().items()}
    candidates = set()
    for entry in plain.get_vocab():
        letters = entry.removesuffix(suffix) if suffix else entry
        if letters and all(c in shown for c in letters):
            text = bytes(shown[c] for c in letters).decode("utf-8", "ignore")
            if text and not any(c.isspace() for c in text):
                candidates.add(text)
    ordered = sorted(candidates)
    encoded = plain.encode_batch(ordered, add_special_tokens=False)
    return frozenset(t for t, e in zip(ordered, encoded, strict=True) if len(e.ids) == 1)


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies show for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens of texts."""

    def __init__(self, definition: str, whole: frozenset[str]):
        parts = json.loads(definition)
        self.full = Tokenizer.from_str(definition)
        self.plain = without_normalizer(definition)
        self.piece = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.whole = whole
        suffix = parts["model"]["end_of_word_suffix"]
        self.ends_piece = np.zeros(self.plain.get_vocab_size(), bool)
        self.ends_piece[[i for entry, i in self.plain.get_vocab().items() if entry.endswith(suffix)]] = True
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.known: dict[str, int] = {}

    def in_full(self, text: str) -> int:
        return len(self.full.encode(text, add_special_tokens=False).ids)

    def merged(self, pieces: list[str]) -> dict[str, int]:
        """The number of tokens of each piece, all merged in one call."""
        ids = self.plain.encode(" ".join(pieces), add_special_tokens=False).ids
        ends = np.flatnonzero(self.ends_piece[ids]) if ids else np.zeros(0, int)
        if len(ends) != len(pieces):
            return {p: len(self.plain.encode(p, add_special_tokens=False).ids) for p in pieces}
        return dict(zip(pieces, np.diff(ends, prepend=-1).tolist(), strict=True))

    def learn(self, words: list[str]) -> None:
        """Count the tokens of words not seen before: one for whole tokens, merges for the other pieces."""
        normal = self.full.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(normal) != len(words):
            self.known.update((word, self.in_full(word)) for word in words)
            return
        pieces = [[n] if n.isascii() and n.isalpha() else self.piece.findall(n) for n in normal]
        tokens = self.merged(list(set(chain.from_iterable(pieces)) - self.whole))
        self.known.update((w, sum(tokens.get(p, 1) for p in ps)) for w, ps in zip(words, pieces, strict=True))

    def count_all(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        odd = {i for i, t in enumerate(texts) if t and any(s in t for s in (*self.special, *SEPARATOR_CONTROLS))}
        split = [t.split() if t and i not in odd else [] for i, t in enumerate(texts)]
        new = set().union(*split) - self.known.keys()
        if new:
            self.learn(list(new))
        return [
            self.in_full(texts[i]) if i in odd else sum(map(self.known.__getitem__, words))
            for i, words in enumerate(split)
        ]


@lru_cache(maxsize=1)
def worker_counter(tokenizer: Broadcast) -> TokenCounter:
    """The counter that all tasks of a Python worker share, with the words it has met."""
    return TokenCounter(*tokenizer.value)


def token_count(spark: SparkSession, tokenizer_file: str) -> Column:
    """A function of a text column that gives its number of tokens.

    The file is read here and sent to the executors with the table of whole
    tokens; both are as large as the vocabulary.  A null or empty text has no
    tokens.  A special token's string inside a text counts as that token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(shared)
        for batch in texts:
            parts = range(0, len(batch), BATCH_TEXTS)
            counts = [counter.count_all(batch.iloc[i : i + BATCH_TEXTS].tolist()) for i in parts]
            yield pd.Series(list(chain.from_iterable(counts)), dtype="int64")

    return count


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text in column ``name``, which replaces one of that name.

    Every row is kept, repeated rows too; an empty table gives an empty one.
    """
    return docs.withColumn(name, token_count(docs.sparkSession, tokenizer_file)(F.col(text)))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, context_length: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``context_length`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )
