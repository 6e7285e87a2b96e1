"""Language identification by known words, with character n-grams for the rest.

A word that was seen in training scores by how frequent it is in each
language.  An unseen word backs off to its character n-grams: the longest
length of which any n-gram is known decides, down to single letters.

Words and n-grams are counted over all training texts.  A string is known to
a language if it makes up at least a millionth of the language's words, or of
its n-grams of that length.  This holds for every string of a small corpus and
bounds the model for a large one; a rarer word still counts through its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

UNKNOWN = "und"
#: The share from which a language knows a string.
LEAST_SHARE = 1e-6
LONGEST_NGRAM = 5
#: Words whose scores a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
LETTERS = regex.compile(r"\p{L}+")


def ngrams(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def string_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each language has each known word (``size`` 0) and each known n-gram of ``size`` characters."""
    word = F.explode(F.split(F.lower(text), r"[^\p{L}]+"))
    words = (
        docs.where(F.col(language).isNotNull())
        .select(F.col(language).alias("language"), word.alias("string"))
        .where("string != ''")
        .groupBy("language", "string")
        .agg(F.count("*").alias("n"))
    )
    words = write_and_reread(words, "word-counts")
    marked = F.concat(F.lit("<"), "string", F.lit(">"))
    starts = F.sequence(F.lit(1), F.char_length("string") + 2)
    parts = F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_NGRAM), F.char_length("string") + 3 - at)),
        lambda size: F.substring(marked, at, size),
    )))
    grams = words.select("language", "n", F.explode(parts).alias("string")).groupBy("language", "string").agg(F.sum("n").alias("n"))
    counted = words.select("language", "string", "n", F.lit(0).alias("size")).unionByName(
        grams.select("language", "string", "n", F.char_length("string").alias("size"))
    )
    counted = write_and_reread(counted, "string-counts")
    totals = counted.groupBy("language", "size").agg((F.sum("n") * LEAST_SHARE).alias("least"))
    return counted.join(F.broadcast(totals), ["language", "size"]).where("n >= least").drop("least")


class LogFrequencies:
    """How frequent each string is in each language, as a logarithm."""

    def __init__(self, strings: np.ndarray, languages: np.ndarray, counts: np.ndarray, n_languages: int):
        self.row: dict[str, int] = {}
        rows = np.array([self.row.setdefault(text, len(self.row)) for text in strings], np.int64)
        table = np.full((len(self.row), n_languages), 0.1)
        np.add.at(table, (rows, languages), counts)
        self.table = np.log(table / table.sum(axis=0)).astype(np.float32)


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, counts: pa.Table):
        names, strings, n, sizes = (counts[c].to_numpy() for c in ("language", "string", "n", "size"))
        self.languages = sorted(set(names))
        column = {language: i for i, language in enumerate(self.languages)}
        of = np.array([column[name] for name in names], np.int64)
        tables = [LogFrequencies(strings[sizes == size], of[sizes == size], n[sizes == size], len(column))
                  for size in range(LONGEST_NGRAM + 1)]
        self.words, self.grams = tables[0], tables[1:]

    def scores(self, word: str) -> np.ndarray:
        row = self.words.row.get(word)
        if row is not None:
            return self.words.table[row]
        for n in range(LONGEST_NGRAM, 0, -1):
            grams = self.grams[n - 1]
            found = [grams.row[g] for g in ngrams(word, n) if g in grams.row]
            if found:
                return grams.table[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class WordScores(dict):
    """The row of each word in a growing table of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.scores(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        found = LETTERS.findall(text.lower()) if text else []
        if not found or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        rows = list(map(self.__getitem__, found))
        total = self.table[rows].sum(axis=0, dtype=np.float64)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


@lru_cache(maxsize=1)
def worker_scores(model: Broadcast) -> WordScores:
    """The scores that all tasks of a Python worker share, with the words it has met."""
    return WordScores(model.value)


def language_predictor(training: DataFrame, text: str = "text", language: str = "lang") -> Column:
    """Learn from all rows with a language; gives a function of a text column.

    The function returns ``lang_pred``, a learned language, and ``score``, its
    probability among the learned ones.  Texts that are null or have no
    letter, and all texts if nothing was learned, are ``und`` with score 0.
    Equal scores go to the first language by name.  Long texts are read whole,
    and repeated rows are learned from and predicted each.
    """
    model = LanguageModel(string_counts(training, text, language).toArrow())
    shared = training.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = worker_scores(shared)
        for batch in texts:
            yield pd.DataFrame([scores.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths whose id doesn't hash to the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    predict = language_predictor(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict("text").alias("p")).select("doc_id", "held_out", "p.*")
