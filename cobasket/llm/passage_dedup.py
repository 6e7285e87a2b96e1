"""Removal of passages that already occurred earlier in the corpus.

A passage is a window of consecutive words.  Every window has a Rabin-Karp
hash; Spark brings equal hashes together, and every window but the first by
document id and position is marked.  Marked windows of a document merge into
the longest possible intervals, whose words go.

Most windows of a corpus occur once.  To leave them out of the shuffle, each
window names one of its short sub-windows, the one with the smallest hash.
Equal windows name equal ones, so a window can only repeat if its sub-window
occurs twice.  Neighbouring windows mostly name the same place, which makes
about one in seven words a place to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.columns import document_key, free_names
from cobasket.llm.words import Words, find_words, mix, rolling_hashes, slices
from cobasket.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all windows inside a text: the first word, the hash, and place and hash of the sub-window it names."""
    hashes, texts = words.hashes(), words.texts()
    n = max(0, len(hashes) - width + 1)
    inside = np.flatnonzero(texts[width - 1 :] == texts[:n])
    anchor_width = min(ANCHOR_WORDS, width)
    anchors = rolling_hashes(hashes, anchor_width)
    if not len(inside):
        return inside, anchors[:0], inside, anchors[:0]
    offered = np.lib.stride_tricks.sliding_window_view(anchors, width - anchor_width + 1)
    places = (np.arange(n) + offered[:n].argmin(axis=1))[inside]
    return inside, rolling_hashes(hashes, width)[inside], places, anchors[places]


def first_of_each(hashes: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the index of its first occurrence by ``order``, and whether it occurs more than once."""
    by_hash = np.lexsort((*order[::-1], hashes))
    begins = np.flatnonzero(np.diff(hashes[by_hash], prepend=~hashes[by_hash[:1]]))
    sizes = np.diff(begins, append=len(hashes))
    first, several = np.empty(len(hashes), np.int64), np.empty(len(hashes), bool)
    first[by_hash] = np.repeat(by_hash[begins], sizes)
    several[by_hash] = np.repeat(sizes > 1, sizes)
    return first, several


def spread(hashes: np.ndarray, settled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Shuffle keys: the hash, or the document's own key for each occurrence that is already settled.

    A passage in a third of all documents then sends one row per slice of
    text to the task that compares it.
    """
    return np.where(settled, mix(keys.astype(np.uint64)), hashes).view(np.int64)


def repeated_anchors(docs: DataFrame, text: str, key: str, width: int) -> DataFrame:
    """For each document key the sub-windows that its windows name and that occur twice or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = find_words(part[text])
                _, _, places, hashes = windows(words, width)
                places, at = np.unique(places, return_index=True)
                hashes = hashes[at]
                keys = part[key].to_numpy()[words.texts()[places]]
                first, several = first_of_each(hashes, places)
                later = first != np.arange(len(first))
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": keys,
                        "anchor": hashes.view(np.int64),
                        "deal": spread(hashes, later, keys),
                        "repeats": several,
                    }
                )

    found = docs.select(key, text).mapInArrow(find, "key long, anchor long, deal long, repeats boolean")
    times = F.count("*").over(Window.partitionBy("deal"))
    return (
        found.withColumn("times", times)
        .where(F.col("repeats") | (F.col("times") > 1))
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def repeated_windows(docs: DataFrame, id: str, text: str, key: str, width: int) -> DataFrame:
    """For each document key the first words of windows that also start earlier in the corpus."""
    (listed,) = free_names(docs, "anchors")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = find_words(part[text])
                starts, hashes, _, anchors = windows(words, width)
                repeated = pc.unique(pc.list_flatten(part[listed])).to_numpy().view(np.uint64)
                kept = np.isin(anchors, repeated)
                starts, hashes = starts[kept], hashes[kept]
                texts = words.texts()[starts]
                places = (starts - words.first[texts]).astype(np.int32)
                rank = document_ranks(part, [id, key])[texts]
                first, _ = first_of_each(hashes, rank, places)
                later = (rank != rank[first]) | (places != places[first])
                keys = part[key].to_numpy()[texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part[id].take(pa.array(texts)),
                        pa.array(keys),
                        pa.array(places),
                        pa.array(spread(hashes, later, keys)),
                        pa.array(later),
                    ],
                    ["id", "key", "place", "deal", "later"],
                )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("key", T.LongType()),
            T.StructField("place", T.IntegerType()),
            T.StructField("deal", T.LongType()),
            T.StructField("later", T.BooleanType()),
        ]
    )
    repeated = repeated_anchors(docs, text, key, width).select(F.col("key").alias(key), F.col("anchors").alias(listed))
    candidates = docs.join(repeated, key).mapInArrow(find, schema)
    rank = F.rank().over(Window.partitionBy("deal").orderBy("id", "key", "place"))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("later") | (F.col("rank") > 1))
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )


def document_ranks(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Each row's rank by the named columns, null first; equal rows share a rank."""
    table = pa.Table.from_batches([batch.select(names)])
    order = pc.sort_indices(table, [(n, "ascending") for n in names], null_placement="at_start").to_numpy()
    keys = batch[names[-1]].to_numpy()[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    return rank


def without_repeated_passages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``removed`` and ``kept_text``.

    ``removed`` are the longest intervals (``begin`` to ``end``, exclusive,
    counted in words) of words inside a window of ``width`` words that also
    starts earlier: in a document with a smaller id, or further up in the same
    one.  All windows are judged on the texts as they come in.  ``kept_text``
    has the other words with one space between them.

    Null and empty texts have no words.  A null id is smaller than any other;
    documents that share an id are ordered by a hash of their text, and rows
    that repeat id and text are one document, so they don't remove each
    other.  An empty table gives an empty one.  Columns of ``docs`` named
    like a result are replaced.
    """
    docs = docs.drop("n_words", "removed", "kept_text")
    key, places = free_names(docs, "document_key", "removed_places")
    keyed = docs.withColumn(key, document_key(id, text))
    marked = repeated_windows(keyed.select(id, text, key), id, text, key, width).select(F.col("key").alias(key), F.col("places").alias(places))

    added = T.StructType.fromDDL("n_words long, removed array<struct<begin:int,end:int>>, kept_text string")
    result = T.StructType([*docs.schema.fields, *added.fields])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                counts, intervals, kept = [], [], []
                for value, starts in zip(part[text], part[places], strict=True):
                    words = (value.as_py() or "").encode().split()
                    gone = intervals_of(starts.values.to_numpy() if starts.is_valid else np.zeros(0, int), width)
                    stays = np.ones(len(words), bool)
                    for begin, end in gone:
                        stays[begin:end] = False
                    counts.append(len(words))
                    intervals.append([{"begin": b, "end": e} for b, e in gone])
                    kept.append(b" ".join(compress(words, stays)).decode())
                interval = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns([places]).columns, pa.array(counts, pa.int64()),
                     pa.array(intervals, interval), pa.array(kept, pa.string())],
                    result.names,
                )

    joined = keyed.join(marked, key, "left").drop(key)
    return joined.mapInArrow(remove, result)


def intervals_of(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The longest intervals covered by windows that start at ``starts``."""
    if not len(starts):
        return []
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > width)
    begins, ends = starts[np.concatenate([[0], breaks + 1])], starts[np.append(breaks, len(starts) - 1)] + width
    return list(zip(begins.tolist(), ends.tolist(), strict=True))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many words it has and loses, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lost = F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["begin"])
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", lost.cast("long").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )
