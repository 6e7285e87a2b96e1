"""Ranked search for the documents that share most rare terms with an item.

Only terms of the items matter, so each document is reduced to those, with
how often it has them.  Tasks put these vectors, the most frequent terms
first, into prefix trees: documents with the same frequent terms share a path.
Subtrees of few documents are kept whole as leaves.  Every node knows for each
term the highest count below it, and the lowest length penalty, which together
limit the score that any document below can reach.  An item walks a tree depth
first, the most promising branch first, and leaves out branches that cannot
reach its worst kept document.

Counts, lengths and document frequencies are those of the whole table.  Terms
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.words import NOT_IN_TERMS, Words, find_words, slices
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

TOP = 10
LEAF_DOCUMENTS = 64
#: Documents of one tree.
TREE_DOCUMENTS = 1 << 13
#: Items are searched for in blocks of about so many bytes of text.
ITEM_BYTES = 1 << 18
#: How strongly a document's length counts, in percent.
LENGTH_PERCENT = 75
NO_ID = np.iinfo(np.int64).max


def terms_of(column: pa.Array) -> Words:
    """Runs of digits, letters and characters outside ASCII, with A-Z in lower case."""
    return find_words(column, lower=True, apart=NOT_IN_TERMS)


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Of each document with any term its ``id``, its number of terms ``n`` and which of the sorted
    hashes ``terms`` it has, how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for part in slices(batch):
                found = terms_of(part["text"])
                hashes, texts = found.hashes(), found.texts()
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                keys, counts = np.unique(texts[hit] * len(wanted) + at[hit], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32)))
                         for x in (keys % len(wanted), counts)]
                n = pa.array(found.counts())
                yield pa.RecordBatch.from_arrays([part["id"], n, *lists], ["id", "n", "terms", "counts"])

    vectors = docs.mapInArrow(reduce_texts, "id long, n long, terms array<int>, counts array<int>").where("n > 0")
    written = write_and_reread(vectors, "term-vectors")
    shared.destroy()
    return written


@dataclass
class Items:
    """Items as weights of their terms; the term numbers are places in the order of frequency, most frequent first."""

    rank: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    n_documents: int
    n_terms: int

    def penalties(self, n: np.ndarray) -> np.ndarray:
        """The length penalty of documents with ``n`` terms."""
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.n_documents // self.n_terms


def saturated(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """What a term counts for: grows with its count, ever more slowly, and falls with the penalty."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * penalties)


@dataclass
class Node:
    """Documents ``begin`` to ``end`` of a tree; a leaf has no children."""

    begin: int
    end: int
    children: list[int] = field(default_factory=list)


class TermTree:
    """A prefix tree of term vectors."""

    def __init__(self, ids: np.ndarray, penalties: np.ndarray, first: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 n_terms: int):
        sizes = np.diff(first)
        documents = np.repeat(np.arange(len(ids)), sizes)
        by_rank = np.lexsort((terms, documents))
        terms, counts = terms[by_rank], counts[by_rank]
        big_endian = terms.astype(">u4").tobytes()
        paths = [big_endian[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.penalties, sizes = ids[order], penalties[order], sizes[order]
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(self.first[-1]) + np.repeat(first[order] - self.first[:-1], sizes)
        self.terms = terms[entries]
        self.values = saturated(counts[entries], np.repeat(self.penalties, sizes))
        self.nodes: list[Node] = []
        self.grow(0, len(ids), 0)
        self.limit(counts[entries], n_terms)

    def grow(self, begin: int, end: int, depth: int) -> int:
        """Add the subtree of documents that share their first ``depth`` terms."""
        number = len(self.nodes)
        self.nodes.append(Node(begin, end))
        cuts = np.zeros(0, int)
        while end - begin > LEAF_DOCUMENTS and not len(cuts):
            at = self.first[begin:end] + depth
            inside = at < self.first[begin + 1 : end + 1]
            if not inside.any():
                return number
            step = np.where(inside, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            cuts = np.flatnonzero(np.diff(step)) + 1
            depth += 1
        if len(cuts):
            runs = [0, *cuts.tolist(), end - begin]
            start = 0
            for left, right in zip(runs, runs[1:], strict=False):
                # Small neighbours share a leaf.
                if right - start > LEAF_DOCUMENTS and left > start:
                    self.nodes[number].children.append(self.grow_leaf(begin + start, begin + left))
                    start = left
                if right - left > LEAF_DOCUMENTS:
                    self.nodes[number].children.append(self.grow(begin + left, begin + right, depth))
                    start = right
            if start < runs[-1]:
                self.nodes[number].children.append(self.grow_leaf(begin + start, end))
        return number

    def grow_leaf(self, begin: int, end: int) -> int:
        self.nodes.append(Node(begin, end))
        return len(self.nodes) - 1

    def limit(self, counts: np.ndarray, n_terms: int) -> None:
        """What each term can count for at most below each node."""
        highest = np.zeros((len(self.nodes), n_terms), np.int32)
        lowest = np.zeros(len(self.nodes), np.int64)
        for number in range(len(self.nodes) - 1, -1, -1):
            node = self.nodes[number]
            if node.children:
                highest[number] = highest[node.children].max(axis=0)
                lowest[number] = lowest[node.children].min()
            else:
                entries = slice(self.first[node.begin], self.first[node.end])
                np.maximum.at(highest[number], self.terms[entries], counts[entries])
                lowest[number] = self.penalties[node.begin : node.end].min()
        self.most = saturated(highest, lowest[:, None])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Walk the tree for one item."""
        limits = self.most[:, terms] @ weights
        dense = np.zeros(self.most.shape[1], np.int64)
        dense[terms] = weights
        waiting = [0]
        while waiting:
            number = waiting.pop()
            if limits[number] < best.worst:
                continue
            node = self.nodes[number]
            if node.children:
                waiting += sorted(node.children, key=limits.__getitem__)
                continue
            first = self.first[node.begin : node.end + 1]
            sums = np.concatenate([[0], np.cumsum(dense[self.terms[first[0] : first[-1]]] * self.values[first[0] : first[-1]])])
            best.add(np.diff(sums[first - first[0]]), self.ids[node.begin : node.end])


class Best:
    """The best documents of one item so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)
        self.worst = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        wanted = scores >= self.worst
        if not wanted.any():
            return
        scores, ids = np.concatenate([self.scores, scores[wanted]]), np.concatenate([self.ids, ids[wanted]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.worst = max(1, int(self.scores[-1]))


def list_bounds(column: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def best_documents(vectors: DataFrame, items: Items, k: int) -> DataFrame:
    """The ``k`` best documents of each item and task: ``item``, ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Items = shared.value
        best = [Best(k) for _ in wanted.terms]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(at, TREE_DOCUMENTS)
                terms = wanted.rank[part["terms"].flatten().to_numpy()]
                tree = TermTree(
                    part["id"].to_numpy(), wanted.penalties(part["n"].to_numpy()), list_bounds(part["terms"]), terms,
                    part["counts"].flatten().to_numpy(), len(wanted.rank),
                )
                for kept, own, weights in zip(best, wanted.terms, wanted.weights, strict=True):
                    tree.search(own, weights, kept)
        item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([getattr(b, name) for b in best]) for name in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    found = write_and_reread(vectors.mapInArrow(search, "item long, id long, score long"), "found-documents")
    shared.destroy()
    return found


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """:func:`ranked_documents` for one block of items; nothing if they have no terms."""
    spark = docs.sparkSession
    block = items.toArrow().combine_chunks()
    found = terms_of(block["text"].combine_chunks()) if len(block) else None
    if found is None or not len(found.starts):
        return None
    terms, which = np.unique(found.hashes(), return_inverse=True)
    vectors = term_vectors(docs, terms)
    n_documents, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = np.zeros(len(terms), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequencies + 1))).astype(np.int64)
    order = np.argsort(-frequencies, kind="stable")
    rank = np.empty(len(terms), np.int64)
    rank[order] = np.arange(len(terms))
    own, weights = [], []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        distinct, repeats = np.unique(which[begin:end], return_counts=True)
        own.append(rank[distinct])
        weights.append(weight[distinct] * repeats)
    best = best_documents(vectors, Items(rank, own, weights, n_documents, max(1, n_terms)), k)
    numbered = spark.createDataFrame(pa.table({"item": np.arange(len(block)), "item_id": block["id"]}))
    ordered = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
    return ranked.join(numbered, "item").select(
        "item_id", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score"
    )


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = TOP,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_id, rank, doc_id, score``.

    A term weighs the more, the fewer documents have it; terms that an item
    repeats count each time.  Repeated terms of a document count less and
    less, and less in long documents.  Equal scores come by ascending id, null
    ids last.  Only scores above 0 count, so an item may have fewer rows.

    Null texts and texts without a term, however long, are found by no item
    and count in no average; such items find nothing.  Repeated rows are
    documents or items of their own.  Ids of documents are whole numbers.
    Other columns are not used.  An empty table on either side gives an empty
    one.
    """
    docs = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // ITEM_BYTES))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = [search_block(docs, items.where(block == i), k) for i in range(blocks)]
    kind = items.schema["id"].dataType.simpleString()
    nothing = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, [f for f in found if f is not None] or [nothing])


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
