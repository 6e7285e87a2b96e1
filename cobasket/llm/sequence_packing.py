"""Packing tokenized texts into training sequences of fixed capacity.

Texts of equal length are interchangeable, so the packing is planned on the
histogram of lengths alone, which has no more entries than a sequence has
tokens:

1.  Patterns of a few lengths that fill a sequence are enumerated on coarse
    bins.  Non-negative least squares finds how often to repeat each, so that
    together they use up the histogram; the counts are rounded down.
2.  All pieces left, most of them short, go into the tightest gap that takes
    them, longest first, and into new sequences when none does.

The plan says for runs of equally long pieces in which sequences and at which
offsets they lie.  Spark numbers the pieces of each length and looks up their
places, so nothing but the histogram reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.llm.word_tokens import share_tokenizer, worker_tokens
from cobasket.llm.words import slices
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

CAPACITY = 4096
#: Ends every document.
END_ID = 1
#: Patterns hold lengths rounded up to one of so many bins.
BINS = 64
#: Most lengths of a pattern; each is planned, and the plan with the fewest sequences counts.
PATTERN_PIECES = (2, 3, 4)

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


def patterns(bins: int, pieces: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with up to ``pieces`` sizes, largest first."""

    def fill(left: int, largest: int, most: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif most:
            for size in range(min(left, largest), (left - 1) // most, -1):
                for rest in fill(left - size, size, most - 1):
                    yield size, *rest

    return list(fill(bins, bins, pieces))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` closest to ``b``, by active sets."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            fitted = np.zeros_like(x)
            fitted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (fitted <= 0)
            if not low.any():
                x = fitted
                break
            step = np.min(x[low] / np.maximum(x[low] - fitted[low], 1e-300))
            x = x + step * (fitted - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


class PackingPlan:
    """Where runs of equally long pieces lie.

    Each row of ``runs`` places ``n * copies`` pieces of ``length``, from
    number ``first`` on, in the ``n`` sequences from ``sequence`` on: copy by
    copy, at ``offset`` and the places after it.
    """

    def __init__(self, histogram: np.ndarray, capacity: int, pattern_pieces: int):
        self.capacity = capacity
        self.left = histogram.astype(np.int64).copy()
        self.taken = np.zeros_like(self.left)
        self.n_sequences = 0
        self.placed: list[tuple[int, ...]] = []
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.use_patterns(pattern_pieces)
        self.fill_gaps()
        columns = np.array(sorted(self.placed), np.int64).reshape(-1, 6).T
        self.length, self.first, self.n, self.copies, self.sequence, self.offset = columns

    def place(self, length: int, n: int, copies: int, sequence: int, offset: int) -> None:
        self.placed.append((length, int(self.taken[length]), n, copies, sequence, offset))
        self.taken[length] += n * copies
        self.left[length] -= n * copies

    def add_gap(self, gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((sequence, n))

    def use_patterns(self, pieces: int) -> None:
        """Lay out the fitted patterns; the last piece is the longest that fits, so that they leave no gap."""
        bins = min(BINS, self.capacity)
        upper = np.arange(1, bins + 1) * self.capacity // bins
        bin_of = np.searchsorted(upper, np.arange(self.capacity + 1))
        counts = np.bincount(bin_of[1:], self.left[1:], bins)
        shapes = patterns(bins, pieces)
        uses = np.zeros((bins, len(shapes)))
        for column, shape in enumerate(shapes):
            np.add.at(uses[:, column], np.array(shape) - 1, 1)
        repeats = np.floor(non_negative_least_squares(uses, counts) + 1e-6).astype(np.int64)
        members = [np.flatnonzero(bin_of == i)[::-1].tolist() for i in range(bins)]
        members[0] = [length for length in members[0] if length]
        for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            wanted = int(repeats[column])
            while wanted:
                lengths, room = [], self.capacity
                for size in shapes[column][:-1]:
                    length = next((m for m in members[size - 1] if self.left[m] > lengths.count(m)), None)
                    if length is None:
                        break
                    lengths.append(length)
                    room -= length
                closing = np.flatnonzero(self.left[: room + 1])
                if len(lengths) < len(shapes[column]) - 1 or not len(closing):
                    break
                lengths.append(int(closing[-1]))
                if self.left[lengths[-1]] < lengths.count(lengths[-1]):
                    break
                n = min(wanted, *(int(self.left[x]) // lengths.count(x) for x in lengths))
                offset = 0
                for length in lengths:
                    self.place(length, n, 1, self.n_sequences, offset)
                    offset += length
                self.add_gap(self.capacity - offset, self.n_sequences, n)
                self.n_sequences += n
                wanted -= n

    def fill_gaps(self) -> None:
        """Best fit, longest first; sequences with equal gaps are filled together."""
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                at = bisect_left(self.gaps, length)
                if at == len(self.gaps):
                    gap, n = self.capacity, max(1, left // (self.capacity // length))
                    sequence = self.n_sequences
                    self.n_sequences += n
                else:
                    gap = self.gaps[at]
                    sequence, n = self.open[gap].pop()
                    if not self.open[gap]:
                        del self.open[gap], self.gaps[at]
                copies = min(gap // length, left)
                filled = min(n, left // copies)
                self.add_gap(gap, sequence + filled, n - filled)
                self.place(length, filled, copies, sequence, self.capacity - gap)
                self.add_gap(gap - copies * length, sequence, filled)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``number``-th piece of each length."""
        of_length = np.searchsorted(self.length, np.arange(self.capacity + 2))
        total = int(number.max(initial=0)) + int(self.first.max(initial=0)) + 1
        # Runs are sorted by length, then first: with numbers made relative they are sorted by one key.
        order = self.length.astype(np.float64) * total + self.first
        if order.max(initial=0) < 1 << 53:
            run = np.searchsorted(order, length.astype(np.float64) * total + number, side="right") - 1
        else:
            run = np.array(
                [a + np.searchsorted(self.first[a:b], x, side="right") - 1
                 for a, b, x in zip(of_length[length], of_length[length + 1], number, strict=True)], np.int64
            )
        within = number - self.first[run]
        return self.sequence[run] + within % self.n[run], self.offset[run] + within // self.n[run] * length


def best_plan(histogram: np.ndarray, capacity: int) -> PackingPlan:
    return min((PackingPlan(histogram, capacity, most) for most in PATTERN_PIECES), key=lambda plan: plan.n_sequences)


def numbers_within(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number the pieces of each length from ``counts`` on, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    begins = np.flatnonzero(np.diff(ordered, prepend=-1))
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.repeat(begins, np.diff(begins, append=len(lengths))) + counts[ordered]
    counts += np.bincount(lengths, minlength=len(counts))
    return numbers


def document_parts(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id: str, text: str, keep_ids: bool
) -> DataFrame:
    """Tokenized documents, cut where longer than ``capacity``, with the number of each piece
    among those of its length in its task."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokens(shared)
        task = TaskContext.get().partitionId()
        counts = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, begins = encoder.encode(part["text"])
                ids = np.insert(ids, begins[1:], end_id).astype("<u4")
                begins = begins + np.arange(len(begins))
                pieces = -(-np.diff(begins) // capacity)
                row = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(begins[row + 1] - begins[row] - start, capacity)
                at = begins[row] + start
                spans = zip(at.tolist(), (at + length).tolist(), strict=True)
                columns = {
                    "id": part["id"].take(pa.array(row)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64()),
                    "task": pa.array(np.full(len(row), task, np.int32)),
                    "number": pa.array(numbers_within(length, counts)),
                }
                if keep_ids:
                    bounds = np.append(at, len(ids)).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, {PIECE_FIELDS}, task int, number long{', ids array<int>' if keep_ids else ''}"
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    parts = write_and_reread(rows.mapInArrow(cut, schema), "document-pieces")
    shared.destroy()
    return parts


def packed_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id: str = "doc_id",
    text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``.

    A document is its token ids and ``end_id``; only documents longer than
    ``capacity`` are cut, whatever their length.  One row for each piece: the
    id, ``piece``, ``start``, ``length``, ``ids_crc32`` of the ids as unsigned
    little-endian 32-bit numbers, and with ``keep_ids`` the ``ids`` themselves.

    Null and empty texts are one end id.  Null ids, repeated ids and repeated
    rows are documents of their own.  Other columns of ``docs`` are not used.
    An empty table gives an empty one.
    """
    parts = document_parts(docs, tokenizer_file, capacity, end_id, id, text, keep_ids)
    counts = parts.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    shared = docs.sparkSession.sparkContext.broadcast(best_plan(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = parts.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    columns = [c for c in parts.columns if c not in ("task", "number")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            sequence, offset = plan.find(batch["length"].to_numpy(), batch["number"].to_numpy())
            kept = [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    schema = T.StructType([parts.schema[c] for c in columns]).add("sequence_id", "long").add("offset", "long")
    return numbered.select(*columns, "number").mapInArrow(look_up, schema).withColumnRenamed("id", id)


def training_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, from pieces packed with ``keep_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
