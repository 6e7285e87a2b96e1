"""Mining of hard negatives for contrastive training.

For an anchor and one of its best positives, a hard negative is a vector of
another label whose inner product with the anchor comes close to the
positive's without passing it.

Vectors are packed into R-trees by sort-tile-recursive tiling: sorted along
one coordinate, cut into slabs, each slab sorted along the next coordinate,
and so on down to pages.  A page's bounding box limits each coordinate, and
with it each term of the inner product, so the box has a lowest and a highest
possible score.  Anchors take pages from a queue, the highest possible score
first, and stop at the first box below their worst kept result.  Boxes outside
an anchor's score window are skipped.

Spark tiles all vectors by ranges of their first coordinates, one part per
task; anchors go to all parts in blocks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.session import write_and_reread

#: Components are scaled by this and rounded down, so that inner products are exact integers.
SCALE = 256
PAGE_ROWS = 64
TREE_ROWS = 1 << 16
ANCHORS_AT_ONCE = 8192
#: Sums of floating-point products are exact up to here.
EXACT = 1 << 53
HIGHEST = np.iinfo(np.int64).max
LOWEST = -HIGHEST


@dataclass
class Questions:
    """What to look for: for each question an anchor (a row of ``ids``, ``labels`` and ``vectors``)
    and the lowest and highest score wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def tiled(vectors: np.ndarray, page: int) -> list[np.ndarray]:
    """The rows of each page, by sort-tile-recursive tiling along the widest coordinates."""
    axes = np.argsort(-vectors.astype(np.float64).std(axis=0), kind="stable") if len(vectors) else np.zeros(0, int)
    pages = []

    def tile(rows: np.ndarray, depth: int) -> None:
        n_pages = -(-len(rows) // page)
        if n_pages <= 1 or depth == len(axes):
            pages.extend(rows[i : i + page] for i in range(0, len(rows), page))
            return
        slabs = max(2, int(np.ceil(n_pages ** (1 / (len(axes) - depth)))))
        ordered = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        step = page * -(-n_pages // slabs)
        for i in range(0, len(rows), step):
            tile(ordered[i : i + step], depth + 1)

    tile(np.arange(len(vectors)), 0)
    return pages


class Results:
    """The best rows found so far for each question."""

    def __init__(self, questions: Questions):
        self.k = questions.k
        self.question = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.int64)
        self.id = np.zeros(0, np.int64)
        self.worst = np.full(len(questions.anchor), LOWEST)

    def add(self, question: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        question = np.concatenate([self.question, question])
        score, id = np.concatenate([self.score, score]), np.concatenate([self.id, id])
        order = np.lexsort((id, -score, question))
        question = question[order]
        begins = np.flatnonzero(np.diff(question, prepend=-1))
        rank = np.arange(len(question)) - np.repeat(begins, np.diff(begins, append=len(question)))
        kept = order[rank < self.k]
        full = order[rank == self.k - 1]
        self.worst[question[rank == self.k - 1]] = score[full]
        self.question, self.score, self.id = question[rank < self.k], score[kept], id[kept]


class BoxTree:
    """Pages of vectors with their bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.pages = tiled(vectors, PAGE_ROWS)
        self.lowest = np.array([vectors[rows].min(axis=0) for rows in self.pages])
        self.highest = np.array([vectors[rows].max(axis=0) for rows in self.pages])

    def search(self, asked: Questions, best: Results) -> None:
        """Bring ``best`` up to date with the rows of this tree."""
        up, down = np.maximum(asked.vectors, 0), np.minimum(asked.vectors, 0)
        most = (inner_products(up, self.highest) + inner_products(down, self.lowest))[asked.anchor]
        least = (inner_products(up, self.lowest) + inner_products(down, self.highest))[asked.anchor]
        most[(most < asked.low[:, None]) | (least > asked.high[:, None])] = LOWEST
        queue = np.argsort(-most, axis=1, kind="stable")
        waiting = np.arange(len(asked.anchor))
        for turn in range(len(self.pages)):
            page = queue[waiting, turn]
            bound = most[waiting, page]
            open = (bound >= best.worst[waiting]) & (bound > LOWEST)
            waiting, page = waiting[open], page[open]
            if not len(waiting):
                break
            order = np.argsort(page, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(page[order])) + 1)
            found = [self.matches(asked, best, waiting[g], self.pages[page[g[0]]]) for g in groups]
            best.add(*map(np.concatenate, zip(*found, strict=True)))

    def matches(self, asked: Questions, best: Results, who: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """The rows of one page that may enter the results of the questions ``who``."""
        anchors, which = np.unique(asked.anchor[who], return_inverse=True)
        scores = inner_products(asked.vectors[anchors], self.vectors[rows])
        allowed = (asked.labels[anchors][:, None] == self.labels[rows]) == asked.same_label
        allowed &= asked.ids[anchors][:, None] != self.ids[rows]
        scores, allowed = scores[which], allowed[which]
        lowest = np.maximum(asked.low[who], best.worst[who])[:, None]
        question, row = np.nonzero(allowed & (scores >= lowest) & (scores <= asked.high[who][:, None]))
        return who[question], scores[question, row], self.ids[rows[row]]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    filled[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return filled


def best_matches(rows: DataFrame, questions: Broadcast, k: int) -> DataFrame:
    """The ``k`` best rows of each question: ``question, rank, id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Questions = questions.value
        best, held, n = Results(asked), [], 0
        width = asked.vectors.shape[1]

        def look() -> None:
            ids, labels, vectors = map(np.concatenate, zip(*held, strict=True))
            BoxTree(ids, labels, vectors).search(asked, best)

        for batch in batches:
            held.append((batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], width)))
            n += batch.num_rows
            if n >= TREE_ROWS:
                look()
                held, n = [], 0
        if n:
            look()
        columns = [pa.array(best.question), pa.array(best.id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["question", "id", "score"])

    ordered = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, "question long, id long, score long")
    return found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, is_anchor: Column, id: str, vector: str, label: str) -> DataFrame:
    """Rows that can be compared: ``id``, ``label``, ``vector`` in whole numbers and ``anchor``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    Positives are the ``positives`` other rows of the anchor's label with the
    highest scores.  Negatives have another label and a score of at least
    ``low_percent`` and at most ``high_percent`` percent of the positive's.
    Higher scores come first, equal ones by smaller id.  Columns:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part.  Shorter vectors are filled up with zeros.  Of anchors with
    the same id one counts, the smallest by label and vector; rows with an
    anchor's id are never its positives or negatives.  Other repeated rows
    count each.  Ids and labels are whole numbers, and scores must fit 64
    bits.  An empty table gives an empty one.  Other columns are not used.
    """
    rows = whole_vectors(vectors, is_anchor, id, vector, label)
    first = [F.get("vector", F.lit(axis)) for axis in range(2)]
    tiles = write_and_reread(rows.repartitionByRange(*first, "id"), "tiled-vectors")
    anchors = tiles.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of"))
    anchors = write_and_reread(anchors.select("id", "of.*"), "anchors")
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    width = tiles.agg(F.max(F.size("vector"))).first()[0] or 0
    mined = [
        mine_block(tiles, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), width,
                   positives, negatives, low_percent, high_percent)
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionByName, mined)


def mine_block(
    tiles: DataFrame, anchors: DataFrame, width: int, positives: int, negatives: int, low_percent: int, high_percent: int
) -> DataFrame:
    """:func:`hard_negatives` for one block of anchors."""
    context = tiles.sparkSession.sparkContext
    block = anchors.toArrow().combine_chunks()
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    known = ids, labels, matrix(block["vector"].combine_chunks(), width)
    each, everything = np.arange(len(ids)), np.ones(len(ids), np.int64)
    asked = context.broadcast(Questions(*known, each, everything * LOWEST, everything * HIGHEST, True, positives))
    best = write_and_reread(best_matches(tiles, asked, positives), "positives")
    asked.destroy()

    found = best.toArrow()
    anchor, score = found["question"].to_numpy(), found["score"].to_numpy()
    low, high = -(-low_percent * score // 100), high_percent * score // 100
    asked = context.broadcast(Questions(*known, anchor, low, high, False, negatives))
    worst = write_and_reread(best_matches(tiles, asked, negatives), "negatives")
    asked.destroy()
    pairs = pa.table({
        "question": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": found["id"], "positive_score": score,
    })
    return worst.join(tiles.sparkSession.createDataFrame(pairs), "question").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
