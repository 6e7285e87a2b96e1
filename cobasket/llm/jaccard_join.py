"""Exact Jaccard similarity join of texts by their word shingles.

The Jaccard distance is a metric, so pivots can divide the documents:

1.  Each shingle is a pivot, and a document belongs to the region of its
    nearest one, the rarest shingle it has.  A document within the distance
    limit of another can lack only so many of its shingles, so it is copied to
    the regions of its next rarest shingles up to that number.  Any two
    similar documents then meet in some region.
2.  In each region one document becomes the pivot and is compared with all
    others; those within the limit are linked to it.  This repeats with a new
    pivot, from the region's largest group so far, as long as it links many
    of the rest.  A group of near copies comes together this way without
    comparing all its pairs, and regions of one group are done.
3.  A region that stays large is divided again, by a few of its documents:
    each document goes to its nearest pivot, and also to every other one whose
    distance is within twice the limit of the nearest.  By the triangle
    inequality similar documents still meet.  Its parts go through step 2.
4.  In small regions, and in those that pivots cannot divide, documents of
    different groups are compared if their sizes, their distances to the pivot
    and the place of the region's shingle allow them to be similar.

Whole documents as first pivots would not do: most texts share nothing and
are all equally far from any pivot.

How rare a shingle is comes from counts in a table of fixed size.  The table
only sets an order, so results don't depend on its precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm.columns import document_key, free_names
from cobasket.llm.passage_dedup import first_of_each, spread
from cobasket.llm.words import find_words, mix, range_hashes, rolling_hashes, slices
from cobasket.operators.graph import connected_components
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: The table that orders shingles by frequency has two to this power entries.
FREQUENCY_BITS = 22
CHUNK = 1 << 14
#: Larger regions are divided again, by so many pivots.
REGION_SETS, REGION_PIVOTS = 512, 4
#: A new pivot is tried while the last one linked at least this share of what it was compared with.
WORTHWHILE = 0.1
#: A region stays as it is if one of its parts would have more than this share of it.
UNDIVIDED = 0.7


@dataclass
class ShingleSets:
    """Distinct shingles of texts, text by text; text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    texts: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> ShingleSets:
        words = find_words(column, lower=True)
        hashes, texts, counts = words.hashes(), words.texts(), words.counts()
        n = max(0, len(hashes) - SHINGLE_WORDS + 1)
        inside = texts[SHINGLE_WORDS - 1 :] == texts[:n]
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        shingles = np.concatenate(
            [rolling_hashes(hashes, SHINGLE_WORDS)[inside], range_hashes(hashes, words.first[short], words.first[short + 1])]
        )
        texts = np.concatenate([texts[:n][inside], short])
        order = np.lexsort((shingles, texts))
        shingles, texts = shingles[order], texts[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
        shingles, texts = shingles[new], texts[new]
        return ShingleSets(shingles, texts, np.searchsorted(texts, np.arange(len(column) + 1)))

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self) -> np.ndarray:
        """One hash for each set; equal sets have equal ones."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes), dtype=np.uint64)])
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes().astype(np.uint64)).view(np.int64)


def frequency_entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def document_sets(rows: DataFrame) -> DataFrame:
    """Size and key of each row's shingle set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ShingleSets.of(part["text"])
                columns = [part["id"], part["key"], pa.array(sets.sizes()), pa.array(sets.keys())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "size", "set"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, key long, size long, set long")


def shingle_frequencies(rows: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall on each entry of the frequency table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch):
                np.add.at(table, frequency_entry(ShingleSets.of(part["text"]).hashes), 1)
        for chunk in range(len(table) // CHUNK):
            counts = table[chunk * CHUNK : (chunk + 1) * CHUNK]
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([counts.tobytes()])], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
                sums[chunk] = sums.get(chunk, np.int64(0)) + np.frombuffer(counts.as_buffer(), np.uint32)
        counts = pa.array([c.tobytes() for c in sums.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), counts], ["chunk", "counts"])

    schema = "chunk long, counts binary"
    counted = rows.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    table = np.zeros((1 << FREQUENCY_BITS) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    for row in counted.toLocalIterator():
        table[row.chunk] += np.frombuffer(row.counts, np.int64)
    return table.ravel().astype(np.int32 if table.max() < 1 << 31 else np.int64)


def shared_regions(rows: DataFrame, percent: int) -> DataFrame:
    """The regions of each set, without regions that hold one set only.

    ``place`` is how many rarer shingles the set has than the region's.
    """
    shared = rows.sparkSession.sparkContext.broadcast(shingle_frequencies(rows))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            for part in slices(batch):
                sets = ShingleSets.of(part["text"])
                sizes, keys = sets.sizes(), sets.keys()
                order = np.lexsort((sets.hashes, frequency[frequency_entry(sets.hashes)], sets.texts))
                place = np.arange(len(order)) - np.repeat(sets.first[:-1], sizes)
                regions = sizes - (percent * sizes + 99) // 100 + 1
                once = np.zeros(len(sizes), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                near = (place < regions[sets.texts]) & once[sets.texts]
                pivots, texts = sets.hashes[order][near], sets.texts[near]
                first, several = first_of_each(pivots, texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "pivot": pivots.view(np.int64),
                        "set": keys[texts],
                        "size": sizes[texts],
                        "place": place[near],
                        "deal": spread(pivots, first != np.arange(len(first)), keys[texts]),
                        "several": several,
                    }
                )

    dealt = rows.select("text").mapInArrow(deal, "pivot long, set long, size long, place long, deal long, several boolean")
    region = Window.partitionBy("deal")
    met = F.col("several") | (F.min("set").over(region) != F.max("set").over(region))
    met_once = dealt.withColumn("met", met).where("met").select("pivot", "set", "size", "place").distinct()
    regions = write_and_reread(met_once, "shingle-regions")
    shared.destroy()
    return regions


def compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Exact comparison of pairs ``a, b`` of sets: their ``distance`` and whether they are ``linked``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left, right = ShingleSets.of(part["text_a"]), ShingleSets.of(part["text_b"])
                both = np.concatenate([left.hashes, right.hashes])
                row = np.concatenate([left.texts, right.texts])
                order = np.lexsort((both, row))
                same = (both[order][1:] == both[order][:-1]) & (row[order][1:] == row[order][:-1])
                shared = np.bincount(row[order][1:][same], minlength=part.num_rows)
                union = left.sizes() + right.sizes() - shared
                yield pa.RecordBatch.from_arrays(
                    [part["a"], part["b"], pa.array(1 - shared / union), pa.array(100 * shared >= percent * union)],
                    ["a", "b", "distance", "linked"],
                )

    def side(name: str) -> DataFrame:
        return texts.select(F.col("set").alias(name), F.col("text").alias(f"text_{name}"))

    return (
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long, distance double, linked boolean")
    )


def similar(size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(size, other) >= percent * F.greatest(size, other)


class Comparisons:
    """Compares sets and keeps the groups that their links form."""

    def __init__(self, texts: DataFrame, percent: int):
        self.texts, self.percent = texts, percent
        self.groups = texts.select("set", F.col("set").alias("label")).limit(0)
        self.links: list[DataFrame] = []

    def add(self, pairs: DataFrame) -> DataFrame:
        """Compare pairs and keep their links."""
        new = write_and_reread(compared(pairs, self.texts, self.percent), "compared-sets")
        self.links.append(new.where("linked").select("a", "b"))
        return new

    def labels(self) -> DataFrame:
        """The group (``label``) of each linked ``set``; links new since the last call join whole groups."""
        if self.links:
            a, b = (self.groups.toDF(name, f"label_{name}") for name in ("a", "b"))
            between = reduce(DataFrame.unionByName, self.links).join(a, "a", "left").join(b, "b", "left").select(
                F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")
            )
            between = write_and_reread(between.where("a != b").distinct(), "group-links")
            self.links = []
            if not between.isEmpty():
                joined = connected_components(between, "a", "b")
                relabelled = self.groups.join(joined.toDF("label", "new"), "label", "left").select(
                    "set", F.coalesce("new", "label").alias("label")
                )
                first_linked = joined.toDF("set", "label").join(self.groups, "set", "left_anti")
                self.groups = write_and_reread(relabelled.unionByName(first_linked), "set-groups")
        return self.groups


def set_groups(regions: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The group (``label``) of each set that is similar to another one."""
    made = Comparisons(texts, percent)
    unknown = F.lit(None).cast("double").alias("distance")
    left = regions.select(F.col("pivot").alias("region"), "set", "size", "place", F.col("set").alias("label"), unknown)
    level = 0
    while True:
        left = joined_by_pivots(left, made, level)
        sizes = left.groupBy("region").agg(F.count("*").alias("n"))
        large = write_and_reread(sizes.where(F.col("n") > REGION_SETS), "large-regions")
        if large.isEmpty():
            made.add(candidates(left, left, percent))
            return made.labels()
        parts = divided(left.join(large, "region"), made, level)
        last = left.join(parts.select(F.col("parent").alias("region")).distinct(), "region", "left_anti")
        made.add(candidates(last, last, percent))
        left, level = parts.drop("parent"), level + 1


def joined_by_pivots(left: DataFrame, made: Comparisons, level: int) -> DataFrame:
    """Link sets to pivots of their regions, one after the other; gives the regions that still have several groups."""
    turn = 0
    while True:
        # A set with few shingles that are rarer than the region's has the most in common with the others.
        chance = F.xxhash64("set", F.lit(level), F.lit(turn))
        order = F.struct((F.pmod(chance, F.lit(turn + 1)) == 0).alias("drawn"), -F.col("place"), chance)
        groups = left.groupBy("region", "label").agg(
            F.count("*").alias("n"), F.max(F.struct(order.alias("order"), "set", "size")).alias("centre")
        )
        pivots = groups.groupBy("region").agg(F.max(F.struct("n", "centre", "label")).alias("of")).select(
            "region", F.col("of.centre.set").alias("centre"), F.col("of.centre.size").alias("centre_size"),
            F.col("of.label").alias("centre_label"),
        )
        asked = left.join(pivots, "region").where(
            (F.col("label") != F.col("centre_label")) & similar(F.col("size"), F.col("centre_size"), made.percent)
        )
        near = made.add(asked.select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct())
        n, linked = near.agg(F.count("*"), F.count_if("linked")).first()
        if turn == 0:
            distances = near.select(F.col("a").alias("centre"), F.col("b").alias("set"), F.col("distance").alias("new"))
            known = left.join(pivots, "region").join(distances, ["centre", "set"], "left")
            to_pivot = F.when(F.col("set") == F.col("centre"), 0.0).otherwise(F.coalesce("new", "distance"))
            # Distances of parts are to the document that they formed around.
            left = known.withColumn("distance", to_pivot if level == 0 else F.col("distance")).select(left.columns)
        left = still_mixed(left, made)
        turn += 1
        if linked < WORTHWHILE * n or n == 0:
            return left


def still_mixed(regions: DataFrame, made: Comparisons) -> DataFrame:
    """The rows of regions whose sets are not yet all in one group, with the group so far as ``label``."""
    labelled = regions.drop("label").join(made.labels(), "set", "left").withColumn("label", F.coalesce("label", "set"))
    labelled = write_and_reread(labelled.select(regions.columns), "labelled-regions")
    groups = labelled.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return labelled.join(groups.where("low != high").select("region"), "region", "left_semi")


def divided(large: DataFrame, made: Comparisons, level: int) -> DataFrame:
    """Large regions divided around some of their sets, with their ``parent``; none of those that stay nearly whole."""
    seat = F.pmod(F.xxhash64("set", F.lit(level)), F.lit(REGION_PIVOTS))
    pivots = large.groupBy("region", seat.alias("seat")).agg(F.min("set").alias("centre")).select("region", "centre")
    each = write_and_reread(large.join(pivots, "region"), "sets-and-pivots")
    near = made.add(each.where("set != centre").select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct())
    distances = near.select(F.col("a").alias("centre"), F.col("b").alias("set"), F.col("distance").alias("new"))
    placed = each.drop("distance").join(distances, ["centre", "set"], "left").withColumn("distance", F.coalesce("new", F.lit(0.0)))
    nearest = F.min("distance").over(Window.partitionBy("region", "set"))
    margin = 2 * (1 - made.percent / 100) + 1e-9
    parts = placed.withColumn("nearest", nearest).where(F.col("distance") <= F.col("nearest") + margin)
    parts = write_and_reread(parts.withColumn("part", F.xxhash64("region", "centre")), "divided-regions")
    sizes = parts.groupBy("region", "part").agg(F.count("*").alias("in_part"), F.first("n").alias("n"))
    smaller = sizes.groupBy("region").agg(F.max(F.col("in_part") / F.col("n")).alias("share")).where(
        F.col("share") <= UNDIVIDED
    )
    return parts.join(smaller, "region", "left_semi").select(
        F.col("part").alias("region"), "set", "size", "place", "label", "distance", F.col("region").alias("parent")
    )


def candidates(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different groups that meet in a region and may be similar by all that is known."""
    other = others.select("region", *[F.col(c).alias(f"other_{c}") for c in ("set", "size", "place", "distance", "label")])
    apart = F.abs(F.col("distance") - F.col("other_distance")) > 1 - percent / 100 + 1e-9
    # In the region of the rarest shingle that two sets share, all they share comes from there on.
    most_shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    pairs = some.join(other, "region").where(
        (F.col("label") != F.col("other_label"))
        & similar(F.col("size"), F.col("other_size"), percent)
        & ((100 + percent) * most_shared >= percent * (F.col("size") + F.col("other_size")))
        & ~F.coalesce(apart, F.lit(False))
    )
    return pairs.select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """For every row its id, ``text_key``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their shingles' intersection has at least
    ``percent`` percent of the union's size; a component is all that links
    reach, named by its smallest id.  Shingles are five words, A-Z in lower
    case; a shorter text has one, of all its words.  Null texts and texts
    without words have none and are linked with nothing.  Null ids come last;
    rows that repeat id and text are linked to each other.  An empty table
    gives an empty one.

    Texts with equal shingles are one set from the start, so copies cost no
    comparisons.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), document_key(id, text).alias("key"))
    sets = write_and_reread(document_sets(rows), "shingle-sets")
    regions = shared_regions(rows, percent)
    wanted = sets.join(regions.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("key").alias("key"))
    texts = rows.select("key", "text").join(wanted, "key").select("set", "text")
    texts = write_and_reread(texts.dropDuplicates(["set"]), "compared-texts")
    labels = set_groups(regions, texts, percent)
    labelled = sets.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    smallest = labelled.where("size > 0").groupBy("label").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))).alias("least")
    )
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id),
        F.col("key").alias("text_key"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")["id"]).otherwise(F.col("id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """The row with the smallest id of each component, as it is; rows that repeat it stay too."""
    (key,) = free_names(docs, "text_key")
    others = near_duplicates(docs, id, text, percent).where(~F.col(id).eqNullSafe(F.col("component_id")))
    others = others.select(F.col("text_key").alias(key))
    return docs.withColumn(key, document_key(id, text)).join(others, key, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
