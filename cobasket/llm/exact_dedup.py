"""Exact deduplication by progressive refinement.

Copies have the same length, so lengths are compared first, then a hash of
the first characters, and only texts that still share both with another text
are hashed in full.  White space doesn't count: texts are equal when they are
identical after deleting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.columns import free_names, text_or_empty, without_columns, without_white_space
from cobasket.sources.tables import read_table

PREFIX_CHARS = 128


def with_copy_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for its group of equal texts.

    The longest original text of a group stays, then the smallest id; null
    ids come last.  A null text counts as empty, and all empty texts are one
    group.  Rows that repeat id and text count in ``group_size`` and are all
    marked alike.  An empty table gives an empty one.  Columns of ``docs``
    named like a result are replaced.

    A group may hold a third of all rows: it is counted in every task before
    the shuffle, and its rows meet the single result row in a join that
    Spark splits.
    """
    docs = without_columns(docs, "keep_id", "group_size", "kept")
    length, prefix, shared, full, size, best = free_names(
        docs, "plain_length", "prefix_hash", "shared", "full_hash", "n_equal", "best"
    )
    plain = without_white_space(text)
    keyed = docs.withColumns(
        {length: F.length(plain), prefix: F.xxhash64(F.substring(plain, 1, PREFIX_CHARS))}
    )
    lengths = keyed.groupBy(length).agg(F.count("*").alias(size)).where(F.col(size) > 1).select(length)
    prefixes = (
        keyed.select(length, prefix)
        .join(lengths, length, "left_semi")
        .groupBy(length, prefix)
        .agg(F.count("*").alias(size))
        .where(F.col(size) > 1)
        .select(length, prefix, F.lit(True).alias(shared))
    )
    hashed = keyed.join(prefixes, [length, prefix], "left").withColumn(
        # Texts already known to be alone are spread by id; a null key would gather them in one task.
        full, F.when(F.col(shared), F.sha2(plain, 256)).otherwise(F.xxhash64(F.col(id), F.col(length)).cast("string"))
    )
    rank = F.struct((-F.length(text_or_empty(text))).alias("n"), F.col(id).isNull().alias("no_id"), F.col(id).alias("id"))
    groups = (
        # Full hashes by their 64 digits: a filter on the join's own column would shuffle the texts again.
        hashed.where(F.length(full) == 64)
        .groupBy(full)
        .agg(F.count("*").alias(size), F.min(rank).alias(best))
        .where(F.col(size) > 1)
    )
    alone = F.col(size).isNull()
    return hashed.join(groups, full, "left").select(
        *docs.columns,
        F.when(alone, F.col(id)).otherwise(F.col(best)["id"]).alias("keep_id"),
        F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col(best) == rank)).alias("kept"),
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    keep, size, kept = "keep_id", "group_size", "kept"
    wanted = [c for c in docs.columns if c not in (keep, size, kept)]
    grouped = with_copy_groups(docs, id, text).where(kept)
    alone = grouped.where(F.col(size) == 1).select(wanted)
    return alone.unionByName(grouped.where(F.col(size) > 1).select(wanted).dropDuplicates([id, text]))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the one that stays of its group of equal texts, the group's size and the text's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_copy_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2(without_white_space("text"), 256).alias("text_sha256")
    )
