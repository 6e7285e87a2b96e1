"""Operators over raw feed lines: ``file_name, line_no, line, received_at``.

Each line is classified alone by a dialect (see :mod:`cobasket.functions.dialects`);
all checks are JVM expressions evaluated inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.functions.dialects import parse_csv_line, parse_line, parse_text_line

VALID = "valid"
QUARANTINE = "quarantine"
SKIPPED = "skipped"


def classify_lines(feed: DataFrame, dialect: str, line_col: str = "line") -> DataFrame:
    """Add ``order_id``, ``product_id`` (INT, null unless valid) and ``outcome``.

    ``outcome`` is ``valid``, ``quarantine`` or, for empty csv lines that the
    csv dialect skips, ``skipped``.
    """
    parsed = parse_line(line_col, dialect)
    outcome = (
        F.when(parsed.skipped, F.lit(SKIPPED)).when(parsed.valid, F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    )
    return feed.select(
        "*",
        parsed.order_id.alias("order_id"),
        parsed.product_id.alias("product_id"),
        outcome.alias("outcome"),
    )


def file_quality(feed: DataFrame) -> DataFrame:
    """Per file: its line count, lines valid in each dialect and its arrival time.

    One grouped aggregate with a partial step per task, so a huge file is
    counted by all the tasks that read it.
    """
    text = parse_text_line("line")
    csv = parse_csv_line("line")
    return feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(text.valid, True)).alias("text_valid"),
        F.count(F.when(csv.valid, True)).alias("csv_valid"),
        F.min("received_at").alias("received_at"),
    )


def dialect_disagreements(feed: DataFrame) -> DataFrame:
    """Lines accepted by exactly one dialect, with ``accepted_by`` naming it.

    Empty lines (which the csv dialect skips) are left out.
    """
    text = parse_text_line("line")
    csv = parse_csv_line("line")
    accepted = (
        F.when(text.valid & ~csv.valid, F.lit("text")).when(csv.valid & ~text.valid, F.lit("csv"))
    )
    return (
        feed.where(~csv.skipped)
        .select("file_name", "line_no", "line", accepted.alias("accepted_by"))
        .where(F.col("accepted_by").isNotNull())
    )


def orders_across_files(feed: DataFrame) -> DataFrame:
    """Orders whose valid text-dialect lines span two or more files.

    ``files`` counts the distinct file names and ``lines`` the valid lines of
    the order.  Spark plans the distinct count as an aggregate on
    (order, file) then on the order, both with partial steps.
    """
    text = parse_text_line("line")
    valid = feed.where(text.valid).select(text.order_id.alias("order_id"), "file_name")
    return (
        valid.groupBy("order_id")
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("files") >= 2)
    )


def _halves(h):
    # Split a 64-bit hash into two non-negative 32-bit halves so that sums of
    # many hashes stay exact in 64 bits (ANSI mode fails on overflow).
    return F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))


def resent_files(feed: DataFrame) -> DataFrame:
    """Files delivered more than once with identical content.

    Content is the sequence of lines in ``line_no`` order.  Each file gets a
    position-bound fingerprint (sums of two 64-bit hashes of
    ``(line_no, line)``, plus line count and total length) computed by one
    partial aggregate, so no file is ever gathered into one row.  Files with
    equal fingerprints form candidate groups; every member is then compared
    line by line with its group's first file (earliest ``received_at``, then
    smallest name) by an equi-join on ``(first_file, line_no)``, so the
    result is exact and the comparison is linear in the lines.

    Output: ``file_name, first_file, copies`` for files in groups of two or more.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("content"))
    a1, b1 = _halves(h1)
    a2, b2 = _halves(h2)
    prints = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.length("line").cast("bigint")).alias("_len"),
        F.sum(a1).alias("_a1"),
        F.sum(b1).alias("_b1"),
        F.sum(a2).alias("_a2"),
        F.sum(b2).alias("_b2"),
        F.min("received_at").alias("_received"),
    )
    fp = ["_n", "_len", "_a1", "_b1", "_a2", "_b2"]
    first = F.min(F.struct(F.col("_received"), F.col("file_name"))).alias("_first")
    groups = prints.groupBy(*fp).agg(first, F.count(F.lit(1)).alias("_members")).where(F.col("_members") >= 2)
    candidates = prints.join(groups, fp).select(
        "file_name", F.col("_first.file_name").alias("first_file"), "_n"
    )
    # Exact check of every candidate against its group's first file.
    member_lines = feed.select("file_name", "line_no", "line").join(
        candidates.select("file_name", "first_file"), "file_name"
    )
    first_lines = feed.select(
        F.col("file_name").alias("first_file"), "line_no", F.col("line").alias("_first_line")
    ).join(candidates.select(F.col("first_file")).distinct(), "first_file", "left_semi")
    matched = (
        member_lines.join(first_lines, ["first_file", "line_no"])
        .where(F.col("line") == F.col("_first_line"))
        .groupBy("file_name", "first_file")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    confirmed = candidates.join(matched, ["file_name", "first_file"]).where(F.col("_matched") == F.col("_n"))
    copies = confirmed.groupBy("first_file").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return confirmed.select("file_name", "first_file").join(copies, "first_file").select(
        "file_name", "first_file", "copies"
    )
