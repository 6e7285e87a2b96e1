"""Queries over the raw ``order_feed`` lines.

Ingestion writes one Parquet table partitioned by ``outcome``: the
``outcome=valid`` partition is the typed purchase table and the
``outcome=quarantine`` partition holds the rejected lines unchanged.  Both
come out of a single scan and a single write; readers select a partition
and Spark prunes the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators import feed as feed_ops
from cobasket.operators.counting import copurchase_counts
from cobasket.session import new_work_dir
from cobasket.sources.tables import ORDER_FEED, read_table


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_FEED)


def write_ingested(feed: DataFrame, dialect: str, path: str) -> None:
    """Classify every line by ``dialect`` and write valid and quarantined lines to ``path``.

    Valid rows keep ``file_name, line_no, order_id, product_id``; quarantined
    rows keep ``file_name, line_no, line``.  Lines the dialect skips (empty
    csv lines) are written nowhere.
    """
    classified = feed_ops.classify_lines(feed, dialect).where(F.col("outcome") != feed_ops.SKIPPED)
    out = classified.select(
        "file_name",
        "line_no",
        "order_id",
        "product_id",
        F.when(F.col("outcome") == feed_ops.QUARANTINE, F.col("line")).alias("line"),
        "outcome",
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The typed table written by :func:`write_ingested`."""
    t = spark.read.parquet(path)
    return t.where(F.col("outcome") == feed_ops.VALID).select("file_name", "line_no", "order_id", "product_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by :func:`write_ingested`."""
    t = spark.read.parquet(path)
    return t.where(F.col("outcome") == feed_ops.QUARANTINE).select("file_name", "line_no", "line")


def _ingest(spark: SparkSession, data_dir: str, dialect: str) -> DataFrame:
    path = new_work_dir(spark, f"feed-ingest-{dialect}")
    write_ingested(order_feed(spark, data_dir), dialect, f"{path}/lines")
    return read_ingested(spark, f"{path}/lines")


def feed_ingest_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases of the feed lines valid in the text dialect; the rest quarantined."""
    return _ingest(spark, data_dir, "text")


def feed_ingest_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases of the feed lines valid in the csv dialect; the rest quarantined."""
    return _ingest(spark, data_dir, "csv")


def feed_copurchase_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts over the valid text-dialect feed lines, with a quarantine table.

    Two jobs: ingestion writes the typed and quarantine partitions, then the
    pair counts are computed from the typed partition and written as their
    own table.  The written tables cut the lineage, so a lost executor
    recomputes from the typed table, not from the raw feed.
    """
    path = new_work_dir(spark, "feed-copurchase")
    write_ingested(order_feed(spark, data_dir), "text", f"{path}/lines")
    typed = read_ingested(spark, f"{path}/lines")
    counts = copurchase_counts(typed, "order_id", "product_id")
    counts.write.mode("errorifexists").parquet(f"{path}/pair_counts")
    return spark.read.parquet(f"{path}/pair_counts")


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, lines valid in each dialect, arrival time."""
    return feed_ops.file_quality(order_feed(spark, data_dir))


def dialect_disagreement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that exactly one dialect accepts."""
    return feed_ops.dialect_disagreements(order_feed(spark, data_dir))


def orders_split_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose valid lines are spread over several files."""
    return feed_ops.orders_across_files(order_feed(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose exact content was delivered more than once."""
    return feed_ops.resent_files(order_feed(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_TEXT_RX = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*,[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$"
_CSV_RX = r'^(?:"([+-]?[0-9]+)"|([+-]?[0-9]+)),(?:"([+-]?[0-9]+)"|([+-]?[0-9]+))(?:,(?s:.*))?$'

CLASSIFIED_FEED_SQL = f"""
WITH s AS (
  SELECT *, regexp_replace(line, '\\r$', '') AS cline FROM order_feed
)
SELECT file_name, line_no, line, received_at,
  CASE WHEN regexp_matches(line, '{_TEXT_RX}')
       THEN TRY_CAST(regexp_extract(line, '{_TEXT_RX}', 1) AS INTEGER) END AS t_order,
  CASE WHEN regexp_matches(line, '{_TEXT_RX}')
       THEN TRY_CAST(regexp_extract(line, '{_TEXT_RX}', 2) AS INTEGER) END AS t_product,
  CASE WHEN regexp_matches(cline, '{_CSV_RX}')
       THEN TRY_CAST(coalesce(nullif(regexp_extract(cline, '{_CSV_RX}', 1), ''),
                              regexp_extract(cline, '{_CSV_RX}', 2)) AS INTEGER) END AS c_order,
  CASE WHEN regexp_matches(cline, '{_CSV_RX}')
       THEN TRY_CAST(coalesce(nullif(regexp_extract(cline, '{_CSV_RX}', 3), ''),
                              regexp_extract(cline, '{_CSV_RX}', 4)) AS INTEGER) END AS c_product,
  cline = '' AS c_empty
FROM s
"""

_CLASSIFIED = f"(SELECT *, t_order IS NOT NULL AND t_product IS NOT NULL AS t_ok, c_order IS NOT NULL AND c_product IS NOT NULL AS c_ok FROM ({CLASSIFIED_FEED_SQL}) j)"

FEED_INGEST_TEXT_QUARANTINE_SQL = f"""
SELECT file_name, line_no, t_order AS order_id, t_product AS product_id FROM {_CLASSIFIED} j WHERE t_ok
"""

FEED_INGEST_CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, c_order AS order_id, c_product AS product_id FROM {_CLASSIFIED} j WHERE c_ok
"""

FEED_FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE t_ok) AS text_valid,
       count(*) FILTER (WHERE c_ok) AS csv_valid, min(received_at) AS received_at
FROM {_CLASSIFIED} j GROUP BY file_name
"""

DIALECT_DISAGREEMENT_LINES_SQL = f"""
SELECT file_name, line_no, line, CASE WHEN t_ok THEN 'text' ELSE 'csv' END AS accepted_by
FROM {_CLASSIFIED} j WHERE NOT c_empty AND t_ok <> c_ok
"""

ORDERS_SPLIT_ACROSS_FILES_SQL = f"""
SELECT t_order AS order_id, count(DISTINCT file_name) AS files, count(*) AS lines
FROM {_CLASSIFIED} j WHERE t_ok GROUP BY t_order HAVING count(DISTINCT file_name) >= 2
"""

FEED_COPURCHASE_WITH_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT t_order AS o, t_product AS p FROM {_CLASSIFIED} j WHERE t_ok)
SELECT a.p AS item1, b.p AS item2, count(*) AS "count" FROM d a JOIN d b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
"""

RESENT_FILE_DETECTION_SQL = """
WITH f AS (
  SELECT file_name, list(line ORDER BY line_no) AS content, min(received_at) AS received_at
  FROM order_feed GROUP BY file_name
), g AS (
  SELECT file_name, content, received_at,
         first_value(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS first_file,
         count(*) OVER (PARTITION BY content) AS copies
  FROM f
)
SELECT file_name, first_file, copies FROM g WHERE copies >= 2
"""
