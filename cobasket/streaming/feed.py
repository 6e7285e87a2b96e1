"""Streaming ingestion of feed files: typed purchases plus a quarantine.

Feed lines arrive as a stream of files.  Every line is classified by the text
dialect and written by Spark's file sink, partitioned by ``outcome``.  The
file sink commits each batch in its own metadata log, so every line is
delivered exactly once across stops and restarts; readers of the output
folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cobasket.operators import feed as feed_ops


def start_feed_ingest_stream(lines: DataFrame, output: str, checkpoint: str, dialect: str = "text",
                             available_now: bool = True) -> StreamingQuery:
    """Classify streaming feed lines and append them to ``output`` by outcome."""
    classified = feed_ops.classify_lines(lines, dialect).where(F.col("outcome") != feed_ops.SKIPPED)
    out = classified.select(
        "file_name",
        "line_no",
        "order_id",
        "product_id",
        F.when(F.col("outcome") == feed_ops.QUARANTINE, F.col("line")).alias("line"),
        "outcome",
    )
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, output: str) -> DataFrame:
    """Typed rows ingested so far: ``file_name, line_no, order_id, product_id``."""
    t = spark.read.parquet(output)
    return t.where(F.col("outcome") == feed_ops.VALID).select("file_name", "line_no", "order_id", "product_id")


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """Quarantined lines so far: ``file_name, line_no, line``."""
    t = spark.read.parquet(output)
    return t.where(F.col("outcome") == feed_ops.QUARANTINE).select("file_name", "line_no", "line")
