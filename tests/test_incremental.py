"""Load-by-load merges and streams: replays, restarts and equality with batch."""

import pytest

from cobasket.operators.counting import copurchase_counts
from cobasket.streaming.feed import ingested_table, quarantine_table, start_feed_ingest_stream

SCHEMA = "order_id bigint, product_id bigint"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


LOADS = [
    [(1, 10), (1, 20), (2, 10)],
    [(1, 30), (2, 20), (2, 20), (3, 5)],
    [(1, 10), (3, 6), (1, 40)],
]


def _write_load(spark, src, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/load={i:03d}")


def test_feed_stream_delivers_each_line_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    schema = "file_name string, line_no int, line string, received_at timestamp"
    # Made-up feed lines, some deliberately malformed.
    a = [("a.csv", 1, "1,10", None), ("a.csv", 2, "x", None)]
    b = [("b.csv", 1, " 2 , 20\r", None), ("b.csv", 2, "", None)]
    spark.createDataFrame(a, schema).coalesce(1).write.parquet(f"{src}/f=1")
    stream = spark.readStream.schema(schema + ", f int").parquet(src)
    start_feed_ingest_stream(stream, out, ckpt).awaitTermination()
    spark.createDataFrame(b, schema).coalesce(1).write.parquet(f"{src}/f=2")
    stream = spark.readStream.schema(schema + ", f int").parquet(src)
    start_feed_ingest_stream(stream, out, ckpt).awaitTermination()
    assert _sorted(ingested_table(spark, out)) == [("a.csv", 1, 1, 10), ("b.csv", 1, 2, 20)]
    assert _sorted(quarantine_table(spark, out)) == [("a.csv", 2, "x"), ("b.csv", 2, "")]
