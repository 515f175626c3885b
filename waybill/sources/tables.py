"""Explicit schemas of the stored tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_tmst", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("offset_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_tmst", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("meta_insert_tmst", T.TimestampType()),
        T.StructField("meta_source_file_path", T.StringType()),
    ]
)

#: The raw log as ingest runs append to it; the digest tells whether a file is loaded without reading its payload.
RAW_LOG = T.StructType([*RAW, T.StructField("content_digest", T.StringType())])

QUARANTINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_tmst", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("meta_insert_tmst", T.TimestampType()),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        *(T.StructField(outcome, T.LongType()) for outcome in ("processed", "loaded", "quarantined", "skipped")),
        T.StructField("meta_insert_tmst", T.TimestampType()),
    ]
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("starting_from_id_exclusive", T.LongType()),
        T.StructField("from_id_exclusive", T.LongType()),
        T.StructField("to_id_inclusive", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("traceback_message", T.StringType()),
        T.StructField("meta_insert_tmst", T.TimestampType()),
    ]
)

FEED_SCHEMAS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_text", T.StringType()),
        T.StructField("published_tmst", T.TimestampType()),
    ]
)

SCHEMAS = {
    "status_landing": LANDING,
    "products_landing": LANDING,
    "status_raw": RAW,
    "products_raw": RAW,
    "run_history": RUN_HISTORY,
    "feed_schemas": FEED_SCHEMAS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
