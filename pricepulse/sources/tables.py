"""Explicit schemas and readers for the stored input tables.

Every scan names its schema, so extra columns in the files are ignored and a
missing column reads as NULL instead of failing.  A missing or empty input
reads as an empty DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pricepulse.runtime import empty_like, use_utc

ASSETS = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("name", StringType()),
        StructField("ticker", StringType()),
        StructField("quote", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

FEED_SYMBOLS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("feed", StringType()),
        StructField("sensor_id", StringType()),
    ]
)

FEED_MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("feed", StringType()),
        StructField("requested", StringType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

LANDED_TICKS = StructType(
    [
        StructField("seq", LongType()),
        StructField("landed_file", StringType()),
        StructField("sensor_id", StringType()),
        StructField("crypto_name", StringType()),
        StructField("price", DoubleType()),
        StructField("temp", DoubleType()),
        StructField("timestamp", StringType()),
        StructField("source", StringType()),
        StructField("ingestion_time", StringType()),
        StructField("is_calibration", BooleanType()),
    ]
)

MODEL_SNAPSHOTS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("written_at", TimestampType()),
        StructField("writer", StringType()),
        StructField("body", StringType()),
    ]
)

CONTAINER_STATS = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("container", StringType()),
        StructField("taken_at", TimestampType()),
        StructField("stats", StringType()),
    ]
)

TOPIC_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("partition_no", LongType()),
        StructField("record_offset", LongType()),
        StructField("record_key", StringType()),
        StructField("value", StringType()),
    ]
)

SCHEMAS = {
    "assets": ASSETS,
    "feed_symbols": FEED_SYMBOLS,
    "feed_messages": FEED_MESSAGES,
    "landed_ticks": LANDED_TICKS,
    "model_snapshots": MODEL_SNAPSHOTS,
    "container_stats": CONTAINER_STATS,
    "topic_deliveries": TOPIC_DELIVERIES,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema``; a missing path reads as empty."""
    use_utc(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty_like(spark, schema)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` (``<data_dir>/<name>.parquet``)."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])
