"""Idempotent micro-batch sinks and the triggers the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pricepulse.sources import writes


def write_batch(
    df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", max_records: int | None = None, **options: str
) -> None:
    """Write one micro-batch, unless an earlier attempt at it has finished."""
    writes.add(df, root, int(batch_id), fmt=fmt, **options, **({"maxRecordsPerFile": int(max_records)} if max_records else {}))


def read_batches(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All micro-batches of a sink with their ``batch_id``; empty if none yet."""
    return writes.read(spark, root, schema, fmt)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval`` like "180 seconds" runs continuously; None drains what is available and stops."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def latest_per_key(batches: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """For each key, the columns from the newest micro-batch that wrote it."""
    picked = batches.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_v"))
    return picked.select(*key, *[F.col("_v." + c).alias(c) for c in columns])
