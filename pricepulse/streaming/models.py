"""Model writes as a stream: noticing new snapshots and the sensors they seed.

The batch form (``model_refresh``) answers the same question over the whole
snapshot table.  The streaming form keeps the set of already-seeded sensors
as a small table (one row per sensor, written per micro-batch), so each new
write is compared only with what earlier batches saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pricepulse.sources import writes
from pricepulse.sources.models import valid_writes
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

REFRESHES = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("written_at", TimestampType()),
        StructField("sensors", LongType()),
        StructField("seeded", LongType()),
    ]
)

SEEDED = StructType([StructField("sensor_id", StringType())])


def _writes(snapshots: DataFrame) -> DataFrame:
    return valid_writes(snapshots).select("snapshot_id", "written_at", "_entries")


def _refresh(writes: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-write counts and the sensors first seen here, given earlier sensors."""
    sensors = writes.select("snapshot_id", "written_at", F.explode(F.map_keys("_entries")).alias("sensor_id"))
    fresh = sensors.join(earlier.select("sensor_id"), "sensor_id", "left_anti")
    first = fresh.groupBy("sensor_id").agg(F.min(F.struct("written_at", "snapshot_id")).alias("w"))
    seeded = first.groupBy(F.col("w.snapshot_id").alias("snapshot_id")).agg(F.count(F.lit(1)).alias("seeded"))
    out = (
        writes.select("snapshot_id", "written_at", F.size("_entries").cast("bigint").alias("sensors"))
        .join(seeded, "snapshot_id", "left")
        .select("snapshot_id", "written_at", "sensors", F.coalesce("seeded", F.lit(0)).cast("bigint").alias("seeded"))
    )
    return out, first.select("sensor_id")


def model_refresh(snapshots: DataFrame) -> DataFrame:
    """Per valid write in (written_at, snapshot_id) order: sensors and newly seeded sensors."""
    spark = snapshots.sparkSession
    out, _ = _refresh(_writes(snapshots), spark.createDataFrame([], SEEDED))
    return out


def start_model_refresh(
    snapshots: DataFrame, sink: str, seen: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Stream model writes; record per write how many sensors it seeds."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = writes.read_latest(spark, seen, SEEDED, before=batch_id)
        out, first = _refresh(_writes(batch), earlier)
        write_batch(out, sink, batch_id)
        write_batch(earlier.unionByName(first), seen, batch_id)

    writer = snapshots.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_refreshes(spark: SparkSession, sink: str) -> DataFrame:
    """Every processed model write with its counts."""
    return read_batches(spark, sink, REFRESHES).drop("batch_id")
