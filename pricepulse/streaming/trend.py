"""Continuously maintained one-minute average prices.

Event-time windows with a watermark: a minute's state is dropped once the
watermark (greatest event time seen minus the lateness allowance) passes it,
so state stays bounded however long the stream runs.  The query runs in
update mode; each micro-batch writes the minutes it changed, and readers take
each minute from the newest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pricepulse.streaming.sinks import latest_per_key, read_batches, with_trigger, write_batch

LATENESS = "10 minutes"

MINUTES = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("minute", TimestampType()),
        StructField("avg_price", DoubleType()),
        StructField("ticks", LongType()),
    ]
)


def minute_averages(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Watermarked per-sensor, per-minute average price and tick count."""
    scored = ticks.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    return (
        scored.withWatermark("ts", lateness)
        .groupBy("sensor_id", F.window("ts", "1 minute"))
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("ticks"))
        .select("sensor_id", F.col("window.start").alias("minute"), "avg_price", "ticks")
    )


def start_minute_trend(
    ticks: DataFrame, sink: str, checkpoint: str, interval: str | None = None, lateness: str = LATENESS
) -> StreamingQuery:
    """Run ``minute_averages`` over a tick stream into a per-batch sink."""

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = (
        minute_averages(ticks, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(land)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, interval).start()


def read_minute_trend(spark: SparkSession, sink: str) -> DataFrame:
    """The current value of every maintained minute."""
    return latest_per_key(read_batches(spark, sink, MINUTES), ["sensor_id", "minute"], ["avg_price", "ticks"])
