"""Running totals of the tick topic's intake, exact under late redeliveries and restarts.

Each micro-batch leaves its delivery counts by day and one narrow row for each
message it held, under its own batch id, so a repeated batch counts once.
Totals merge these rows: a message belongs to its first delivery, whichever
batch brought that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampType

from pricepulse.sources.deliveries import MESSAGE
from pricepulse.sources.models import body_entries
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

DELIVERIES = StructType([StructField("date", DateType()), StructField("deliveries", LongType())])
MESSAGES = StructType(
    [*[StructField(c, LongType()) for c in MESSAGE], StructField("first_at", TimestampType()), StructField("unreadable", BooleanType())]
)


def start_intake_totals(deliveries: DataFrame, sink: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Count a stream of deliveries (partition_no, record_offset, delivered_at, value) into ``sink``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy(F.to_date("delivered_at").alias("date")).agg(F.count(F.lit(1)).alias("deliveries"))
        write_batch(daily, f"{sink}/deliveries", batch_id)
        read = batch.select(*MESSAGE, "delivered_at", body_entries(F.col("value")).isNull().alias("unreadable"))
        messages = read.groupBy(*MESSAGE).agg(F.min("delivered_at").alias("first_at"), F.max("unreadable").alias("unreadable"))
        write_batch(messages, f"{sink}/messages", batch_id)

    writer = deliveries.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def intake_totals(spark: SparkSession, sink: str, snapshots: DataFrame) -> DataFrame:
    """Deliveries, messages, calibration, normal and unreadable messages from the start to the end of each day.

    Messages first delivered before the first model write are calibration; all are if there is none.
    """
    ready = snapshots.agg(F.min("written_at")).scalar()
    messages = read_batches(spark, f"{sink}/messages", MESSAGES).groupBy(*MESSAGE).agg(
        F.min("first_at").alias("first_at"), F.max("unreadable").alias("unreadable")
    )
    first_seen = messages.withColumn("calibration", F.coalesce(F.col("first_at") < ready, F.lit(True)))
    by_day = first_seen.groupBy(F.to_date("first_at").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("calibration").alias("calibration"), F.count_if("unreadable").alias("unreadable")
    )
    days = read_batches(spark, f"{sink}/deliveries", DELIVERIES).groupBy("date").agg(F.sum("deliveries").alias("deliveries"))
    # One row a day, so a single ordered window is small at any volume.
    so_far = Window.orderBy("date")
    totals = days.join(by_day, "date", "left").select(
        "date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("deliveries", "messages", "calibration", "unreadable")]
    )
    return totals.select("date", "deliveries", "messages", "calibration", (F.col("messages") - F.col("calibration")).alias("normal"), "unreadable")
