"""The producer as a stream: raw feed payloads in, keyed wire ticks out.

Each micro-batch is normalised with the batch operators.  Two pieces of
state cross micro-batch boundaries:

* redelivered messages: the ids of all published messages are kept by receive
  date.  A copy repeats the whole row, receive time included, so a batch reads
  only the ids of its own dates, and neither late messages nor late copies need
  a time limit;
* the consecutive-time rule for trades: the last trade of every sensor is
  kept in a small table (one row per sensor, written per batch) and placed
  in front of the next batch's trades.

A published tick is never recalled: a trade that arrives before an older one
with the same event time stays published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from pricepulse.operators import feeds
from pricepulse.sources import writes
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

SEEN = StructType([StructField("msg_id", LongType()), StructField("received_on", DateType())])

LAST_TRADE = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("msg_id", LongType()),
        StructField("ts", TimestampType()),
    ]
)

WIRE = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("symbol", StringType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)


def _publishable(batch: DataFrame, symbols: DataFrame, assets: DataFrame, previous: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wire ticks of one batch, and the new last trade per sensor."""
    mapped = feeds.map_feed_symbols(
        feeds.normalize_trades(batch), feeds.normalize_spot(batch), feeds.normalize_price_map(batch), symbols
    ).withColumn("_carry", F.lit(False))
    carried = previous.select(
        "msg_id",
        F.lit(None).cast("string").alias("symbol"),
        "ts",
        F.lit(None).cast("double").alias("price"),
        "received_at",
        F.lit("trade").alias("feed"),
        "sensor_id",
        F.lit(True).alias("_carry"),
    )
    trades = mapped.where(F.col("feed") == "trade").unionByName(carried)
    kept = feeds.dedup_consecutive_trades(trades).where(~F.col("_carry"))
    polled = mapped.where(F.col("feed") != "trade")
    ticks = feeds.feed_ticks(kept.unionByName(polled).drop("_carry"), assets, dedup=False)
    last = trades.groupBy("sensor_id").agg(
        F.max_by(F.struct("received_at", "msg_id", "ts"), F.struct("received_at", "msg_id")).alias("w")
    ).select("sensor_id", "w.received_at", "w.msg_id", "w.ts")
    return ticks, last


def start_feed_ingest(
    messages: DataFrame,
    symbols: DataFrame,
    assets: DataFrame,
    sink: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Stream feed messages to keyed wire messages (a Parquet sink, and Kafka if configured)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = writes.read_latest(spark, state, LAST_TRADE, before=batch_id)
        arrived = batch.withColumn("received_on", F.to_date("received_at"))
        dates = [r.received_on for r in arrived.select("received_on").distinct().collect()]
        seen = writes.read(spark, f"{state}-seen", SEEN, before=batch_id).where(F.col("received_on").isin(dates))
        fresh = arrived.join(seen.select("msg_id"), "msg_id", "left_anti")
        ticks, last = _publishable(fresh, symbols, assets, previous)
        ticks = ticks.persist()
        write_batch(ticks, sink, batch_id)
        if kafka_options is not None:
            wire = feeds.encode_wire_ticks(ticks).select("key", "value")
            writer = wire.write.format("kafka")
            for k, v in kafka_options.items():
                writer = writer.option(k, v)
            writer.save()
        write_batch(last, state, batch_id)
        writes.add(fresh.select("msg_id", "received_on").distinct(), f"{state}-seen", batch_id, by=["received_on"])
        ticks.unpersist()

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_published(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All published ticks."""
    return read_batches(spark, sink, schema).drop("batch_id")
