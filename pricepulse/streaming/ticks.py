"""Tick streams: decoding wire messages and landing them to files.

The wire is JSON text, one tick per message.  On a cluster the source is a
Kafka topic (``kafka_options``); the same code reads a folder of text files,
one message per line, which is how it is exercised without a broker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepulse.functions.json import whole_json
from pricepulse.functions.times import parse_utc
from pricepulse.sources.landed import WIRE_LINE, canonical_ticks, merge_copies
from pricepulse.sources.tables import LANDED_TICKS
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

# Landing flush thresholds: a landing file holds at most this many ticks, and
# a micro-batch is cut at least this often.
FLUSH_ROWS = 5_000
FLUSH_INTERVAL = "180 seconds"

LANDED_COLUMNS = [c for c in LANDED_TICKS.fieldNames() if c != "landed_file"]


def wire_messages(
    spark: SparkSession,
    source: str | None = None,
    kafka_options: dict[str, str] | None = None,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of raw wire messages as a ``value`` string column.

    With ``kafka_options`` (bootstrap servers and topic) it reads the topic
    from ``starting`` ("earliest" or "latest") offsets; otherwise it reads
    new text files under ``source``.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        return reader.load().select(F.col("value").cast("string").alias("value"))
    reader = spark.readStream.format("text")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
    return reader.load(source)


def decode(messages: DataFrame) -> DataFrame:
    """Typed wire ticks from JSON text; unknown fields ignored, bad JSON dropped."""
    parsed = messages.select(F.from_json(whole_json(F.col("value")), WIRE_LINE, {"mode": "PERMISSIVE"}).alias("m"))
    return parsed.select("m.*").where(F.col("seq").isNotNull())


def start_decode(
    messages: DataFrame, sink: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Decode a message stream into a checkpointed, per-batch Parquet sink."""

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = decode(messages).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_decoded(spark: SparkSession, sink: str) -> DataFrame:
    """Canonical ticks of everything decoded so far (one row per seq)."""
    lines = read_batches(spark, sink, WIRE_LINE).withColumn("landed_file", F.lit(None).cast("string"))
    return canonical_ticks(lines.select(*LANDED_TICKS.fieldNames()))


def tag_calibration(ticks: DataFrame, model_ready_at) -> DataFrame:
    """Set ``is_calibration``: TRUE before the first model write (or with none)."""
    sent = parse_utc(F.col("ingestion_time"))
    flag = F.when(model_ready_at.isNull(), True).otherwise(F.coalesce(sent < model_ready_at, F.lit(False)))
    return ticks.withColumn("is_calibration", flag)


def start_landing(
    messages: DataFrame,
    snapshots: Callable[[], DataFrame],
    landing: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    flush_rows: int = FLUSH_ROWS,
) -> StreamingQuery:
    """Land decoded ticks unfiltered as gzipped JSON-lines files, tagging calibration ticks.

    ``snapshots`` returns the model snapshot table; it is read at every
    micro-batch, so the first model write is noticed as soon as it lands.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        ready = snapshots().agg(F.min("written_at")).scalar()
        tagged = tag_calibration(batch.drop("is_calibration"), ready).select(*LANDED_COLUMNS)
        write_batch(tagged, landing, batch_id, fmt="json", max_records=flush_rows, compression="gzip")

    # Landed lines and wire-flagged calibration ticks of each micro-batch,
    # reported with its progress (``query.lastProgress["observedMetrics"]``);
    # summing them over progress events gives running totals.
    observed = decode(messages).observe(
        "landed",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("is_calibration"), F.lit(False))).alias("flagged_on_wire"),
    )
    writer = observed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed lines with the file each landed in (JSON lines, explicit schema)."""
    lines = read_batches(spark, landing, WIRE_LINE, fmt="json")
    return lines.withColumn("landed_file", F.input_file_name()).select(*LANDED_TICKS.fieldNames())


def landed_content(spark: SparkSession, landing: str) -> DataFrame:
    """The landed ticks, one row per seq, fields as landed."""
    return merge_copies(read_landing(spark, landing)).select(*LANDED_COLUMNS)
