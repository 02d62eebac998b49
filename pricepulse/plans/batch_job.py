"""The batch layer: one increment of landed ticks through filter, model, metrics, archive and counters.

Store layout under ``store`` (see ``sources.writes``), with one write for each increment::

    models/     the whole model after the increment
    daily/      daily metrics of the dates it touched, with first/last order keys for merging
    counters/   clean, discarded and processed totals of these dates
    archive/    its clean ticks by date
    seen/       the seqs it processed, by send date
    applied/    its commit marker
    verdicts/   what the filter said, staged once for all of the above

An increment reads only what earlier ones wrote and never changes it.  After a
failure it can therefore be run again: it derives the same rows, and writes
that had finished stay.  An increment with a commit marker is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from pricepulse.functions.times import parse_utc, utc_literal
from pricepulse.operators import chunk_filter, daily, indicators
from pricepulse.plans.serving import daily_table_schema
from pricepulse.runtime import checkpoint_root, kept, scratch_path
from pricepulse.sources import archive, models, writes
from pricepulse.sources.landed import WIRE_LINE, tick_records
from pricepulse.sources.tables import LANDED_TICKS, read_table
from pricepulse.streaming.sinks import with_trigger

JOB_SPLIT = "2026-03-16 00:00:00"
SEEN = StructType([StructField("seq", LongType()), StructField("sent_on", DateType())])


def seed_model(spark: SparkSession, store: str, base: DataFrame | None, increment: int) -> DataFrame:
    """The model before ``increment``: what the increment before it left, and base snapshots written since."""
    entries = models.as_entries(writes.read_latest(spark, f"{store}/models", models.ENTRY_ROWS, before=increment))
    if base is not None:
        entries = models.snapshot_entries(base).unionByName(entries)
    return models.model_from_entries(models.latest_entries(entries))


def run_increment(
    spark: SparkSession,
    landed: DataFrame,
    store: str,
    increment: int,
    base_snapshots: DataFrame | None = None,
    k: float = chunk_filter.SIGMA,
    size: int = chunk_filter.CHUNK_SIZE,
) -> bool:
    """Apply one increment of landed lines to the store; False if already applied.

    Messages that any earlier increment processed are skipped, however late a
    copy lands: a copy repeats its send time, so only the processed messages of
    the send dates in this increment are read.
    """
    store = store.rstrip("/")
    if str(int(increment)) in writes.finished(spark, f"{store}/applied"):
        return False
    sent_on = F.coalesce(F.to_date("ingested_at"), F.lit("1970-01-01").cast("date"))
    arrived = tick_records(landed).withColumn("sent_on", sent_on)
    dates = [r.sent_on for r in arrived.select("sent_on").distinct().collect()]
    seen = writes.read(spark, f"{store}/seen", SEEN, before=increment).where(F.col("sent_on").isin(dates))
    records = arrived.join(seen.select("seq"), "seq", "left_anti")
    seed = seed_model(spark, store, base_snapshots, increment)

    timed = records.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    carried = ("ts", "price", "source", "is_calibration")
    judged = chunk_filter.adaptive_sigma_filter(timed, seed, k=k, size=size, extra=carried)
    verdicts = kept(judged, f"{store}/verdicts/increment={int(increment)}-{uuid.uuid4().hex[:12]}")

    updated = chunk_filter.model_after_filter(verdicts, seed).withColumn("std_dev", F.sqrt("variance"))
    models.append_snapshot(spark, f"{store}/models", updated, writer="batch", increment=increment)

    clean = verdicts.where("kept")
    archive.write_archive(clean, f"{store}/archive", increment)

    market = clean.where(~F.col("is_calibration")).select("seq", "sensor_id", "ts", "price")
    new_daily = daily.daily_metrics(indicators.with_indicators(market), keep_order_keys=True)
    touched = market.select(F.to_date("ts").alias("date")).distinct()
    table = writes.read_dates(spark, f"{store}/daily", daily_table_schema(), before=increment)
    old_daily = table.join(touched, "date", "left_semi")
    writes.replace_dates(daily.merge_daily(old_daily, new_daily), f"{store}/daily", increment)

    incomplete = records.where(F.col("sensor_id").isNull() | F.col("ts").isNull())
    counts = chunk_filter.daily_counters(verdicts, incomplete)
    stored = writes.read_dates(spark, f"{store}/counters", archive.COUNTERS, before=increment)
    old_counts = stored.join(counts.select("date"), "date", "left_semi")
    summed = (
        counts.unionByName(old_counts.select(*counts.columns))
        .groupBy("date")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("total_clean", "total_discarded", "total_processed")])
    )
    writes.replace_dates(summed, f"{store}/counters", increment)

    writes.add(records.select("seq", "sent_on").repartition("sent_on"), f"{store}/seen", increment, by=["sent_on"])
    writes.add(spark.range(1), f"{store}/applied", increment)
    return True


def read_daily_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily metrics with the public columns."""
    table = writes.read_dates(spark, f"{store.rstrip('/')}/daily", daily_table_schema())
    return table.select(*daily.DAILY_KEY, *daily.METRIC_COLUMNS)


def start_batch_layer(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    base_snapshots: Callable[[], DataFrame] | DataFrame | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Consume landed JSON-lines files exactly once, one increment per micro-batch.

    The file source records processed files in the checkpoint, so a restart
    neither skips nor repeats a file, and nothing is deleted.  A function for
    ``base_snapshots`` is called at every increment, so baselines written while
    the job runs are taken up.
    """
    reader = spark.readStream.schema(WIRE_LINE).option("mode", "PERMISSIVE")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    lines = reader.json(landing).withColumn("landed_file", F.input_file_name()).select(*LANDED_TICKS.fieldNames())

    def apply(batch: DataFrame, batch_id: int) -> None:
        base = base_snapshots() if callable(base_snapshots) else base_snapshots
        run_increment(batch.sparkSession, batch, store, batch_id, base)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def batch_increment_job(spark: SparkSession, data_dir: str, split_at: str = JOB_SPLIT, store: str | None = None) -> DataFrame:
    """Run the batch layer over the landed ticks as two increments and return the daily table.

    Lines sent before ``split_at`` form the first increment, the rest the
    second; the model starts from the stored snapshots.
    """
    checkpoint_root(spark)
    store = store or scratch_path(spark, "batch-layer")
    landed = read_table(spark, data_dir, "landed_ticks")
    snaps = read_table(spark, data_dir, "model_snapshots")
    first = F.coalesce(parse_utc(F.col("ingestion_time")) < utc_literal(split_at), F.lit(True))
    run_increment(spark, landed.where(first), store, 0, snaps)
    run_increment(spark, landed.where(~first), store, 1, snaps)
    return read_daily_table(spark, store)
