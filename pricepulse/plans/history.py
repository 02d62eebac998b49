"""The batch layer over a whole history of increments, each job as one plan.

Increments depend on each other only through the model.  Its state passes from
chunk to chunk in a fold over chunk summaries, so a history of any length
needs no loop over increments: chunks are cut, and ticks judged, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import chunk_filter, daily, increments, indicators
from pricepulse.plans import filtering, speed
from pricepulse.runtime import kept, scratch_path
from pricepulse.sources import archive, models, writes
from pricepulse.sources.deliveries import first_deliveries, message_ticks
from pricepulse.sources.landed import file_increment, first_arrivals, scorable
from pricepulse.sources.tables import read_table


def _verdicts(
    ticks: DataFrame, model: DataFrame, size: int, order: tuple[str, ...] = ("ts", "seq"), extra: tuple[str, ...] = ()
) -> DataFrame:
    """Verdicts on ticks with an ``increment``, starting from ``model``."""
    columns = dict.fromkeys(("seq", "sensor_id", "increment", "price", *order, *extra))
    # Read by the fold and by the verdicts.
    chunks = kept(chunk_filter.increment_chunks(ticks.select(*columns), size, order), scratch_path(ticks.sparkSession, "chunks"))
    # '' sorts ahead of every date, so the model enters before the first increment.
    states = chunk_filter.chunk_states(chunks, model.withColumn("increment", F.lit("")))
    return chunk_filter.judged(chunks, states, extra=extra)


def adaptive_filter_by_increment(spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE) -> DataFrame:
    """Verdicts of the adaptive filter when each day's landed files are filtered in turn, the model carried over."""
    ticks = scorable(first_arrivals(read_table(spark, data_dir, "landed_ticks")), need_price=False)
    judged = _verdicts(ticks, models.load_current_model(spark, data_dir), size)
    return judged.select("seq", "sensor_id", "increment", "chunk_id", "kept", "n", "m", "v")


def model_per_increment(
    spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE, store: str | None = None
) -> DataFrame:
    """Publish the model as each increment leaves it, with the baselines written while the batch layer ran.

    The batch layer starts without a model and takes up each write ahead of
    the first increment after the day it was written.
    """
    landed = read_table(spark, data_dir, "landed_ticks")
    every = increments.all_increments(landed.select(file_increment().alias("increment")))
    baselines = increments.baselines_taken_up(read_table(spark, data_dir, "model_snapshots"), every)
    ticks = scorable(first_arrivals(landed), need_price=False).select("seq", "sensor_id", "increment", "ts", "price")
    chunks = chunk_filter.increment_chunks(ticks, size)
    model = increments.model_by_increment(chunk_filter.chunk_states(chunks, baselines), baselines, every)
    return kept(model, store or scratch_path(spark, "published-models"))


def daily_table_after_increments(
    spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE, store: str | None = None
) -> DataFrame:
    """Rebuild the batch layer's stores from all increments and return its daily table.

    Writes the verdicts, the clean ticks, the counters and the daily table
    under ``store``, each by date.
    """
    store = store or scratch_path(spark, "rebuilt-days")
    records = first_arrivals(read_table(spark, data_dir, "landed_ticks"))
    carried = ("ts", "price", "source", "is_calibration")
    model = models.load_current_model(spark, data_dir)
    verdicts = kept(_verdicts(scorable(records, need_price=False), model, size, extra=carried), f"{store}/verdicts")
    archive.write_archive(verdicts.where("kept"), f"{store}/archive", 0)
    incomplete = records.where(F.col("sensor_id").isNull() | F.col("ts").isNull())
    writes.replace_dates(chunk_filter.daily_counters(verdicts, incomplete), f"{store}/counters")

    market = verdicts.where("kept and not is_calibration").select("seq", "sensor_id", "increment", "ts", "price")
    series = market.withColumn("_series", F.struct("sensor_id", "increment"))
    metrics = daily.daily_metrics(indicators.with_indicators(series, key="_series"), keep_order_keys=True, by=("increment",))
    table = daily.merge_increments(metrics)
    writes.replace_dates(table, f"{store}/daily")
    return writes.read_dates(spark, f"{store}/daily", table.schema).select(*daily.DAILY_KEY, *daily.METRIC_COLUMNS)


def redelivered_across_increments(spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE) -> DataFrame:
    """Daily filter result over the tick topic, each message counted on the day of its first delivery only."""
    messages = first_deliveries(read_table(spark, data_dir, "topic_deliveries"))
    ticks = message_ticks(messages.withColumn("increment", F.date_format("delivered_at", "yyyyMMdd")))
    ticks = scorable(ticks.withColumnRenamed("record_offset", "seq"), need_price=False)
    model = models.load_current_model(spark, data_dir)
    judged = _verdicts(ticks, model, size, order=("ts", "partition_no", "seq"), extra=("ts", "price"))
    price = F.when(F.col("kept"), F.col("price"))
    return judged.groupBy(F.to_date("ts").alias("date"), "sensor_id").agg(
        F.count_if("kept").alias("clean"),
        F.count_if(~F.col("kept")).alias("discarded"),
        F.avg(price).alias("mean"),
        F.min(price).alias("min"),
        F.max(price).alias("max"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How far each sensor-day's served prices were off, by the batch filter's verdicts.

    Writes the serving table without the rejected ticks under ``store``.
    """
    store = store or scratch_path(spark, "reconciled")
    verdicts = filtering.verdicts(spark, data_dir).select("seq", "kept")
    served = kept(speed.serving_upsert(spark, data_dir).join(verdicts, "seq"), f"{store}/judged")
    served.where("kept").drop("kept").write.parquet(f"{store}/serving")
    return served.groupBy(F.to_date("ts").alias("date"), "sensor_id").agg(
        F.count(F.lit(1)).alias("served"),
        F.count_if(~F.col("kept")).alias("rejected"),
        F.avg("price").alias("served_mean"),
        F.avg(F.when(F.col("kept"), F.col("price"))).alias("corrected_mean"),
    )
