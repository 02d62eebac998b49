"""Serving views: latest prices, latency, trends, directory and the keyed table.

These are the read side of the speed path.  Each is an aggregate keyed by
sensor (and minute or hour), so Spark combines partial results map-side and
a hot sensor never gathers its raw ticks in one task.  Joins are against
one-row-per-sensor tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.numeric import exact_average
from pricepulse.functions.times import minute_label, utc_literal
from pricepulse.sources.landed import since

VIEW_AS_OF = "2026-03-31 12:00:00"
TREND_HOURS = 24
VIEWPORT_HOURS = 12
TREND_DIGITS = 2


def _names(assets: DataFrame) -> DataFrame:
    return assets.select("sensor_id", F.coalesce("name", F.lit("Unknown")).alias("name"))


def latest_prices(assets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Newest price per listed asset; status ONLINE if it has any tick."""
    newest = ticks.groupBy("sensor_id").agg(
        F.max_by(F.struct("price", "ts"), F.struct("ts", "seq")).alias("t")
    )
    j = _names(assets).join(newest, "sensor_id", "left")
    return j.select(
        "sensor_id",
        "name",
        F.col("t.price").alias("price"),
        F.col("t.ts").alias("ts"),
        F.when(F.col("t").isNotNull(), "ONLINE").otherwise("NO_DATA").alias("status"),
    )


def sensor_latency(assets: DataFrame, ticks: DataFrame, as_of: str = VIEW_AS_OF) -> DataFrame:
    """Milliseconds from each asset's newest tick to ``as_of`` (0 if negative or none)."""
    newest = ticks.groupBy("sensor_id").agg(F.max("ts").alias("last_ts"))
    micros = F.unix_micros(utc_literal(as_of)) - F.unix_micros(F.col("last_ts"))
    ms = F.round(micros.cast("decimal(30,3)") / 1000, 0)
    j = assets.select("sensor_id").join(newest, "sensor_id", "left")
    return j.select(
        "sensor_id", F.greatest(F.coalesce(ms, F.lit(0)), F.lit(0)).cast("bigint").alias("latency_ms")
    )


def minute_trend(ticks: DataFrame, as_of: str = VIEW_AS_OF, hours: int = TREND_HOURS) -> DataFrame:
    """Exact average price per sensor and minute since ``as_of - hours``."""
    start = utc_literal(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = since(ticks, start).withColumn("minute", F.date_trunc("minute", "ts"))
    agg = recent.groupBy("sensor_id", "minute").agg(exact_average(F.col("price"), TREND_DIGITS).alias("y"))
    return agg.select("sensor_id", "minute", minute_label(F.col("minute")).alias("x"), "y").orderBy(
        "sensor_id", "minute"
    )


def hourly_trend(ticks: DataFrame) -> DataFrame:
    """Exact average price and tick count per sensor and hour, whole history."""
    return (
        ticks.withColumn("hour", F.date_trunc("hour", "ts"))
        .groupBy("sensor_id", "hour")
        .agg(exact_average(F.col("price"), TREND_DIGITS).alias("y"), F.count(F.lit(1)).alias("ticks"))
    )


def trend_viewport(trend: DataFrame, hours: int = VIEWPORT_HOURS) -> DataFrame:
    """The 12-hour slice of each sensor's trend the chart shows.

    Under 12 hours of trend: [first, first + 12 h]; otherwise [last - 12 h, last].
    """
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    bounds = trend.groupBy("sensor_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    short = F.col("last") < F.col("first") + span
    lo = F.when(short, F.col("first")).otherwise(F.col("last") - span)
    hi = F.when(short, F.col("first") + span).otherwise(F.col("last"))
    j = trend.join(bounds, "sensor_id")
    return j.where((F.col("minute") >= lo) & (F.col("minute") <= hi)).select(*trend.columns)


def trend_vs_daily_mean(trend: DataFrame, metrics: DataFrame, as_of: str = VIEW_AS_OF) -> DataFrame:
    """Each trend point beside its sensor's daily mean for the ``as_of`` day."""
    day = metrics.where(F.col("date") == F.to_date(utc_literal(as_of))).select(
        "sensor_id", F.col("mean").alias("daily_mean")
    )
    return trend.join(day, "sensor_id", "left").select(
        "sensor_id", "minute", "y", "daily_mean", (F.col("y") - F.col("daily_mean")).alias("diff")
    )


def serving_upsert(accepted: DataFrame) -> DataFrame:
    """The keyed serving table: one row per (sensor, millisecond), highest seq wins."""
    keyed = accepted.withColumn("ts", F.date_trunc("millisecond", "ts"))
    return keyed.groupBy("sensor_id", "ts").agg(F.max_by(F.struct("price", "seq"), "seq").alias("w")).select(
        "sensor_id", "ts", F.col("w.price").alias("price"), F.col("w.seq").alias("seq")
    )


def sensor_directory(assets: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per asset with its name, ticker and symbol on each feed."""
    per_feed = symbols.groupBy("sensor_id").agg(
        F.min(F.when(F.col("feed") == "trade", F.col("symbol"))).alias("trade_symbol"),
        F.min(F.when(F.col("feed") == "spot", F.col("symbol"))).alias("spot_symbol"),
        F.min(F.when(F.col("feed") == "price_map", F.col("symbol"))).alias("price_map_symbol"),
    )
    return assets.join(per_feed, "sensor_id", "left").select(
        "sensor_id",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        "ticker",
        "trade_symbol",
        "spot_symbol",
        "price_map_symbol",
    )


def approx_active_sensors(ticks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sensors per UTC date and source (HyperLogLog++)."""
    return (
        ticks.groupBy(F.to_date("ts").alias("date"), "source")
        .agg(F.approx_count_distinct("sensor_id", rsd=rsd).cast("bigint").alias("sensors"))
    )
