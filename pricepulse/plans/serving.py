"""Serving and dashboard queries over the landed ticks and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import daily, indicators, serving
from pricepulse.plans.market import daily_metrics
from pricepulse.runtime import scratch_path
from pricepulse.sources import writes
from pricepulse.sources.landed import load_canonical, scorable
from pricepulse.sources.tables import read_table

READ_DAY = "2026-03-20"


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorable(load_canonical(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest price and online status per listed asset."""
    return serving.latest_prices(read_table(spark, data_dir, "assets"), _priced(spark, data_dir))


def sensor_latency(spark: SparkSession, data_dir: str, as_of: str = serving.VIEW_AS_OF) -> DataFrame:
    """Time since each asset's newest tick."""
    ticks = scorable(load_canonical(spark, data_dir), need_price=False)
    return serving.sensor_latency(read_table(spark, data_dir, "assets"), ticks, as_of)


def minute_trend(spark: SparkSession, data_dir: str, as_of: str = serving.VIEW_AS_OF) -> DataFrame:
    """Per-minute average price over the last 24 hours."""
    return serving.minute_trend(scorable(load_canonical(spark, data_dir, dated=True)), as_of)


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour average price and tick count over the whole history."""
    return serving.hourly_trend(_priced(spark, data_dir))


def trend_viewport(spark: SparkSession, data_dir: str, as_of: str = serving.VIEW_AS_OF) -> DataFrame:
    """The chart's 12-hour slice of each minute trend."""
    return serving.trend_viewport(minute_trend(spark, data_dir, as_of))


def trend_vs_daily_mean(spark: SparkSession, data_dir: str, as_of: str = serving.VIEW_AS_OF) -> DataFrame:
    """Minute trend beside the daily batch mean of the ``as_of`` day."""
    return serving.trend_vs_daily_mean(minute_trend(spark, data_dir, as_of), daily_metrics(spark, data_dir), as_of)


def sensor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset directory with feed symbols."""
    return serving.sensor_directory(read_table(spark, data_dir, "assets"), read_table(spark, data_dir, "feed_symbols"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active sensors per day and source."""
    return serving.approx_active_sensors(scorable(load_canonical(spark, data_dir), need_price=False))


def store_daily_metrics(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the daily metrics table at ``root``, one partition per date."""
    ticks = _priced(spark, data_dir).where(~F.col("is_calibration")).select("seq", "sensor_id", "ts", "price")
    metrics = daily.daily_metrics(indicators.with_indicators(ticks), keep_order_keys=True)
    writes.replace_dates(metrics, root)


def read_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    day: str = READ_DAY,
    sensor_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """One day's stored metrics, for all sensors or one; only that partition is read.

    Without ``root`` the table is first computed and stored under the
    checkpoint folder.
    """
    if root is None:
        root = scratch_path(spark, "daily")
        store_daily_metrics(spark, data_dir, root)
    stored = writes.read_dates(spark, root, daily_table_schema()).where(F.col("date") == F.lit(day).cast("date"))
    if sensor_id is not None:
        stored = stored.where(F.col("sensor_id") == sensor_id)
    return stored.select(*daily.DAILY_KEY, *daily.METRIC_COLUMNS)


def daily_table_schema():
    """Schema of the stored daily metrics table (date is the partition column)."""
    from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

    fields = [StructField("sensor_id", StringType())]
    for c in daily.METRIC_COLUMNS:
        fields.append(StructField(c, LongType() if c == "count" else DoubleType()))
    fields += [
        StructField("first_ts", TimestampType()),
        StructField("first_seq", LongType()),
        StructField("last_ts", TimestampType()),
        StructField("last_seq", LongType()),
        StructField("date", DateType()),
    ]
    return StructType(fields)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.
# Trend averages are computed exactly in integer units of 1e-10 and rounded
# half away from zero, matching the decimal average of the Spark plan.

_EXACT_AVG_2 = (
    "CAST((2 * sum(CAST(round(price * 1e10) AS HUGEINT)) + count(*) * 100000000)"
    " // (2 * count(*) * 100000000) AS DOUBLE) / 100"
)

LATEST_PRICES_SQL = """
WITH t AS (SELECT sensor_id, arg_max(price, (ts, seq)) AS price, max(ts) AS ts
           FROM ({canonical}) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
           GROUP BY sensor_id)
SELECT a.sensor_id, coalesce(a.name, 'Unknown') AS name, t.price, t.ts,
       CASE WHEN t.sensor_id IS NULL THEN 'NO_DATA' ELSE 'ONLINE' END AS status
FROM assets a LEFT JOIN t ON a.sensor_id = t.sensor_id
"""

SENSOR_LATENCY_SQL = """
WITH t AS (SELECT sensor_id, max(ts) AS last_ts FROM ({canonical})
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY sensor_id)
SELECT a.sensor_id,
       greatest(coalesce(CAST(round((epoch_us(TIMESTAMP '2026-03-31 12:00:00') - epoch_us(t.last_ts)) / 1000.0) AS BIGINT), 0), 0)
         AS latency_ms
FROM assets a LEFT JOIN t ON a.sensor_id = t.sensor_id
"""

MINUTE_TREND_SQL = f"""
SELECT sensor_id, date_trunc('minute', ts) AS minute,
       strftime(date_trunc('minute', ts), '%Y-%m-%dT%H:%M:00Z') AS x,
       {_EXACT_AVG_2} AS y
FROM ({{canonical}})
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
  AND ts >= TIMESTAMP '2026-03-31 12:00:00' - INTERVAL 24 HOURS
GROUP BY 1, 2
"""

HOURLY_TREND_SQL = f"""
SELECT sensor_id, date_trunc('hour', ts) AS hour, {_EXACT_AVG_2} AS y, count(*) AS ticks
FROM ({{canonical}})
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

TREND_VIEWPORT_SQL = f"""
WITH t AS ({MINUTE_TREND_SQL}),
b AS (SELECT sensor_id, min(minute) AS first, max(minute) AS last FROM t GROUP BY sensor_id)
SELECT t.sensor_id, t.minute, t.x, t.y FROM t JOIN b USING (sensor_id)
WHERE CASE WHEN b.last < b.first + INTERVAL 12 HOURS
           THEN t.minute BETWEEN b.first AND b.first + INTERVAL 12 HOURS
           ELSE t.minute BETWEEN b.last - INTERVAL 12 HOURS AND b.last END
"""

TREND_VS_DAILY_MEAN_SQL = f"""
WITH t AS ({MINUTE_TREND_SQL}),
d AS (SELECT sensor_id, mean FROM ({{daily}}) WHERE date = DATE '2026-03-31')
SELECT t.sensor_id, t.minute, t.y, d.mean AS daily_mean, t.y - d.mean AS diff
FROM t LEFT JOIN d ON t.sensor_id = d.sensor_id
"""

SENSOR_DIRECTORY_SQL = """
WITH s AS (SELECT sensor_id,
                  min(symbol) FILTER (WHERE feed = 'trade') AS trade_symbol,
                  min(symbol) FILTER (WHERE feed = 'spot') AS spot_symbol,
                  min(symbol) FILTER (WHERE feed = 'price_map') AS price_map_symbol
           FROM feed_symbols GROUP BY sensor_id)
SELECT a.sensor_id, coalesce(a.name, 'Unknown') AS name, a.ticker, s.trade_symbol, s.spot_symbol, s.price_map_symbol
FROM assets a LEFT JOIN s ON a.sensor_id = s.sensor_id
"""

READ_DAILY_METRICS_SQL = "SELECT * FROM ({daily}) WHERE date = DATE '2026-03-20'"


def reference_sql(name: str) -> str:
    """The reference SQL of a serving query, with shared parts filled in."""
    from pricepulse.plans.market import CANONICAL_TICKS_SQL, DAILY_METRICS_SQL

    parts = {"canonical": CANONICAL_TICKS_SQL, "daily": DAILY_METRICS_SQL}
    return {
        "latest_prices": LATEST_PRICES_SQL,
        "sensor_latency": SENSOR_LATENCY_SQL,
        "minute_trend": MINUTE_TREND_SQL,
        "hourly_trend": HOURLY_TREND_SQL,
        "trend_viewport": TREND_VIEWPORT_SQL,
        "trend_vs_daily_mean": TREND_VS_DAILY_MEAN_SQL,
        "sensor_directory": SENSOR_DIRECTORY_SQL,
        "read_daily_metrics": READ_DAILY_METRICS_SQL,
    }[name].format(**parts)
