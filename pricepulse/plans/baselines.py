"""Baselines over time: in force when a tick was sent, of the minutes before it, of every trainer run; sensors by range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import chunk_filter, summaries, trailing
from pricepulse.operators.as_of import as_of_join
from pricepulse.plans.market import CANONICAL_TICKS_SQL, TICK_RECORDS_SQL
from pricepulse.plans.models import MODEL_ENTRIES_SQL
from pricepulse.runtime import scratch_path
from pricepulse.sources import models
from pricepulse.sources.landed import load_canonical, load_tick_records, scorable
from pricepulse.sources.tables import read_table


def point_in_time_filter(spark: SparkSession, data_dir: str, k: float = chunk_filter.SIGMA) -> DataFrame:
    """Each tick judged by the baseline in force when it was sent, so later models don't rewrite history.

    Ticks without a send time have no baseline and are kept if they have a price.
    """
    ticks = scorable(load_tick_records(spark, data_dir), need_price=False).select(
        "seq", "sensor_id", "price", "ts", F.col("ingested_at").alias("sent_at")
    )
    entries = models.snapshot_entries(read_table(spark, data_dir, "model_snapshots"))
    versions = models.model_from_entries(entries, "written_at")
    versions = versions.withColumn("model", F.struct("snapshot_id", "mean", "variance", "count"))
    # Ticks without a send time are only placed by their own time.
    judged = as_of_join(ticks, versions, "sensor_id", F.coalesce("sent_at", "ts"), "written_at", "snapshot_id", "model")
    judged = judged.withColumn("model", F.when(F.col("sent_at").isNotNull(), F.col("model")))
    m = F.col("model")
    verdict = chunk_filter.within_sigma(F.col("price"), m["count"], m["mean"], m["variance"], k)
    return judged.select("seq", "sensor_id", "sent_at", "model.snapshot_id", "model.mean", "model.variance", verdict.alias("kept"))


def trailing_tick_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick against its sensor's five minutes before it, which needs no trained model."""
    return trailing.trailing_baseline(scorable(load_canonical(spark, data_dir)))


def trainer_backfill(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The model of every five-minute trainer run of the whole history, from summaries kept in ``store``."""
    store = store or scratch_path(spark, "price-summaries")
    summaries.store_price_summaries(scorable(load_canonical(spark, data_dir), need_price=False), store, 0)
    return summaries.trainer_runs(spark, store)


def active_sensors_by_range(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """About how many sensors were active, and how many new, in the day, week and month up to each date."""
    store = store or scratch_path(spark, "sensor-sets")
    summaries.store_sensor_sets(scorable(load_canonical(spark, data_dir), need_price=False), store, 0)
    return summaries.active_sensors(spark, store)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

POINT_IN_TIME_FILTER_SQL = f"""
WITH e AS (
  SELECT sensor_id, written_at AT TIME ZONE 'UTC' AS since, max(snapshot_id) AS snapshot_id, arg_max(entry, snapshot_id) AS entry
  FROM ({MODEL_ENTRIES_SQL}) GROUP BY ALL),
v AS (
  SELECT sensor_id, since, snapshot_id, coalesce(TRY_CAST(entry ->> 'mean' AS DOUBLE), 0) AS mean,
         coalesce(TRY_CAST(entry ->> 'variance' AS DOUBLE),
                  TRY_CAST(entry ->> 'std_dev' AS DOUBLE) * TRY_CAST(entry ->> 'std_dev' AS DOUBLE), 0) AS variance,
         coalesce(TRY_CAST(TRY_CAST(entry ->> 'count' AS DOUBLE) AS BIGINT), 0) AS count
  FROM e)
SELECT t.seq, t.sensor_id, t.ingested_at AS sent_at, v.snapshot_id, v.mean, v.variance,
       CASE WHEN t.price IS NULL THEN false
            WHEN v.sensor_id IS NULL OR v.count < 10 OR v.variance <= 0 THEN true
            ELSE abs(t.price - v.mean) <= 3.5 * sqrt(v.variance) END AS kept
FROM ({TICK_RECORDS_SQL}) t ASOF LEFT JOIN v ON t.sensor_id = v.sensor_id AND t.ingested_at >= v.since
WHERE t.sensor_id IS NOT NULL AND t.ts IS NOT NULL
"""

TRAILING_TICK_BASELINE_SQL = f"""
WITH t AS (SELECT seq, sensor_id, price, epoch_us(ts) AS us FROM ({CANONICAL_TICKS_SQL})
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL),
w AS (SELECT seq, sensor_id, price, count(*) OVER s AS n, avg(price) OVER s AS mean,
             CASE WHEN min(price) OVER s = max(price) OVER s AND count(*) OVER s > 1 THEN 0
                  ELSE stddev_samp(price) OVER s END AS std_dev
      FROM t WINDOW s AS (PARTITION BY sensor_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, n, mean, std_dev, n < 10 OR std_dev = 0 OR abs(price - mean) <= 3.5 * std_dev AS kept FROM w
"""

TRAINER_BACKFILL_SQL = f"""
WITH t AS (SELECT sensor_id, ts, price, unnest([1, 2]) AS i FROM ({CANONICAL_TICKS_SQL})
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT time_bucket(INTERVAL 5 MINUTES, ts) + i * INTERVAL 5 MINUTES AS run_at, sensor_id, ts, price FROM t),
g AS (SELECT run_at FROM r GROUP BY run_at
      HAVING epoch(date_trunc('second', max(ts))) - epoch(date_trunc('second', min(ts))) >= 300)
SELECT run_at, sensor_id, coalesce(avg(price), 0) AS mean,
       CASE WHEN count(price) < 2 OR min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS std_dev, count(*) AS count
FROM r WHERE run_at IN (SELECT run_at FROM g) GROUP BY run_at, sensor_id
"""

# Exact numbers, which the sketches estimate.
ACTIVE_SENSORS_BY_RANGE_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(ts AS DATE) AS date, sensor_id FROM ({CANONICAL_TICKS_SQL})
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT sensor_id, min(date) AS first FROM d GROUP BY sensor_id),
r AS (SELECT date, unnest([1, 7, 30]) AS days FROM (SELECT DISTINCT date FROM d))
SELECT r.date, r.days, count(DISTINCT d.sensor_id) AS active,
       count(DISTINCT d.sensor_id) FILTER (WHERE f.first > r.date - CAST(r.days AS INTEGER)) AS fresh
FROM r JOIN d ON d.date <= r.date AND d.date > r.date - CAST(r.days AS INTEGER) JOIN f ON f.sensor_id = d.sensor_id
GROUP BY r.date, r.days
"""
