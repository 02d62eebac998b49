"""Outlier-filter queries and the counters and archive fed by the filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import baseline, chunk_filter
from pricepulse.plans.market import CANONICAL_TICKS_SQL
from pricepulse.runtime import scratch_path
from pricepulse.sources import archive, models, writes
from pricepulse.sources.landed import load_canonical, load_tick_records

COUNTER_DAY = "2026-03-20"


def flag_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each tick cannot be scored, if it cannot."""
    return chunk_filter.flag_incomplete(load_canonical(spark, data_dir))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_canonical(spark, data_dir).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    )


def assign_chunks(spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE) -> DataFrame:
    """Per-sensor row numbers and chunk ids."""
    return chunk_filter.assign_chunks(_timed(spark, data_dir).select("seq", "sensor_id", "ts"), size).select(
        "seq", "sensor_id", "row_number", "chunk_id"
    )


def chunk_moments(spark: SparkSession, data_dir: str, size: int = chunk_filter.CHUNK_SIZE) -> DataFrame:
    """Count, mean and population variance of every chunk."""
    chunks = chunk_filter.assign_chunks(_timed(spark, data_dir).select("seq", "sensor_id", "ts", "price"), size)
    return baseline.chunk_moments(chunks)


def sigma_filter_fixed(spark: SparkSession, data_dir: str, k: float = chunk_filter.SIGMA) -> DataFrame:
    """Verdicts of the fixed-baseline sigma filter."""
    return chunk_filter.sigma_filter_fixed(_timed(spark, data_dir), models.load_current_model(spark, data_dir), k)


def verdicts(
    spark: SparkSession,
    data_dir: str,
    k: float = chunk_filter.SIGMA,
    size: int = chunk_filter.CHUNK_SIZE,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Adaptive filter verdicts with the judging and the following state."""
    return chunk_filter.adaptive_sigma_filter(
        _timed(spark, data_dir), models.load_current_model(spark, data_dir), k=k, size=size, extra=extra
    )


def adaptive_sigma_filter(
    spark: SparkSession, data_dir: str, k: float = chunk_filter.SIGMA, size: int = chunk_filter.CHUNK_SIZE
) -> DataFrame:
    """Adaptive chunked sigma filter seeded from the current model."""
    return verdicts(spark, data_dir, k, size).select("seq", "sensor_id", "chunk_id", "kept", "n", "m", "v")


def adaptive_model_update(
    spark: SparkSession,
    data_dir: str,
    k: float = chunk_filter.SIGMA,
    size: int = chunk_filter.CHUNK_SIZE,
    store: str | None = None,
) -> DataFrame:
    """The model after the adaptive filter; published as a new write."""
    seed = models.load_current_model(spark, data_dir)
    updated = chunk_filter.model_after_filter(verdicts(spark, data_dir, k, size), seed)
    return models.published(updated, store, "batch")


def _incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_canonical(spark, data_dir).where(F.col("sensor_id").isNull() | F.col("ts").isNull())


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and discarded counts per chunk, per sensor and overall."""
    return chunk_filter.filter_audit(verdicts(spark, data_dir), _incomplete(spark, data_dir))


def rejection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of rejected ticks: short ones are spikes, long ones a baseline that no longer fits."""
    return chunk_filter.rejection_episodes(verdicts(spark, data_dir, extra=("ts", "price")))


def daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, discarded and processed ticks per date."""
    judged = verdicts(spark, data_dir, extra=("ts", "is_calibration"))
    records = load_tick_records(spark, data_dir)
    incomplete = records.where(F.col("sensor_id").isNull() | F.col("ts").isNull())
    return chunk_filter.daily_counters(judged, incomplete)


def discard_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ticks ever discarded."""
    return daily_counters(spark, data_dir).agg(
        F.coalesce(F.sum("total_discarded"), F.lit(0)).cast("bigint").alias("total")
    )


def store_counters(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the daily counters to the table at ``root``, one partition per date."""
    writes.replace_dates(daily_counters(spark, data_dir), root)


def counters_for_day(
    spark: SparkSession, data_dir: str, day: str = COUNTER_DAY, root: str | None = None
) -> DataFrame:
    """One day's stored counters, zeros when the day is absent.

    Reads the counter table at ``root``; without one, the counters are first
    computed and stored under the checkpoint folder.
    """
    if root is None:
        root = scratch_path(spark, "counters")
        store_counters(spark, data_dir, root)
    stored = archive.read_counters(spark, root).where(F.col("date") == F.lit(day).cast("date"))
    wanted = spark.range(1).select(F.lit(day).cast("date").alias("date"))
    return wanted.join(stored, "date", "left").select(
        "date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_clean", "total_discarded", "total_processed")],
    )


def archive_clean_ticks(
    spark: SparkSession, data_dir: str, root: str | None = None, increment: int = 0
) -> DataFrame:
    """Append the kept ticks to the date-partitioned archive and read it back."""
    if root is None:
        root = scratch_path(spark, "archive")
    clean = verdicts(spark, data_dir, extra=("ts", "price", "source")).where("kept")
    archive.write_archive(clean, root, increment)
    return archive.read_archive(spark, root).select("date", "sensor_id", "ts", "price", "source")


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

FLAG_INCOMPLETE_SQL = """
SELECT seq, sensor_id,
       CASE WHEN sensor_id IS NULL THEN 'no_sensor' WHEN ts IS NULL THEN 'no_time'
            WHEN price IS NULL THEN 'no_price' END AS reason
FROM ({canonical})
"""

ASSIGN_CHUNKS_SQL = """
SELECT seq, sensor_id, rn AS row_number, (rn - 1) // 200 AS chunk_id
FROM (SELECT seq, sensor_id, price, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rn
      FROM ({canonical}) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL)
"""

CHUNK_MOMENTS_SQL = """
SELECT sensor_id, (rn - 1) // 200 AS chunk_id, count(*) AS rows, count(price) AS n,
       avg(price) AS mean, var_pop(price) AS var_pop
FROM (SELECT sensor_id, price, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rn
      FROM ({canonical}) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2
"""

SIGMA_FILTER_FIXED_SQL = """
SELECT t.seq, t.sensor_id, t.price,
       CASE WHEN t.price IS NULL THEN false
            WHEN m.sensor_id IS NULL OR m.count < 10 OR m.variance <= 0 THEN true
            ELSE abs(t.price - m.mean) <= 3.5 * sqrt(m.variance) END AS kept
FROM ({canonical}) t LEFT JOIN ({model}) m ON t.sensor_id = m.sensor_id
WHERE t.sensor_id IS NOT NULL AND t.ts IS NOT NULL
"""


def reference_sql(name: str) -> str:
    """The reference SQL of a filter query, with shared parts filled in."""
    from pricepulse.plans.market import TICK_RECORDS_SQL
    from pricepulse.plans.models import READ_CURRENT_MODEL_SQL

    parts = {"canonical": CANONICAL_TICKS_SQL, "model": READ_CURRENT_MODEL_SQL, "records": TICK_RECORDS_SQL}
    return {
        "flag_incomplete": FLAG_INCOMPLETE_SQL,
        "assign_chunks": ASSIGN_CHUNKS_SQL,
        "chunk_moments": CHUNK_MOMENTS_SQL,
        "sigma_filter_fixed": SIGMA_FILTER_FIXED_SQL,
        "adaptive_sigma_filter": ADAPTIVE_SIGMA_FILTER_SQL,
        "adaptive_model_update": ADAPTIVE_MODEL_UPDATE_SQL,
        "filter_audit": FILTER_AUDIT_SQL,
        "daily_counters": DAILY_COUNTERS_SQL,
        "discard_total": DISCARD_TOTAL_SQL,
        "counters_for_day": COUNTERS_FOR_DAY_SQL,
        "archive_clean_ticks": ARCHIVE_CLEAN_TICKS_SQL,
    }[name].format(**parts)


# The adaptive filter as a recursive query: one step per chunk and sensor, each
# step folding the chunk's kept prices (a filtered price list) into the state.
_ADAPTIVE_SQL = """
WITH RECURSIVE
model AS ({model}),
t AS (
  SELECT seq, sensor_id, ts, price, source, is_calibration,
         (row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) - 1) // 200 AS chunk_id
  FROM ({canonical}) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
chunks AS (
  SELECT sensor_id, chunk_id, coalesce(list(price) FILTER (WHERE price IS NOT NULL), []) AS prices
  FROM t GROUP BY sensor_id, chunk_id),
rec(sensor_id, chunk_id, n, m, v, n2, m2, v2) AS (
  SELECT sensor_id, chunk_id, n, m, v,
         CASE WHEN b = 0 THEN n ELSE n + b END,
         CASE WHEN b = 0 THEN m ELSE (m * n + mb * b) / (n + b) END,
         CASE WHEN b = 0 THEN v ELSE (v * n + vb * b + (mb - m) * (mb - m) * n * b / (n + b)) / (n + b) END
  FROM (
    SELECT *, len(kept) AS b, list_avg(kept) AS mb, list_var_pop(kept) AS vb FROM (
      SELECT c.sensor_id, c.chunk_id, coalesce(md.count, 0) AS n, coalesce(md.mean, 0.0) AS m,
             coalesce(md.variance, 0.0) AS v,
             CASE WHEN coalesce(md.count, 0) < 10 OR coalesce(md.variance, 0.0) <= 0 THEN c.prices
                  ELSE list_filter(c.prices, lambda x: abs(x - md.mean) <= 3.5 * sqrt(md.variance)) END AS kept
      FROM chunks c LEFT JOIN model md ON md.sensor_id = c.sensor_id
      WHERE c.chunk_id = 0))
  UNION ALL
  SELECT sensor_id, chunk_id, n, m, v,
         CASE WHEN b = 0 THEN n ELSE n + b END,
         CASE WHEN b = 0 THEN m ELSE (m * n + mb * b) / (n + b) END,
         CASE WHEN b = 0 THEN v ELSE (v * n + vb * b + (mb - m) * (mb - m) * n * b / (n + b)) / (n + b) END
  FROM (
    SELECT *, len(kept) AS b, list_avg(kept) AS mb, list_var_pop(kept) AS vb FROM (
      SELECT c.sensor_id, c.chunk_id, r.n2 AS n, r.m2 AS m, r.v2 AS v,
             CASE WHEN r.n2 < 10 OR r.v2 <= 0 THEN c.prices
                  ELSE list_filter(c.prices, lambda x: abs(x - r.m2) <= 3.5 * sqrt(r.v2)) END AS kept
      FROM rec r JOIN chunks c ON c.sensor_id = r.sensor_id AND c.chunk_id = r.chunk_id + 1))
),
verdicts AS (
  SELECT t.seq, t.sensor_id, t.chunk_id, t.ts, t.price, t.source, t.is_calibration,
         t.price IS NOT NULL AND (r.n < 10 OR r.v <= 0 OR abs(t.price - r.m) <= 3.5 * sqrt(r.v)) AS kept,
         r.n, r.m, r.v
  FROM t JOIN rec r ON r.sensor_id = t.sensor_id AND r.chunk_id = t.chunk_id),
incomplete AS (
  SELECT seq, coalesce(CAST(ts AS DATE), CAST(ingested_at AS DATE)) AS date
  FROM ({records}) WHERE sensor_id IS NULL OR ts IS NULL),
counters AS (
  SELECT date, count(*) FILTER (WHERE clean) AS total_clean, count(*) FILTER (WHERE discarded) AS total_discarded,
         count(*) FILTER (WHERE clean) + count(*) FILTER (WHERE discarded) AS total_processed
  FROM (SELECT CAST(ts AS DATE) AS date, kept AND NOT is_calibration AS clean, NOT kept AS discarded FROM verdicts
        UNION ALL SELECT date, false, true FROM incomplete)
  GROUP BY date)
"""

ADAPTIVE_SIGMA_FILTER_SQL = _ADAPTIVE_SQL + "SELECT seq, sensor_id, chunk_id, kept, n, m, v FROM verdicts"

ADAPTIVE_MODEL_UPDATE_SQL = _ADAPTIVE_SQL + """
, last AS (SELECT sensor_id, arg_max(n2, chunk_id) AS count, arg_max(m2, chunk_id) AS mean,
                  arg_max(v2, chunk_id) AS variance FROM rec GROUP BY sensor_id)
SELECT * FROM last
UNION ALL
SELECT sensor_id, count, mean, variance FROM model WHERE sensor_id NOT IN (SELECT sensor_id FROM last)
"""

FILTER_AUDIT_SQL = _ADAPTIVE_SQL + """
SELECT sensor_id, chunk_id, count(*) FILTER (WHERE kept) AS clean, count(*) FILTER (WHERE NOT kept) AS discarded
FROM verdicts GROUP BY sensor_id, chunk_id
UNION ALL
SELECT sensor_id, NULL, count(*) FILTER (WHERE kept), count(*) FILTER (WHERE NOT kept) FROM verdicts GROUP BY sensor_id
UNION ALL
SELECT NULL, NULL, count(*) FILTER (WHERE kept),
       count(*) FILTER (WHERE NOT kept) + (SELECT count(*) FROM incomplete) FROM verdicts
"""

DAILY_COUNTERS_SQL = _ADAPTIVE_SQL + "SELECT * FROM counters"

DISCARD_TOTAL_SQL = _ADAPTIVE_SQL + "SELECT coalesce(sum(total_discarded), 0) AS total FROM counters"

COUNTERS_FOR_DAY_SQL = _ADAPTIVE_SQL + """
SELECT DATE '2026-03-20' AS date, coalesce(max(total_clean), 0) AS total_clean,
       coalesce(max(total_discarded), 0) AS total_discarded, coalesce(max(total_processed), 0) AS total_processed
FROM counters WHERE date = DATE '2026-03-20'
"""

ARCHIVE_CLEAN_TICKS_SQL = _ADAPTIVE_SQL + """
SELECT CAST(ts AS DATE) AS date, sensor_id, ts, price, source FROM verdicts WHERE kept
"""


REJECTION_EPISODES_SQL = f"""
WITH verdicts AS ({reference_sql("adaptive_sigma_filter")}), ticks AS ({CANONICAL_TICKS_SQL}),
placed AS (
    SELECT v.*, t.ts, t.price, row_number() OVER w AS pos, count_if(kept) OVER w AS run
    FROM verdicts v JOIN ticks t USING (seq) WHERE t.price IS NOT NULL
    WINDOW w AS (PARTITION BY v.sensor_id ORDER BY t.ts, seq)
)
SELECT sensor_id, arg_min(seq, pos) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ticks,
    max(abs(price - m) / sqrt(v)) AS max_sigma,
    run = (SELECT max(run) FROM placed p WHERE p.sensor_id = r.sensor_id) AS open
FROM placed r WHERE NOT kept GROUP BY sensor_id, run
"""
