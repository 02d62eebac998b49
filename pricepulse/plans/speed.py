"""Speed-path queries: EMA scoring, routing, held ticks and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import ema
from pricepulse.operators.serving import serving_upsert as upsert_rows
from pricepulse.sources import models
from pricepulse.sources.landed import load_canonical, load_tick_records, scorable
from pricepulse.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.current_entries(read_table(spark, data_dir, "model_snapshots"))


def seed_ema_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA state seeded from the current model entries."""
    return ema.seed_ema_state(_entries(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str, k: float, bounds: str, extra: tuple[str, ...] = ()) -> DataFrame:
    ticks = scorable(load_canonical(spark, data_dir))
    return ema.ema_scores(ticks, seed_ema_state(spark, data_dir), k=k, bounds=bounds, extra=extra)


def ema_anomaly_filter(spark: SparkSession, data_dir: str, k: float = ema.SIGMA) -> DataFrame:
    """EMA scores tested against the bounds after each tick."""
    return _scores(spark, data_dir, k, "posterior")


def ema_anomaly_filter_prior(spark: SparkSession, data_dir: str, k: float = ema.SIGMA) -> DataFrame:
    """EMA scores tested against the bounds before each tick."""
    return _scores(spark, data_dir, k, "prior")


def route_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """'score' for modelled sensors, 'hold' for the rest."""
    return ema.route_by_model(load_canonical(spark, data_dir), models.load_current_model(spark, data_dir))


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced ticks of sensors without a model entry (the 'hold' route)."""
    ticks = load_canonical(spark, data_dir).where(F.col("sensor_id").isNotNull() & F.col("price").isNotNull())
    return ema.unmodelled(ticks, models.load_current_model(spark, data_dir)).select("seq", "sensor_id", "price")


def cap_held_ticks(spark: SparkSession, data_dir: str, limit: int = ema.HELD_LIMIT) -> DataFrame:
    """The first ``limit`` arrivals of each sensor waiting for a model."""
    return ema.cap_held_ticks(_held(spark, data_dir), limit)


def acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, filtered and held tick counts and the acceptance rate."""
    return ema.acceptance_rate(ema_anomaly_filter(spark, data_dir), cap_held_ticks(spark, data_dir))


def calibration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks sent at or after the first valid model write."""
    writes = models.valid_writes(read_table(spark, data_dir, "model_snapshots"))
    ready = writes.agg(F.min("written_at")).scalar()
    records = load_tick_records(spark, data_dir)
    return records.where(F.col("ingested_at") >= ready).select("seq", "sensor_id", "ts", "price")


def hold_and_replay(spark: SparkSession, data_dir: str, limit: int = ema.HELD_LIMIT, k: float = ema.SIGMA) -> DataFrame:
    """Score ticks in arrival order, holding those that arrive before their seed."""
    records = load_tick_records(spark, data_dir)
    snaps = read_table(spark, data_dir, "model_snapshots")
    return ema.hold_and_replay(records, snaps, limit=limit, k=k).select(
        "seq", "sensor_id", "replayed", "mean", "variance", "count", "accepted"
    )


def serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after upserting every accepted tick."""
    accepted = _scores(spark, data_dir, ema.SIGMA, "posterior", extra=("ts",)).where("accepted")
    return upsert_rows(accepted)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

SEED_EMA_STATE_SQL = """
SELECT sensor_id,
       coalesce(TRY_CAST(entry ->> 'mean' AS DOUBLE), 0) AS mean,
       CASE WHEN TRY_CAST(entry ->> 'std_dev' AS DOUBLE) IS NULL OR TRY_CAST(entry ->> 'std_dev' AS DOUBLE) = 0
            THEN 1000000.0
            ELSE TRY_CAST(entry ->> 'std_dev' AS DOUBLE) * TRY_CAST(entry ->> 'std_dev' AS DOUBLE) END AS variance,
       coalesce(TRY_CAST(TRY_CAST(entry ->> 'count' AS DOUBLE) AS BIGINT), 100) AS count
FROM ({entries})
"""

ROUTE_BY_MODEL_SQL = """
SELECT seq, sensor_id,
       CASE WHEN sensor_id IN (SELECT sensor_id FROM ({model})) THEN 'score' ELSE 'hold' END AS route
FROM ({canonical}) WHERE sensor_id IS NOT NULL
"""

CAP_HELD_TICKS_SQL = """
SELECT seq, sensor_id, arrival_rank, price FROM (
  SELECT seq, sensor_id, price, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS arrival_rank
  FROM ({canonical})
  WHERE sensor_id IS NOT NULL AND price IS NOT NULL
    AND sensor_id NOT IN (SELECT sensor_id FROM ({model})))
WHERE arrival_rank <= 1000
"""

CALIBRATION_GATE_SQL = """
SELECT seq, sensor_id, ts, price FROM ({records})
WHERE ingested_at >= (SELECT min(written_at AT TIME ZONE 'UTC') FROM model_snapshots
                      WHERE json_valid(body) AND json_type(body) = 'OBJECT')
"""


def reference_sql(name: str) -> str:
    """The reference SQL of a speed-path query, with shared parts filled in."""
    from pricepulse.plans.market import CANONICAL_TICKS_SQL, TICK_RECORDS_SQL
    from pricepulse.plans.models import CURRENT_ENTRIES_SQL, READ_CURRENT_MODEL_SQL

    parts = {
        "canonical": CANONICAL_TICKS_SQL,
        "records": TICK_RECORDS_SQL,
        "model": READ_CURRENT_MODEL_SQL,
        "entries": CURRENT_ENTRIES_SQL,
    }
    parts["seeds"] = SEED_EMA_STATE_SQL.format(**parts)
    parts["held"] = CAP_HELD_TICKS_SQL.format(**parts)
    if name == "hold_and_replay":
        from pricepulse.plans.models import MODEL_ENTRIES_SQL

        seeds = _FIRST_SEEDS_SQL.format(entries=MODEL_ENTRIES_SQL)
        ticks = _HOLD_TICKS_SQL.format(records=parts["records"], seeds=seeds)
        return HOLD_AND_REPLAY_SQL.format(seeds=seeds, ticks=ticks)
    parts["ticks"] = _EMA_TICKS_SQL.format(**parts)
    return {
        "seed_ema_state": SEED_EMA_STATE_SQL,
        "route_by_model": ROUTE_BY_MODEL_SQL,
        "cap_held_ticks": CAP_HELD_TICKS_SQL,
        "calibration_gate": CALIBRATION_GATE_SQL,
        "ema_anomaly_filter": EMA_ANOMALY_FILTER_SQL,
        "ema_anomaly_filter_prior": EMA_ANOMALY_FILTER_PRIOR_SQL,
        "serving_upsert": SERVING_UPSERT_SQL,
        "acceptance_rate": ACCEPTANCE_RATE_SQL,
    }[name].format(**parts)


# The EMA recurrence as a recursive query: one step per tick and sensor.
# {seeds} gives each sensor's starting state; {ticks} the scored ticks with
# their position rn in scoring order (and whether they were held).
_EMA_TICKS_SQL = """
SELECT c.seq, c.sensor_id, c.price, false AS replayed,
       row_number() OVER (PARTITION BY c.sensor_id ORDER BY c.ts, c.seq) AS rn
FROM ({canonical}) c JOIN ({seeds}) s ON s.sensor_id = c.sensor_id
WHERE c.sensor_id IS NOT NULL AND c.ts IS NOT NULL AND c.price IS NOT NULL
"""

_EMA_SQL = """
WITH RECURSIVE
seeds AS ({seeds}),
t AS ({ticks}),
steps AS (
  SELECT t.sensor_id, t.rn, t.seq, t.price, t.replayed, s.mean AS pm, s.variance AS pv, s.count AS pn
  FROM t JOIN seeds s ON s.sensor_id = t.sensor_id WHERE t.rn = 1
),
rec(sensor_id, rn, seq, price, replayed, pm, pv, pn, m, v, n) AS (
  SELECT sensor_id, rn, seq, price, replayed, pm, pv, pn,
         a * price + (1 - a) * pm,
         greatest((1 - a) * (pv + a * (price - pm) * (price - pm)), 0.0001),
         pn + 1
  FROM (SELECT *, CASE WHEN pn > 20 THEN 0.1 ELSE 0.5 END AS a FROM steps)
  UNION ALL
  SELECT sensor_id, rn, seq, price, replayed, pm, pv, pn,
         a * price + (1 - a) * pm,
         greatest((1 - a) * (pv + a * (price - pm) * (price - pm)), 0.0001),
         pn + 1
  FROM (SELECT t.sensor_id, t.rn, t.seq, t.price, t.replayed, r.m AS pm, r.v AS pv, r.n AS pn,
               CASE WHEN r.n > 20 THEN 0.1 ELSE 0.5 END AS a
        FROM rec r JOIN t ON t.sensor_id = r.sensor_id AND t.rn = r.rn + 1)
)
"""

# Seeds for hold-and-replay: the entry of the earliest valid write holding each sensor.
_FIRST_SEEDS_SQL = """
SELECT sensor_id,
       coalesce(TRY_CAST(entry ->> 'mean' AS DOUBLE), 0) AS mean,
       CASE WHEN TRY_CAST(entry ->> 'std_dev' AS DOUBLE) IS NULL OR TRY_CAST(entry ->> 'std_dev' AS DOUBLE) = 0
            THEN 1000000.0
            ELSE TRY_CAST(entry ->> 'std_dev' AS DOUBLE) * TRY_CAST(entry ->> 'std_dev' AS DOUBLE) END AS variance,
       coalesce(TRY_CAST(TRY_CAST(entry ->> 'count' AS DOUBLE) AS BIGINT), 100) AS count,
       seeded_at
FROM (SELECT sensor_id, arg_min(entry, (written_at, snapshot_id)) AS entry,
             min(written_at AT TIME ZONE 'UTC') AS seeded_at
      FROM ({entries}) GROUP BY sensor_id)
"""

# Held ticks (sent before the seed; first 1,000 by seq) first, then later ticks, each by seq.
_HOLD_TICKS_SQL = """
WITH x AS (
  SELECT r.seq, r.sensor_id, r.price, coalesce(r.ingested_at < s.seeded_at, false) AS replayed
  FROM ({records}) r JOIN ({seeds}) s ON s.sensor_id = r.sensor_id
  WHERE r.sensor_id IS NOT NULL AND r.ts IS NOT NULL AND r.price IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM x WHERE replayed)
  WHERE k <= 1000
  UNION ALL SELECT *, 0 AS k FROM x WHERE NOT replayed)
SELECT seq, sensor_id, price, replayed,
       row_number() OVER (PARTITION BY sensor_id ORDER BY CASE WHEN replayed THEN 0 ELSE 1 END, seq) AS rn
FROM kept
"""

HOLD_AND_REPLAY_SQL = _EMA_SQL + """
SELECT seq, sensor_id, replayed, m AS mean, v AS variance, n AS count,
       m - 3.5 * sqrt(v) <= price AND price <= m + 3.5 * sqrt(v) AS accepted
FROM rec
"""

EMA_ANOMALY_FILTER_SQL = _EMA_SQL + """
SELECT seq, sensor_id, price, m AS mean, v AS variance, n AS count,
       m - 3.5 * sqrt(v) AS lower, m + 3.5 * sqrt(v) AS upper,
       m - 3.5 * sqrt(v) <= price AND price <= m + 3.5 * sqrt(v) AS accepted
FROM rec
"""

EMA_ANOMALY_FILTER_PRIOR_SQL = _EMA_SQL + """
SELECT seq, sensor_id, price, m AS mean, v AS variance, n AS count,
       pm - 3.5 * sqrt(pv) AS lower, pm + 3.5 * sqrt(pv) AS upper,
       pm - 3.5 * sqrt(pv) <= price AND price <= pm + 3.5 * sqrt(pv) AS accepted
FROM rec
"""

SERVING_UPSERT_SQL = _EMA_SQL + """
, accepted AS (
  SELECT r.seq, r.sensor_id, c.ts, r.price FROM rec r JOIN ({canonical}) c ON c.seq = r.seq
  WHERE r.m - 3.5 * sqrt(r.v) <= r.price AND r.price <= r.m + 3.5 * sqrt(r.v))
SELECT sensor_id, date_trunc('millisecond', ts) AS ts, arg_max(price, seq) AS price, max(seq) AS seq
FROM accepted GROUP BY 1, 2
"""

ACCEPTANCE_RATE_SQL = _EMA_SQL + """
, s AS (
  SELECT count(*) FILTER (WHERE m - 3.5 * sqrt(v) <= price AND price <= m + 3.5 * sqrt(v)) AS accepted,
         count(*) FILTER (WHERE NOT (m - 3.5 * sqrt(v) <= price AND price <= m + 3.5 * sqrt(v))) AS filtered
  FROM rec)
SELECT accepted, filtered, (SELECT count(*) FROM ({held})) AS held,
       CASE WHEN accepted + filtered > 0 THEN 100.0 * accepted / (accepted + filtered) END AS rate
FROM s
"""
