"""Exponentially weighted anomaly filter, its seeding, routing and held ticks.

State per sensor is (mean m, variance v, count n).  For each tick x, in order:

    a  = 0.1 if n > 20 else 0.5
    m' = a*x + (1 - a)*m
    v' = max((1 - a) * (v + a*(x - m)^2), 0.0001)
    n' = n + 1

With ``bounds="posterior"`` a tick is accepted iff it lies within
``m' -/+ k*sqrt(v')`` (the state after the tick; at k = 3.5 this accepts
everything).  With ``bounds="prior"`` the test uses ``m -/+ k*sqrt(v)`` from
before the tick.  Every tick updates the state either way.

The recurrence looks sequential, but both updates compose in closed form.  Let
w_i be the product of (1 - a) over the ticks up to i; it follows from the
position alone.  With d_i = a / (1 - a) * (x_i - m_i)^2 and running sums

    m_i = w_i * (m_0 + sum of a*x_j / w_j)
    v_i = w_i * (S_i + max(v_0, greatest (0.0001 / w_j - S_j))),  S_i = sum of d_j / w_j

over j <= i.  So the filter is two running window sums and one running maximum,
all in Spark SQL.  The terms grow with j, so the newest ones, which count most,
keep their full precision.  Prices are taken relative to the seed's mean, which
makes m_0 zero.

A hot sensor is not left to one task, and 1/w stays a double: each series is cut into
blocks of ``SCAN_ROWS`` positions.  A block starts ``LOOKBACK`` ticks early.
Every block starts from the seed, whose count is 0 or more; in later blocks the early
ticks scale that start down by 0.9^600 ~ 3.5e-28, which no double notices, and are
dropped from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from pricepulse.operators.series import ordered_frames
from pricepulse.sources.models import snapshot_entries

SIGMA = 3.5
FAST_ALPHA = 0.5
SLOW_ALPHA = 0.1
WARMUP_COUNT = 20
VARIANCE_FLOOR = 0.0001
# Seed values when a model entry lacks a deviation or a count.
SEED_VARIANCE = 1_000_000.0
SEED_COUNT = 100
HELD_LIMIT = 1_000
# Ticks of look-back that make a block's starting state irrelevant, and ticks per block (see above).
LOOKBACK = 600
SCAN_ROWS = 4_000
# Added to the seq of ticks scored after a sensor's seed, so that an integer
# arrival key puts every replayed tick first (seq stays far below 2^60).
REPLAY_OFFSET = 1 << 60

SCORES = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("price", DoubleType()),
        StructField("mean", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("count", LongType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
        StructField("accepted", BooleanType()),
    ]
)


def seed_ema_state(entries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """EMA state for sensors that have none yet, from raw model entries.

    ``entries`` is ``models.current_entries`` (sensor_id, entry struct).  The
    entry's variance field is ignored: variance is std_dev squared, or
    1,000,000 when std_dev is 0 or missing; count defaults to 100.
    ``existing`` rows (sensor_id, mean, variance, count) pass unchanged.
    """
    e = F.col("entry")
    sd = e["std_dev"]
    seeded = entries.select(
        "sensor_id",
        F.coalesce(e["mean"], F.lit(0.0)).alias("mean"),
        F.when(sd.isNull() | (sd == 0), F.lit(SEED_VARIANCE)).otherwise(sd * sd).alias("variance"),
        F.coalesce(e["count"].cast("bigint"), F.lit(SEED_COUNT).cast("bigint")).alias("count"),
    )
    if existing is None:
        return seeded
    kept = existing.select("sensor_id", "mean", "variance", F.col("count").cast("bigint").alias("count"))
    return kept.unionByName(seeded.join(kept.select("sensor_id"), "sensor_id", "left_anti"))


def _scan_stages(prior: bool, block_rows: int, lookback: int) -> list:
    """Window stages that add ``mean``, ``variance`` and the tested state ``_m`` and ``_v`` to a block of ticks."""
    pos, x = F.col("_pos"), F.col("price") - F.col("seed_mean")
    warmup_end = F.lit(WARMUP_COUNT + 1) - F.col("seed_count")
    alpha = F.when(pos <= warmup_end, FAST_ALPHA).otherwise(SLOW_ALPHA)
    ahead = F.greatest(F.lit(0), F.col("_block") * block_rows - lookback)  # positions before this block's ticks
    fast = F.greatest(F.lit(0), F.least(pos, warmup_end) - ahead)
    left = F.pow(F.lit(1 - FAST_ALPHA), fast) * F.pow(F.lit(1 - SLOW_ALPHA), pos - ahead - fast)

    def running(spec: WindowSpec) -> WindowSpec:
        return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def means(spec: WindowSpec) -> dict[str, Column]:
        return {"_mean": F.col("_left") * F.sum(F.col("_alpha") * x / F.col("_left")).over(running(spec))}

    def squares(spec: WindowSpec) -> dict[str, Column]:
        # x - m before the tick is (x - m after it) / (1 - a).
        gap = x - F.col("_mean")
        return {"_sum": F.sum(F.col("_alpha") / (1 - F.col("_alpha")) * gap * gap / F.col("_left")).over(running(spec))}

    def variances(spec: WindowSpec) -> dict[str, Column]:
        floored = F.max(F.lit(VARIANCE_FLOOR) / F.col("_left") - F.col("_sum")).over(running(spec))
        return {
            "variance": F.col("_left") * (F.col("_sum") + F.greatest(F.col("seed_variance"), floored)),
            "mean": F.col("_mean") + F.col("seed_mean"),
        }

    def tested(spec: WindowSpec) -> dict[str, Column]:
        if not prior:
            return {"_m": F.col("mean"), "_v": F.col("variance")}
        before = F.col("price") - (x - F.col("_mean")) / (1 - F.col("_alpha"))
        return {"_m": before, "_v": F.coalesce(F.lag("variance").over(spec), F.col("seed_variance"))}

    return [lambda spec: {"_alpha": alpha, "_left": left}, means, squares, variances, tested]


def ema_scores(
    ticks: DataFrame,
    seed: DataFrame,
    k: float = SIGMA,
    bounds: str = "posterior",
    order: tuple[str, ...] = ("ts", "seq"),
    extra: tuple[str, ...] = (),
    block_rows: int = SCAN_ROWS,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Score ticks of seeded sensors with the EMA rule, one row per tick.

    ``ticks`` need seq, sensor_id, price (non-NULL) and the ``order`` columns;
    ``seed`` is ``seed_ema_state`` output.  Ticks of sensors without a seed
    give no row.  ``extra`` columns of ``ticks`` are carried to the output.
    The order leads with a timestamp or an integer key.  Each series is scored
    in blocks of ``block_rows`` positions with ``lookback`` rows of look-back,
    so no sensor is one task.
    """
    if bounds not in ("posterior", "prior"):
        raise ValueError("bounds must be 'posterior' or 'prior'")
    s = seed.select(
        "sensor_id",
        F.col("mean").alias("seed_mean"),
        F.col("variance").alias("seed_variance"),
        F.col("count").cast("bigint").alias("seed_count"),
    )
    cols = list(dict.fromkeys(["seq", "sensor_id", "price", *order, *extra]))
    ready = ticks.select(*cols).join(s, "sensor_id", "inner")
    stages = _scan_stages(bounds == "prior", block_rows, lookback)
    scanned = ordered_frames(ready, stages, halo=lookback, order=order, pos="_pos", block_rows=block_rows)
    reach = F.lit(k) * F.sqrt("_v")
    bounded = scanned.withColumns({"lower": F.col("_m") - reach, "upper": F.col("_m") + reach})
    return bounded.select(
        "seq",
        "sensor_id",
        "price",
        "mean",
        "variance",
        (F.col("seed_count") + F.col("_pos")).alias("count"),
        "lower",
        "upper",
        F.col("price").between(F.col("lower"), F.col("upper")).alias("accepted"),
        *extra,
    )


def route_by_model(ticks: DataFrame, model: DataFrame) -> DataFrame:
    """Route ticks of modelled sensors to 'score' and the rest to 'hold'."""
    ids = model.select("sensor_id").distinct().withColumn("_has", F.lit(True))
    j = ticks.where(F.col("sensor_id").isNotNull()).join(ids, "sensor_id", "left")
    return j.select(
        "seq", "sensor_id", F.when(F.col("_has"), "score").otherwise("hold").alias("route")
    )


def unmodelled(ticks: DataFrame, model: DataFrame) -> DataFrame:
    """Ticks of sensors without a model entry (anti-join to the size-checked model ids)."""
    ids = model.select("sensor_id").distinct()
    return ticks.join(ids, "sensor_id", "left_anti")


def cap_held_ticks(held: DataFrame, limit: int = HELD_LIMIT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first ``limit`` arrivals (by seq) of each held sensor.

    The rank filter is planned as a window group limit, so each map task
    forwards at most ``limit`` rows per sensor to the shuffle: a hot sensor
    never ships its whole backlog to one task.  ``extra`` columns ride along.
    """
    w = Window.partitionBy("sensor_id").orderBy("seq")
    return (
        held.withColumn("arrival_rank", F.row_number().over(w))
        .where(F.col("arrival_rank") <= int(limit))
        .select("seq", "sensor_id", F.col("arrival_rank").cast("bigint").alias("arrival_rank"), "price", *extra)
    )


def acceptance_rate(scores: DataFrame, held: DataFrame) -> DataFrame:
    """Accepted, filtered and held counts and the acceptance percentage."""
    s = scores.agg(
        F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("filtered")
    )
    h = held.agg(F.count(F.lit(1)).alias("held")).scalar()
    total = F.col("accepted") + F.col("filtered")
    return s.select(
        F.col("accepted").cast("bigint").alias("accepted"),
        F.col("filtered").cast("bigint").alias("filtered"),
        h.cast("bigint").alias("held"),
        F.when(total > 0, F.col("accepted") * 100.0 / total).alias("rate"),
    )


def hold_and_replay(records: DataFrame, snapshots: DataFrame, limit: int = HELD_LIMIT, k: float = SIGMA) -> DataFrame:
    """Batch form of the speed path's hold, seed and replay rules.

    A sensor is seeded from the earliest valid write that contains it (later
    writes never reseed).  Ticks sent before that write are held -- the
    first ``limit`` by seq, the rest dropped -- and replayed at seed time in
    seq order, ahead of the later ticks in seq order, with one continuing
    EMA state.  ``records`` are tick records with ``ingested_at``.
    """
    first = snapshot_entries(snapshots).groupBy("sensor_id").agg(
        F.min_by(F.struct("entry", "written_at"), F.struct("written_at", "snapshot_id")).alias("w")
    )
    seeds = first.select("sensor_id", F.col("w.entry").alias("entry"), F.col("w.written_at").alias("seeded_at"))
    state = seed_ema_state(seeds.select("sensor_id", "entry"))
    scorable = records.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    timed = scorable.select("seq", "sensor_id", "ts", "price", "ingested_at").join(
        seeds.select("sensor_id", "seeded_at"), "sensor_id"
    )
    timed = timed.withColumn("replayed", F.coalesce(F.col("ingested_at") < F.col("seeded_at"), F.lit(False)))
    held = cap_held_ticks(timed.where("replayed").select("seq", "sensor_id", "price", "ts"), limit, extra=("ts",))
    held = held.select("seq", "sensor_id", "ts", "price", F.lit(True).alias("replayed"))
    later = timed.where(~F.col("replayed")).select("seq", "sensor_id", "ts", "price", "replayed")
    # One integer arrival key: replayed ticks first, then later ticks, each by seq.
    arrival = F.when(F.col("replayed"), F.col("seq")).otherwise(F.col("seq") + F.lit(REPLAY_OFFSET))
    ordered = held.unionByName(later).withColumn("_arrival", arrival)
    return ema_scores(ordered, state, k=k, order=("_arrival",), extra=("replayed", "ts"))
