"""Sigma filters: a fixed-baseline filter and the adaptive chunked filter.

Fixed filter: keep a price when the sensor has no usable baseline (no entry,
count below 10, variance 0 or less) or ``abs(price - mean) <= k * sqrt(variance)``.

Adaptive filter: each sensor's ticks are cut into chunks of ``size`` in
``(ts, seq)`` order.  Chunks are judged in order; the state (n, m, v) is fixed
within a chunk, and after the chunk the kept prices are folded into it with
Chan's formula (see ``baseline.fold_moments``).  Rejected ticks never change
the state, so each chunk depends on every earlier one.

That dependency is sequential per sensor, but only one row per chunk has to go
through it:

1. Chunk ids come from the skew-safe positions of ``series``, and each chunk
   becomes one row holding its sorted non-NULL prices.
2. A fold over those chunk rows, per sensor in chunk order, finds each chunk's
   kept prices with a binary search on the sorted prices (re-checked with the
   exact rule) and carries the state.
3. The chunk states are joined back to the ticks on (sensor, chunk) -- a key
   that spreads a hot sensor -- and every tick is judged with the same expression.

Memory per task is bounded; a sensor's series is never materialised as one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from pricepulse.operators.series import BUCKET_SECONDS, with_positions
from pricepulse.runtime import kept, scratch_path

SIGMA = 3.5
CHUNK_SIZE = 200
MIN_COUNT = 10
# Chunk number under which a seed enters a sensor's fold, ahead of the chunks it applies to.
SEED_CHUNK = -1

VERDICTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("chunk_id", LongType()),
        StructField("kept", BooleanType()),
        StructField("n", LongType()),
        StructField("m", DoubleType()),
        StructField("v", DoubleType()),
        StructField("n_after", LongType()),
        StructField("m_after", DoubleType()),
        StructField("v_after", DoubleType()),
    ]
)


def flag_incomplete(ticks: DataFrame) -> DataFrame:
    """Reason a tick cannot be scored: no_sensor, no_time, no_price or NULL."""
    reason = (
        F.when(F.col("sensor_id").isNull(), "no_sensor")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("price").isNull(), "no_price")
    )
    return ticks.select("seq", "sensor_id", reason.alias("reason"))


def within_sigma(
    price: Column, count: Column, mean: Column, variance: Column, k: float, min_count: int = MIN_COUNT
) -> Column:
    """The keep rule shared by both filters (NULL price is never kept)."""
    unusable = count.isNull() | (count < min_count) | (variance <= 0)
    inside = F.abs(price - mean) <= F.lit(k) * F.sqrt(variance)
    return price.isNotNull() & F.coalesce(unusable | inside, F.lit(True))


def sigma_filter_fixed(ticks: DataFrame, model: DataFrame, k: float = SIGMA) -> DataFrame:
    """Keep ticks within ``k`` deviations of a fixed per-sensor baseline."""
    m = model.select("sensor_id", "count", "mean", "variance")
    j = ticks.join(m, "sensor_id", "left")
    return j.select(
        "seq",
        "sensor_id",
        "price",
        within_sigma(F.col("price"), F.col("count"), F.col("mean"), F.col("variance"), k).alias("kept"),
    )


def assign_chunks(
    ticks: DataFrame,
    size: int = CHUNK_SIZE,
    bucket_seconds: int = BUCKET_SECONDS,
    key: str = "sensor_id",
    order: tuple[str, ...] = ("ts", "seq"),
) -> DataFrame:
    """Number each sensor's ticks in ``(ts, seq)`` order and cut chunks of ``size``.

    Keeps the input columns and adds ``row_number`` and ``chunk_id``.
    """
    return (
        with_positions(ticks, key, order, bucket_seconds, name="row_number")
        .withColumn("chunk_id", F.floor((F.col("row_number") - 1) / int(size)).cast("bigint"))
    )


def increment_chunks(ticks: DataFrame, size: int = CHUNK_SIZE, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Chunks of ticks with an ``increment``: their numbers restart in each one."""
    series = ticks.withColumn("_series", F.struct("sensor_id", "increment"))
    return assign_chunks(series, size, key="_series", order=order).drop("_series")


CHUNK_STATES = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("increment", StringType()),
        StructField("chunk_id", LongType()),
        StructField("n", LongType()),
        StructField("m", DoubleType()),
        StructField("v", DoubleType()),
        StructField("n_after", LongType()),
        StructField("m_after", DoubleType()),
        StructField("v_after", DoubleType()),
    ]
)


def _fold_chunk_rows(k: float, min_count: int):
    """Fold over one row per chunk (sorted prices), rows sorted by (sensor, increment, chunk)."""

    def fold(batches):
        sensor = None
        n, m, v = 0, 0.0, 0.0
        for batch in batches:
            if batch.empty:
                continue
            rows = []
            columns = ("sensor_id", "increment", "chunk_id", "prices", "seed_n", "seed_m", "seed_v")
            for sid, inc, cid, prices, sn, sm, sv in zip(*[batch[c] for c in columns]):
                if sid != sensor:
                    sensor, n, m, v = sid, 0, 0.0, 0.0
                if cid == SEED_CHUNK:
                    n, m, v = int(sn), float(sm), float(sv)
                p = np.asarray(prices, dtype="float64")
                if n < min_count or v <= 0:
                    vals = p
                else:
                    r = k * np.sqrt(v)
                    lo = np.searchsorted(p, np.nextafter(m - r, -np.inf), "left")
                    hi = np.searchsorted(p, np.nextafter(m + r, np.inf), "right")
                    cand = p[max(lo - 1, 0) : hi + 1]
                    vals = cand[np.abs(cand - m) <= r]
                before = (n, m, v)
                b = vals.size
                if b:
                    mb = float(vals.mean())
                    vb = float(((vals - mb) ** 2).mean())
                    t = n + b
                    n, m, v = t, (m * before[0] + mb * b) / t, (v * before[0] + vb * b + (mb - before[1]) ** 2 * before[0] * b / t) / t
                rows.append((sid, inc, cid, *before, n, m, v))
            yield pd.DataFrame(rows, columns=CHUNK_STATES.fieldNames())

    return fold


def chunk_states(chunks: DataFrame, seeds: DataFrame, k: float = SIGMA, min_count: int = MIN_COUNT) -> DataFrame:
    """Each sensor's state before and after every chunk, in (increment, chunk) order.

    ``chunks`` is ``increment_chunks`` output.  ``seeds`` (sensor_id,
    increment, count, mean, variance) replace a sensor's state ahead of an
    increment and come back as chunk ``SEED_CHUNK``; sensors without one start
    from (0, 0, 0).
    """
    key = ["sensor_id", "increment", "chunk_id"]
    summaries = chunks.groupBy(*key).agg(F.array_sort(F.collect_list("price")).alias("prices")).select(
        *key, "prices", F.lit(0).cast("bigint").alias("seed_n"), F.lit(0.0).alias("seed_m"), F.lit(0.0).alias("seed_v")
    )
    starts = seeds.select(
        "sensor_id",
        "increment",
        F.lit(SEED_CHUNK).cast("bigint").alias("chunk_id"),
        F.array().cast("array<double>").alias("prices"),
        F.coalesce(F.col("count").cast("bigint"), F.lit(0).cast("bigint")).alias("seed_n"),
        F.coalesce(F.col("mean").cast("double"), F.lit(0.0)).alias("seed_m"),
        F.coalesce(F.col("variance").cast("double"), F.lit(0.0)).alias("seed_v"),
    )
    ordered = starts.unionByName(summaries).repartition("sensor_id").sortWithinPartitions(*key)
    return ordered.mapInPandas(_fold_chunk_rows(k, min_count), CHUNK_STATES)


def judged(
    chunks: DataFrame, states: DataFrame, k: float = SIGMA, min_count: int = MIN_COUNT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Every tick of ``chunks`` with the state that judges it: ``VERDICTS``, ``increment`` and ``extra`` columns."""
    kept = within_sigma(F.col("price"), F.col("n"), F.col("m"), F.col("v"), k, min_count)
    return chunks.join(states, ["sensor_id", "increment", "chunk_id"]).select(
        "seq", "sensor_id", "chunk_id", kept.alias("kept"), "n", "m", "v", "n_after", "m_after", "v_after", "increment", *extra
    )


def adaptive_sigma_filter(
    ticks: DataFrame,
    seed: DataFrame,
    k: float = SIGMA,
    size: int = CHUNK_SIZE,
    min_count: int = MIN_COUNT,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Judge each tick with the chunk-start state of its sensor's adaptive baseline.

    ``ticks`` needs seq, sensor_id, ts (non-NULL) and price (may be NULL).
    ``seed`` has sensor_id, count, mean, variance; sensors without a seed
    start from (0, 0, 0).  Returns ``VERDICTS``: the judging state (n, m, v)
    and the state after the tick's chunk (n_after, m_after, v_after).
    Only one row per chunk goes through the sequential fold.  ``extra`` columns of
    ``ticks`` ride along to the output, so callers never join back on seq.
    """
    carried = [c for c in dict.fromkeys(extra) if c not in ("seq", "sensor_id")]
    columns = ["seq", "sensor_id", "ts", "price", *[c for c in carried if c not in ("ts", "price")]]
    chunks = assign_chunks(ticks.select(*columns), size).withColumn("increment", F.lit(""))
    chunks = kept(chunks, scratch_path(ticks.sparkSession, "chunks"))  # read by the fold and by the verdicts
    states = chunk_states(chunks, seed.withColumn("increment", F.lit("")), k, min_count)
    return judged(chunks, states, k, min_count, tuple(carried)).drop("increment")


def model_after_filter(verdicts: DataFrame, seed: DataFrame) -> DataFrame:
    """The baseline after every chunk has been folded in, one row per sensor.

    Sensors with no ticks keep their seed values.
    """
    last = verdicts.groupBy("sensor_id").agg(
        F.max_by(F.struct("n_after", "m_after", "v_after"), "chunk_id").alias("last")
    )
    folded = last.select(
        "sensor_id",
        F.col("last.n_after").alias("count"),
        F.col("last.m_after").alias("mean"),
        F.col("last.v_after").alias("variance"),
    )
    idle = seed.select(
        "sensor_id",
        F.col("count").cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("variance").cast("double").alias("variance"),
    ).join(folded.select("sensor_id"), "sensor_id", "left_anti")
    return folded.unionByName(idle)


def filter_audit(verdicts: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Clean and discarded counts per chunk, per sensor and overall.

    ``incomplete`` holds one row per tick without sensor or event time; those
    count as discarded in the overall row only.
    """
    rows = verdicts.select("sensor_id", "chunk_id", "kept", F.lit(False).alias("_outside"))
    rows = rows.unionByName(
        incomplete.select(
            F.lit(None).cast("string").alias("sensor_id"),
            F.lit(None).cast("bigint").alias("chunk_id"),
            F.lit(False).alias("kept"),
            F.lit(True).alias("_outside"),
        )
    )
    rolled = rows.rollup("sensor_id", "chunk_id").agg(
        F.grouping_id().alias("_level"),
        F.count_if(F.col("kept")).alias("clean"),
        F.count_if(~F.col("kept")).alias("discarded"),
        F.min("_outside").alias("_all_outside"),
    )
    # Incomplete ticks only belong to the grand total (level 3).
    return rolled.where((F.col("_level") == 3) | ~F.col("_all_outside")).select(
        "sensor_id", "chunk_id", "clean", "discarded"
    )


def daily_counters(verdicts: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Clean, discarded and processed ticks per UTC date.

    ``verdicts`` are adaptive-filter rows carrying ``ts`` and
    ``is_calibration``; ``incomplete`` are the tick records without a sensor
    or event time (with ``ts`` and ``ingested_at``).  A tick's date is that of
    ts, else of its send time.  Kept calibration ticks are in no counter.
    """
    judged = verdicts.select(
        F.to_date("ts").alias("date"),
        (F.col("kept") & ~F.col("is_calibration")).alias("clean"),
        (~F.col("kept")).alias("discarded"),
    )
    dropped = incomplete.select(
        F.to_date(F.coalesce("ts", "ingested_at")).alias("date"),
        F.lit(False).alias("clean"),
        F.lit(True).alias("discarded"),
    )
    return (
        judged.unionByName(dropped)
        .groupBy("date")
        .agg(
            F.count_if("clean").cast("bigint").alias("total_clean"),
            F.count_if("discarded").cast("bigint").alias("total_discarded"),
        )
        .withColumn("total_processed", F.col("total_clean") + F.col("total_discarded"))
    )


def rejection_episodes(verdicts: DataFrame) -> DataFrame:
    """Runs of consecutive rejected ticks per sensor, in ``(ts, seq)`` order.

    ``verdicts`` carry ts and price; ticks without a price neither end an
    episode nor count in it.  ``max_sigma`` is the greatest distance from the
    judging mean in deviations; ``open`` tells that no kept tick follows.
    Rejected ticks of one run share the difference between their position
    among all ticks and among the rejected ones.
    """
    ticks = with_positions(verdicts.where(F.col("price").isNotNull()), name="_pos")
    ends = ticks.groupBy("sensor_id").agg(F.max("_pos").alias("_end"))
    rejected = with_positions(ticks.where(~F.col("kept")), name="_nth").withColumn("_run", F.col("_pos") - F.col("_nth"))
    episodes = rejected.groupBy("sensor_id", "_run").agg(
        F.min_by("seq", "_pos").alias("first_seq"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("ticks"),
        F.max(F.abs(F.col("price") - F.col("m")) / F.sqrt("v")).alias("max_sigma"),
        F.max("_pos").alias("_last"),
    )
    return episodes.join(ends, "sensor_id").select(
        "sensor_id", "first_seq", "start_ts", "end_ts", "ticks", "max_sigma", (F.col("_last") == F.col("_end")).alias("open")
    )
