"""Ordered per-sensor series without sending a hot sensor to one task.

Tick counts per sensor are very uneven: one asset can hold a large share of
all ticks.  ``Window.partitionBy("sensor_id")`` would sort that whole series
in a single task.  Instead:

1. ``with_positions`` numbers each sensor's ticks in ``(ts, seq)`` order.  It
   counts ticks per (sensor, time bucket) -- a small table -- turns the counts
   into running offsets, and ranks ticks inside each (sensor, bucket) group.
   The big sort is therefore split by time bucket.
2. ``over_recent_rows`` evaluates row-frame window expressions (lags, moving
   averages) inside fixed-size blocks of positions.  Each block also receives
   a copy of the last ``halo`` rows of the block before it, so frames that
   reach back at most ``halo`` rows see exactly the rows they would see in a
   single ordered pass.  The halo copies are dropped afterwards.

Both steps shuffle on keys that spread a hot sensor over many tasks.

"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pricepulse.runtime import kept, scratch_path

# Width of the time buckets used to split a sensor's ordering work.
BUCKET_SECONDS = 60
# Width of the buckets when a series is ordered by an integer key (arrival).
BUCKET_KEYS = 1_000_000
# Positions per block for row-frame windows.  A block is one window
# partition; at this size it sorts in memory on any executor.
BLOCK_ROWS = 200_000


def with_positions(
    ticks: DataFrame,
    key: str = "sensor_id",
    order: tuple[str, ...] = ("ts", "seq"),
    bucket_seconds: int = BUCKET_SECONDS,
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: 1-based row number of each tick within its ``key``.

    ``order[0]`` must be a non-NULL timestamp or integer; later columns break
    ties.  Buckets are ``bucket_seconds`` of time, or ``BUCKET_KEYS`` key
    values for an integer lead column.  The ticks are written to the checkpoint
    folder first, as they are read twice: to count them and to number them.
    """
    lead = F.col(order[0])
    if isinstance(ticks.schema[order[0]].dataType, TimestampType):
        bucket = F.floor(F.unix_micros(lead) / (bucket_seconds * 1_000_000))
    else:
        bucket = F.floor(lead / BUCKET_KEYS)
    t = kept(ticks.withColumn("_bucket", bucket.cast("long")), scratch_path(ticks.sparkSession, "series"))
    counts = t.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        t.join(offsets, [key, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("long"))
        .drop("_bucket", "_offset")
    )


def over_recent_rows(
    ticks: DataFrame,
    stages: list[Callable[[WindowSpec], dict[str, Column]]],
    halo: int,
    key: str = "sensor_id",
    pos: str = "pos",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window columns whose frames reach back at most ``halo`` rows.

    Each stage receives a spec partitioned by sensor and block and ordered by
    position, and returns new columns; later stages may use earlier ones.  All
    stages share one shuffle and one sort.  ``halo`` must cover the deepest
    chain of look-backs (a lag inside a moving average adds up).  ``ticks``
    must carry ``pos`` from ``with_positions``.
    """
    if halo >= block_rows:
        raise ValueError("halo must be smaller than the block size")
    p0 = F.col(pos) - 1
    in_tail = F.pmod(p0, F.lit(block_rows)) >= block_rows - halo
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = ticks.withColumn("_shift", F.explode(shifts)).withColumn(
        "_block", F.floor(p0 / block_rows) + F.col("_shift")
    )
    spec = Window.partitionBy(key, "_block").orderBy(pos)
    for stage in stages:
        out = out.withColumns(stage(spec))
    return out.where(F.col("_shift") == 0).drop("_shift", "_block")


def ordered_frames(
    ticks: DataFrame,
    stages: list[Callable[[WindowSpec], dict[str, Column]]],
    halo: int,
    key: str = "sensor_id",
    order: tuple[str, ...] = ("ts", "seq"),
    pos: str = "pos",
    block_rows: int = BLOCK_ROWS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Positions plus row-frame window stages over each sensor's ordered series."""
    positioned = with_positions(ticks, key, order, bucket_seconds, pos)
    return over_recent_rows(positioned, stages, halo, key, pos, block_rows)
