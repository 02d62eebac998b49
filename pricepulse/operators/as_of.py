"""As-of join: for each row, the version of its key that was in force at the row's time.

``Window.partitionBy(key)`` would sort a hot key's whole history in one task.
Here each key's history is cut into time slots.  A small table with one row per
key and slot says which version a slot starts with; within a slot, rows and
versions are sorted together and each row takes the last version before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.runtime import kept, scratch_path

SLOT_SECONDS = 600


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    since: str,
    tie: str,
    value: str,
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Add ``value`` of the version in force at time ``at`` of each row; NULL if there is none yet.

    A version is in force from its time ``since`` on, that instant included,
    until the next one of its key; of versions of one instant, the greatest
    ``tie`` counts.  ``value`` is a non-NULL column of ``versions``.  Versions without a
    key or time are never in force.  Rows need a key and a time.
    """
    width = slot_seconds * 1_000_000
    slot = F.floor(F.col("_at") / width).cast("long")
    packed = rows.select(key, F.unix_micros(at).alias("_at"), F.struct(*rows.columns).alias("_row")).withColumn("_slot", slot)
    packed = kept(packed, scratch_path(rows.sparkSession, "as-of"))
    dated = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        key, F.unix_micros(since).alias("_at"), F.col(tie).alias("_tie"), F.col(value).alias("_value")
    ).withColumn("_slot", slot)

    last = dated.groupBy(key, "_slot").agg(F.max_by("_value", F.struct("_at", "_tie")).alias("_last"))
    slots = packed.select(key, "_slot").distinct().join(last, [key, "_slot"], "full_outer")
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slots.select(key, "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_value"))

    # In each slot: the version it starts with, then versions ahead of the rows of the same instant.
    events = (
        first.where(F.col("_value").isNotNull())
        .withColumns({"_at": F.col("_slot") * width, "_rank": F.lit(0)})
        .unionByName(dated.withColumn("_rank", F.lit(1)), allowMissingColumns=True)
        .unionByName(packed.withColumn("_rank", F.lit(2)), allowMissingColumns=True)
    )
    before = Window.partitionBy(key, "_slot").orderBy("_at", "_rank", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_found", F.last("_value", ignorenulls=True).over(before))
    return found.where(F.col("_rank") == 2).select("_row.*", F.col("_found").alias(value))
