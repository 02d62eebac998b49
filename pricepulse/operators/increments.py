"""The model across increments: baselines taken up between them, and the state each one leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.sources.models import latest_entries, model_from_entries, snapshot_entries


def all_increments(rows: DataFrame) -> Column:
    """The increments of ``rows`` in order, as one array: there is one a day, whatever the data's size."""
    return rows.agg(F.array_sort(F.collect_set("increment"))).scalar()


def baselines_taken_up(snapshots: DataFrame, increments: Column) -> DataFrame:
    """Model rows with the ``increment`` ahead of which they are taken up: the first one after the day of the write."""
    day = F.date_format("written_at", "yyyyMMdd")
    entries = snapshot_entries(snapshots).withColumn("_day", day).withColumn("_all", increments)
    later = entries.withColumn("increment", F.array_min(F.filter("_all", lambda i: i > F.col("_day"))))
    return model_from_entries(latest_entries(later.where(F.col("increment").isNotNull()), "increment"), "increment")


def model_by_increment(states: DataFrame, baselines: DataFrame, increments: Column) -> DataFrame:
    """The model after each increment: one row for every sensor met so far, with ticks in the increment or without.

    ``states`` is ``chunk_filter.chunk_states`` output for these ``baselines``.
    """
    key = ["sensor_id", "increment"]
    last = states.groupBy(*key).agg(F.max_by(F.struct("n_after", "m_after", "v_after"), "chunk_id").alias("s"))
    history = Window.partitionBy("sensor_id").orderBy("increment")
    changed = last.join(baselines.select(*key, "snapshot_id"), key, "left").select(
        "sensor_id",
        "s",
        F.last("snapshot_id", ignorenulls=True).over(history).alias("snapshot_id"),
        F.col("increment").alias("_from"),
        F.lead("increment").over(history).alias("_to"),
        increments.alias("_all"),
    )
    # A state holds until the sensor's next change.
    holds = F.filter("_all", lambda i: (i >= F.col("_from")) & F.coalesce(i < F.col("_to"), F.lit(True)))
    return changed.withColumn("increment", F.explode(holds)).select(
        "increment",
        "sensor_id",
        F.col("s.n_after").alias("count"),
        F.col("s.m_after").alias("mean"),
        F.col("s.v_after").alias("variance"),
        "snapshot_id",
    )
