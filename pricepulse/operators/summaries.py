"""Small stored summaries that later jobs use instead of reading ticks again.

* Price summaries: moments per sensor and five-minute cell, from which a trainer
  run at any cell border gets its baselines.
* Sensor sets: one theta sketch per date, from which the number of active and
  new sensors of any range of dates follows.

Both are stored per increment and merge, so late ticks only add rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pricepulse.functions.times import seconds_between, whole_seconds
from pricepulse.operators.baseline import MIN_COVERAGE_MINUTES
from pricepulse.sources import writes

CELL_SECONDS = 300
# Cells in a trainer run's window.
RUN_CELLS = 2
# Base-2 logarithm of a sketch's entries: a standard error of 0.8%.
SKETCH_SIZE = 14
RANGES = (1, 7, 30)

PRICE_SUMMARIES = StructType(
    [
        StructField("cell", TimestampType()),
        StructField("sensor_id", StringType()),
        StructField("ticks", LongType()),
        StructField("n", LongType()),
        StructField("mean", DoubleType()),
        StructField("var_pop", DoubleType()),
        StructField("least", DoubleType()),
        StructField("most", DoubleType()),
        StructField("first_ts", TimestampType()),
        StructField("last_ts", TimestampType()),
    ]
)
SENSOR_SETS = StructType([StructField("date", DateType()), StructField("sensors", BinaryType())])


def store_price_summaries(ticks: DataFrame, store: str, increment: int | str) -> None:
    """Add the summaries of newly landed ticks (sensor, time, price or NULL) to the store; repeating an increment adds nothing."""
    cell = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (CELL_SECONDS * 1_000_000)) * CELL_SECONDS)
    figures = [
        F.count(F.lit(1)).alias("ticks"),
        F.count("price").alias("n"),
        F.avg("price").alias("mean"),
        F.var_pop("price").alias("var_pop"),
        F.min("price").alias("least"),
        F.max("price").alias("most"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
    writes.add(ticks.groupBy(cell.alias("cell"), "sensor_id").agg(*figures), store, increment)


def _total(parts: Column, term) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, p: total + term(p))


def trainer_runs(spark: SparkSession, store: str, min_coverage_minutes: int = MIN_COVERAGE_MINUTES) -> DataFrame:
    """The baselines of every trainer run, from the stored summaries alone.

    Runs take place at each cell border and use the two cells before it.  A run
    whose ticks span less than ``min_coverage_minutes`` gives no rows.  A
    sensor's ``mean`` is 0 without a price, and its ``std_dev`` exactly 0 if it has fewer than
    two or all are equal.
    """
    stored = writes.read(spark, store, PRICE_SUMMARIES)
    ends = F.transform(F.sequence(F.lit(1), F.lit(RUN_CELLS)), lambda i: F.timestamp_seconds(F.unix_seconds("cell") + i * CELL_SECONDS))
    cells = stored.withColumn("run_at", F.explode(ends))
    span = seconds_between(whole_seconds(F.max("last_ts")), whole_seconds(F.min("first_ts")))
    covered = cells.groupBy("run_at").agg(span.alias("_span")).where(F.col("_span") >= min_coverage_minutes * 60)
    # One part per cell and increment that landed ticks of it.
    parts = cells.groupBy("run_at", "sensor_id").agg(
        F.sum("ticks").alias("count"),
        F.sum("n").alias("_n"),
        F.min("least").alias("_least"),
        F.max("most").alias("_most"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "var_pop"))).alias("_parts"),
    )
    n, mean = F.col("_n"), F.col("mean")
    merged = parts.withColumn("mean", F.when(n > 0, _total(F.col("_parts"), lambda p: p["n"] * p["mean"]) / n).otherwise(0.0))
    squares = _total(F.col("_parts"), lambda p: p["n"] * (p["var_pop"] + (p["mean"] - mean) * (p["mean"] - mean)))
    std_dev = F.when((n > 1) & (F.col("_least") < F.col("_most")), F.sqrt(squares / (n - 1))).otherwise(0.0)
    return merged.join(covered, "run_at", "left_semi").select("run_at", "sensor_id", "mean", std_dev.alias("std_dev"), "count")


def store_sensor_sets(ticks: DataFrame, store: str, increment: int | str) -> None:
    """Add one sketch per date of the sensors of newly landed ticks (sensor and time); repeating an increment adds nothing."""
    # The prefix makes an empty id count too, as sketches ignore empty text.
    named = F.concat(F.lit("="), "sensor_id")
    sets = ticks.groupBy(F.to_date("ts").alias("date")).agg(F.theta_sketch_agg(named, SKETCH_SIZE).alias("sensors"))
    writes.add(sets, store, increment)


def active_sensors(spark: SparkSession, store: str, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """For each date, about how many sensors were active in the ``days`` up to it, and how many of them were new.

    New sensors have no tick before the range.  The windows go over one
    sketch per date, so their size depends on the calendar alone.
    """
    stored = writes.read(spark, store, SENSOR_SETS)
    dates = stored.groupBy("date").agg(F.theta_union_agg("sensors", SKETCH_SIZE).alias("sensors"))
    timeline = Window.orderBy(F.unix_date("date"))
    union = F.theta_union_agg("sensors", SKETCH_SIZE)
    answers = []
    for days in ranges:
        inside, earlier = f"_in_{days}", f"_before_{days}"
        dates = dates.withColumns(
            {
                inside: union.over(timeline.rangeBetween(1 - days, 0)),
                earlier: union.over(timeline.rangeBetween(Window.unboundedPreceding, -days)),
            }
        )
        answers.append(
            F.struct(
                F.lit(days).cast("long").alias("days"),
                F.theta_sketch_estimate(inside).alias("active"),
                F.theta_sketch_estimate(F.theta_difference(inside, earlier)).alias("fresh"),
            )
        )
    return dates.select("date", F.explode(F.array(*answers)).alias("_answer")).select("date", "_answer.*")
