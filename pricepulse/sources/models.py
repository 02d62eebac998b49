"""Baseline model snapshots: reading the current model and writing new ones.

A model write is a JSON object ``{sensor_id: {mean, std_dev, variance?, count}}``
covering some sensors; a later write replaces earlier entries of the sensors
it covers.  Bodies that are not valid JSON objects are ignored.  The model in
memory is a DataFrame with one row per sensor -- never a driver-side dict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pricepulse.functions.json import whole_json
from pricepulse.runtime import kept, scratch_path
from pricepulse.sources import writes
from pricepulse.sources.tables import read_table

# One model entry as written; count is read as a number and cast, so that
# writers emitting ``444.0`` still parse.
ENTRY = StructType(
    [
        StructField("mean", DoubleType()),
        StructField("std_dev", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("count", DoubleType()),
    ]
)

MODEL = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("mean", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("std_dev", DoubleType()),
        StructField("count", LongType()),
        StructField("snapshot_id", LongType()),
    ]
)

# Decimals kept in exported bodies.
EXPORT_DIGITS = 6


def body_entries(body: Column) -> Column:
    """The body as ``map<sensor_id, entry JSON text>``; NULL unless a JSON object."""
    return F.from_json(whole_json(body), "map<string,string>", {"mode": "PERMISSIVE"})


def valid_writes(snapshots: DataFrame) -> DataFrame:
    """Writes whose body is a valid JSON object, with the parsed entry map."""
    return snapshots.withColumn("_entries", body_entries(F.col("body"))).where(
        F.col("_entries").isNotNull()
    )


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """One row per (write, sensor) entry: the raw entry fields as written."""
    e = valid_writes(snapshots).select(
        "snapshot_id", "written_at", F.explode("_entries").alias("sensor_id", "_text")
    )
    return e.select(
        "snapshot_id", "written_at", "sensor_id", F.from_json("_text", ENTRY).alias("entry")
    )


def latest_entries(entries: DataFrame, *by: str) -> DataFrame:
    """For each sensor (and value of ``by``), the entry of the latest (written_at, snapshot_id) that has it."""
    order = F.struct("written_at", "snapshot_id")
    return (
        entries.groupBy("sensor_id", *by)
        .agg(F.max_by(F.struct("entry", "snapshot_id"), order).alias("_pick"))
        .select("sensor_id", *by, F.col("_pick.entry").alias("entry"), F.col("_pick.snapshot_id").alias("snapshot_id"))
    )


def current_entries(snapshots: DataFrame) -> DataFrame:
    """For each sensor, the raw entry of the latest write that contains it."""
    return latest_entries(snapshot_entries(snapshots))


def model_from_entries(latest: DataFrame, *by: str) -> DataFrame:
    """Model rows from chosen raw entries (see ``current_model`` for defaults)."""
    e = F.col("entry")
    return latest.select(
        "sensor_id",
        F.coalesce(e["mean"], F.lit(0.0)).alias("mean"),
        F.coalesce(e["variance"], e["std_dev"] * e["std_dev"], F.lit(0.0)).alias("variance"),
        F.coalesce(e["std_dev"], F.lit(0.0)).alias("std_dev"),
        F.coalesce(e["count"].cast("bigint"), F.lit(0).cast("bigint")).alias("count"),
        "snapshot_id",
        *by,
    )


def current_model(snapshots: DataFrame) -> DataFrame:
    """The current baseline model, one row per sensor.

    mean defaults to 0; variance is ``variance``, else ``std_dev`` squared,
    else 0; std_dev and count default to 0.
    """
    return model_from_entries(current_entries(snapshots))


def load_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``current_model`` over the stored ``model_snapshots`` table."""
    return current_model(read_table(spark, data_dir, "model_snapshots"))


def model_body(model: DataFrame, digits: int = EXPORT_DIGITS) -> DataFrame:
    """One row: ``sensors`` and the JSON ``body`` of ``model``.

    ``model`` needs sensor_id, mean, variance, std_dev and count.  Values are
    rounded half away from zero to ``digits`` decimals.  An empty model gives
    0 and ``{}``.  The model has one row per sensor, so the single output row
    is as large as one model document -- the unit the model is stored in.
    """
    entry = F.struct(
        F.round("mean", digits).alias("mean"),
        F.round("std_dev", digits).alias("std_dev"),
        F.round("variance", digits).alias("variance"),
        F.col("count").cast("bigint").alias("count"),
    )
    agg = model.agg(
        F.count(F.lit(1)).alias("sensors"),
        F.map_from_entries(F.collect_list(F.struct("sensor_id", entry))).alias("_m"),
    )
    return agg.select(
        F.col("sensors").cast("bigint").alias("sensors"),
        F.when(F.col("sensors") == 0, F.lit("{}")).otherwise(F.to_json("_m")).alias("body"),
    )


# Model writes made by this library are stored in long form: one row per
# (write, sensor).  A write never has to fit in one row or one task, however
# many sensors the model holds.
ENTRY_ROWS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("written_at", TimestampType()),
        StructField("writer", StringType()),
        StructField("sensor_id", StringType()),
        StructField("mean", DoubleType()),
        StructField("std_dev", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("count", LongType()),
        StructField("increment", LongType()),
    ]
)


def as_entries(rows: DataFrame) -> DataFrame:
    """Rows of a long-form model store as (snapshot_id, written_at, sensor_id, entry)."""
    entry = F.struct(
        F.col("mean").alias("mean"),
        F.col("std_dev").alias("std_dev"),
        F.col("variance").alias("variance"),
        F.col("count").cast("double").alias("count"),
    )
    return rows.select("snapshot_id", "written_at", "sensor_id", entry.alias("entry"))


def load_model_store(spark: SparkSession, store: str) -> DataFrame:
    """The current model of a long-form store (latest write per sensor wins)."""
    return model_from_entries(latest_entries(as_entries(writes.read(spark, store, ENTRY_ROWS))))


def append_snapshot(
    spark: SparkSession,
    store: str,
    model: DataFrame,
    writer: str,
    written_at: Column | None = None,
    digits: int = EXPORT_DIGITS,
    increment: int | None = None,
) -> int:
    """Add ``model`` as one new write to the long-form store at ``store``.

    Readers see all of it or none, and for each sensor the latest write wins.
    The ``snapshot_id`` follows all others, and no two writers get the same one;
    the write of an increment takes its number, so it is written once however
    often the increment is repeated.  Values are rounded half away from zero to
    ``digits`` decimals.  Returns the ``snapshot_id``.
    """
    new_id = writes.claim(spark, store) if increment is None else int(increment)
    stamp = written_at if written_at is not None else F.current_timestamp()
    rows = model.select(
        F.lit(new_id).cast("bigint").alias("snapshot_id"),
        stamp.cast(TimestampType()).alias("written_at"),
        F.lit(writer).alias("writer"),
        "sensor_id",
        F.round("mean", digits).alias("mean"),
        F.round("std_dev", digits).alias("std_dev"),
        F.round("variance", digits).alias("variance"),
        F.col("count").cast("bigint").alias("count"),
        F.lit(increment).cast("bigint").alias("increment"),
    )
    writes.add(rows, store, new_id)
    return new_id


def published(model: DataFrame, store: str | None, writer: str, digits: int = EXPORT_DIGITS, when: str = "true") -> DataFrame:
    """Publish a model as a new write and return it.

    It is computed once.  ``store`` is the model store, a new one in the shared
    checkpoint folder if None.  Nothing is published unless ``when`` holds for
    some row.
    """
    spark = model.sparkSession
    model = kept(model, scratch_path(spark, "model"))
    if not model.where(when).isEmpty():
        spread = {"variance": F.col("std_dev") * F.col("std_dev")} if "std_dev" in model.columns else {"std_dev": F.sqrt("variance")}
        rows = model if {"std_dev", "variance"} <= set(model.columns) else model.withColumns(spread)
        append_snapshot(spark, store or scratch_path(spark, "model-store"), rows, writer, digits=digits)
    return model
