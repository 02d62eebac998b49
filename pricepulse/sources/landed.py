"""Landed tick lines and the canonical tick frame built from them.

A landed line is one wire tick as written by the landing consumer.  A message
redelivered by the broker lands again with the same ``seq`` and content; the
canonical frame keeps one row per ``seq``.  Copies are merged column by
column, taking each column's non-NULL value, so a copy that lost a field
never hides the value another copy kept.  (Should copies ever disagree, the
greatest value wins, so the result never depends on landing order.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pricepulse.functions.times import parse_utc
from pricepulse.runtime import empty_like, use_utc
from pricepulse.sources import writes
from pricepulse.sources.tables import LANDED_TICKS, read_table

# Wire fields of a landed JSON line (the landing file name is not in the line).
WIRE_LINE = StructType([f for f in LANDED_TICKS.fields if f.name != "landed_file"])

CANONICAL = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("source", StringType()),
        StructField("is_calibration", BooleanType()),
    ]
)

CANONICAL_COLUMNS = [f.name for f in CANONICAL.fields]

# Ticks that were typed and deduplicated as they landed.
TICK_STORE = "canonical_ticks"
STORED_TICKS = StructType([*CANONICAL.fields, StructField("date", DateType())])

_MERGED = [
    "sensor_id",
    "crypto_name",
    "price",
    "temp",
    "timestamp",
    "source",
    "ingestion_time",
    "is_calibration",
]


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed JSON-lines files with the wire schema (PERMISSIVE).

    Unknown fields are ignored, missing ones read as NULL, broken lines give a
    row of NULLs that the canonical step drops (no ``seq``).  A missing or
    empty folder reads as an empty frame.
    """
    use_utc(spark)
    try:
        lines = (
            spark.read.schema(WIRE_LINE)
            .option("mode", "PERMISSIVE")
            .json(path)
            .withColumn("landed_file", F.input_file_name())
        )
    except Exception as err:  # missing folder or no files yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty_like(spark, LANDED_TICKS)
        raise
    return lines.select(*LANDED_TICKS.fieldNames())


def merge_copies(landed: DataFrame) -> DataFrame:
    """One row per ``seq``: each column's non-NULL value across the copies.

    Aggregates on ``seq`` (uniformly spread, so no skew); map-side partial
    aggregation merges copies that land in the same input split.
    """
    merged = [F.max(F.col(c)).alias(c) for c in _MERGED]
    return (
        landed.where(F.col("seq").isNotNull())
        .groupBy("seq")
        .agg(F.min("landed_file").alias("landed_file"), *merged)
    )


def tick_records(landed: DataFrame) -> DataFrame:
    """Deduplicated landed ticks with typed times, keeping the wire extras.

    Columns: the canonical ones plus ``ingested_at`` (send time as UTC),
    ``crypto_name``, ``landed_file`` and the raw ``timestamp`` text.
    """
    return _typed(merge_copies(landed))


def file_increment() -> Column:
    """The increment of a landed file: the date in its name as yyyyMMdd text, '' without one."""
    return F.coalesce(F.regexp_extract("landed_file", r"ticks_(\d{8})", 1), F.lit(""))


def first_arrivals(landed: DataFrame) -> DataFrame:
    """Tick records with the ``increment`` that first held them; copies in later increments are ignored.

    Both aggregates use one shuffle on ``seq``, which carries only the columns that the caller goes on to use.
    """
    lines = landed.where(F.col("seq").isNotNull()).withColumn("increment", file_increment()).repartition("seq")
    columns = ["landed_file", *_MERGED]
    merged = lines.groupBy("seq", "increment").agg(*[F.max(c).alias(c) for c in columns])
    first = merged.groupBy("seq").agg(
        F.min("increment").alias("_first"), *[F.min_by(c, "increment").alias(c) for c in columns]
    )
    return _typed(first.withColumnRenamed("_first", "increment"), "increment")


def _typed(merged: DataFrame, *keep: str) -> DataFrame:
    return merged.select(
        "seq",
        *keep,
        "sensor_id",
        parse_utc(F.col("timestamp")).alias("ts"),
        F.coalesce(F.col("temp"), F.col("price")).alias("price"),
        "source",
        F.coalesce(F.col("is_calibration"), F.lit(False)).alias("is_calibration"),
        parse_utc(F.col("ingestion_time")).alias("ingested_at"),
        "crypto_name",
        "landed_file",
        F.col("timestamp").alias("timestamp_text"),
        F.col("price").alias("wire_price"),
        F.col("temp").alias("wire_temp"),
        "ingestion_time",
        F.col("is_calibration").alias("landed_flag"),
    )


def canonical_ticks(landed: DataFrame) -> DataFrame:
    """Typed ticks, one per ``seq``: the frame every tick operator starts from.

    ``ts`` is the event time parsed as UTC (NULL when unparseable), ``price``
    is ``temp`` falling back to ``price``, and ``is_calibration`` is TRUE only
    when the landed flag is TRUE.  Rows with NULL fields are kept; operators
    filter what they cannot use.
    """
    return tick_records(landed).select(*CANONICAL_COLUMNS)


def load_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tick_records`` over the stored ``landed_ticks`` table."""
    return tick_records(read_table(spark, data_dir, "landed_ticks"))


def store_ticks(landed: DataFrame, data_dir: str, increment: int) -> None:
    """Add newly landed lines to the folder's tick store: typed, each message once, by event date.

    A copy repeats its message, so only the stored seqs of the dates at hand
    are read to leave out copies of earlier increments.  Ticks without a time
    are stored under 1970-01-01.
    """
    spark, store = landed.sparkSession, f"{data_dir.rstrip('/')}/{TICK_STORE}"
    day = F.coalesce(F.to_date(parse_utc(F.col("timestamp"))), F.lit("1970-01-01").cast("date"))
    dates = [r.date for r in landed.select(day.alias("date")).distinct().collect()]
    seen = writes.read(spark, store, STORED_TICKS, before=increment).where(F.col("date").isin(dates)).select("seq")
    ticks = canonical_ticks(landed).withColumn("date", F.coalesce(F.to_date("ts"), F.lit("1970-01-01").cast("date")))
    # By ranges of time, so that a busy day is written by many tasks and a quiet one by few.
    fresh = ticks.join(seen, "seq", "left_anti").repartitionByRange("date", "ts").sortWithinPartitions("date", "ts")
    writes.add(fresh, store, increment, by=["date"])


def load_canonical(spark: SparkSession, data_dir: str, dated: bool = False) -> DataFrame:
    """Canonical ticks of a data folder, from its tick store if it has one, else from the ``landed_ticks`` table.

    ``dated`` keeps the store's ``date``, by which ``since`` leaves out older folders.
    """
    store = f"{data_dir.rstrip('/')}/{TICK_STORE}"
    if not writes.finished(spark, store):
        return canonical_ticks(read_table(spark, data_dir, "landed_ticks"))
    return writes.read(spark, store, STORED_TICKS).select(*CANONICAL_COLUMNS, *(["date"] if dated else []))


def since(ticks: DataFrame, start: Column) -> DataFrame:
    """Ticks from ``start`` on; of ticks that carry their ``date`` only the folders from that day on are read."""
    recent = ticks.where(F.col("ts") >= start)
    return recent.where(F.col("date") >= F.to_date(start)) if "date" in ticks.columns else recent


def scorable(ticks: DataFrame, need_price: bool = True) -> DataFrame:
    """Ticks with a sensor and an event time (and a price when asked)."""
    cond = F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    if need_price:
        cond = cond & F.col("price").isNotNull()
    return ticks.where(cond)
