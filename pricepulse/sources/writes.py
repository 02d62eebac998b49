"""Tables that only grow: every write gets a folder of its own, and nothing stored is changed or removed.

A write is known by its number or name (an increment, a micro-batch, a batch
of changes) and lies in ``<root>/write=<name>-<attempt>``.  Readers see it once
Spark has marked the folder as complete.  An attempt that failed half-way is
never read, and of a write that finished twice only one attempt counts, so jobs
can repeat any write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricepulse.runtime import empty_like, use_utc


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any file system Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath()) for f in found or [])


def finished(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every finished write by its name."""
    folders: dict[str, str] = {}
    for mark in _matching(spark, f"{root.rstrip('/')}/write=*/_SUCCESS"):
        folder = mark.rpartition("/")[0]
        folders.setdefault(folder.rpartition("/write=")[2].rpartition("-")[0], folder)
    return folders


def claim(spark: SparkSession, root: str) -> int:
    """The next free number, claimed by creating a file, which only one of several writers can do."""
    number = max(map(int, finished(spark, root)), default=-1) + 1
    while True:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_claims/{number}")
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path):
            return number
        number += 1


def add(df: DataFrame, root: str, name: int | str, by: Iterable[str] = (), fmt: str = "parquet", **options) -> bool:
    """Write ``df``, partitioned by the columns ``by``; False if this write has finished before."""
    if str(name) in finished(df.sparkSession, root):
        return False
    folder = f"{root.rstrip('/')}/write={name}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*by).options(**options).format(fmt).save(folder)
    return True


def _load(spark: SparkSession, root: str, folders: list[str], schema: StructType, fmt: str) -> DataFrame:
    use_utc(spark)
    if not folders:
        return empty_like(spark, StructType([*schema.fields, StructField("batch_id", LongType())]))
    full = StructType([*schema.fields, StructField("write", StringType())])
    rows = spark.read.schema(full).format(fmt).option("basePath", root).load(folders)
    number = F.regexp_extract("write", r"^(\d+)-", 1).try_cast("bigint")
    return rows.withColumn("batch_id", number).select(*schema.fieldNames(), "batch_id")


def _before(folders: dict[str, str], before: int | None) -> dict[str, str]:
    return {n: f for n, f in folders.items() if before is None or int(n) < before}


def read(
    spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet", before: int | None = None, names: Iterable[str] | None = None
) -> DataFrame:
    """Rows of all finished writes, of those numbered below ``before``, or of those named; with their number as ``batch_id``."""
    folders = _before(finished(spark, root), before)
    chosen = folders if names is None else [n for n in dict.fromkeys(names) if n in folders]
    return _load(spark, root, [folders[n] for n in chosen], schema, fmt)


def read_latest(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the last finished write only: for tables that every write holds in full."""
    folders = _before(finished(spark, root), before)
    last = [folders[max(folders, key=int)]] if folders else []
    return _load(spark, root, last, schema, "parquet").drop("batch_id")


def replace_dates(df: DataFrame, root: str, number: int | None = None) -> None:
    """Write per-day rows; from now on readers take their dates from this write and all others from earlier ones.

    Without a number the write follows all others.  One task writes each date, as days are summaries.
    """
    add(df.repartition("date"), root, claim(df.sparkSession, root) if number is None else number, by=["date"])


def read_dates(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """For each date the rows of the last write that holds it; a filter on ``date`` reads only its folders."""
    folders = _before(finished(spark, root), before)
    names = {folder: int(name) for name, folder in folders.items()}
    newest: dict[str, tuple[int, str]] = {}
    for path in _matching(spark, f"{root.rstrip('/')}/write=*/date=*") if folders else []:
        folder, _, date = path.rpartition("/")
        if folder in names:
            newest[date] = max(newest.get(date, (-1, "")), (names[folder], path))
    return _load(spark, root, [path for _, path in newest.values()], schema, "parquet").drop("batch_id")
