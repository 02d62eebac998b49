"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepulse.runtime import scratch_path

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor never repeats the work before it, and
    gives the optimizer the true size, so it broadcasts only what is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
