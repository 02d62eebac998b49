"""Session-level helpers shared by every job.

* All tick times are UTC, so jobs pin the session time zone to UTC.
* Durable intermediate results go under the cluster's shared checkpoint
  folder (``spark.checkpoint.dir``); nothing is written to machine-local
  temporary folders.
* Joins carry no broadcast hints: adaptive execution broadcasts a side once it
  has measured it as small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; tick times are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Also registers it as the SparkContext checkpoint directory so that
    ``DataFrame.checkpoint()`` can cut long lineages.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = root.rstrip("/")
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/pricepulse/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, which cuts its lineage and spares computing it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_like(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
