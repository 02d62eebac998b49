"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed hash.  A source's share is the documents whose hash
lies under the source's threshold, so the mix needs no sort and a rerun takes
the same documents.  Thresholds come from word counts by source and hash bucket:
the bucket in which the budget runs out is split again, the others are done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import WORD, free_name, stored

HASH_BITS = 60
BUCKET_BITS = 10
# Three rounds give 2^30 steps of the hash for each source.
LEVELS = 3


def words(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: str = "source") -> Column:
    """A source's name that is never null and sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))


def _hash() -> Column:
    """The document's place between 0 and 2^60; only equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target`` to a table with one row per source (``key``, ``source_size``).

    Sources in order of their key take the weights in turn and share the total size by them.  No target exceeds
    ``most`` times its source's size; what is over is shared again by weight among the others.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    limit = most * F.col("source_size")
    # Sources reach their limit in order of limit / weight; `level` is what a weight of 1 gets once those before are full.
    filled = Window.orderBy(limit / F.col("weight"), "key")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("rest", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("rest"))
        .withColumn("open", F.col("level") * F.col("weight") < limit)
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("full", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(limit).cast("double"))
        .select("key", "source_size", "target")
    )


def _plan(documents: DataFrame, weights: tuple[float, ...], most: int) -> tuple[DataFrame, DataFrame]:
    """Sizes and hashes of all documents, and per source its target, whole copies and threshold (``low``)."""
    rows = stored(documents.select("doc_id", _key().alias("key"), words().alias("size"), _hash().alias("hash")), "mix-sizes")
    shift = HASH_BITS - BUCKET_BITS
    buckets = stored(
        rows.groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("size")), "mix-buckets"
    )
    targets = source_targets(buckets.groupBy("key").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most)))
    bounds = (
        targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("long"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("low", F.lit(0).cast("long"))
    )
    for level in range(LEVELS):
        if level:
            cut = F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("low", shift + BUCKET_BITS)
            buckets = (
                rows.join(bounds.select("key", "low"), "key").where(cut)
                .groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("size"))
            )
        bounds = stored(_refined(bounds, buckets, shift, level == LEVELS - 1), f"mix-bounds-{level}")
        shift -= BUCKET_BITS
    return rows, bounds


def _refined(bounds: DataFrame, buckets: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold to the bucket in which its budget runs out; at last to its nearer end."""
    fits = F.col("upto") <= F.col("budget")
    cut = (
        buckets.withColumn("upto", F.sum("size").over(Window.partitionBy("key").orderBy("bucket")))
        .join(bounds.select("key", "budget"), "key")
        .groupBy("key")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("spent"),
            F.min(F.when(~fits, F.struct("bucket", "upto"))).alias("next"),
            (F.max("bucket") + 1).alias("end"),
        )
    )
    start = F.col("next.bucket")
    if last:
        start += (F.col("next.upto") - F.col("budget") < F.col("budget") - F.col("spent")).cast("long")
    return bounds.join(cut, "key", "left").select(
        "key", "source_size", "target", "whole",
        (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
        F.coalesce(F.shiftleft(F.coalesce(start, "end"), shift), "low").alias("low"),
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` (words wanted from the source) and ``copies``
    (0 to ``most``).  A source that must give more than it has is taken whole as often as fits, and the rest comes
    from the documents under its threshold.

    A null text counts no words, a null source is a source of its own, equal rows are taken together, an empty
    table gives an empty mix, and columns other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    rows, bounds = _plan(documents, weights, most)
    copies = F.least(F.col("whole") + (F.col("hash") < F.col("low")).cast("long"), F.lit(most))
    return rows.join(bounds, "key").select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: the rows of ``documents`` with all their columns, each as often as the mix takes it."""
    _, bounds = _plan(documents, weights, most)
    name = free_name(documents, "_mix")
    source = bounds.select(F.struct("key", "whole", "low").alias(name))
    copies = F.least(F.col(f"{name}.whole") + (_hash() < F.col(f"{name}.low")).cast("long"), F.lit(most))
    return (
        documents.join(source, _key() == F.col(f"{name}.key"))
        .withColumn(name, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .drop(name)
    )
