"""Operational views: container resources and landing/ingest accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.times import parse_utc

MIB = 1024.0 * 1024.0

# The fields of a container resource sample that the usage figures read.
RESOURCE_SAMPLE = (
    "struct<"
    "memory_stats:struct<usage:bigint>,"
    "networks:map<string,struct<rx_bytes:bigint,tx_bytes:bigint>>,"
    "cpu_stats:struct<cpu_usage:struct<total_usage:bigint,percpu_usage:array<bigint>>,system_cpu_usage:bigint>,"
    "precpu_stats:struct<cpu_usage:struct<total_usage:bigint>,system_cpu_usage:bigint>"
    ">"
)


def resource_usage(samples: DataFrame) -> DataFrame:
    """Memory MiB, network MiB summed over interfaces, and CPU percent per sample.

    CPU percent is ``dcpu / dsys * cores * 100`` when both deltas are
    positive, else 0; cores is the length of ``percpu_usage`` (1 if absent).
    """
    s = F.from_json("stats", RESOURCE_SAMPLE)
    parsed = samples.select("sample_id", "container", "taken_at", s.alias("s"))
    nets = F.map_values(F.col("s.networks"))

    def net_total(field: str):
        total = F.aggregate(nets, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[field], F.lit(0)))
        return F.coalesce(total, F.lit(0)).cast("double")

    dcpu = F.col("s.cpu_stats.cpu_usage.total_usage") - F.col("s.precpu_stats.cpu_usage.total_usage")
    dsys = F.col("s.cpu_stats.system_cpu_usage") - F.col("s.precpu_stats.system_cpu_usage")
    cores = F.coalesce(F.size(F.col("s.cpu_stats.cpu_usage.percpu_usage")), F.lit(-1))
    cores = F.when(cores < 0, F.lit(1)).otherwise(cores)
    cpu = F.when((dcpu > 0) & (dsys > 0), dcpu.cast("double") / dsys.cast("double") * cores * 100.0)
    return parsed.select(
        "sample_id",
        "container",
        "taken_at",
        F.round(F.coalesce(F.col("s.memory_stats.usage"), F.lit(0)).cast("double") / MIB, 2).alias("mem_mb"),
        F.round(net_total("rx_bytes") / MIB, 2).alias("net_rx_mb"),
        F.round(net_total("tx_bytes") / MIB, 2).alias("net_tx_mb"),
        F.round(F.coalesce(cpu, F.lit(0.0)), 2).alias("cpu_percent"),
    )


def ingest_counts(landed: DataFrame) -> DataFrame:
    """Landed lines, distinct messages, calibration and normal ticks per send date.

    Two grouped aggregates with numeric buffers: per (date, seq) first, which
    collapses redelivered copies, then per date.
    """
    per_msg = (
        landed.withColumn("date", F.to_date(parse_utc(F.col("ingestion_time"))))
        .groupBy("date", "seq")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.coalesce(F.col("is_calibration"), F.lit(False))).alias("cal"),
        )
    )
    return (
        per_msg.groupBy("date")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count(F.col("seq")).cast("bigint").alias("messages"),
            F.count_if(F.col("seq").isNotNull() & F.col("cal")).cast("bigint").alias("calibration"),
        )
        .withColumn("normal", F.col("messages") - F.col("calibration"))
    )


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    """Rows, distinct messages and seq / send-time ranges per landed file."""
    per_msg = (
        landed.withColumn("_sent", parse_utc(F.col("ingestion_time")))
        .groupBy("landed_file", "seq")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("_sent").alias("lo"), F.max("_sent").alias("hi"))
    )
    return per_msg.groupBy("landed_file").agg(
        F.sum("lines").cast("bigint").alias("rows"),
        F.count("seq").cast("bigint").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("lo").alias("first_ingest"),
        F.max("hi").alias("last_ingest"),
    )


def source_price_gaps(ticks: DataFrame) -> DataFrame:
    """Average price of each feed by sensor and hour, where at least two feeds have ticks, and how far they lie apart.

    ``ticks`` need non-NULL sensor_id, ts and price.  The ratio of the
    greatest to the least average is NULL when the least is not positive.
    """
    feeds = {"trade_price": "TradeStream", "spot_price": "SpotPoll", "map_price": "PriceMap"}
    averages = ticks.groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        *[F.avg(F.when(F.col("source") == source, F.col("price"))).alias(name) for name, source in feeds.items()]
    )
    present = sum(F.col(name).isNotNull().cast("int") for name in feeds)
    least = F.least(*feeds)
    return averages.where(present >= 2).withColumn("price_ratio", F.when(least > 0, F.greatest(*feeds) / least))
