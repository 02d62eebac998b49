"""Daily per-sensor summaries, their incremental merge, and display signals.

A tick counts under the UTC date of its event time, so a late tick reaches
the day it belongs to.  Open and close are the prices of the least and
greatest ``(ts, seq)`` of the day; the merge keeps those keys so that two
batches combine correctly even when the later batch holds earlier ticks.

All aggregations are plain ``groupBy`` aggregates: Spark combines partial
aggregates map-side, so a hot sensor never concentrates raw ticks in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY_KEY = ["date", "sensor_id"]

OHLC_COLUMNS = ["open", "close", "min", "max", "mean", "volatility", "count"]
METRIC_COLUMNS = OHLC_COLUMNS + [
    "avg_rsi",
    "bollinger_upper",
    "bollinger_lower",
    "avg_momentum",
    "daily_change",
    "daily_change_pct",
]
# Order keys of the day's first and last tick, kept in the stored table so
# that later merges can decide which side's open and close win.
ORDER_KEYS = ["first_ts", "first_seq", "last_ts", "last_seq"]


def _order_key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def _ohlc_aggs() -> list[Column]:
    key = _order_key()
    return [
        F.min_by("price", key).alias("open"),
        F.max_by("price", key).alias("close"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("volatility"),
        F.count(F.lit(1)).alias("count"),
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
    ]


def _unpack_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "first_ts": F.col("_first.ts"),
            "first_seq": F.col("_first.seq"),
            "last_ts": F.col("_last.ts"),
            "last_seq": F.col("_last.seq"),
        }
    ).drop("_first", "_last")


def with_change(df: DataFrame) -> DataFrame:
    """Add ``daily_change`` and ``daily_change_pct`` (0 unless open > 0)."""
    change = F.col("close") - F.col("open")
    pct = F.when(F.col("open") > 0, change / F.col("open") * 100.0).otherwise(F.lit(0.0))
    return df.withColumns({"daily_change": change, "daily_change_pct": pct})


def daily_ohlc(ticks: DataFrame, keep_order_keys: bool = False) -> DataFrame:
    """Open, close, min, max, mean, sample deviation and count per sensor-day.

    ``ticks`` needs non-NULL ``sensor_id``, ``ts`` and ``price``.
    """
    out = _unpack_keys(
        ticks.withColumn("date", F.to_date("ts")).groupBy(*DAILY_KEY).agg(*_ohlc_aggs())
    )
    cols = DAILY_KEY + OHLC_COLUMNS + (ORDER_KEYS if keep_order_keys else [])
    return out.select(*cols)


def daily_metrics(indicators: DataFrame, keep_order_keys: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily OHLC plus day averages of RSI, both bands and momentum.

    ``indicators`` is per-tick output of ``indicators.with_indicators``.  The
    indicator columns are averages over the day's ticks (NULLs skipped), not
    last values.  ``by`` names further columns to group by.
    """
    out = (
        indicators.withColumn("date", F.to_date("ts"))
        .groupBy(*by, *DAILY_KEY)
        .agg(
            *_ohlc_aggs(),
            F.avg("rsi").alias("avg_rsi"),
            F.avg("bollinger_upper").alias("bollinger_upper"),
            F.avg("bollinger_lower").alias("bollinger_lower"),
            F.avg("momentum").alias("avg_momentum"),
        )
    )
    out = with_change(_unpack_keys(out))
    cols = [*by, *DAILY_KEY, *METRIC_COLUMNS, *(ORDER_KEYS if keep_order_keys else [])]
    return out.select(*cols)


def _weighted(old: Column, new: Column, n_old: Column, n_new: Column) -> Column:
    return (old * n_old + new * n_new) / (n_old + n_new)


def merge_daily(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a new batch's daily metrics into stored ones, column by column.

    Both sides carry ``ORDER_KEYS``.  Rows on one side only are carried.  When
    both sides have a (date, sensor): counts add; mean is count-weighted;
    min/max are least/greatest; open comes from the side with the earlier
    first tick, close and bands from the side with the later last tick;
    volatility, avg_rsi and avg_momentum are count-weighted when both are
    present, else the new value; the daily change is recomputed.
    """
    o = old.select(*DAILY_KEY, *[F.col(c).alias("o_" + c) for c in METRIC_COLUMNS + ORDER_KEYS])
    n = new.select(*DAILY_KEY, *[F.col(c).alias("n_" + c) for c in METRIC_COLUMNS + ORDER_KEYS])
    j = o.join(n, DAILY_KEY, "full_outer")

    def oc(c: str) -> Column:
        return F.col("o_" + c)

    def nc(c: str) -> Column:
        return F.col("n_" + c)

    only_old = nc("count").isNull()
    only_new = oc("count").isNull()
    old_first = F.struct(oc("first_ts"), oc("first_seq")) <= F.struct(nc("first_ts"), nc("first_seq"))
    new_last = F.struct(nc("last_ts"), nc("last_seq")) >= F.struct(oc("last_ts"), oc("last_seq"))
    n_o, n_n = oc("count"), nc("count")

    def pick(c: str, both: Column) -> Column:
        return F.when(only_old, oc(c)).when(only_new, nc(c)).otherwise(both)

    def averaged(c: str) -> Column:
        both_present = oc(c).isNotNull() & nc(c).isNotNull()
        return pick(c, F.when(both_present, _weighted(oc(c), nc(c), n_o, n_n)).otherwise(nc(c)))

    merged = j.select(
        *DAILY_KEY,
        pick("open", F.when(old_first, oc("open")).otherwise(nc("open"))).alias("open"),
        pick("close", F.when(new_last, nc("close")).otherwise(oc("close"))).alias("close"),
        pick("min", F.least(oc("min"), nc("min"))).alias("min"),
        pick("max", F.greatest(oc("max"), nc("max"))).alias("max"),
        pick("mean", _weighted(oc("mean"), nc("mean"), n_o, n_n)).alias("mean"),
        averaged("volatility").alias("volatility"),
        pick("count", n_o + n_n).alias("count"),
        averaged("avg_rsi").alias("avg_rsi"),
        pick("bollinger_upper", F.when(new_last, nc("bollinger_upper")).otherwise(oc("bollinger_upper"))).alias(
            "bollinger_upper"
        ),
        pick("bollinger_lower", F.when(new_last, nc("bollinger_lower")).otherwise(oc("bollinger_lower"))).alias(
            "bollinger_lower"
        ),
        averaged("avg_momentum").alias("avg_momentum"),
        pick("first_ts", F.when(old_first, oc("first_ts")).otherwise(nc("first_ts"))).alias("first_ts"),
        pick("first_seq", F.when(old_first, oc("first_seq")).otherwise(nc("first_seq"))).alias("first_seq"),
        pick("last_ts", F.when(new_last, nc("last_ts")).otherwise(oc("last_ts"))).alias("last_ts"),
        pick("last_seq", F.when(new_last, nc("last_seq")).otherwise(oc("last_seq"))).alias("last_seq"),
    )
    return with_change(merged).select(*DAILY_KEY, *METRIC_COLUMNS, *ORDER_KEYS)


def merge_increments(metrics: DataFrame) -> DataFrame:
    """The daily table after merging the metrics of every ``increment`` in order.

    Gives what ``merge_daily`` gives when applied to one increment after
    another, with one aggregate: only the columns whose rule depends on the
    order are folded, over at most one value per increment and sensor-day.
    """
    first, last = (F.struct(F.col(f"{end}_ts").alias("ts"), F.col(f"{end}_seq").alias("seq")) for end in ("first", "last"))
    averaged = ("volatility", "avg_rsi", "avg_momentum")
    merged = metrics.groupBy(*DAILY_KEY).agg(
        F.min_by("open", first).alias("open"),
        F.max_by(F.struct("close", "bollinger_upper", "bollinger_lower"), last).alias("_end"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        (F.sum(F.col("mean") * F.col("count")) / F.sum("count")).alias("mean"),
        F.sum("count").alias("count"),
        F.array_sort(F.collect_list(F.struct("increment", "count", *averaged))).alias("_parts"),
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
    )

    def merge(done: Column, new: Column) -> Column:
        both = {c: _weighted(done[c], new[c], done["count"], new["count"]) for c in averaged}
        return F.struct(
            (done["count"] + new["count"]).alias("count"), *[F.coalesce(both[c], new[c]).alias(c) for c in averaged]
        )

    nothing = F.struct(F.lit(0).cast("bigint").alias("count"), *[F.lit(None).cast("double").alias(c) for c in averaged])
    folded = _unpack_keys(merged.withColumn("_fold", F.aggregate("_parts", nothing, merge)))
    table = folded.select("*", "_end.*", *[F.col(f"_fold.{c}").alias(c) for c in averaged])
    return with_change(table).select(*DAILY_KEY, *METRIC_COLUMNS, *ORDER_KEYS)


def indicator_signals(metrics: DataFrame) -> DataFrame:
    """Display classes of each sensor-day's RSI, change and momentum."""
    rsi = F.col("avg_rsi")
    return metrics.select(
        *DAILY_KEY,
        F.when(rsi > 70, "overbought").when(rsi < 30, "oversold").otherwise("neutral").alias("rsi_signal"),
        F.when(F.col("daily_change") >= 0, "up").otherwise("down").alias("change_signal"),
        F.when(F.col("avg_momentum").isNull() | (F.col("avg_momentum") >= 0), "up")
        .otherwise("down")
        .alias("momentum_signal"),
    )
