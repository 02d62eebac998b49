"""Technical indicators per tick: price change, RSI, Bollinger bands, momentum.

Each sensor's ticks are one series in ``(ts, seq)`` order.  Frames are row
frames and partial at the start of a series:

* change = price - previous price (0 on the first tick), split into gain/loss;
* RSI over the current tick and the 14 before it, simple averages:
  ``rs = avg_gain / avg_loss`` (100 when there is no loss), ``rsi = 100 - 100/(1+rs)``,
  so a series without losses gives 99.009901, never 100;
* Bollinger bands over the current tick and the 20 before it:
  ``mean +/- 2 * sample deviation``, NULL while the frame holds one tick;
* momentum = percent change from the price 10 ticks earlier, 0 when that
  price is missing or not positive.

All of them come out of one windowed pass (``series.ordered_frames``): one
shuffle and one sort for inputs that fit, skew-safe blocks for large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricepulse.operators.series import BLOCK_ROWS, BUCKET_SECONDS, ordered_frames

RSI_ROWS = 15
BAND_ROWS = 21
BAND_WIDTH = 2.0
MOMENTUM_LAG = 10

INDICATOR_COLUMNS = ["change", "gain", "loss", "rsi", "bollinger_upper", "bollinger_lower", "momentum"]


def with_indicators(
    ticks: DataFrame,
    rsi_rows: int = RSI_ROWS,
    band_rows: int = BAND_ROWS,
    band_width: float = BAND_WIDTH,
    momentum_lag: int = MOMENTUM_LAG,
    block_rows: int = BLOCK_ROWS,
    bucket_seconds: int = BUCKET_SECONDS,
    key: str = "sensor_id",
) -> DataFrame:
    """Add ``pos`` and the indicator columns to each tick.

    ``ticks`` needs ``seq`` and non-NULL ``sensor_id``, ``ts`` and ``price``.
    ``block_rows`` and ``bucket_seconds`` tune how a long
    series is split across tasks; they never change the result.  ``key`` names
    the column whose values have a series each.
    """
    # The RSI frame averages gains, and each gain looks one row further back.
    halo = max(rsi_rows, band_rows - 1, momentum_lag)

    def changes(spec: WindowSpec) -> dict[str, Column]:
        change = F.coalesce(F.col("price") - F.lag("price", 1).over(spec), F.lit(0.0))
        band = spec.rowsBetween(-(band_rows - 1), 0)
        return {
            "change": change,
            "_p_back": F.lag("price", momentum_lag).over(spec),
            "_mid": F.avg("price").over(band),
            "_sd": F.stddev_samp("price").over(band),
        }

    def gains(spec: WindowSpec) -> dict[str, Column]:
        change = F.col("change")
        return {
            "gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
            "loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
        }

    def averages(spec: WindowSpec) -> dict[str, Column]:
        frame = spec.rowsBetween(-(rsi_rows - 1), 0)
        return {"_ag": F.avg("gain").over(frame), "_al": F.avg("loss").over(frame)}

    out = ordered_frames(
        ticks,
        [changes, gains, averages],
        halo,
        key,
        block_rows=block_rows,
        bucket_seconds=bucket_seconds,
    )
    rs = F.when(F.col("_al") > 0, F.col("_ag") / F.col("_al")).otherwise(F.lit(100.0))
    back = F.col("_p_back")
    return out.select(
        *ticks.columns,
        "pos",
        "change",
        "gain",
        "loss",
        (F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)).alias("rsi"),
        (F.col("_mid") + band_width * F.col("_sd")).alias("bollinger_upper"),
        (F.col("_mid") - band_width * F.col("_sd")).alias("bollinger_lower"),
        F.when(back > 0, (F.col("price") - back) / back * 100.0).otherwise(F.lit(0.0)).alias("momentum"),
    )


def price_change(ticks: DataFrame) -> DataFrame:
    """Per-tick change from the previous price, split into gain and loss."""
    return with_indicators(ticks).select("seq", "sensor_id", "change", "gain", "loss")


def rsi(ticks: DataFrame, rows: int = RSI_ROWS) -> DataFrame:
    """Relative strength index per tick over the last ``rows`` ticks."""
    return with_indicators(ticks, rsi_rows=rows).select("seq", "sensor_id", "rsi")


def bollinger(ticks: DataFrame, rows: int = BAND_ROWS, width: float = BAND_WIDTH) -> DataFrame:
    """Bollinger bands per tick over the last ``rows`` ticks."""
    return with_indicators(ticks, band_rows=rows, band_width=width).select(
        "seq",
        "sensor_id",
        F.col("bollinger_upper").alias("upper"),
        F.col("bollinger_lower").alias("lower"),
    )


def momentum(ticks: DataFrame, lag: int = MOMENTUM_LAG) -> DataFrame:
    """Percent change of each price from the price ``lag`` ticks earlier."""
    return with_indicators(ticks, momentum_lag=lag).select("seq", "sensor_id", "momentum")


def tick_indicators(ticks: DataFrame) -> DataFrame:
    """All indicators for every tick, with the tick's UTC date."""
    return with_indicators(ticks).select(
        "seq",
        "sensor_id",
        "ts",
        F.to_date("ts").alias("date"),
        "price",
        "gain",
        "loss",
        "rsi",
        "bollinger_upper",
        "bollinger_lower",
        "momentum",
    )
