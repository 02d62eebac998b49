"""Each tick against its sensor's ticks of the minutes before it.

A sliding time frame would add up its whole window again for every tick.
Instead time is cut into cells as long as the span, so a tick's window is the
end of the previous cell and the start of its own.  Every tick also goes, moved
ahead by the span, into the next cell.  There a running sum from the end of the
cell covers the first part and one from its start the second, and both parts
merge exactly.  A cell of one sensor is one unit of work, however long its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.operators.baseline import fold_moments

SPAN_SECONDS = 300
SIGMA = 3.5
MIN_COUNT = 10


def trailing_baseline(ticks: DataFrame, span_seconds: int = SPAN_SECONDS, k: float = SIGMA, min_count: int = MIN_COUNT) -> DataFrame:
    """Number, mean and sample deviation of the prices of the span before each tick, and a verdict.

    The window reaches from ``ts - span``, included, to ``ts``, excluded, so
    ticks of one instant never judge each other.  ``ticks`` have a sensor, time and price.
    ``mean`` is NULL for an empty window, ``std_dev`` for fewer than two prices; it
    is exactly 0 if all are equal.  A tick is kept if fewer than ``min_count``
    ticks precede it, they are all equal, or it lies within ``k`` deviations.
    """
    span = span_seconds * 1_000_000
    moved_copy = F.explode(F.array(F.lit(False), F.lit(True))).alias("_moved")
    placed = ticks.select("seq", "sensor_id", "price", "ts", moved_copy)
    placed = placed.withColumn("_at", F.unix_micros("ts") + F.when(F.col("_moved"), span).otherwise(0))
    placed = placed.withColumn("_cell", F.floor(F.col("_at") / span))
    cell = Window.partitionBy("sensor_id", "_cell")
    parts = {
        "own": (~F.col("_moved"), cell.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)),
        "moved": (F.col("_moved"), cell.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    }
    for name, (chosen, frame) in parts.items():
        x = F.when(chosen, F.col("price"))
        figures = {"n": F.count(x), "mean": F.avg(x), "var": F.var_pop(x), "least": F.min(x), "most": F.max(x)}
        placed = placed.withColumns({f"_{name}_{f}": c.over(frame) for f, c in figures.items()})

    own, moved = ([F.col(f"_{p}_{f}") for f in ("n", "mean", "var")] for p in parts)
    both = fold_moments(own[0], F.coalesce(own[1], F.lit(0.0)), F.coalesce(own[2], F.lit(0.0)), *moved)
    equal = F.least("_own_least", "_moved_least") == F.greatest("_own_most", "_moved_most")
    n, mean = F.col("n"), F.col("mean")
    merged = {"n": both["count"], "mean": both["mean"], "_var": both["variance"], "_equal": equal}
    out = placed.where(~F.col("_moved")).select("seq", "sensor_id", "price", *[c.alias(name) for name, c in merged.items()])
    out = out.withColumns(
        {
            "mean": F.when(n > 0, mean),
            "std_dev": F.when(n > 1, F.when(F.col("_equal"), 0.0).otherwise(F.sqrt(F.col("_var") * n / (n - 1)))),
        }
    )
    near = F.abs(F.col("price") - mean) <= k * F.col("std_dev")
    verdict = (n < min_count) | (F.col("std_dev") == 0) | near
    return out.select("seq", "sensor_id", "n", "mean", "std_dev", verdict.alias("kept"))
