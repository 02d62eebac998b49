"""The exponentially weighted filter as running sums, against one fold over the same long series."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from pricepulse.operators import ema
from test_folds import ema_fold

START = datetime(2026, 1, 1)


def series(length: int):
    """Made-up prices: noisy, flat for long (variance at its floor), with a jump, and large with tiny moves."""
    rng = random.Random(5)
    prices = {
        "noisy": [100 + rng.gauss(0, 5) for _ in range(length)],
        "flat": [7.0 if i < length - 50 else 9.0 for i in range(length)],
        "large": [60_000 + rng.random() / 100 for _ in range(length)],
        "short": [3.0, 4.0, -5.0],
        "unseeded": [1.0],
    }
    rows = [(s, START + timedelta(seconds=i // 3), x) for s, xs in prices.items() for i, x in enumerate(xs)]
    return [(seq, s, ts, x) for seq, (s, ts, x) in enumerate(rows)]


SEEDS = {"noisy": (90.0, 4.0, 3), "flat": (0.0, 1e6, 100), "large": (60_000.0, 0.0, 0), "short": (3.0, 1.0, 20)}


@pytest.mark.parametrize("prior", [False, True])
def test_scan_equals_the_fold_over_block_borders(spark, prior):
    ticks = series(9_000)
    want = ema_fold(ticks, SEEDS, k=2.5, prior=prior)
    frame = spark.createDataFrame(ticks, "seq long, sensor_id string, ts timestamp, price double")
    seeds = spark.createDataFrame([(s, *v) for s, v in SEEDS.items()], "sensor_id string, mean double, variance double, count long")
    got = ema.ema_scores(frame, seeds, k=2.5, bounds="prior" if prior else "posterior").collect()
    assert len(got) == len(want)
    for r in got:
        accepted, mean, variance, count = want[r["seq"]]
        assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9), r
        assert math.isclose(r["variance"], variance, rel_tol=1e-9), (r, variance)
        assert (r["accepted"], r["count"]) == (accepted, count), r


def test_scan_runs_without_python_workers(spark):
    frame = spark.createDataFrame(series(10), "seq long, sensor_id string, ts timestamp, price double")
    seeds = spark.createDataFrame([("noisy", 1.0, 1.0, 1)], "sensor_id string, mean double, variance double, count long")
    plan = ema.ema_scores(frame, seeds)._jdf.queryExecution().toString()
    assert "InPandas" not in plan and "Python" not in plan
