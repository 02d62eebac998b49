"""Scores of a tick stream, cut into uneven batches and restarted, against one fold in arrival order."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from pricepulse.sources.landed import CANONICAL
from pricepulse.sources.models import current_entries
from pricepulse.sources.tables import MODEL_SNAPSHOTS
from pricepulse.streaming import scoring

T0 = dt.datetime(2026, 3, 1)


def test_stream_scores_equal_one_fold(spark, scratch):
    draw = random.Random(3)
    rows = []
    for seq in range(400):
        sensor = draw.choice(["A", "A", "A", "B", "C", None])  # C has no model entry
        late = dt.timedelta(seconds=seq - draw.choice([0, 0, 90]))
        price = None if seq % 37 == 0 else 100 + draw.gauss(0, 3)
        rows.append((seq, sensor, None if seq % 41 == 0 else T0 + late, price, "s", False))
    model = spark.createDataFrame([(1, T0, "trainer", '{"A": {"mean": 100, "std_dev": 2, "count": 5}, "B": {"mean": 90}}')], MODEL_SNAPSHOTS)
    stream = lambda: spark.readStream.schema(CANONICAL).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    for part, (low, high) in enumerate([(0, 7), (7, 260), (260, 400)]):
        spark.createDataFrame(rows[low:high], CANONICAL).coalesce(1).write.parquet(f"{scratch}/in/{part}")
        if part:
            scoring.start_scoring(stream(), current_entries(model), f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()

    want, states = {}, {"A": (100.0, 4.0, 5), "B": (90.0, 1_000_000.0, 100)}
    for seq, sensor, ts, x, *_ in rows:
        if sensor in states and ts is not None and x is not None:
            m, v, n = states[sensor]
            a = 0.1 if n > 20 else 0.5
            m, v, n = a * x + (1 - a) * m, max((1 - a) * (v + a * (x - m) ** 2), 0.0001), n + 1
            states[sensor] = m, v, n
            r = 3.5 * math.sqrt(v)
            want[seq] = m, v, n, m - r, m + r, m - r <= x <= m + r
    got = scoring.read_scored(spark, f"{scratch}/sink").collect()
    assert len(got) == len(want) > 200
    for row in got:
        assert tuple(row)[3:] == pytest.approx(want[row.seq], rel=1e-12)
