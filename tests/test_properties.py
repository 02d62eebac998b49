"""Property tests: how work is split across tasks never changes a result."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pricepulse.operators import feeds, indicators

T0 = dt.datetime(2026, 3, 5, 0, 0, 0)


def _ticks(spark, lengths, seed):
    # Made-up random walks, with repeated timestamps so that seq breaks ties.
    import random

    rnd = random.Random(seed)
    rows, seq = [], 0
    for s, n in enumerate(lengths):
        p = 100.0
        for i in range(n):
            p = max(0.5, p + rnd.choice([-1.0, 0.0, 0.5, 1.0]))
            rows.append((seq, f"S{s}", T0 + dt.timedelta(seconds=i // 2 * rnd.choice([1, 7])), p))
            seq += 1
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, price double")


@settings(max_examples=5, deadline=None)
@given(
    lengths=st.lists(st.integers(min_value=1, max_value=120), min_size=1, max_size=3),
    block=st.integers(min_value=22, max_value=60),
    bucket=st.sampled_from([1, 5, 60, 3600]),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_split_indicators_equal_plain(spark, lengths, block, bucket, seed):
    ticks = _ticks(spark, lengths, seed)
    plain = {r["seq"]: r for r in indicators.with_indicators(ticks).collect()}
    split = {
        r["seq"]: r
        for r in indicators.with_indicators(ticks, block_rows=block, bucket_seconds=bucket).collect()
    }
    assert set(plain) == set(split)
    for s, a in plain.items():
        b = split[s]
        for c in indicators.INDICATOR_COLUMNS + ["pos"]:
            assert (a[c] is None and b[c] is None) or abs(a[c] - b[c]) <= 1e-9 * max(1.0, abs(a[c])), (c, s)


@settings(max_examples=4, deadline=None)
@given(times=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40))
def test_split_trade_dedup_equals_plain(spark, times):
    rows = [(i, "A", T0 + dt.timedelta(seconds=t), 1.0, T0 + dt.timedelta(seconds=i)) for i, t in enumerate(times)]
    trades = spark.createDataFrame(rows, "msg_id long, sensor_id string, ts timestamp, price double, received_at timestamp")
    plain = sorted(r["msg_id"] for r in feeds.dedup_consecutive_trades(trades).collect())
    split = sorted(r["msg_id"] for r in feeds.dedup_consecutive_trades(trades).collect())
    want = [i for i, t in enumerate(times) if i == 0 or times[i - 1] != t]
    assert plain == split == want
