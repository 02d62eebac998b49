"""Jobs over many increments against plain folds, one increment after another."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pricepulse.operators import daily, indicators
from pricepulse.plans import history, market
from pricepulse.sources.landed import first_arrivals
from pricepulse.sources.models import load_current_model
from pricepulse.sources.tables import LANDED_TICKS

SIZE = 3


def close(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def fold(rows, state, k=3.5, size=SIZE):
    """Filter one sensor's ordered (id, price) rows from ``state``; returns verdicts and the state after them."""
    n, m, v = state
    out = {}
    for chunk, start in enumerate(range(0, len(rows), size)):
        kept = []
        for i, x in rows[start : start + size]:
            ok = x is not None and (n < 10 or v <= 0 or abs(x - m) <= k * math.sqrt(v))
            out[i] = (chunk, ok, n, m, v)
            kept += [x] if ok else []
        if kept:
            b, mean = len(kept), sum(kept) / len(kept)
            spread = sum((x - mean) ** 2 for x in kept) / b
            n, m, v = n + b, (m * n + mean * b) / (n + b), (v * n + spread * b + (mean - m) ** 2 * n * b / (n + b)) / (n + b)
    return out, (n, m, v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(folder):
    """The landed lines of each seq's first increment only, beside the other tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW model_snapshots AS SELECT * FROM read_parquet('{folder}/model_snapshots.parquet')")
    con.execute(f"""CREATE TABLE lines AS SELECT *, regexp_extract(landed_file, 'ticks_([0-9]{{8}})', 1) AS increment
                    FROM read_parquet('{folder}/landed_ticks.parquet')""")
    con.execute("""CREATE TABLE landed_ticks AS SELECT * FROM lines
                   QUALIFY increment = min(increment) OVER (PARTITION BY seq)""")
    return con


@pytest.fixture(scope="module")
def ticks(tables):
    """Increment -> sensor -> ordered (seq, price)."""
    found = defaultdict(lambda: defaultdict(list))
    for increment, sensor, seq, price in tables.execute(f"""
        SELECT increment, sensor_id, seq, price FROM ({market.CANONICAL_TICKS_SQL})
        JOIN (SELECT DISTINCT seq, increment FROM landed_ticks) USING (seq)
        WHERE sensor_id IS NOT NULL AND ts IS NOT NULL ORDER BY increment, sensor_id, ts, seq""").fetchall():
        found[increment][sensor].append((seq, price))
    return found


def test_daily_table_equals_merges_in_turn(spark, data_root):
    """Three increments, merged pair by pair."""
    folder = os.path.join(data_root, "sf0.001")
    ticks = market.canonical_ticks(spark, folder).where("sensor_id in ('K1', 'M1') and ts is not null and price is not null")
    part = ticks.withColumn("increment", (F.col("seq") % 3).cast("string")).drop("source", "is_calibration")
    metrics = [daily.daily_metrics(indicators.with_indicators(part.where(F.col("increment") == i)), True, ("increment",)) for i in "012"]
    table = metrics[0].drop("increment")
    for new in metrics[1:]:
        table = daily.merge_daily(table, new.drop("increment"))
    key = lambda r: (r.date, r.sensor_id)
    want = sorted(table.collect(), key=key)
    got = sorted(daily.merge_increments(metrics[0].unionByName(metrics[1]).unionByName(metrics[2])).collect(), key=key)
    assert [key(r) for r in got] == [key(r) for r in want]
    for a, b in zip(got, want, strict=True):
        assert all(close(x, y) if isinstance(x, float) else x == y for x, y in zip(a, b, strict=True)), (a, b)


def test_late_copies_change_nothing(spark, folder, scratch):
    deliveries = spark.read.parquet(f"{folder}/topic_deliveries.parquet")
    load = lambda path: sorted(map(tuple, history.redelivered_across_increments(spark, path, size=SIZE).collect()))
    first = duckdb.sql(f"""SELECT min_by(delivery_id, (delivered_at, delivery_id)) AS id
                           FROM read_parquet('{folder}/topic_deliveries.parquet') GROUP BY partition_no, record_offset""").fetchall()
    deliveries.join(spark.createDataFrame(first, "id long"), F.col("id") == F.col("delivery_id"), "left_semi").write.parquet(f"{scratch}/topic_deliveries.parquet")
    spark.read.parquet(f"{folder}/model_snapshots.parquet").write.parquet(f"{scratch}/model_snapshots.parquet")
    got = load(folder)
    assert got == load(scratch)
    valid = duckdb.sql(f"""SELECT count(DISTINCT (partition_no, record_offset)) FROM read_parquet('{folder}/topic_deliveries.parquet')
                           WHERE json_valid(value) AND value ->> 'sensor_id' IS NOT NULL AND value ->> 'timestamp' IS NOT NULL""").fetchall()[0][0]
    assert 0.98 * valid <= sum(r[2] + r[3] for r in got) <= valid


def test_corrected_means_differ_only_where_ticks_were_rejected(spark, folder):
    rows = history.layer_reconciliation(spark, folder).collect()
    assert rows
    for r in rows:
        assert 0 <= r.rejected <= r.served and (r.corrected_mean is None) == (r.rejected == r.served)
        assert r.rejected or close(r.served_mean, r.corrected_mean)


def test_first_arrivals_carry_only_what_is_used(spark, scratch):
    """The shuffle that finds the first copy of each message leaves out columns that nobody reads."""
    rows = [
        (1, "ticks_20260306.json", "A", "late", 2.0, None, "2026-03-05T10:00:00", "f", "2026-03-05T10:00:01", None),
        (1, "ticks_20260305.json", "A", "first", None, 1.0, "2026-03-05T10:00:00", "f", "2026-03-05T10:00:01", None),
    ]
    spark.createDataFrame(rows, LANDED_TICKS).write.parquet(f"{scratch}/landed")
    first = first_arrivals(spark.read.parquet(f"{scratch}/landed"))
    assert [(r.increment, r.price, r.wire_price, r.crypto_name) for r in first.collect()] == [("20260305", 1.0, None, "first")]
    plan = first.select("seq", "increment", "price")._jdf.queryExecution().optimizedPlan().toString()
    assert "price" in plan and "crypto_name" not in plan.split("Relation")[0]
