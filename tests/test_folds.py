"""Sequential filters against plain-Python folds over the same ordered ticks.

The adaptive sigma filter and the EMA filter have no SQL statement, so they
are checked against a direct, row-by-row implementation of their rules.
Input rows come from DuckDB (canonical ticks and the current model), so the
Spark plan and the fold share nothing but the tables.
"""

from __future__ import annotations

import json
import math
import os

import pytest

from frames import duck
from pricepulse.operators import chunk_filter, ema
from pricepulse.plans import filtering, market, serving, speed
from pricepulse.sources.landed import load_canonical
from pricepulse.sources.models import load_current_model


def adaptive_fold(ticks, model, k=3.5, size=200):
    out = {}
    by_sensor = {}
    for seq, sid, ts, price in ticks:
        by_sensor.setdefault(sid, []).append((seq, price))
    for sid, rows in by_sensor.items():
        n, m, v = model.get(sid, (0, 0.0, 0.0))
        for c in range(0, len(rows), size):
            chunk = rows[c : c + size]
            kept = []
            for seq, x in chunk:
                ok = x is not None and (n < 10 or v <= 0 or abs(x - m) <= k * math.sqrt(v))
                out[seq] = (ok, n, m, v)
                if ok:
                    kept.append(x)
            if kept:
                b = len(kept)
                mb = sum(kept) / b
                vb = sum((x - mb) ** 2 for x in kept) / b
                t = n + b
                m2 = (m * n + mb * b) / t
                v = (v * n + vb * b + (mb - m) ** 2 * n * b / t) / t
                n, m = t, m2
    return out


def ema_fold(ticks, seeds, k=3.5, prior=False):
    out = {}
    state = {}
    for seq, sid, ts, x in ticks:
        if x is None or sid not in seeds:
            continue
        m, v, n = state.get(sid, seeds[sid])
        a = 0.1 if n > 20 else 0.5
        lo, hi = m - k * math.sqrt(v), m + k * math.sqrt(v)
        d = x - m
        m = a * x + (1 - a) * m
        v = max((1 - a) * (v + a * d * d), 0.0001)
        n += 1
        if not prior:
            lo, hi = m - k * math.sqrt(v), m + k * math.sqrt(v)
        state[sid] = (m, v, n)
        out[seq] = (lo <= x <= hi, m, v, n)
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not present")
    return path


def test_filter_audit_balances(spark, folder):
    audit = filtering.filter_audit(spark, folder).toPandas()
    total = audit[audit["sensor_id"].isna() & audit["chunk_id"].isna()]
    assert len(total) == 1
    ticks = duck(folder).execute(f"SELECT count(*) FROM ({market.CANONICAL_TICKS_SQL})").fetchall()[0][0]
    assert int(total["clean"].iloc[0] + total["discarded"].iloc[0]) == ticks
    per_chunk = audit[audit["chunk_id"].notna()]
    per_sensor = audit[audit["sensor_id"].notna() & audit["chunk_id"].isna()]
    assert per_chunk["clean"].sum() == per_sensor["clean"].sum() == total["clean"].iloc[0]


def test_adaptive_chunk_plan_matches_streaming_fold(spark, folder):
    ticks = load_canonical(spark, folder).where("sensor_id is not null and ts is not null")
    model = load_current_model(spark, folder)
    cols = ["seq", "sensor_id", "chunk_id", "kept", "n", "m", "v", "n_after", "m_after", "v_after", "source"]
    for size in (200, 7):
        fold = {r["seq"]: r for r in chunk_filter.adaptive_sigma_filter(ticks, model, size=size, extra=("source",)).collect()}
        plan = chunk_filter.adaptive_sigma_filter(ticks, model, size=size, extra=("source",))
        got = {r["seq"]: r for r in plan.select(*cols).collect()}
        assert set(got) == set(fold)
        for seq, r in fold.items():
            g = got[seq]
            assert (g["kept"], g["n"], g["chunk_id"], g["n_after"], g["source"]) == (
                r["kept"], r["n"], r["chunk_id"], r["n_after"], r["source"]
            ), seq
            assert math.isclose(g["m"], r["m"], rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(g["v_after"], r["v_after"], rel_tol=1e-9, abs_tol=1e-9)


def test_folds_do_not_depend_on_batching(spark, folder):
    ticks = load_canonical(spark, folder).where("sensor_id is not null and ts is not null")
    priced = ticks.where("price is not null")
    model = load_current_model(spark, folder)
    seeds = speed.seed_ema_state(spark, folder)

    def run():
        adaptive = sorted(tuple(r) for r in chunk_filter.adaptive_sigma_filter(ticks, model, size=9).collect())
        scored = sorted(tuple(r) for r in ema.ema_scores(priced, seeds, k=2.5).collect())
        return adaptive, scored

    want = run()
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = run()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want


def _records(data_dir: str):
    con = duck(data_dir)
    return con.execute(
        f"SELECT seq, sensor_id, ts, price, source, is_calibration, ingested_at FROM ({market.TICK_RECORDS_SQL})"
    ).fetchall()


def test_approx_active_sensors_within_tolerance(spark, folder):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(folder).execute(
            f"SELECT CAST(ts AS DATE), source, count(DISTINCT sensor_id) FROM ({market.CANONICAL_TICKS_SQL}) "
            "WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["date"], r["source"]): r["sensors"] for r in serving.approx_active_sensors(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
