"""Baselines over time against direct computations on small made-up ticks."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pricepulse.operators import summaries
from pricepulse.operators.as_of import as_of_join
from pricepulse.operators.trailing import trailing_baseline

START = datetime(2026, 1, 1, 12)
TICKS = "seq long, sensor_id string, ts timestamp, price double"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def made_ticks(count: int, seed: int):
    """Few whole seconds, so that many ticks share an instant or lie exactly one span apart; 'flat' never moves."""
    rng = random.Random(seed)
    ticks = [(i, rng.choice(["a", "b", "flat"]), at(rng.randrange(0, 1500, 10)), rng.gauss(50, 9)) for i in range(count)]
    return [(i, s, t, 0.1 if s == "flat" else x) for i, s, t, x in ticks]


def test_trailing_baseline_equals_a_plain_window(spark):
    ticks = [*made_ticks(600, 1), (900, "lone", at(0), 1.0), (901, "lone", at(300), 2.0), (902, "lone", at(600.000001), 3.0)]
    rows = trailing_baseline(spark.createDataFrame(ticks, TICKS)).collect()
    assert len(rows) == len(ticks)
    got = {r["seq"]: r for r in rows}
    for seq, sensor, ts, price in ticks:
        window = [x for _, s, t, x in ticks if s == sensor and ts - timedelta(minutes=5) <= t < ts]
        r = got[seq]
        assert r["n"] == len(window)
        assert (r["mean"] is None) == (not window) and (r["std_dev"] is None) == (len(window) < 2)
        sd = None
        if window:
            assert math.isclose(r["mean"], statistics.fmean(window), rel_tol=1e-12)
        if len(window) > 1:
            sd = statistics.stdev(window) if len(set(window)) > 1 else 0.0
            assert r["std_dev"] == 0.0 if sd == 0.0 else math.isclose(r["std_dev"], sd, rel_tol=1e-9)
        assert r["kept"] == (len(window) < 10 or sd == 0 or abs(price - statistics.fmean(window)) <= 3.5 * sd)


def test_trailing_baseline_of_no_ticks(spark):
    assert trailing_baseline(spark.createDataFrame([], TICKS)).collect() == []


def test_as_of_join_takes_the_version_in_force(spark):
    ticks = made_ticks(300, 2)
    rng = random.Random(3)
    versions = [(rng.choice("ab"), at(rng.randrange(-4000, 1500, 10)), i, f"v{i}") for i in range(40)]
    versions += [("a", at(500), 100, "earlier"), ("a", at(500), 101, "later"), ("a", None, 102, "undated"), (None, at(0), 103, "no key")]
    frame = spark.createDataFrame(versions, "sensor_id string, since timestamp, id long, model string")
    joined = as_of_join(spark.createDataFrame(ticks, TICKS), frame, "sensor_id", F.col("ts"), "since", "id", "model", slot_seconds=60)
    got = {r["seq"]: r["model"] for r in joined.collect()}
    assert len(got) == len(ticks)
    for seq, sensor, ts, _ in ticks:
        valid = [(t, i, m) for s, t, i, m in versions if s == sensor and t is not None and t <= ts]
        assert got[seq] == (max(valid)[2] if valid else None)


def test_a_later_model_changes_nothing_before_it(spark):
    ticks = spark.createDataFrame(made_ticks(100, 4), TICKS)
    schema = "sensor_id string, since timestamp, id long, model string"
    old, new = [("a", at(0), 1, "old")], [("a", at(700), 2, "new")]

    def models(versions):
        joined = as_of_join(ticks, spark.createDataFrame(versions, schema), "sensor_id", F.col("ts"), "since", "id", "model")
        return {(r["seq"], r["model"]) for r in joined.where(F.col("ts") < F.lit(at(700))).collect()}

    assert models(old) == models(old + new)


def test_trainer_runs_are_the_same_however_ticks_land(spark, scratch):
    ticks = [(i, s, t, None if i % 17 == 0 else x) for i, s, t, x in made_ticks(500, 5)]
    stores = {"whole": [ticks], "late": [ticks[0::3], ticks[1::3], ticks[2::3]]}
    runs = {}
    for name, increments in stores.items():
        for number, landed in enumerate([*increments, increments[-1]]):
            # The last increment runs twice, which must add nothing.
            frame = spark.createDataFrame(landed, TICKS)
            summaries.store_price_summaries(frame, f"{scratch}/{name}", min(number, len(increments) - 1))
        runs[name] = {(r["run_at"], r["sensor_id"]): r for r in summaries.trainer_runs(spark, f"{scratch}/{name}").collect()}
    assert runs["whole"].keys() == runs["late"].keys()
    assert {run for run, _ in runs["whole"]} == {at(s) for s in range(600, 1800, 300)}
    for (run, sensor), r in runs["late"].items():
        used = [x for _, s, t, x in ticks if s == sensor and run - timedelta(minutes=10) <= t < run]
        prices = [x for x in used if x is not None]
        assert r["count"] == len(used) and math.isclose(r["mean"], statistics.fmean(prices), rel_tol=1e-12)
        want = statistics.stdev(prices) if len(set(prices)) > 1 else 0.0
        assert math.isclose(r["std_dev"], want, rel_tol=1e-9) and (want > 0 or r["std_dev"] == 0)


def test_active_and_new_sensors_from_increments(spark, scratch):
    days = [(0, range(0, 40_000)), (3, range(20_000, 60_000)), (40, range(0, 100))]
    for number, (day, sensors) in enumerate(days):
        ticks = spark.range(sensors.start, sensors.stop).select(
            F.when(F.col("id") == 0, "").otherwise(F.col("id").cast("string")).alias("sensor_id"), F.lit(START + timedelta(days=day)).alias("ts")
        )
        summaries.store_sensor_sets(ticks, scratch, number)
    got = {((r["date"] - START.date()).days, r["days"]): (r["active"], r["fresh"]) for r in summaries.active_sensors(spark, scratch).collect()}
    want = {
        (0, 1): (40_000, 40_000), (0, 7): (40_000, 40_000), (0, 30): (40_000, 40_000),
        (3, 1): (40_000, 20_000), (3, 7): (60_000, 60_000), (3, 30): (60_000, 60_000),
        (40, 1): (100, 0), (40, 7): (100, 0), (40, 30): (100, 0),
    }
    assert got.keys() == want.keys()
    for key, (active, fresh) in want.items():
        assert abs(got[key][0] - active) <= 0.05 * active and abs(got[key][1] - fresh) <= 0.05 * 60_000
