"""Small hand-built inputs with known answers, one per rule and boundary."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricepulse.operators import chunk_filter, daily, ema, feeds, indicators, monitoring, serving
from pricepulse.operators.series import with_positions
from pricepulse.sources import models
from pricepulse.sources.landed import canonical_ticks
from pricepulse.sources.tables import FEED_MESSAGES, LANDED_TICKS, MODEL_SNAPSHOTS

PRICES = [100, 102, 101, 105, 104, 103, 106, 108, 107, 110, 112, 111, 109, 113, 115, 114, 116, 118, 117, 119, 121, 120]
T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def series(spark, prices, sensor="X", start=0):
    rows = [(start + i, sensor, T0 + dt.timedelta(seconds=start + i), None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, price double")


def approx(v, digits=6):
    return pytest.approx(v, abs=10 ** -digits)


def test_indicator_example_rows(spark):
    out = {r["seq"]: r for r in indicators.with_indicators(series(spark, PRICES)).collect()}
    assert out[0]["rsi"] == approx(99.009901) and out[0]["bollinger_upper"] is None and out[0]["momentum"] == 0
    assert out[1]["bollinger_upper"] == approx(103.828427) and out[1]["bollinger_lower"] == approx(98.171573)
    assert out[2]["rsi"] == approx(66.666667) and out[2]["bollinger_upper"] == approx(103.0)
    assert out[10]["rsi"] == approx(80.0) and out[10]["momentum"] == approx(12.0)
    assert out[10]["bollinger_upper"] == approx(112.814128) and out[10]["bollinger_lower"] == approx(97.731326)
    assert out[14]["rsi"] == approx(75.862069) and out[14]["momentum"] == approx(10.576923)
    assert out[21]["bollinger_upper"] == approx(123.409674) and out[21]["momentum"] == approx(8.108108)


def test_indicator_daily_summary(spark):
    row = daily.daily_metrics(indicators.with_indicators(series(spark, PRICES))).collect()[0]
    assert (row["open"], row["close"], row["min"], row["max"], row["count"]) == (100, 120, 100, 121, 22)
    assert row["mean"] == approx(110.5) and row["volatility"] == approx(6.493587)
    assert row["avg_rsi"] == approx(77.219021) and row["avg_momentum"] == approx(4.999298)
    assert row["bollinger_upper"] == approx(113.155198) and row["bollinger_lower"] == approx(98.113142)
    assert row["daily_change"] == 20 and row["daily_change_pct"] == approx(20.0)


def test_blocks_do_not_change_indicators(spark):
    # Two sensors, interleaved, split into blocks far smaller than the series.
    ticks = series(spark, PRICES * 5, "A").unionByName(series(spark, PRICES[::-1] * 4, "B", start=1000))
    want = indicators.with_indicators(ticks).orderBy("seq").collect()
    got = indicators.with_indicators(ticks, block_rows=23, bucket_seconds=1).orderBy("seq").collect()
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for c in indicators.INDICATOR_COLUMNS + ["pos"]:
            assert (a[c] is None and b[c] is None) or a[c] == approx(b[c], 9), (c, a, b)


def test_chunk_filter_example(spark):
    ticks = series(spark, [101, 107, 108, 108, None, 120])
    seed = spark.createDataFrame([("X", 10, 100.0, 4.0)], "sensor_id string, count long, mean double, variance double")
    out = {r["seq"]: r for r in chunk_filter.adaptive_sigma_filter(ticks, seed, k=3.5, size=3).collect()}
    assert [out[i]["kept"] for i in range(6)] == [True, True, False, True, False, False]
    assert out[3]["m"] == approx(100.666667) and out[3]["v"] == approx(7.055556) and out[3]["n"] == 12
    assert out[5]["m_after"] == approx(101.230769) and out[5]["v_after"] == approx(10.331361)
    assert out[5]["n_after"] == 13


def test_chunk_filter_cold_start_keeps_first_chunk(spark):
    ticks = series(spark, [1, 1000, 2, 3])
    seed = spark.createDataFrame([], "sensor_id string, count long, mean double, variance double")
    out = {r["seq"]: r["kept"] for r in chunk_filter.adaptive_sigma_filter(ticks, seed, size=4).collect()}
    assert all(out.values())


def test_sigma_filter_fixed_edges(spark):
    ticks = spark.createDataFrame(
        [(1, "U", 5.0), (2, "C9", 500.0), (3, "Z", 500.0), (4, "M", 107.0), (5, "M", 107.01), (6, "M", None)],
        "seq long, sensor_id string, price double",
    )
    model = spark.createDataFrame(
        [("C9", 9, 0.0, 1.0), ("Z", 50, 0.0, 0.0), ("M", 50, 100.0, 4.0)],
        "sensor_id string, count long, mean double, variance double",
    )
    kept = {r["seq"]: r["kept"] for r in chunk_filter.sigma_filter_fixed(ticks, model).collect()}
    assert kept == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False}


def ema_seed(spark, mean=100.0, variance=4.0, count=100):
    return spark.createDataFrame([("X", mean, variance, count)], "sensor_id string, mean double, variance double, count long")


def test_ema_example(spark):
    ticks = series(spark, [101, 100, 1000, 100])
    post = {r["seq"]: r for r in ema.ema_scores(ticks, ema_seed(spark)).collect()}
    assert post[0]["mean"] == approx(100.1) and post[0]["variance"] == approx(3.69)
    assert post[1]["mean"] == approx(100.09) and post[1]["variance"] == approx(3.3219)
    assert post[2]["mean"] == approx(190.081) and post[2]["variance"] == approx(72888.410439)
    assert post[3]["mean"] == approx(181.0729) and post[3]["variance"] == approx(66329.882186)
    assert all(r["accepted"] for r in post.values())
    tight = {r["seq"]: r["accepted"] for r in ema.ema_scores(ticks, ema_seed(spark), k=2.5).collect()}
    assert tight == {0: True, 1: True, 2: False, 3: True}
    prior = {r["seq"]: r["accepted"] for r in ema.ema_scores(ticks, ema_seed(spark), bounds="prior").collect()}
    assert prior == {0: True, 1: True, 2: False, 3: True}


def test_ema_warmup_alpha(spark):
    out = {r["seq"]: r for r in ema.ema_scores(series(spark, [102, 102]), ema_seed(spark, count=20)).collect()}
    assert out[0]["mean"] == approx(101.0) and out[0]["variance"] == approx(3.0)
    assert out[1]["mean"] == approx(101.1) and out[1]["variance"] == approx(2.79)


def test_seed_defaults(spark):
    snaps = spark.createDataFrame(
        [(1, T0, "batch", '{"A": {"mean": 5, "std_dev": 0}, "B": {"std_dev": 2, "count": 7}}')],
        MODEL_SNAPSHOTS,
    )
    seeded = {r["sensor_id"]: r for r in ema.seed_ema_state(models.current_entries(snaps)).collect()}
    assert (seeded["A"]["variance"], seeded["A"]["count"], seeded["A"]["mean"]) == (1_000_000.0, 100, 5.0)
    assert (seeded["B"]["variance"], seeded["B"]["count"], seeded["B"]["mean"]) == (4.0, 7, 0.0)


def test_current_model_latest_write_wins_and_bad_bodies_ignored(spark):
    later = T0 + dt.timedelta(hours=1)
    snaps = spark.createDataFrame(
        [
            (1, T0, "batch", '{"A": {"mean": 1, "std_dev": 2, "variance": 5, "count": 3}, "B": {"mean": 9}}'),
            (2, later, "trainer", '{"A": {"mean": 7, "std_dev": 3, "count": 4}}'),
            (3, later, "batch", '{"A": {"mean": 8'),
            (4, T0, "batch", "{}"),
        ],
        MODEL_SNAPSHOTS,
    )
    m = {r["sensor_id"]: r for r in models.current_model(snaps).collect()}
    assert (m["A"]["mean"], m["A"]["variance"], m["A"]["count"], m["A"]["snapshot_id"]) == (7.0, 9.0, 4, 2)
    assert (m["B"]["mean"], m["B"]["variance"], m["B"]["std_dev"], m["B"]["count"]) == (9.0, 0.0, 0.0, 0)


def test_model_body_round_trip(spark):
    model = spark.createDataFrame(
        [("A", 1.23456789, 0.5, 0.25, 3)], "sensor_id string, mean double, std_dev double, variance double, count long"
    )
    row = models.model_body(model).collect()[0]
    assert row["sensors"] == 1
    snaps = spark.createDataFrame([(1, T0, "batch", row["body"])], MODEL_SNAPSHOTS)
    back = models.current_model(snaps).collect()[0]
    assert back["mean"] == 1.234568 and back["variance"] == 0.25 and back["count"] == 3
    empty = models.model_body(model.limit(0)).collect()[0]
    assert (empty["sensors"], empty["body"]) == (0, "{}")


def test_merge_daily_example_and_late_batch(spark):
    first = daily.daily_metrics(indicators.with_indicators(series(spark, [100, 102])), keep_order_keys=True)
    second = daily.daily_metrics(indicators.with_indicators(series(spark, [110, 112], start=2)), keep_order_keys=True)
    for old, new in ((first, second), (second, first)):
        row = daily.merge_daily(old, new).collect()[0]
        assert (row["open"], row["close"], row["min"], row["max"], row["count"]) == (100, 112, 100, 112, 4)
        assert row["mean"] == approx(106.0) and row["volatility"] == approx(1.414214)
        assert row["daily_change"] == approx(12.0) and row["daily_change_pct"] == approx(12.0)


def test_merge_daily_one_sided_rows_carried(spark):
    a = daily.daily_metrics(indicators.with_indicators(series(spark, [1, 2], "A")), keep_order_keys=True)
    b = daily.daily_metrics(indicators.with_indicators(series(spark, [3, 4], "B", start=5)), keep_order_keys=True)
    rows = {r["sensor_id"]: r for r in daily.merge_daily(a, b).collect()}
    assert rows["A"]["count"] == 2 and rows["B"]["count"] == 2 and rows["A"]["close"] == 2


def test_indicator_signal_boundaries(spark):
    m = spark.createDataFrame(
        [(dt.date(2026, 3, 5), "A", 70.0, 0.0, None), (dt.date(2026, 3, 5), "B", 30.0, -1.0, -0.5)],
        "date date, sensor_id string, avg_rsi double, daily_change double, avg_momentum double",
    )
    rows = {r["sensor_id"]: r for r in daily.indicator_signals(m).collect()}
    assert (rows["A"]["rsi_signal"], rows["A"]["change_signal"], rows["A"]["momentum_signal"]) == ("neutral", "up", "up")
    assert (rows["B"]["rsi_signal"], rows["B"]["change_signal"], rows["B"]["momentum_signal"]) == ("neutral", "down", "down")


def test_latency_future_and_missing(spark):
    assets = spark.createDataFrame([("A",), ("B",), ("C",)], "sensor_id string")
    ticks = spark.createDataFrame(
        [(1, "A", dt.datetime(2026, 4, 2)), (2, "C", dt.datetime(2026, 3, 31, 11, 59, 59, 998500))],
        "seq long, sensor_id string, ts timestamp",
    )
    got = {r["sensor_id"]: r["latency_ms"] for r in serving.sensor_latency(assets, ticks).collect()}
    assert got == {"A": 0, "B": 0, "C": 2}


def test_resource_usage_example(spark):
    # Made-up container sample for the test.
    stats = (
        '{"memory_stats": {"usage": 104857600}, "networks": {"eth0": {"rx_bytes": 1048576, "tx_bytes": 0},'
        ' "eth1": {"rx_bytes": 1048576}}, "cpu_stats": {"cpu_usage": {"total_usage": 1200,'
        ' "percpu_usage": [1, 2, 3, 4]}, "system_cpu_usage": 6000}, "precpu_stats": {"cpu_usage":'
        ' {"total_usage": 1000}, "system_cpu_usage": 5000}}'
    )
    no_cpu = '{"memory_stats": {}, "cpu_stats": {"cpu_usage": {"total_usage": 5}}, "precpu_stats": {}}'
    df = spark.createDataFrame([(1, "c", T0, stats), (2, "c", T0, no_cpu)], "sample_id long, container string, taken_at timestamp, stats string")
    rows = {r["sample_id"]: r for r in monitoring.resource_usage(df).collect()}
    assert (rows[1]["mem_mb"], rows[1]["net_rx_mb"], rows[1]["net_tx_mb"], rows[1]["cpu_percent"]) == (100.0, 2.0, 0.0, 80.0)
    assert (rows[2]["mem_mb"], rows[2]["net_rx_mb"], rows[2]["cpu_percent"]) == (0.0, 0.0, 0.0)


def test_dedup_consecutive_trades_only_adjacent(spark):
    secs = [1, 1, 2, 1]
    rows = [(i, "A", dt.datetime(2026, 3, 5, 0, 0, s), 1.0, T0 + dt.timedelta(seconds=i)) for i, s in enumerate(secs)]
    trades = spark.createDataFrame(rows, "msg_id long, sensor_id string, ts timestamp, price double, received_at timestamp")
    kept = sorted(r["msg_id"] for r in feeds.dedup_consecutive_trades(trades).collect())
    assert kept == [0, 2, 3]
    positioned = with_positions(trades, order=("received_at", "msg_id"), bucket_seconds=1)
    assert sorted((r["msg_id"], r["pos"]) for r in positioned.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_malformed_feed_payloads_give_no_tick(spark):
    # Made-up feed payloads covering each malformed shape.
    rows = [
        (1, "trade", None, T0, '{"data":{"e":"trade","E":1704103200123,"s":"BTCUSDT","p":"42000.5"}}'),
        (2, "trade", None, T0, '{"result":null,"id":1}'),
        (3, "trade", None, T0, '{"data":{"e":"aggTrade","E":1,"s":"BTCUSDT","p":"1"}}'),
        (4, "trade", None, T0, '{"data":{"e":"trade","E":1,"s":"BTCUSDT","p":"1,234.5"}}'),
        (5, "trade", None, T0, '{"data":{"e":"trade","E":1,"s":"BTCUSDT","p":"NaN"}}'),
        (6, "trade", None, T0, '{"data":{"e":"trade","E":1,"s":"BTCUSDT","p":""}}'),
        (7, "trade", None, T0, '{"data":{"e":"trade","E":17041032'),
        (8, "spot", "BTC-USD", T0, '{"data":{"base":"BTC","currency":"USD","amount":"2300.25"}}'),
        (9, "spot", "BTC-USD", T0, '{"errors":[{"id":"x"}]}'),
        (10, "spot", "BTC-USD", T0, '{"data":{"amount":null}}'),
        (11, "price_map", "a,b", T0, '{"a":{"usd":42001},"b":{"usd":null},"c":{"usd":1.5}}'),
        (12, "price_map", "a", T0, '{"status":{"error_code":429}}'),
        (13, "price_map", "a", T0, '{"a":{"usd":1'),
    ]
    msgs = spark.createDataFrame(rows, FEED_MESSAGES)
    trades = feeds.normalize_trades(msgs).collect()
    assert [(r["msg_id"], r["symbol"], r["price"]) for r in trades] == [(1, "btcusdt", 42000.5)]
    assert trades[0]["ts"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert [(r["msg_id"], r["price"]) for r in feeds.normalize_spot(msgs).collect()] == [(8, 2300.25)]
    pm = sorted((r["msg_id"], r["symbol"], r["price"]) for r in feeds.normalize_price_map(msgs).collect())
    assert pm == [(11, "a", 42001.0), (11, "c", 1.5)]


def test_canonical_time_forms_and_copies(spark):
    rows = [
        (1, "f1", "A", "n", 1.0, None, "2026-03-05T10:00:01.123000", "SpotPoll", "2026-03-05T10:00:02", None),
        (2, "f1", "A", "n", 1.0, 2.0, "2026-03-05T10:00:01", "SpotPoll", "2026-03-05T10:00:02", True),
        (3, "f1", "A", "n", 1.0, 2.0, "2026-03-05 10:00:01Z", "SpotPoll", "2026-03-05T10:00:02", False),
        (4, "f1", "A", "n", 1.0, 2.0, "NaT", "SpotPoll", "2026-03-05T10:00:02", None),
        (5, "f1", "A", "n", 1.0, 2.0, "", "SpotPoll", "2026-03-05T10:00:02", None),
        (6, "f2", "B", "n", None, 3.0, None, "TradeStream", "2026-03-05T10:00:02", None),
        (6, "f3", "B", "n", None, 3.0, "2026-03-05T10:00:09", "TradeStream", "2026-03-05T10:00:02", None),
    ]
    out = {r["seq"]: r for r in canonical_ticks(spark.createDataFrame(rows, LANDED_TICKS)).collect()}
    assert out[1]["ts"] == dt.datetime(2026, 3, 5, 10, 0, 1, 123000) and out[1]["price"] == 1.0
    assert out[2]["price"] == 2.0 and out[2]["is_calibration"] is True
    assert out[3]["ts"] == dt.datetime(2026, 3, 5, 10, 0, 1) and out[3]["is_calibration"] is False
    assert out[4]["ts"] is None and out[5]["ts"] is None
    assert len(out) == 6 and out[6]["ts"] == dt.datetime(2026, 3, 5, 10, 0, 9)


def test_serving_upsert_highest_seq_wins(spark):
    rows = [(1, "A", dt.datetime(2026, 3, 5, 0, 0, 0, 1500), 1.0), (2, "A", dt.datetime(2026, 3, 5, 0, 0, 0, 1900), 2.0)]
    accepted = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, price double")
    out = serving.serving_upsert(accepted).collect()
    assert len(out) == 1 and out[0]["seq"] == 2 and out[0]["price"] == 2.0


def test_cap_held_ticks_keeps_first_arrivals(spark):
    held = spark.createDataFrame([(i, "A", 1.0) for i in range(1001, 0, -1)], "seq long, sensor_id string, price double")
    out = ema.cap_held_ticks(held, limit=1000)
    assert out.count() == 1000 and out.agg(F.max("seq")).first()[0] == 1000


def test_ema_blocks_match_single_fold(spark):
    # Made-up random walks with spikes, long enough for many blocks per sensor.
    import random

    rnd = random.Random(7)
    rows = []
    seq = 0
    for sensor, start in (("A", 100.0), ("B", 5.0), ("C", 60000.0)):
        p = start
        for i in range(3000):
            p = max(0.01, p * (1 + rnd.gauss(0, 0.002)))
            x = p * (3 if rnd.random() < 0.01 else 1)
            rows.append((seq, sensor, T0 + dt.timedelta(seconds=i), x))
            seq += 1
    ticks = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, price double")
    seed = spark.createDataFrame(
        [("A", 100.0, 4.0, 5), ("B", 5.0, 1_000_000.0, 100), ("C", 1.0, 0.0001, 30)],
        "sensor_id string, mean double, variance double, count long",
    )
    for k, bounds in ((3.5, "posterior"), (2.5, "posterior"), (3.5, "prior")):
        whole = {r["seq"]: r for r in ema.ema_scores(ticks, seed, k=k, bounds=bounds).collect()}
        split = ema.ema_scores(ticks, seed, k=k, bounds=bounds, block_rows=700, lookback=600)
        got = {r["seq"]: r for r in split.collect()}
        assert set(got) == set(whole)
        rejected = sum(not r["accepted"] for r in whole.values())
        if k < 3.5 or bounds == "prior":
            assert rejected > 0
        for s_, r in whole.items():
            g = got[s_]
            assert g["count"] == r["count"] and g["accepted"] == r["accepted"], (k, bounds, s_)
            assert g["mean"] == approx(r["mean"], 9) and g["variance"] == pytest.approx(r["variance"], rel=1e-9)


def test_hold_and_replay_blocks_match_single_fold(spark):
    # Made-up ticks and model writes: sensor A seeded after 300 of its 2500 ticks.
    from pricepulse.sources.tables import MODEL_SNAPSHOTS as SNAPS

    rows = [
        (i, "A", T0 + dt.timedelta(seconds=i), 100.0 + (i % 13) * 0.5, T0 + dt.timedelta(seconds=i))
        for i in range(2500)
    ]
    records = spark.createDataFrame(rows, "seq long, sensor_id string, ts timestamp, price double, ingested_at timestamp")
    snaps = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=300), "trainer", '{"A": {"mean": 101, "std_dev": 1}}')], SNAPS)
    whole = {r["seq"]: r for r in ema.hold_and_replay(records, snaps, limit=250).collect()}
    assert sum(r["replayed"] for r in whole.values()) == 250 and len(whole) == 2450
    state = ema.seed_ema_state(models.current_entries(snaps))
    timed = records.withColumn("replayed", F.col("ingested_at") < F.lit(T0 + dt.timedelta(seconds=300)))
    held = ema.cap_held_ticks(timed.where("replayed"), 250, extra=("ts",)).withColumn("replayed", F.lit(True))
    later = timed.where(~F.col("replayed")).select("seq", "sensor_id", "price", "ts", "replayed")
    ordered = held.select("seq", "sensor_id", "price", "ts", "replayed").unionByName(later).withColumn(
        "_arrival", F.when(F.col("replayed"), F.col("seq")).otherwise(F.col("seq") + F.lit(ema.REPLAY_OFFSET))
    )
    split = ema.ema_scores(
        ordered, state, order=("_arrival",), extra=("replayed",), block_rows=500, lookback=400
    )
    got = {r["seq"]: r for r in split.collect()}
    assert set(got) == set(whole)
    for s_, r in whole.items():
        assert got[s_]["count"] == r["count"] and got[s_]["replayed"] == r["replayed"]
        assert got[s_]["mean"] == approx(r["mean"], 9)


def test_long_form_model_store_round_trip(spark, scratch):
    store = f"{scratch}/models"
    first = spark.createDataFrame(
        [("A", 1.23456789, 0.5, 0.25, 3), ("B", 2.0, 0.0, 0.0, 1)],
        "sensor_id string, mean double, std_dev double, variance double, count long",
    )
    second = spark.createDataFrame([("A", 7.0, 1.0, 1.0, 9)], "sensor_id string, mean double, std_dev double, variance double, count long")
    assert models.append_snapshot(spark, store, first, writer="batch") == 0
    assert models.append_snapshot(spark, store, second, writer="trainer") == 1
    current = {r["sensor_id"]: r for r in models.load_model_store(spark, store).collect()}
    assert (current["A"]["mean"], current["A"]["count"], current["A"]["snapshot_id"]) == (7.0, 9, 1)
    assert (current["B"]["mean"], current["B"]["count"]) == (2.0, 1)


def test_malformed_numbers_give_no_tick(spark):
    """Made-up payloads: times no timestamp can hold, and prices that are not plain finite numbers."""
    at = dt.datetime(2026, 3, 2)

    def trade(i, when, price):
        return (i, "trade", None, at, json.dumps({"data": {"e": "trade", "E": when, "s": "KUSDT", "p": price}}))

    def spot(i, amount):
        return (i, "spot", "K-USD", at, '{"data": {"amount": %s}}' % amount)

    rows = [trade(1, 9223372036854775807, "1"), trade(2, -9223372036854775808, "1"), trade(3, 1000, "1\n"), trade(4, 1000, "9" * 400), trade(5, 1000, "1.5")]
    rows += [spot(6, "1e400"), spot(7, '"' + "9" * 400 + '"'), spot(8, '"2\\n"'), spot(9, "2.5")]
    frame = spark.createDataFrame(rows, "msg_id long, feed string, requested string, received_at timestamp, payload string")
    assert [(r.msg_id, r.price) for r in feeds.normalize_trades(frame).collect()] == [(5, 1.5)]
    assert [(r.msg_id, r.price) for r in feeds.normalize_spot(frame).collect()] == [(9, 2.5)]


def test_row_numbers_are_long(spark):
    ticks = spark.createDataFrame([(1, "K1", dt.datetime(2026, 3, 2), 1.0)], "seq long, sensor_id string, ts timestamp, price double")
    assert dict(chunk_filter.assign_chunks(ticks).dtypes) == {**dict(ticks.dtypes), "row_number": "bigint", "chunk_id": "bigint"}
