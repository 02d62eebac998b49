"""Streaming jobs against their batch forms, with restarts, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pricepulse.operators import ema, feeds
from pricepulse.sources.landed import canonical_ticks, tick_records
from pricepulse.sources.tables import FEED_MESSAGES, LANDED_TICKS, MODEL_SNAPSHOTS, TOPIC_DELIVERIES
from pricepulse.streaming import feeds as feed_stream
from pricepulse.streaming import models as model_stream
from pricepulse.streaming import speed, ticks, trend

T0 = dt.datetime(2026, 3, 5, 10, 0, 0)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")


def landed_rows():
    """Made-up landed lines: three sensors, a redelivered seq, dirty times, a NULL price."""
    rows = []
    for i in range(60):
        sensor = ["A", "B", "C"][i % 3]
        t = T0 + dt.timedelta(seconds=7 * i)
        text = iso(t) if i % 11 else iso(t).replace("T", " ") + "Z"
        price = None if i == 13 else 100.0 + (i % 7)
        rows.append((i, "f", sensor, "n", price, price, text, "SpotPoll", iso(t + dt.timedelta(milliseconds=5)), i < 5 or None))
    rows.append((3, "f", "A", "n", 103.0, 103.0, iso(T0 + dt.timedelta(seconds=21)), "SpotPoll", iso(T0), True))
    rows.append((70, "f", None, "n", 1.0, None, "NaT", "PriceMap", iso(T0), None))
    return rows


def write_messages(folder: str, name: str, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in rows:
            d = dict(zip(LANDED_TICKS.fieldNames(), r))
            d.pop("landed_file")
            d = {k: v for k, v in d.items() if v is not None}
            d["extra"] = "ignored"
            fh.write(json.dumps(d) + "\n")
        fh.write('{"seq": 99, "sensor_id": "A", "price": 1\n')  # made-up cut-off message


def sorted_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_decode_survives_restart_and_matches_batch(spark, scratch):
    rows = landed_rows()
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    write_messages(src, "a.jsonl", rows[:30])
    ticks.start_decode(ticks.wire_messages(spark, src), sink, ckpt).awaitTermination()
    write_messages(src, "b.jsonl", rows[30:])
    ticks.start_decode(ticks.wire_messages(spark, src), sink, ckpt).awaitTermination()
    got = ticks.read_decoded(spark, sink)
    want = canonical_ticks(spark.createDataFrame(rows, LANDED_TICKS))
    cols = ["seq", "sensor_id", "ts", "price", "source", "is_calibration"]
    assert sorted_rows(got, cols) == sorted_rows(want, cols)


def test_landing_tags_calibration_once_per_seq(spark, scratch):
    rows = landed_rows()
    src = f"{scratch}/in"
    write_messages(src, "a.jsonl", rows)
    ready = T0 + dt.timedelta(seconds=100)
    snaps = spark.createDataFrame([(1, ready, "trainer", '{"A": {"mean": 1}}')], MODEL_SNAPSHOTS)
    q = ticks.start_landing(ticks.wire_messages(spark, src), lambda: snaps, f"{scratch}/land", f"{scratch}/ckpt", interval=None)
    q.awaitTermination()
    out = {r["seq"]: r for r in ticks.landed_content(spark, f"{scratch}/land").collect()}
    assert len(out) == 61
    assert out[0]["is_calibration"] is True and out[20]["is_calibration"] is False
    assert out[11]["timestamp"].endswith("Z")  # fields pass through unchanged


def test_landed_lines_are_compressed(spark, scratch):
    """Every line repeats its field names, so plain text would take many times the room of its values."""
    rows = [(i, *landed_rows()[i % 60][1:]) for i in range(3_000)]
    write_messages(f"{scratch}/in", "a.jsonl", rows)
    snaps = spark.createDataFrame([], MODEL_SNAPSHOTS)
    messages = ticks.wire_messages(spark, f"{scratch}/in")
    ticks.start_landing(messages, lambda: snaps, f"{scratch}/land", f"{scratch}/ckpt", interval=None).awaitTermination()
    landed = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/land") for f in files)
    assert landed < os.path.getsize(f"{scratch}/in/a.jsonl") / 4
    assert ticks.landed_content(spark, f"{scratch}/land").count() == 3_000


def test_minute_trend_stream_matches_batch(spark, scratch):
    recs = tick_records(spark.createDataFrame(landed_rows(), LANDED_TICKS)).where(
        "sensor_id is not null and ts is not null and price is not null"
    )
    src = f"{scratch}/ticks"
    recs.where("seq < 30").coalesce(1).write.parquet(f"{src}/p=0")
    recs.where("seq >= 30").coalesce(1).write.parquet(f"{src}/p=1")
    stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    trend.start_minute_trend(stream, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    got = trend.read_minute_trend(spark, f"{scratch}/sink")
    want = recs.groupBy("sensor_id", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("ticks")
    )
    cols = ["sensor_id", "minute", "ticks"]
    assert sorted_rows(got, cols) == sorted_rows(want, cols)


def test_model_refresh_stream_matches_batch(spark, scratch):
    writes = [
        (1, T0, "trainer", '{"A": {"mean": 1}, "B": {"mean": 2}}'),
        (2, T0 + dt.timedelta(hours=1), "batch", '{"A": {"mean'),
        (3, T0 + dt.timedelta(hours=2), "batch", '{"B": {"mean": 3}, "C": {}}'),
        (4, T0 + dt.timedelta(hours=3), "batch", "{}"),
    ]
    df = spark.createDataFrame(writes, MODEL_SNAPSHOTS)
    df.where("snapshot_id <= 2").coalesce(1).write.parquet(f"{scratch}/in/p=0")
    df.where("snapshot_id > 2").coalesce(1).write.parquet(f"{scratch}/in/p=1")
    stream = spark.readStream.schema(MODEL_SNAPSHOTS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    model_stream.start_model_refresh(stream, f"{scratch}/sink", f"{scratch}/seen", f"{scratch}/ckpt").awaitTermination()
    got = sorted_rows(model_stream.read_refreshes(spark, f"{scratch}/sink"), ["snapshot_id", "sensors", "seeded"])
    want = sorted_rows(model_stream.model_refresh(df), ["snapshot_id", "sensors", "seeded"])
    assert got == want == [(1, 2, 2), (3, 2, 1), (4, 0, 0)]


def test_speed_stream_matches_batch_hold_and_replay(spark, scratch):
    recs = tick_records(spark.createDataFrame(landed_rows(), LANDED_TICKS)).select(
        "seq", "sensor_id", "ts", "price", "ingested_at"
    )
    snaps = spark.createDataFrame(
        [
            (1, T0 + dt.timedelta(seconds=200), "trainer", '{"A": {"mean": 100, "std_dev": 2, "count": 50}}'),
            (2, T0 + dt.timedelta(seconds=300), "batch", '{"B": {"mean": 101}, "A": {"mean": 5}}'),
        ],
        MODEL_SNAPSHOTS,
    )
    recs.coalesce(1).write.parquet(f"{scratch}/ticks")
    snaps.coalesce(1).write.parquet(f"{scratch}/models")
    tick_stream = spark.readStream.schema(recs.schema).parquet(f"{scratch}/ticks")
    model_events = spark.readStream.schema(MODEL_SNAPSHOTS).parquet(f"{scratch}/models")
    q = speed.start_speed_job(
        tick_stream, model_events, f"{scratch}/scores", f"{scratch}/serving", f"{scratch}/ckpt", limit=5
    )
    q.awaitTermination()
    got = speed.read_scores(spark, f"{scratch}/scores")
    want = ema.hold_and_replay(recs, snaps, limit=5)
    cols = ["seq", "sensor_id", "replayed", "count", "accepted"]
    assert sorted_rows(got, cols) == sorted_rows(want, cols)
    means = {r["seq"]: r["mean"] for r in want.collect()}
    for r in got.collect():
        assert abs(r["mean"] - means[r["seq"]]) < 1e-9
    assert got.where("replayed").count() == 10  # five held ticks for each of A and B
    assert got.where("sensor_id = 'C'").count() == 0
    serving = speed.read_serving(spark, f"{scratch}/serving")
    assert serving.count() == got.where("accepted").count()


@pytest.mark.parametrize("before", [0, 30, 45])
def test_model_write_may_be_seen_early_on_time_or_late(spark, scratch, before):
    """A write made after 30 of 60 ticks gives the same scores however many of them are delivered before it."""
    minute = lambda i: T0 + dt.timedelta(minutes=i)
    ticks = spark.createDataFrame(
        [(i, s, minute(i), 100.0 + i % 7, minute(i)) for i in range(60) for s in "AB"], "seq long, sensor_id string, ts timestamp, price double, ingested_at timestamp")
    write = spark.createDataFrame([(1, minute(30), "trainer", '{"A": {"mean": 101, "std_dev": 2, "count": 5}}')], MODEL_SNAPSHOTS)

    def deliver(ticks, write):
        ticks.coalesce(1).write.mode("append").parquet(f"{scratch}/ticks")
        write.coalesce(1).write.mode("append").parquet(f"{scratch}/models")
        speed.start_speed_job(
            spark.readStream.schema(ticks.schema).parquet(f"{scratch}/ticks"), spark.readStream.schema(MODEL_SNAPSHOTS).parquet(f"{scratch}/models"),
            f"{scratch}/scores", f"{scratch}/serving", f"{scratch}/checkpoint", limit=8,
        ).awaitTermination()

    deliver(ticks.where(F.col("seq") < before), write.where(F.lit(before == 0)))
    deliver(ticks.where(F.col("seq") >= before), write.where(F.lit(before > 0)))
    columns = ["seq", "sensor_id", "replayed", "count", "accepted"]
    got, want = speed.read_scores(spark, f"{scratch}/scores"), ema.hold_and_replay(ticks, write, limit=8)
    assert sorted_rows(got, columns) == sorted_rows(want, columns)
    assert got.count() == 38


def test_topic_job_waits_for_the_first_model(spark, scratch):
    """Messages that come while there is no model stay in the topic; those after its first write are scored."""
    value = lambda i: json.dumps({"sensor_id": "A", "price": 100 + i, "timestamp": "2026-03-05T10:00:00", "ingestion_time": "2026-03-05T10:00:00"})
    rows = [(i, T0 + dt.timedelta(minutes=i), 0, i, "A", value(i)) for i in range(6)]
    spark.createDataFrame(rows, TOPIC_DELIVERIES).write.parquet(f"{scratch}/topic")

    def run():
        messages = spark.readStream.schema(TOPIC_DELIVERIES).parquet(f"{scratch}/topic")
        return speed.start_topic_job(spark, messages, f"{scratch}/models", f"{scratch}/scores", f"{scratch}/serving", f"{scratch}/checkpoint")

    assert run() is None
    spark.createDataFrame([(1, T0 + dt.timedelta(minutes=2), "trainer", '{"A": {"mean": 100}}')], MODEL_SNAPSHOTS).write.parquet(f"{scratch}/models")
    run().awaitTermination()
    assert [r.seq for r in speed.read_scores(spark, f"{scratch}/scores").orderBy("seq").collect()] == [2, 3, 4, 5]


def feed_rows():
    """Made-up feed payloads: trades with a repeated event time across files, a redelivery, polls."""
    def trade(i, ms, sym="KLVUSDT", p="10.5"):
        body = {"stream": "x", "data": {"e": "trade", "E": ms, "s": sym, "p": p}}
        return (i, "trade", None, T0 + dt.timedelta(seconds=i), json.dumps(body))

    first = [
        trade(1, 1000),
        trade(2, 1000),
        trade(3, 2000),
        (4, "spot", "KLV-USD", T0 + dt.timedelta(seconds=4), '{"data": {"amount": "10.7"}}'),
        (5, "price_map", "kelvora,zzz", T0 + dt.timedelta(seconds=5), '{"kelvora": {"usd": 10.6}, "zzz": {"usd": 1}}'),
    ]
    second = [first[4], trade(6, 2000), trade(7, 3000), trade(8, 3000, sym="NOPEUSDT")]
    return first, second


def test_feed_stream_matches_batch(spark, scratch):
    first, second = feed_rows()
    a = spark.createDataFrame(first, FEED_MESSAGES)
    b = spark.createDataFrame(second, FEED_MESSAGES)
    a.coalesce(1).write.parquet(f"{scratch}/in/p=0")
    b.coalesce(1).write.parquet(f"{scratch}/in/p=1")
    symbols = spark.createDataFrame(
        [("klvusdt", "trade", "K1"), ("KLV-USD", "spot", "K1"), ("kelvora", "price_map", "K1")],
        "symbol string, feed string, sensor_id string",
    )
    assets = spark.createDataFrame([("K1", "Kelvora", "KLV", "USD", T0)], "sensor_id string, name string, ticker string, quote string, listed_at timestamp")
    stream = spark.readStream.schema(FEED_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    feed_stream.start_feed_ingest(stream, symbols, assets, f"{scratch}/sink", f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    all_msgs = a.unionByName(b)
    mapped = feeds.map_feed_symbols(
        feeds.normalize_trades(all_msgs), feeds.normalize_spot(all_msgs), feeds.normalize_price_map(all_msgs), symbols
    )
    want = feeds.feed_ticks(mapped, assets)
    got = spark.read.parquet(f"{scratch}/sink")
    cols = ["msg_id", "symbol", "sensor_id", "crypto_name", "price", "source"]
    assert sorted_rows(got, cols) == sorted_rows(want, cols)
    assert sorted(r["msg_id"] for r in got.where("source = 'TradeStream'").collect()) == [1, 3, 7]


def test_feed_stream_publishes_late_messages(spark, scratch):
    """The older file arrives last, by days, and repeats a message of the newer one."""
    old, new = feed_rows()
    days = dt.timedelta(days=3)
    late = [(100 + r[0], *r[1:3], r[3] - days, r[4].replace("2000", "1900")) for r in old]
    symbols = spark.createDataFrame([("klvusdt", "trade", "K1"), ("KLV-USD", "spot", "K1"), ("kelvora", "price_map", "K1")], "symbol string, feed string, sensor_id string")
    assets = spark.createDataFrame([("K1", "Kelvora", "KLV", "USD", T0)], "sensor_id string, name string, ticker string, quote string, listed_at timestamp")

    def run():
        stream = spark.readStream.schema(FEED_MESSAGES).parquet(f"{scratch}/in")
        feed_stream.start_feed_ingest(stream, symbols, assets, f"{scratch}/sink", f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(new, FEED_MESSAGES).write.parquet(f"{scratch}/in")
    run()
    spark.createDataFrame(late + new[:1], FEED_MESSAGES).write.mode("append").parquet(f"{scratch}/in")
    run()
    published = sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/sink").select("msg_id").collect())
    everything = spark.createDataFrame(late + new, FEED_MESSAGES)
    mapped = feeds.map_feed_symbols(feeds.normalize_trades(everything), feeds.normalize_spot(everything), feeds.normalize_price_map(everything), symbols)
    assert published == sorted(r.msg_id for r in feeds.feed_ticks(mapped, assets).select("msg_id").collect())
