"""Text that is almost JSON gives no model entries and no ticks."""

import json

from pyspark.sql import functions as F

from pricepulse.functions.json import whole_json
from pricepulse.operators.feeds import normalize_trades
from pricepulse.sources.deliveries import message_ticks
from pricepulse.sources.models import body_entries
from pricepulse.streaming.ticks import decode

VALID = ['{"a": 1}', ' {"a": {"b": [1, 2]}}\n', '{"a": 1, "a": 2}', "[]", "12", '"x"', "null", '{"a": "]}"}']
INVALID = ['{"a": 1} x', '{"a": 1}}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '1], [2', '{"a": 1', '{"a"', "", " ", "x", "{'a': 1}", '{"a": 1} {"b": 2}']


def test_only_whole_values_pass(spark):
    rows = spark.createDataFrame([(t,) for t in [*VALID, *INVALID, None]], "text string")
    passed = {r.text for r in rows.where(whole_json(F.col("text")).isNotNull()).collect()}
    assert passed == set(VALID)
    read = {r.text for r in rows.where(body_entries(F.col("text")).isNotNull()).collect()}
    assert read == {t for t in VALID if t.strip().startswith("{")}


def test_ticks_need_valid_messages(spark):
    tick = '{"seq": 1, "sensor_id": "A", "price": 1, "price": 2, "timestamp": "2026-03-05T10:00:00"}'
    rows = spark.createDataFrame([(1, tick), (2, tick + " x"), (3, tick[:-1]), (4, "[1]")], "record_offset long, value string")
    assert [(r.record_offset, r.price) for r in message_ticks(rows).where("price is not null").collect()] == [(1, 2.0)]
    assert decode(rows).count() == 1
    trade = json.dumps({"data": {"e": "trade", "E": 1, "s": "X", "p": "1.5"}})
    feed = spark.createDataFrame([(i, "trade", None, None, p) for i, p in enumerate([trade, trade + "}", trade[:-1]])], "msg_id long, feed string, requested string, received_at timestamp, payload string")
    assert [r.msg_id for r in normalize_trades(feed).collect()] == [0]
