"""Producer-side queries: raw feed payloads to published wire ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.operators import feeds
from pricepulse.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trade messages as (msg_id, symbol, ts, price)."""
    return feeds.normalize_trades(_messages(spark, data_dir)).select(*feeds.TICK_COLUMNS)


def normalize_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spot replies as (msg_id, symbol, ts, price)."""
    return feeds.normalize_spot(_messages(spark, data_dir)).select(*feeds.TICK_COLUMNS)


def normalize_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price-map coins as (msg_id, symbol, ts, price)."""
    return feeds.normalize_price_map(_messages(spark, data_dir)).select(*feeds.TICK_COLUMNS)


def mapped_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds with their sensors, keeping the receive time."""
    m = _messages(spark, data_dir)
    return feeds.map_feed_symbols(
        feeds.normalize_trades(m),
        feeds.normalize_spot(m),
        feeds.normalize_price_map(m),
        read_table(spark, data_dir, "feed_symbols"),
    )


def map_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows mapped to sensors."""
    return mapped_feeds(spark, data_dir).select("msg_id", "feed", "symbol", "sensor_id", "ts", "price")


def dedup_consecutive_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades without consecutive repeats of the same event time per sensor."""
    trades = mapped_feeds(spark, data_dir).where(F.col("feed") == "trade")
    return feeds.dedup_consecutive_trades(trades).select("msg_id", "sensor_id", "ts", "price")


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged wire ticks of all three feeds."""
    ticks = feeds.feed_ticks(mapped_feeds(spark, data_dir), read_table(spark, data_dir, "assets"))
    return ticks.select("msg_id", "symbol", "sensor_id", "crypto_name", "price", "temp", "ts", "source")


def encode_wire_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire messages (key, JSON value) for every merged tick."""
    ticks = feeds.feed_ticks(mapped_feeds(spark, data_dir), read_table(spark, data_dir, "assets"))
    return feeds.encode_wire_ticks(ticks)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_PLAIN_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

NORMALIZE_TRADES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, payload, received_at FROM feed_messages WHERE feed = 'trade')
SELECT msg_id, lower(json_extract_string(payload, '$.data.s')) AS symbol,
       make_timestamp(CAST(json_extract(payload, '$.data.E') AS BIGINT) * 1000) AS ts,
       CAST(json_extract_string(payload, '$.data.p') AS DOUBLE) AS price
FROM m
WHERE json_valid(payload)
  AND json_type(payload, '$.data.e') = 'VARCHAR' AND json_extract_string(payload, '$.data.e') = 'trade'
  AND json_type(payload, '$.data.s') = 'VARCHAR'
  AND json_type(payload, '$.data.E') IN ('UBIGINT', 'BIGINT')
  AND json_type(payload, '$.data.p') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(payload, '$.data.p'), {_PLAIN_DECIMAL})
"""

NORMALIZE_SPOT_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, requested, payload, received_at FROM feed_messages WHERE feed = 'spot')
SELECT msg_id, requested AS symbol, received_at AT TIME ZONE 'UTC' AS ts,
       CAST(json_extract_string(payload, '$.data.amount') AS DOUBLE) AS price
FROM m
WHERE json_valid(payload)
  AND ((json_type(payload, '$.data.amount') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(payload, '$.data.amount'), {_PLAIN_DECIMAL}))
       OR json_type(payload, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
"""

NORMALIZE_PRICE_MAP_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, payload, received_at FROM feed_messages
           WHERE feed = 'price_map' AND json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT m.msg_id, j.key AS symbol, m.received_at AT TIME ZONE 'UTC' AS ts,
       CAST(json_extract(j.value, '$.usd') AS DOUBLE) AS price
FROM m, json_each(m.payload) j
WHERE json_type(j.value, '$.usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

MAP_FEED_SYMBOLS_SQL = f"""
WITH r AS (
  SELECT msg_id, 'trade' AS feed, symbol, ts, price FROM ({NORMALIZE_TRADES_SQL})
  UNION ALL SELECT msg_id, 'spot', symbol, ts, price FROM ({NORMALIZE_SPOT_SQL})
  UNION ALL SELECT msg_id, 'price_map', symbol, ts, price FROM ({NORMALIZE_PRICE_MAP_SQL}))
SELECT r.msg_id, r.feed, r.symbol, s.sensor_id, r.ts, r.price
FROM r LEFT JOIN feed_symbols s ON s.feed = r.feed AND s.symbol = r.symbol
WHERE r.feed <> 'trade' OR s.sensor_id IS NOT NULL
"""

DEDUP_CONSECUTIVE_TRADES_SQL = f"""
WITH t AS (
  SELECT f.msg_id, f.sensor_id, f.ts, f.price, m.received_at
  FROM ({MAP_FEED_SYMBOLS_SQL}) f
  JOIN (SELECT DISTINCT ON (msg_id) msg_id, received_at FROM feed_messages) m USING (msg_id)
  WHERE f.feed = 'trade')
SELECT msg_id, sensor_id, ts, price FROM (
  SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY received_at, msg_id) AS prev FROM t)
WHERE prev IS NULL OR ts <> prev
"""

FEED_INGEST_JOB_SQL = f"""
WITH polled AS (SELECT msg_id, symbol, sensor_id, price, ts, feed FROM ({MAP_FEED_SYMBOLS_SQL}) WHERE feed <> 'trade'),
trades AS (SELECT d.msg_id, f.symbol, d.sensor_id, d.price, d.ts, 'trade' AS feed
           FROM ({DEDUP_CONSECUTIVE_TRADES_SQL}) d
           JOIN ({MAP_FEED_SYMBOLS_SQL}) f ON f.msg_id = d.msg_id AND f.feed = 'trade'),
u AS (SELECT * FROM polled UNION ALL SELECT * FROM trades)
SELECT u.msg_id, u.symbol, u.sensor_id, coalesce(a.name, 'Unknown') AS crypto_name, u.price, u.price AS temp, u.ts,
       CASE u.feed WHEN 'trade' THEN 'TradeStream' WHEN 'spot' THEN 'SpotPoll' ELSE 'PriceMap' END AS source
FROM u LEFT JOIN assets a ON a.sensor_id = u.sensor_id
"""
