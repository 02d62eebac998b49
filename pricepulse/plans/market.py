"""Per-tick indicators and daily market summaries over the landed ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.functions.times import utc_literal
from pricepulse.operators import daily, indicators
from pricepulse.runtime import kept, scratch_path
from pricepulse.sources.landed import load_canonical, load_tick_records, scorable

MERGE_SPLIT = "2026-03-16 00:00:00"


def canonical_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed tick per landed message."""
    return load_canonical(spark, data_dir)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorable(load_canonical(spark, data_dir)).select("seq", "sensor_id", "ts", "price", "is_calibration")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from each sensor's previous price, split into gain and loss."""
    return indicators.price_change(_series(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str, rows: int = indicators.RSI_ROWS) -> DataFrame:
    """Simple-average RSI per tick."""
    return indicators.rsi(_series(spark, data_dir), rows=rows)


def bollinger(spark: SparkSession, data_dir: str, rows: int = indicators.BAND_ROWS) -> DataFrame:
    """Bollinger bands per tick."""
    return indicators.bollinger(_series(spark, data_dir), rows=rows)


def momentum(spark: SparkSession, data_dir: str, lag: int = indicators.MOMENTUM_LAG) -> DataFrame:
    """Percent change from the price ``lag`` ticks earlier."""
    return indicators.momentum(_series(spark, data_dir), lag=lag)


def _market_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable ticks that are not calibration ticks."""
    return _series(spark, data_dir).where(~F.col("is_calibration")).drop("is_calibration")


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator for every non-calibration tick."""
    return indicators.tick_indicators(_market_ticks(spark, data_dir))


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC, mean, volatility and count per sensor."""
    return daily.daily_ohlc(_market_ticks(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics table over all non-calibration ticks."""
    return daily.daily_metrics(indicators.with_indicators(_market_ticks(spark, data_dir)))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI, change and momentum signals per sensor-day."""
    return daily.indicator_signals(daily_metrics(spark, data_dir))


def merge_daily(spark: SparkSession, data_dir: str, split_at: str = MERGE_SPLIT) -> DataFrame:
    """Daily metrics of ticks sent before ``split_at`` merged with those sent after.

    Each side is computed alone, as two batch increments would be.
    """
    cut = utc_literal(split_at)
    cols = ["seq", "sensor_id", "ts", "price"]
    records = scorable(load_tick_records(spark, data_dir)).where(~F.col("is_calibration")).select(*cols, "ingested_at")
    records = kept(records, scratch_path(spark, "records"))
    old = records.where(F.col("ingested_at") < cut).select(*cols)
    new = records.where(F.col("ingested_at") >= cut).select(*cols)

    def metrics(ticks: DataFrame) -> DataFrame:
        return daily.daily_metrics(indicators.with_indicators(ticks), keep_order_keys=True)

    merged = daily.merge_daily(metrics(old), metrics(new))
    return merged.select(*daily.DAILY_KEY, *daily.METRIC_COLUMNS)


# Reference SQL (DuckDB dialect) over the stored tables registered as views.
# Tests run these beside the Spark plans and compare the results.

TICK_RECORDS_SQL = r"""
SELECT seq, sensor_id,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN TRY_CAST(replace(replace(timestamp, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS ts,
       coalesce(temp, price) AS price,
       source,
       coalesce(is_calibration, false) AS is_calibration,
       CASE WHEN regexp_full_match(ingestion_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN TRY_CAST(replace(replace(ingestion_time, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS ingested_at
FROM (
  SELECT seq,
         max(sensor_id) AS sensor_id,
         max(price) AS price,
         max(temp) AS temp,
         max(timestamp) AS timestamp,
         max(source) AS source,
         max(is_calibration) AS is_calibration,
         max(ingestion_time) AS ingestion_time
  FROM landed_ticks WHERE seq IS NOT NULL GROUP BY seq
)
"""

CANONICAL_TICKS_SQL = f"""
SELECT seq, sensor_id, ts, price, source, is_calibration FROM ({TICK_RECORDS_SQL})
"""

# Per-tick indicators of every scorable tick; {where} narrows the input.
_INDICATORS_SQL = """
WITH t AS (
  SELECT seq, sensor_id, ts, price FROM ({canonical})
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL {where}
), c AS (
  SELECT *, coalesce(price - lag(price) OVER w, 0) AS change,
         lag(price, 10) OVER w AS p10,
         avg(price) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS mid,
         stddev_samp(price) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS sd
  FROM t WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)
), g AS (
  SELECT *, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
            CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
  FROM c
), r AS (
  SELECT *, avg(gain) OVER w15 AS ag, avg(loss) OVER w15 AS al
  FROM g WINDOW w15 AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT seq, sensor_id, ts, CAST(ts AS DATE) AS date, price, change, gain, loss,
       100 - 100 / (1 + CASE WHEN al > 0 THEN ag / al ELSE 100 END) AS rsi,
       mid + 2 * sd AS bollinger_upper, mid - 2 * sd AS bollinger_lower,
       CASE WHEN p10 > 0 THEN (price - p10) / p10 * 100 ELSE 0 END AS momentum
FROM r
"""

ALL_INDICATORS_SQL = _INDICATORS_SQL.format(canonical=CANONICAL_TICKS_SQL, where="")
MARKET_INDICATORS_SQL = _INDICATORS_SQL.format(canonical=CANONICAL_TICKS_SQL, where="AND NOT is_calibration")

PRICE_CHANGE_SQL = f"SELECT seq, sensor_id, change, gain, loss FROM ({ALL_INDICATORS_SQL})"
RSI_SQL = f"SELECT seq, sensor_id, rsi FROM ({ALL_INDICATORS_SQL})"
BOLLINGER_SQL = (
    f"SELECT seq, sensor_id, bollinger_upper AS upper, bollinger_lower AS lower FROM ({ALL_INDICATORS_SQL})"
)
MOMENTUM_SQL = f"SELECT seq, sensor_id, momentum FROM ({ALL_INDICATORS_SQL})"
TICK_INDICATORS_SQL = f"""
SELECT seq, sensor_id, ts, date, price, gain, loss, rsi, bollinger_upper, bollinger_lower, momentum
FROM ({MARKET_INDICATORS_SQL})
"""

_DAILY_SQL = """
SELECT date, sensor_id,
       first(price ORDER BY ts, seq) AS open, last(price ORDER BY ts, seq) AS close,
       min(price) AS min, max(price) AS max, avg(price) AS mean,
       stddev_samp(price) AS volatility, count(*) AS count,
       avg(rsi) AS avg_rsi, avg(bollinger_upper) AS bollinger_upper,
       avg(bollinger_lower) AS bollinger_lower, avg(momentum) AS avg_momentum,
       last(price ORDER BY ts, seq) - first(price ORDER BY ts, seq) AS daily_change,
       CASE WHEN first(price ORDER BY ts, seq) > 0
            THEN (last(price ORDER BY ts, seq) - first(price ORDER BY ts, seq)) / first(price ORDER BY ts, seq) * 100
            ELSE 0 END AS daily_change_pct
FROM ({indicators}) GROUP BY date, sensor_id
"""

DAILY_METRICS_SQL = _DAILY_SQL.format(indicators=MARKET_INDICATORS_SQL)
DAILY_OHLC_SQL = f"""
SELECT date, sensor_id, open, close, min, max, mean, volatility, count FROM ({DAILY_METRICS_SQL})
"""
INDICATOR_SIGNALS_SQL = f"""
SELECT date, sensor_id,
       CASE WHEN avg_rsi > 70 THEN 'overbought' WHEN avg_rsi < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_signal,
       CASE WHEN daily_change >= 0 THEN 'up' ELSE 'down' END AS change_signal,
       CASE WHEN avg_momentum IS NULL OR avg_momentum >= 0 THEN 'up' ELSE 'down' END AS momentum_signal
FROM ({DAILY_METRICS_SQL})
"""

_SIDE_DAILY_SQL = """
SELECT date, sensor_id, open, close, min, max, mean, volatility, count, avg_rsi, bollinger_upper,
       bollinger_lower, avg_momentum, first_ts, first_seq, last_ts, last_seq
FROM (
  SELECT date, sensor_id,
         first(price ORDER BY ts, seq) AS open, last(price ORDER BY ts, seq) AS close,
         min(price) AS min, max(price) AS max, avg(price) AS mean, stddev_samp(price) AS volatility,
         count(*) AS count, avg(rsi) AS avg_rsi, avg(bollinger_upper) AS bollinger_upper,
         avg(bollinger_lower) AS bollinger_lower, avg(momentum) AS avg_momentum,
         first(ts ORDER BY ts, seq) AS first_ts, first(seq ORDER BY ts, seq) AS first_seq,
         last(ts ORDER BY ts, seq) AS last_ts, last(seq ORDER BY ts, seq) AS last_seq
  FROM ({indicators}) GROUP BY date, sensor_id)
"""


def _side_daily_sql(condition: str) -> str:
    side = f"SELECT * FROM ({TICK_RECORDS_SQL}) WHERE {condition}"
    indicators = _INDICATORS_SQL.format(canonical=side, where="AND NOT is_calibration")
    return _SIDE_DAILY_SQL.format(indicators=indicators)


_SPLIT = "TIMESTAMP '2026-03-16 00:00:00'"

MERGE_DAILY_SQL = f"""
WITH o AS ({_side_daily_sql(f"ingested_at < {_SPLIT}")}),
n AS ({_side_daily_sql(f"ingested_at >= {_SPLIT}")}),
j AS (
  SELECT coalesce(o.date, n.date) AS date, coalesce(o.sensor_id, n.sensor_id) AS sensor_id,
         o.sensor_id IS NULL AS only_new, n.sensor_id IS NULL AS only_old,
         (o.first_ts, o.first_seq) <= (n.first_ts, n.first_seq) AS old_first,
         (n.last_ts, n.last_seq) >= (o.last_ts, o.last_seq) AS new_last,
         o.open AS o_open, n.open AS n_open, o.close AS o_close, n.close AS n_close,
         o.min AS o_min, n.min AS n_min, o.max AS o_max, n.max AS n_max, o.mean AS o_mean, n.mean AS n_mean,
         o.count AS o_n, n.count AS n_n, o.volatility AS o_vol, n.volatility AS n_vol,
         o.avg_rsi AS o_rsi, n.avg_rsi AS n_rsi, o.avg_momentum AS o_mom, n.avg_momentum AS n_mom,
         o.bollinger_upper AS o_up, n.bollinger_upper AS n_up, o.bollinger_lower AS o_lo, n.bollinger_lower AS n_lo
  FROM o FULL OUTER JOIN n ON o.date = n.date AND o.sensor_id = n.sensor_id),
m AS (
  SELECT date, sensor_id,
         CASE WHEN only_old THEN o_open WHEN only_new THEN n_open WHEN old_first THEN o_open ELSE n_open END AS open,
         CASE WHEN only_old THEN o_close WHEN only_new THEN n_close WHEN new_last THEN n_close ELSE o_close END AS close,
         CASE WHEN only_old THEN o_min WHEN only_new THEN n_min ELSE least(o_min, n_min) END AS min,
         CASE WHEN only_old THEN o_max WHEN only_new THEN n_max ELSE greatest(o_max, n_max) END AS max,
         CASE WHEN only_old THEN o_mean WHEN only_new THEN n_mean
              ELSE (o_mean * o_n + n_mean * n_n) / (o_n + n_n) END AS mean,
         CASE WHEN only_old THEN o_vol WHEN only_new THEN n_vol
              WHEN o_vol IS NOT NULL AND n_vol IS NOT NULL THEN (o_vol * o_n + n_vol * n_n) / (o_n + n_n)
              ELSE n_vol END AS volatility,
         CASE WHEN only_old THEN o_n WHEN only_new THEN n_n ELSE o_n + n_n END AS count,
         CASE WHEN only_old THEN o_rsi WHEN only_new THEN n_rsi
              WHEN o_rsi IS NOT NULL AND n_rsi IS NOT NULL THEN (o_rsi * o_n + n_rsi * n_n) / (o_n + n_n)
              ELSE n_rsi END AS avg_rsi,
         CASE WHEN only_old THEN o_up WHEN only_new THEN n_up WHEN new_last THEN n_up ELSE o_up END AS bollinger_upper,
         CASE WHEN only_old THEN o_lo WHEN only_new THEN n_lo WHEN new_last THEN n_lo ELSE o_lo END AS bollinger_lower,
         CASE WHEN only_old THEN o_mom WHEN only_new THEN n_mom
              WHEN o_mom IS NOT NULL AND n_mom IS NOT NULL THEN (o_mom * o_n + n_mom * n_n) / (o_n + n_n)
              ELSE n_mom END AS avg_momentum
  FROM j)
SELECT *, close - open AS daily_change,
       CASE WHEN open > 0 THEN (close - open) / open * 100 ELSE 0 END AS daily_change_pct
FROM m
"""
