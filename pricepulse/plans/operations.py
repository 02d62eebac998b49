"""Operational queries: resources, landed files and ingest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepulse.operators import monitoring
from pricepulse.plans.market import CANONICAL_TICKS_SQL
from pricepulse.sources.landed import load_canonical, scorable
from pricepulse.sources.tables import read_table


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory, network and CPU figures per container sample."""
    return monitoring.resource_usage(read_table(spark, data_dir, "container_stats"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines, messages, calibration and normal ticks per send date."""
    return monitoring.ingest_counts(read_table(spark, data_dir, "landed_ticks"))


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file held."""
    return monitoring.landed_file_inventory(read_table(spark, data_dir, "landed_ticks"))


# Reference SQL (DuckDB dialect) over the stored tables registered as views.

_SENT_AT = (
    "CASE WHEN regexp_full_match(ingestion_time, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z?') "
    "THEN TRY_CAST(replace(replace(ingestion_time, 'Z', ''), 'T', ' ') AS TIMESTAMP) END"
)

RESOURCE_USAGE_SQL = """
WITH s AS (
  SELECT sample_id, container, taken_at, stats,
         TRY_CAST(json_extract(stats, '$.cpu_stats.cpu_usage.total_usage') AS HUGEINT)
           - TRY_CAST(json_extract(stats, '$.precpu_stats.cpu_usage.total_usage') AS HUGEINT) AS dcpu,
         TRY_CAST(json_extract(stats, '$.cpu_stats.system_cpu_usage') AS HUGEINT)
           - TRY_CAST(json_extract(stats, '$.precpu_stats.system_cpu_usage') AS HUGEINT) AS dsys,
         coalesce(json_array_length(json_extract(stats, '$.cpu_stats.cpu_usage.percpu_usage')), 1) AS cores
  FROM container_stats)
SELECT sample_id, container, taken_at AT TIME ZONE 'UTC' AS taken_at,
       round(coalesce(TRY_CAST(json_extract(stats, '$.memory_stats.usage') AS DOUBLE), 0) / 1048576.0, 2) AS mem_mb,
       round(coalesce((SELECT sum(TRY_CAST(json_extract(j.value, '$.rx_bytes') AS DOUBLE))
                       FROM json_each(json_extract(stats, '$.networks')) j), 0) / 1048576.0, 2) AS net_rx_mb,
       round(coalesce((SELECT sum(TRY_CAST(json_extract(j.value, '$.tx_bytes') AS DOUBLE))
                       FROM json_each(json_extract(stats, '$.networks')) j), 0) / 1048576.0, 2) AS net_tx_mb,
       round(CASE WHEN dcpu > 0 AND dsys > 0 THEN CAST(dcpu AS DOUBLE) / CAST(dsys AS DOUBLE) * cores * 100 ELSE 0 END, 2)
         AS cpu_percent
FROM s
"""

INGEST_COUNTS_SQL = f"""
SELECT CAST({_SENT_AT} AS DATE) AS date, count(*) AS lines, count(DISTINCT seq) AS messages,
       count(DISTINCT seq) FILTER (WHERE is_calibration) AS calibration,
       count(DISTINCT seq) - count(DISTINCT seq) FILTER (WHERE is_calibration) AS normal
FROM landed_ticks GROUP BY 1
"""

LANDED_FILE_INVENTORY_SQL = f"""
SELECT landed_file, count(*) AS rows, count(DISTINCT seq) AS messages, min(seq) AS first_seq,
       max(seq) AS last_seq, min({_SENT_AT}) AS first_ingest, max({_SENT_AT}) AS last_ingest
FROM landed_ticks GROUP BY landed_file
"""


def source_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices of the three feeds side by side."""
    return monitoring.source_price_gaps(scorable(load_canonical(spark, data_dir)))


SOURCE_PRICE_GAPS_SQL = f"""
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', ts) AS hour,
        avg(price) FILTER (source = 'TradeStream') AS trade_price,
        avg(price) FILTER (source = 'SpotPoll') AS spot_price,
        avg(price) FILTER (source = 'PriceMap') AS map_price
    FROM ({CANONICAL_TICKS_SQL}) WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN least(trade_price, spot_price, map_price) > 0
    THEN greatest(trade_price, spot_price, map_price) / least(trade_price, spot_price, map_price) END AS price_ratio
FROM hours WHERE (trade_price IS NOT NULL)::int + (spot_price IS NOT NULL)::int + (map_price IS NOT NULL)::int >= 2
"""
