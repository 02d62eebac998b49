"""Key columns of each query's result, used to match rows in comparisons."""

KEYS = {
    "canonical_ticks": ["seq"],
    "price_change": ["seq"],
    "rsi": ["seq"],
    "bollinger": ["seq"],
    "momentum": ["seq"],
    "tick_indicators": ["seq"],
    "daily_ohlc": ["date", "sensor_id"],
    "daily_metrics": ["date", "sensor_id"],
    "indicator_signals": ["date", "sensor_id"],
    "merge_daily": ["date", "sensor_id"],
    "flag_incomplete": ["seq"],
    "assign_chunks": ["seq"],
    "chunk_moments": ["sensor_id", "chunk_id"],
    "sigma_filter_fixed": ["seq"],
    "adaptive_sigma_filter": ["seq"],
    "adaptive_model_update": ["sensor_id"],
    "filter_audit": ["sensor_id", "chunk_id"],
    "daily_counters": ["date"],
    "discard_total": [],
    "counters_for_day": ["date"],
    "archive_clean_ticks": None,
    "seed_ema_state": ["sensor_id"],
    "route_by_model": ["seq"],
    "cap_held_ticks": ["seq"],
    "calibration_gate": ["seq"],
    "ema_anomaly_filter": ["seq"],
    "ema_anomaly_filter_prior": ["seq"],
    "serving_upsert": ["sensor_id", "ts"],
    "acceptance_rate": [],
    "hold_and_replay": ["seq"],
    "latest_prices": ["sensor_id"],
    "sensor_latency": ["sensor_id"],
    "minute_trend": ["sensor_id", "minute"],
    "hourly_trend": ["sensor_id", "hour"],
    "trend_viewport": ["sensor_id", "minute"],
    "trend_vs_daily_mean": ["sensor_id", "minute"],
    "sensor_directory": ["sensor_id"],
    "read_daily_metrics": ["date", "sensor_id"],
    "rejection_episodes": ["first_seq"],
    "source_price_gaps": ["sensor_id", "hour"],
    "resource_usage": ["sample_id"],
    "ingest_counts": ["date"],
    "landed_file_inventory": ["landed_file"],
    "normalize_trades": ["msg_id"],
    "normalize_spot": ["msg_id"],
    "normalize_price_map": ["msg_id", "symbol"],
    "map_feed_symbols": ["msg_id", "symbol"],
    "dedup_consecutive_trades": ["msg_id"],
    "feed_ingest_job": ["msg_id", "symbol"],
    "point_in_time_filter": ["seq"],
    "trailing_tick_baseline": ["seq"],
    "trainer_backfill": ["run_at", "sensor_id"],
    "active_sensors_by_range": ["date", "days"],
}
