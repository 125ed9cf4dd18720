WITH arrivals AS {{table_events}}
SELECT event_id, tmc_code, ts_ms, speed, newest_ms - 60000 AS watermark_ms
FROM {{with_newest events=arrivals}} WHERE watermark_ms IS NULL OR {{window_end minutes=5}} > watermark_ms
