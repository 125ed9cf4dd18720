-- The log's events whose five-minute window was still open when they arrived.
WITH logged AS {{log_events}}
SELECT * FROM {{with_newest events=logged}} WHERE newest_ms IS NULL OR {{window_end minutes=5}} > newest_ms - 60000
