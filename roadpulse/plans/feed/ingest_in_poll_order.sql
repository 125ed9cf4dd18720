SELECT row_number() OVER polled AS log_position, mid, ts_ms, speed, tmc_code,
       coalesce({{window_end minutes=5}} <= max(ts_ms) OVER earlier - 60000, false) AS is_late
FROM {{feed_events}}
WINDOW polled AS (ORDER BY fetched_at, snapshot_id, rws_no, rw_no, fis_no, fi_no, cf_no),
       earlier AS (polled ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
