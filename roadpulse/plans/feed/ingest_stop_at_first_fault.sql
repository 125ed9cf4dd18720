WITH walked AS (
    SELECT *, lat IS NOT NULL AND cf_no IS NOT NULL AND fault IS NULL AS is_event,
           fault IS NOT NULL AND (lat IS NOT NULL OR fault NOT IN ('CF', 'SP')) AS is_stop,
           sum(is_stop::INT) OVER (
               PARTITION BY feed_id ORDER BY fetched_at, snapshot_id, rws_no, rw_no, fis_no, fi_no, cf_no
           ) AS stops_so_far
    FROM {{branches}} LEFT JOIN {{points}} USING (tmc_code)
)
SELECT feed_id, max(snapshot_id) FILTER (is_stop AND stops_so_far = 1) AS stopped_snapshot_id,
       count(*) FILTER (is_event AND stops_so_far = 0) AS n_events,
       max(ts_ms) FILTER (is_event AND stops_so_far = 0) AS last_ts_ms
FROM walked GROUP BY feed_id
