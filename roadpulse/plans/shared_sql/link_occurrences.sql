-- Every occurrence of a link, with the speeds read at its two ends.
WITH flow_items AS (
    SELECT snapshot_id, rws_no, rw_no, fis_no, fi_no, mid, ts_ms, tmc_code, lat, lon, list(speed) AS speeds
    FROM {{feed_events}} GROUP BY ALL
)
SELECT a.mid, a.ts_ms, a.tmc_code AS from_code, b.tmc_code AS to_code, {{distance a=a b=b}} AS length_m,
       a.speeds AS from_speeds, b.speeds
FROM flow_items a JOIN flow_items b USING (snapshot_id, rws_no, rw_no, fis_no)
WHERE b.fi_no = a.fi_no + 1 AND a.tmc_code != b.tmc_code
