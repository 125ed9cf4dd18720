WITH delivered AS (
    SELECT *, {{window_end minutes=5}} AS end_ms,
           1 + (arrived_at >= '2025-03-17 08:10:00+00')::INT + (arrived_at >= '2025-03-17 16:30:00+00')::INT
           + (arrived_at >= '2025-03-18 08:10:00+00')::INT AS delivery
    FROM {{log_events}}
), closing AS (
    SELECT end_ms, min(delivery) AS delivery_no
    FROM (SELECT DISTINCT end_ms FROM delivered)
    JOIN (SELECT delivery, max(ts_ms) - 60000 AS watermark FROM delivered GROUP BY ALL) ON end_ms <= watermark
    GROUP BY ALL
), means AS (
    SELECT tmc_code, end_ms, delivery_no, avg(speed) AS speed,
           first(lat ORDER BY arrived_at, id) AS lat, first(lon ORDER BY arrived_at, id) AS lon
    FROM delivered JOIN closing USING (end_ms) WHERE delivery <= delivery_no GROUP BY ALL
)
SELECT tmc_code || '-' || end_ms AS doc_key, tmc_code, {{printed x=lat}} || ',' || {{printed x=lon}} AS location, speed,
       strftime(epoch_ms(end_ms), '%Y-%m-%dT%H:%M:%S+0000') AS "timestamp", delivery_no
FROM means
