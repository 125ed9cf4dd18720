WITH arrivals AS {{table_events}},
delays AS (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS delay_s),
windows AS (
    SELECT delay_s, count(*) AS n, count(*) FILTER (end_ms <= newest_ms - 1000 * delay_s) AS late
    FROM (SELECT *, {{window_end minutes=5}} AS end_ms, unnest((SELECT list(delay_s) FROM delays)) AS delay_s
          FROM {{with_newest events=arrivals}})
    GROUP BY delay_s, tmc_code, end_ms
)
SELECT delay_s, coalesce(sum(late), 0)::BIGINT AS n_late, count(*) FILTER (late > 0) AS n_windows_hit,
       count(*) FILTER (late = n) AS n_windows_lost
FROM delays LEFT JOIN windows USING (delay_s) GROUP BY delay_s
