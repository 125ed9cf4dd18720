WITH windows AS (
    SELECT from_code, to_code, length_m, {{window_end minutes=5}} AS end_ms,
           list_avg([speed FOR speed IN flatten(list(from_speeds)) IF speed >= 0]) AS start_speed,
           list_avg([speed FOR speed IN flatten(list(speeds)) IF speed >= 0]) AS end_speed
    FROM {{link_occurrences}} GROUP BY from_code, to_code, length_m, end_ms
)
SELECT from_code, to_code, count(gain) AS n_windows, count(*) FILTER (is_active) AS n_active,
       avg(gain) FILTER (is_active) AS avg_gain, length_m
FROM (SELECT *, end_speed - start_speed AS gain, round(start_speed, 6) < 20 AND round(gain, 6) >= 20 AS is_active
      FROM windows)
GROUP BY ALL HAVING n_active > 0
