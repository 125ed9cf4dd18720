WITH pairs AS (
    SELECT mid, epoch_ms({{window_end minutes=5}}) AS window_end, from_code, to_code, length_m, avg(speed) AS speed
    FROM (SELECT *, unnest(speeds) AS speed FROM {{link_occurrences}}) WHERE speed > 0 GROUP BY ALL
)
SELECT mid, window_end, count(*) AS n_links, sum(length_m) AS length_m, sum(3.6 * length_m / speed) AS travel_s
FROM pairs GROUP BY ALL
