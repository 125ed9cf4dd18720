WITH points AS {{points}}, samples AS {{series}},
pairs AS (
    SELECT a.tmc_code AS lead_code, b.tmc_code AS follow_code, unnest([0, 5, 10, 15]) AS lag_minutes
    FROM points a JOIN points b ON a.tmc_code != b.tmc_code AND b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE {{distance a=a b=b}} <= 500
), leads AS MATERIALIZED (
    SELECT pairs.*, speed, window_end + to_minutes(lag_minutes) AS follow_end
    FROM pairs JOIN samples ON tmc_code = lead_code
)
SELECT lead_code, follow_code, lag_minutes, count(*) AS n_pairs,
       if(min(x.speed) < max(x.speed) AND min(y.speed) < max(y.speed), corr(x.speed, y.speed), NULL) AS correlation
FROM leads x JOIN samples y ON y.tmc_code = follow_code AND y.window_end = follow_end
GROUP BY ALL HAVING n_pairs >= 20
