WITH samples AS {{measured}},
gaps AS (
    SELECT *, epoch(lead(window_end) OVER in_order) - epoch(window_end) AS gap_s,
           lead(speed) OVER in_order AS next_speed
    FROM samples WINDOW in_order AS (PARTITION BY tmc_code ORDER BY window_end)
)
SELECT tmc_code, window_end, speed, false AS is_filled FROM samples
UNION ALL
SELECT tmc_code, window_end + to_seconds(step_s), speed + (next_speed - speed) * step_s / gap_s, true
FROM (SELECT *, unnest([300, 600, 900, 1200, 1500]) AS step_s FROM gaps)
WHERE gap_s <= 1800 AND step_s < gap_s
