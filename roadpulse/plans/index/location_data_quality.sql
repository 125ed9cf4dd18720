WITH readable AS {{documents}},
windows AS (
    SELECT tmc_code, window_end, count(*) AS n, count(DISTINCT speed) AS n_speeds, arg_max(speed, doc_id) AS speed
    FROM readable GROUP BY ALL
), marked AS (
    SELECT *, coalesce(speed != lag(speed) OVER in_order
                       OR window_end != lag(window_end) OVER in_order + INTERVAL 5 MINUTES, true) AS is_start
    FROM windows WINDOW in_order AS (PARTITION BY tmc_code ORDER BY window_end)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY tmc_code, run) AS run_length
    FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY tmc_code ORDER BY window_end) AS run FROM marked)
)
SELECT tmc_code, n_docs, (n_docs - coalesce(sum(n), 0))::BIGINT AS n_unreadable, count(n) AS n_samples,
       count(*) FILTER (n_speeds > 1) AS n_conflicts, count(*) FILTER (speed < 0) AS n_negative,
       coalesce(max(run_length), 0) AS longest_stuck, max(window_end) AS last_end
FROM (SELECT tmc_code, count(*) AS n_docs FROM speed_docs WHERE tmc_code IS NOT NULL GROUP BY tmc_code)
LEFT JOIN runs USING (tmc_code)
GROUP BY tmc_code, n_docs
