WITH polls AS (
    SELECT feed_id, poll_date, body, lag(body) OVER in_order AS previous_body,
           fetched_us - lag(fetched_us) OVER in_order AS wait_us
    FROM (SELECT *, epoch_us(fetched_at) AS fetched_us, make_timestamp(fetched_us)::DATE AS poll_date
          FROM flow_snapshots)
    WINDOW in_order AS (PARTITION BY feed_id, poll_date ORDER BY fetched_at, snapshot_id)
)
SELECT feed_id, poll_date, count(*) AS n_polls, count(*) FILTER (coalesce(body, '') = '') AS n_empty,
       count(*) FILTER (body != '' AND body = previous_body) AS n_unchanged,
       count(*) FILTER (wait_us > 120000000) AS n_gaps, max(wait_us) // 1000 AS longest_wait_ms
FROM polls GROUP BY ALL
