WITH RECURSIVE messages AS MATERIALIZED (
    SELECT message_id, log_partition, row_number() OVER so_far AS place,
           sum(coalesce(octet_length(payload), 0)) OVER so_far AS n_bytes
    FROM event_log WINDOW so_far AS (PARTITION BY log_partition ORDER BY log_offset, message_id)
), fetches(log_partition, fetch_no, last_place, n_bytes) AS (
    SELECT DISTINCT log_partition, 0::BIGINT, 0::BIGINT, 0::HUGEINT FROM messages
    UNION ALL
    SELECT f.log_partition, f.fetch_no + 1, max(m.place), max(m.n_bytes)
    FROM fetches f JOIN messages m ON m.log_partition = f.log_partition AND m.place > f.last_place
    WHERE m.place = f.last_place + 1 OR m.n_bytes - f.n_bytes <= 2097152
    GROUP BY f.log_partition, f.fetch_no
), events AS (
    SELECT e.*, f.fetch_no, {{window_end minutes=5}} AS end_ms
    FROM {{log_events}} e JOIN messages m ON m.message_id = e.id
    ASOF JOIN fetches f ON f.log_partition = m.log_partition AND m.place <= f.last_place
    QUALIFY end_ms <= max(ts_ms) OVER () - 60000
)
SELECT tmc_code, epoch_ms(end_ms) AS window_end, count(*) AS n_events, avg(speed) AS speed,
       min(fetch_no) AS first_fetch, max(fetch_no) AS last_fetch
FROM events GROUP BY ALL
