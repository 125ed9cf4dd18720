-- The events of the log's sound messages.
WITH lengths AS (
    SELECT *, hex(payload) AS digits, {{leading_varint hex=digits}} AS length_hex FROM event_log
), texts AS (
    SELECT *, digits[len(length_hex) + 1:][:2 * n_bytes] AS mid_hex,
           digits[len(length_hex) + 2 * n_bytes + 1:] AS rest, {{leading_varint hex=rest}} AS time_hex,
           rest[len(time_hex) + 1:] AS doubles, doubles[49:] AS tail, {{leading_varint hex=tail}} AS code_hex
    FROM (SELECT *, {{varint hex=length_hex}} AS n_bytes FROM lengths)
    WHERE n_bytes BETWEEN 0 AND octet_length(payload)
), decoded AS MATERIALIZED (
    SELECT message_id AS id, arrived_at, try(decode(unhex(mid_hex))) AS mid, {{varint hex=time_hex}} AS ts_ms,
           [unhex(array_to_string([doubles[16 * k + i:16 * k + i + 1] FOR i IN range(15, 0, -2)], ''))::BIT::DOUBLE
            FOR k IN range(3)] AS numbers,
           {{varint hex=code_hex}} AS tmc_code
    FROM texts WHERE time_hex != '' AND code_hex != ''
)
SELECT id, arrived_at, mid, ts_ms, numbers[1] AS lon, numbers[2] AS lat, numbers[3] AS speed, tmc_code
FROM decoded
WHERE mid IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND isfinite(speed)
  AND ts_ms BETWEEN epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
