WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digits, 1 + 10 * (place // 8), 10))::BIGINT >> (35 - 5 * (place % 8))) & 31)]
           FOR place IN range(32)], '') AS payload_digest,
       CASE WHEN page_id != first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id != first_id THEN first_id END AS refers_to
FROM payloads
