WITH boxes AS {{with_box rows=feed_boxes}},
covered AS (
    SELECT feed_id, count(*) OVER (PARTITION BY tmc_code) AS n_feeds
    FROM boxes JOIN {{points}} ON lat BETWEEN south AND north AND lon BETWEEN west AND east
)
SELECT feed_id, south IS NOT NULL AS is_valid, if(is_valid, count(n_feeds), NULL) AS n_locations,
       if(is_valid, count(*) FILTER (n_feeds > 1), NULL) AS n_shared
FROM feed_boxes LEFT JOIN boxes USING (feed_id) LEFT JOIN covered USING (feed_id)
GROUP BY feed_id, south
