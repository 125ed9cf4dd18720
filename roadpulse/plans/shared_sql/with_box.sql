-- The rows whose bbox is a valid box, with its edges.
WITH split AS (
    SELECT *, [{{number text=part}} FOR part IN [trim(raw, ' ') FOR raw IN regexp_split_to_array(bbox, '[,;]')]] AS n
    FROM <rows> WHERE regexp_full_match(bbox, '[^,;]*,[^,;]*;[^,;]*,[^,;]*')
)
SELECT * EXCLUDE (n), least(n[1], n[3]) AS south, greatest(n[1], n[3]) AS north,
       least(n[2], n[4]) AS west, greatest(n[2], n[4]) AS east
FROM split WHERE abs(n[1]) <= 90 AND abs(n[2]) <= 180 AND abs(n[3]) <= 90 AND abs(n[4]) <= 180
