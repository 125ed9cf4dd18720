SELECT from_code, to_code, count(*) AS n_seen, count(DISTINCT mid) AS n_roadways, length_m
FROM {{link_occurrences}} GROUP BY ALL
