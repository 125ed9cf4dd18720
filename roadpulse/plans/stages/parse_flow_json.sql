SELECT snapshot_id, bool_and(fault IS DISTINCT FROM 'RWS') AS is_parsed,
       if(is_parsed, count(DISTINCT (rws_no, rw_no)) FILTER (rw_no IS NOT NULL), NULL)::INT AS n_roadways
FROM {{branches}} GROUP BY snapshot_id
