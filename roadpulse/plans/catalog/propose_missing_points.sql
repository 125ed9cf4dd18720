WITH placed AS (
    SELECT DISTINCT [snapshot_id, rws_no, rw_no, fis_no] AS list_id, fi_no, tmc_code, lat, lon
    FROM {{branches}} LEFT JOIN {{points}} USING (tmc_code)
    WHERE tmc_code IS NOT NULL AND (fault IS NULL OR fault IN ('CF', 'SP'))
), known AS (
    SELECT * FROM placed WHERE lat IS NOT NULL
)
SELECT item.tmc_code, count(*) AS n_estimates,
       avg(a.lat + (b.lat - a.lat) * (item.fi_no - a.fi_no) / (b.fi_no - a.fi_no)) AS lat,
       avg(a.lon + (b.lon - a.lon) * (item.fi_no - a.fi_no) / (b.fi_no - a.fi_no)) AS lon
FROM placed item
ASOF JOIN known a ON a.list_id = item.list_id AND a.fi_no < item.fi_no
ASOF JOIN known b ON b.list_id = item.list_id AND b.fi_no > item.fi_no
WHERE item.lat IS NULL
GROUP BY item.tmc_code
