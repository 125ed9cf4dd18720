-- Every path through a snapshot's five lists, with the first offending field along it.
WITH bodies AS (
    SELECT snapshot_id, feed_id, fetched_at, TRY_CAST(body AS JSON) -> 'RWS' AS rws FROM flow_snapshots
), groups AS (
    SELECT * EXCLUDE (rws), json_type(rws) AS rws_kind, unnest({{elements list=rws}}) AS e FROM bodies
), roadways AS (
    SELECT * EXCLUDE (rw), json_type(rw) AS rw_kind, unnest({{elements list=rw}}) AS e
    FROM (SELECT * EXCLUDE (e), e.place AS rws_no, e.element -> 'RW' AS rw FROM groups)
), lists AS (
    SELECT * EXCLUDE (fis), json_type(fis) AS fis_kind, unnest({{elements list=fis}}) AS e
    FROM (SELECT * EXCLUDE (e), e.place AS rw_no, e.element -> 'mid' AS mid_json, e.element ->> 'PBT' AS pbt,
                 e.element -> 'FIS' AS fis FROM roadways)
), items AS (
    SELECT * EXCLUDE (fi), json_type(fi) AS fi_kind, unnest({{elements list=fi}}) AS e
    FROM (SELECT * EXCLUDE (e), e.place AS fis_no, e.element -> 'FI' AS fi FROM lists)
), readings AS (
    SELECT * EXCLUDE (cf), json_type(cf) AS cf_kind, unnest({{elements list=cf}}) AS e
    FROM (SELECT * EXCLUDE (e), e.place AS fi_no, json_type(e.element -> 'TMC') AS tmc_kind,
                 e.element -> '$.TMC.PC' AS pc_json, e.element -> 'CF' AS cf FROM items)
)
SELECT snapshot_id, feed_id, fetched_at, rws_no, rw_no, fis_no, fi_no, cf_no,
       {{leaf json=mid_json}} AS mid, epoch_ms({{time text=pbt}}) AS ts_ms,
       {{leaf json=pc_json}} AS pc, {{number text=sp}} AS speed,
       if(regexp_full_match(pc, '0|-?[1-9][0-9]*'), TRY_CAST(pc AS BIGINT), NULL) AS tmc_code,
       CASE WHEN rws_kind IS DISTINCT FROM 'ARRAY' THEN 'RWS'
            WHEN rws_no IS NULL THEN NULL
            WHEN rw_kind IS DISTINCT FROM 'ARRAY' THEN 'RW'
            WHEN rw_no IS NULL THEN NULL
            WHEN mid IS NULL THEN 'mid'
            WHEN ts_ms IS NULL THEN 'PBT'
            WHEN fis_kind IS DISTINCT FROM 'ARRAY' THEN 'FIS'
            WHEN fis_no IS NULL THEN NULL
            WHEN fi_kind IS DISTINCT FROM 'ARRAY' THEN 'FI'
            WHEN fi_no IS NULL THEN NULL
            WHEN tmc_kind IS DISTINCT FROM 'OBJECT' THEN 'TMC'
            WHEN pc IS NULL THEN 'PC'
            WHEN cf_kind IS DISTINCT FROM 'ARRAY' THEN 'CF'
            WHEN cf_no IS NOT NULL AND speed IS NULL THEN 'SP' END AS fault
FROM (SELECT *, e.place AS cf_no, e.element ->> 'SP' AS sp FROM readings)
