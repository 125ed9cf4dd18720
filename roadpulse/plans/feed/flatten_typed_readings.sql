SELECT snapshot_id,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY rws_no, rw_no, fis_no, fi_no, cf_no) AS reading_no,
       mid, pc, ts_ms, speed, tmc_code
FROM {{branches}} WHERE cf_no IS NOT NULL
