SELECT DISTINCT snapshot_id,
       CASE WHEN fault = 'RWS' THEN '$'
            WHEN fault = 'RW' THEN format('$.RWS[{}]', rws_no)
            WHEN fault IN ('mid', 'PBT', 'FIS') THEN format('$.RWS[{}].RW[{}]', rws_no, rw_no)
            WHEN fault = 'FI' THEN format('$.RWS[{}].RW[{}].FIS[{}]', rws_no, rw_no, fis_no)
            WHEN fault != 'SP' THEN format('$.RWS[{}].RW[{}].FIS[{}].FI[{}]', rws_no, rw_no, fis_no, fi_no)
            ELSE format('$.RWS[{}].RW[{}].FIS[{}].FI[{}].CF[{}]', rws_no, rw_no, fis_no, fi_no, cf_no) END AS path,
       fault AS field
FROM {{branches}} LEFT JOIN {{points}} USING (tmc_code)
WHERE fault IS NOT NULL AND (lat IS NOT NULL OR fault NOT IN ('CF', 'SP'))
