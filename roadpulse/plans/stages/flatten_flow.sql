SELECT snapshot_id, rws_no, rw_no, fis_no, fi_no, cf_no, mid, pc, speed, fault FROM {{branches}}
