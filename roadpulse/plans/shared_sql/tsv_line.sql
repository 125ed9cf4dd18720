-- An event's fields, joined by tabs.
concat_ws(chr(9), mid, ts_ms, {{printed x=lon}}, {{printed x=lat}}, {{printed x=speed}}, tmc_code)
