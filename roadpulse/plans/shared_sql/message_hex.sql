-- The message of a row that has the event fields and mid_bytes, the length of mid.
{{varint_hex value=mid_bytes}} || lower(hex(encode(mid))) || {{varint_hex value=ts_ms}}
|| {{double_hex value=lon}} || {{double_hex value=lat}} || {{double_hex value=speed}}
|| {{varint_hex value=tmc_code}}
