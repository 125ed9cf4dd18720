-- A double as the hexadecimal digits of its little-endian bytes.
array_to_string(list_reverse(regexp_extract_all(lower(hex(<value>::BIT::BLOB)), '..')), '')
