-- The text of a JSON string or number.
if(json_type(<json>) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), <json> ->> '$', NULL)
