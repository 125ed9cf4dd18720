SELECT tmc_code || '-' || epoch_ms(window_end) AS doc_key, tmc_code, location, speed, "timestamp"
FROM {{window_documents events=table_events minutes=5}}
