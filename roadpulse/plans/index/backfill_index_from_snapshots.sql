SELECT tmc_code, "timestamp", location, speed, window_end::DATE AS index_date
FROM {{window_documents events=feed_events minutes=5}}
