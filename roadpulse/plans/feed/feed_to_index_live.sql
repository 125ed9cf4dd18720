SELECT tmc_code, "timestamp", location, speed FROM {{window_documents events=feed_events minutes=3}} WHERE is_closed
