SELECT tmc_code, "timestamp", location, speed FROM {{window_documents events=log_events minutes=5}} WHERE is_closed
