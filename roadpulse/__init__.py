"""Road-speed ingestion, windowing and analytics on Apache Spark."""
