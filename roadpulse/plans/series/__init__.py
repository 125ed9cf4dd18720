"""Built-in speed time series queries and their reference SQL."""
