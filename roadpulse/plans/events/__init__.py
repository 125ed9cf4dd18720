"""Built-in event and event log queries and their reference SQL."""
