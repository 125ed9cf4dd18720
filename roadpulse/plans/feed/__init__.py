"""Built-in feed snapshot queries and their reference SQL."""
