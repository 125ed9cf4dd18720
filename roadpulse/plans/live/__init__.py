"""Built-in streaming queries and their reference SQL."""
