"""Built-in map queries and their reference SQL."""
