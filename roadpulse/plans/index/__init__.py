"""Built-in speed index queries and their reference SQL."""
