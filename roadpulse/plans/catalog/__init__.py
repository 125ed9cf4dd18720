"""Built-in location catalog queries and their reference SQL."""
