"""Built-in machine learning queries and their reference SQL."""
