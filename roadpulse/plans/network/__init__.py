"""Built-in road network queries and their reference SQL."""
