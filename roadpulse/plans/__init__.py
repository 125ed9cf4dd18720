"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each subpackage defines the queries for one area in ``queries.py``. An adjacent ``<query>.sql`` holds the
equivalent DuckDB SQL, which the tests use as a reference. Queries that write output use a new directory under
``spark.checkpoint.dir``; to choose the output paths, call the underlying jobs directly.
"""
