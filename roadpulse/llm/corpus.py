"""Read corpus tables and draw bounded samples from them for model fitting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import configure

# Columns and types to read from each table in a corpus directory. Tables are stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": None},
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and cast it to its schema in :data:`TABLE_SCHEMAS`. Embeddings keep their stored precision."""
    raw_df = configure(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )
    return raw_df.select(
        [
            col(name).cast(dtype) if dtype else name
            for name, dtype in TABLE_SCHEMAS[table].items()
        ]
    )


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_by_hash(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independently of the input's partitioning and order.

    Rows that share a key are kept or dropped together. The sample stays distributed across the input partitions.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    draw = uniform(key, lit(seed))
    # Pre-filter so that each task emits only its share of the smallest draws, plus a safety margin.
    candidates_df = (
        df.filter(draw <= (2 * max_rows + 50) / n_rows)
        .groupBy(draw.alias("draw"))
        .count()
    )
    smallest_df = (
        candidates_df.filter(col("count") <= max_rows).orderBy("draw").limit(max_rows)
    )
    selected_df = smallest_df.withColumn(
        "total", F.sum("count").over(Window.orderBy("draw"))
    ).filter(f"total <= {max_rows}")
    selected_df = prepare_lookup_table(selected_df.select("draw"))
    return df.join(
        selected_df, uniform(df[key], lit(seed)) == selected_df["draw"], "left_semi"
    )
