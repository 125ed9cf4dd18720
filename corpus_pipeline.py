"""Pipeline that turns raw documents into packed training sequences. Part of :mod:`roadpulse.llm`.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the documents table schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.corpus import TABLE_SCHEMAS, read_table
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import drop_near_duplicates
from roadpulse.llm.quality_rules import drop_low_quality
from roadpulse.llm.queries import RECIPE, packing_layout, with_pseudonyms
from roadpulse.session import build_session, staged

_DOCUMENT_COLUMNS = TABLE_SCHEMAS["documents"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers for their language and source."""
    return drop_low_quality(docs.select(*_DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with no ID or no words are retained."""
    return drop_near_duplicates(docs.select(*_DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and rows without PII are unchanged."""
    return with_pseudonyms(docs.select(*_DOCUMENT_COLUMNS)).select(*_DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Copies keep their ID; documents with no words are dropped."""
    return mix_sources(docs.select(*_DOCUMENT_COLUMNS), RECIPE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates, treating null text as empty. Returns one row per segment."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Parse command-line arguments, run the pipeline and write the output as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise, mix and pack a corpus."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
