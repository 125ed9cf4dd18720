"""Predefined corpus queries. Each takes a session and a directory of the tables in :data:`roadpulse.llm.corpus.TABLE_SCHEMAS`."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, when

from roadpulse.llm import warc
from roadpulse.llm.archive import read_archive, write_archive
from roadpulse.llm.corpus import read_table
from roadpulse.llm.main_text import train_block_labeller, with_main_text
from roadpulse.llm.mixing import MixConfig, plan_mix
from roadpulse.llm.near_duplicates import cluster_near_duplicates
from roadpulse.llm.neighbours import find_nearest_neighbours
from roadpulse.llm.packing import pack_pieces
from roadpulse.llm.pseudonyms import pseudonymise
from roadpulse.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_score,
)
from roadpulse.llm.quality_rules import evaluate_quality
from roadpulse.llm.sharding import shard_evenly, with_text_sizes
from roadpulse.llm.tokens import tokenize_documents
from roadpulse.session import scratch_folder, staged

RECIPE = MixConfig(weights=(5, 2, 1), scale=1.5, max_copies=2)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER = "byte_bpe_50k"

# Spark config key for the pseudonymisation secret. The default secret is public: it is for demos and offers no protection.
PSEUDONYM_SECRET = "spark.roadpulse.pseudonymSecret"
_DEMO_SECRET = "public key for trial runs"


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record to a content-addressed archive, then read it back and return record metadata."""
    path = scratch_folder(spark, "web-archive")
    write_archive(warc.pages_to_records(read_table(spark, data_dir, "pages")), path)
    record = col("record")
    payload = col("payload")
    return read_archive(spark, path).select(
        warc.parse_page_id(warc.field(record, "WARC-Record-ID")).alias("page_id"),
        length(payload).cast("bigint").alias("payload_bytes"),
        warc.base32_sha1(payload).alias("payload_digest"),
        warc.field(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.field(record, "WARC-Refers-To")).alias("refers_to"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the ``k`` nearest neighbours, among all embeddings, of each one whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    ).rows


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts together."""
    sized_df = with_text_sizes(read_table(spark, data_dir, "documents"))
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    sharded_df = shard_evenly(
        staged(sized_df.select("doc_id", "size", checksum, "group"), "sizes"), n_shards
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block labeller and use it to extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    articles = with_main_text(pages, train_block_labeller(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix defined by :data:`RECIPE`."""
    return plan_mix(read_table(spark, data_dir, "documents"), RECIPE)


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a classifier trained on positive labels, holding out the labels for a quarter of the ids."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out
    )
    scored_df = with_quality_score(
        documents, train_quality_classifier(documents, trusted)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and its language and source outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII pseudonymised, and the number of replacements in each."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of :data:`SEQUENCE_TOKENS` tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def with_pseudonyms(documents: DataFrame) -> DataFrame:
    """Pseudonymise rows of the documents table with the session's secret and update ``n_chars``."""
    secret = documents.sparkSession.conf.get(PSEUDONYM_SECRET, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymised_df = pseudonymise(documents, secret)
    n_chars = when(col("n_pseudonyms") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymised_df.withColumn("n_chars", n_chars.cast("bigint"))


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with token ids replaced by a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path_prefix = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    chunks = tokenize_documents(
        documents,
        f"{path_prefix}.json",
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        f"{path_prefix}.tiktoken",
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
