"""Near-duplicate detection with HyperMinHash LSH candidate generation and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one representative.
2. Sets that share an LSH band are compared by their sketches, which yields connected components of candidates.
3. Only candidate texts are shuffled, and every match is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    explode_outer,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from roadpulse.llm import hyperminhash
from roadpulse.llm.linking import PairPredicate, find_linked_components
from roadpulse.llm.words import to_list_array, lengths_to_offsets, slice_batches
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import checkpointed, configure, staged

_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, registers binary"
_FINGERPRINT_BYTES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. LSH bands are sized to keep the false negative rate at that threshold below ``miss``. A task compares
    two blocks at a time, each limited to about ``block_rows`` documents or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    percent: int = 75
    miss: float = 2e-6
    block_rows: int = 1024
    block_bytes: int = 4 << 20


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id, kept`` for each.

    ``component_id`` is the smallest id in the connected component, and only that document is marked ``kept``. Texts
    that are null or contain no words have no shingles and never match. Rows sharing an id are treated as one document
    and get the cluster of one of their texts. Rows with a null id never match, have a null ``component_id`` and are
    kept.
    """
    return _assign_clusters(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with all columns and one row per non-null id."""
    clusters = _assign_clusters(documents, similarity).filter(col("doc_id").isNotNull())
    duplicates = clusters.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicates = checkpointed(duplicates.filter("NOT kept OR n_rows > 1"))
    unique = documents.join(
        prepare_lookup_table(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(documents["*"])
    repeated = documents.join(
        prepare_lookup_table(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated = repeated.groupBy("doc_id").agg(
        min_by(struct(documents["*"]), _text_hash()).alias("row")
    )
    return unique.union(deduplicated.select("row.*"))


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    configure(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    texts = texts.withColumn("text_hash", _text_hash())
    sketches = staged(
        texts.mapInArrow(
            partial(_sketch_batches, width=similarity.shingle_words), _SKETCH_SCHEMA
        ),
        "sketches",
    )

    valid = _deduplicate_by_id(sketches).filter("n_shingles > 0")
    groups = valid.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.max("doc_id").alias("last")
    )
    exact_duplicates = prepare_lookup_table(
        groups.filter("node < last").drop("last"), _FINGERPRINT_BYTES
    )
    valid = valid.join(exact_duplicates, "fingerprint", "left").withColumn(
        "node", coalesce("node", "doc_id")
    )
    representatives = valid.filter("doc_id = node")

    buckets = _find_candidate_buckets(representatives, similarity)
    candidate_groups = find_linked_components(
        buckets, partial(_make_sketch_predicate, threshold=similarity.percent / 100)
    )
    candidates = _with_texts(
        representatives.join(prepare_lookup_table(candidate_groups), "node"),
        texts,
        similarity,
    )
    components = checkpointed(
        find_linked_components(
            candidates, partial(_make_exact_predicate, similarity=similarity)
        )
    )

    min_ids = prepare_lookup_table(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labelled = valid.join(
        prepare_lookup_table(components.join(min_ids, "component")), "node", "left"
    )
    remapped = labelled.select(
        "doc_id", coalesce("smallest", "node").alias("smallest")
    ).filter("doc_id != smallest")
    return sketches.join(
        prepare_lookup_table(remapped.distinct()), "doc_id", "left"
    ).withColumns(
        {
            "component_id": coalesce("smallest", "doc_id"),
            "kept": col("smallest").isNull(),
        }
    )


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    sketches = sketches.filter(col("doc_id").isNotNull())
    hash_ranges = sketches.groupBy("doc_id").agg(
        F.min("text_hash").alias("chosen"), F.max("text_hash").alias("last")
    )
    conflicts = prepare_lookup_table(hash_ranges.filter("chosen < last").drop("last"))
    return sketches.join(conflicts, "doc_id", "left").filter(
        "chosen IS NULL OR chosen = text_hash"
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = list(hyperminhash.hash_shingles(batch["text"], width))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "registers": [
                    row.tobytes() for row in hyperminhash.build_sketches(shingle_sets)
                ],
            }
        )


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of every LSH bucket with at least two sets, deduplicating buckets with identical members."""
    width = hyperminhash.choose_band_width(similarity.percent / 100, similarity.miss)

    @arrow_udf("array<bigint>")
    def band_keys_udf(registers: pa.Array) -> pa.Array:
        return to_list_array(
            hyperminhash.compute_band_keys(_to_register_matrix(registers), width)
        )

    members = sketches.select(
        "node", explode_outer(band_keys_udf("registers")).alias("group")
    )
    # The sum is a checksum of the bucket's members. The hashes are 32-bit, so no bucket is large enough to overflow it.
    signature_aggs = (
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.sum(F.hash("node")).alias("hashes"),
    )
    buckets = members.groupBy("group").agg(*signature_aggs).filter("first < last")
    buckets = (
        buckets.groupBy("first", "last", "hashes")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    node_buckets = (
        members.join(prepare_lookup_table(buckets), "group")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
    )
    sketches = sketches.join(
        prepare_lookup_table(node_buckets, hyperminhash.N_REGISTERS // width), "node"
    ).dropDuplicates(["node"])
    weight = lit(1 / similarity.block_rows).alias("weight")
    bucket_members = sketches.select(
        explode("groups").alias("group"), "node", weight, "n_shingles", "registers"
    )
    return staged(bucket_members, "band-buckets")


def _with_texts(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    member_keys = prepare_lookup_table(
        members.select(
            "doc_id", "text_hash", col("component").alias("group")
        ).distinct()
    )
    weight = greatest(
        octet_length("text") / similarity.block_bytes, lit(1 / similarity.block_rows)
    )
    joined = texts.join(member_keys, ["doc_id", "text_hash"]).dropDuplicates(["doc_id"])
    return staged(
        joined.select(
            "group", col("doc_id").alias("node"), weight.alias("weight"), "text"
        ),
        "candidates",
    )


def _to_register_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.N_REGISTERS
    )


def _make_sketch_predicate(tile: pa.Table, threshold: float) -> PairPredicate:
    registers = _to_register_matrix(tile["registers"])
    sizes = tile["n_shingles"].to_numpy()

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        return hyperminhash.may_reach_threshold(*estimates, threshold)

    return is_candidate


def _make_exact_predicate(
    tile: pa.Table, similarity: SimilarityConfig
) -> PairPredicate:
    shingle_sets = list(
        hyperminhash.hash_shingles(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
    )
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one text of the tile cannot contribute to an intersection.
    shared = [
        ids[counts[ids] > 1]
        for ids in np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    ]
    n_shared = np.array([len(ids) for ids in shared])
    is_in_row = np.zeros(len(counts), bool)

    def meets_threshold(
        intersection_sizes: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= similarity.percent * (
            sizes[row] + sizes[others] - intersection_sizes
        )

    def is_match(row: int, others: np.ndarray) -> np.ndarray:
        match_mask = meets_threshold(
            np.minimum(n_shared[row], n_shared[others]), row, others
        )
        if len(candidates := others[match_mask]):
            is_in_row[shared[row]] = True
            hits = is_in_row[np.concatenate([shared[other] for other in candidates])]
            is_in_row[shared[row]] = False
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            match_mask[match_mask] = meets_threshold(
                intersection_sizes, row, candidates
            )
        return match_mask

    return is_match
