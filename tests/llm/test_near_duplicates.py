"""Tests for sketch estimates against exact Jaccard similarity, and for clusters against an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from roadpulse.llm import hyperminhash
from roadpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.brute_force import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows


def extract_shingles(text: str | None) -> set:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_deduplicate(texts_by_id: dict) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts_by_id.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    cluster_ids = {
        doc_id: min(component)
        for component in find_connected_components(edges)
        for doc_id in component
    }
    return [
        (n, len(shingles[n]), cluster_ids.get(n, n), cluster_ids.get(n, n) == n)
        for n in sorted(shingles)
    ]


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_hash_sets(sizes: list[int]) -> list[np.ndarray]:
    rng = np.random.default_rng(0)
    return [np.sort(rng.integers(2**64, size=size, dtype=np.uint64)) for size in sizes]


def test_register_encodes_leading_zeros_and_following_bits():
    hashes = np.array(
        [3 << 56 | 0b0001_1010_0000_01 << 42, 3 << 56 | 1 << 55], np.uint64
    )
    registers = hyperminhash.build_sketches([hashes, hashes[:0]])
    assert (
        registers[0, 3] == 4 << 10 | 0b1010_0000_01 and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_jaccard_estimates_and_lsh_bands_reflect_true_similarity(size):
    shared_hashes, *unique_hash_sets = generate_hash_sets(
        [6 * size // 7] + [size // 7] * 101
    )
    registers = hyperminhash.build_sketches(
        [np.union1d(shared_hashes, hashes) for hashes in unique_hash_sets]
    )
    similarity = len(shared_hashes) / (
        len(shared_hashes) + 2 * len(unique_hash_sets[0])
    )
    estimates, n_buckets = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.full(100, size)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.05)
    assert hyperminhash.may_reach_threshold(estimates, n_buckets, 0.75).all()
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_band_width(0.75, SimilarityConfig.miss)
    )
    assert (band_keys[1:] == band_keys[0]).any(axis=1).all()


def test_random_collision_count_matches_expected_value():
    registers = hyperminhash.build_sketches(generate_hash_sets([3000] * 400))
    mean_collisions = np.mean(
        [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_clusters_match_brute_force_when_groups_span_many_blocks(large_spark):
    rng = Random(8)
    multi_edit_base, single_edit_base, shared_prefix, long_text = (
        generate_prose(rng, n_words) for n_words in (120, 200, 70, 60_000)
    )
    chain_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "WORD",
        "é É",
        "é é",
        "a b c d",
        "A  B\tC\nD",
        "a b c d e",
        "x " * 9,
        "x " * 90,
    ]
    texts += [
        apply_random_edits(multi_edit_base, rng, rng.randint(1, 6)) for _ in range(70)
    ]
    texts += [apply_random_edits(single_edit_base, rng, 1) for _ in range(40)] + [
        single_edit_base
    ] * 60
    texts += [f"{shared_prefix} {generate_prose(rng, 25)}" for _ in range(30)]
    texts += [
        long_text,
        apply_random_edits(long_text, rng, 500),
        long_text[:150_000] + generate_prose(rng, 35_000),
    ]
    # A chain of documents where adjacent pairs have a Jaccard similarity of exactly 0.75; the last pair is just below.
    texts += [
        " ".join(chain_words[start : start + 74]) for start in (*range(0, 200, 10), 201)
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    df = add_conflicting_columns(
        make_documents_df(large_spark, list(texts_by_id.items())),
        "node",
        "group",
        "kept",
        "n_shingles",
    )
    assert rows(
        cluster_near_duplicates(df, SimilarityConfig(block_rows=8))
    ) == brute_force_deduplicate(texts_by_id)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text = generate_prose(Random(1), 80)
    other_text = generate_prose(Random(2), 80)
    documents = [
        (4, text),
        (4, text),
        (7, text.upper().replace("É", "é")),
        (7, text),
        (None, text),
        (9, other_text),
    ]
    documents += [(1, None), (2, None), (3, "")]
    df = add_conflicting_columns(
        make_documents_df(spark, documents), "kept", "component_id"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
        (4, text),
        (9, other_text),
    ]
