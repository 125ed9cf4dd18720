"""Test best-fit bin packing against a linear-scan reference, and the document sharding built on it."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.best_fit import best_fit_decreasing, pack_multifit
from roadpulse.llm.queries import shard_documents
from roadpulse.llm.sharding import shard_by_capacity, with_text_sizes, write_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    generate_prose,
    collect_as_dicts,
    add_conflicting_columns,
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 120), max_size=150))
def test_best_fit_tree_matches_linear_scan(sizes):
    free_space, expected = [], [0] * len(sizes)
    for item_index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        candidates = [
            (remaining, bin_id)
            for bin_id, remaining in enumerate(free_space)
            if remaining >= sizes[item_index]
        ]
        remaining, expected[item_index] = min(
            candidates, default=(100, len(free_space))
        )
        free_space[expected[item_index] : expected[item_index] + 1] = [
            remaining - sizes[item_index]
        ]
    assert best_fit_decreasing(np.array(sizes, int), 100).tolist() == expected


def test_best_fit_tree_stays_balanced_on_sorted_inserts():
    assert best_fit_decreasing(np.arange(20_000, 10_000, -1), 20_001).max() == 9_999


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_multifit_bin_loads_differ_by_at_most_largest_item(sizes):
    bin_loads = np.bincount(pack_multifit(np.array(sizes), 8), sizes, 8)
    assert len(bin_loads) == 8 and np.ptp(bin_loads) <= max(sizes)


def test_skewed_group_gets_own_shard_and_other_shards_are_balanced(
    large_spark, tmp_path
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_prose(rng, 50)] * 400,
        *[generate_prose(rng, rng.randint(1, 120)) for _ in range(600)],
    ]
    documents = [*enumerate(texts), (700, texts[700]), (None, "no id")]
    pq.write_table(make_documents_table(documents), tmp_path / "documents.parquet")
    actual = collect_as_dicts(shard_documents(large_spark, tmp_path))

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_docs
    )
    assert (
        Counter(
            (r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"])
            for r in actual
        )
        == expected
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in actual:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[dict(documents)[row["doc_id"]]].add(row["shard"])
    assert sorted(slots_by_shard) == list(range(8)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    *other_sizes, largest_size = sorted(shard_sizes.values())
    assert largest_size == 400 * (len(texts[20].encode()) + 1) and max(
        other_sizes
    ) <= 1.005 * min(other_sizes)


def test_fixed_capacity_shards_are_tightly_packed_and_written_in_slot_order(
    spark, tmp_path
):
    rng = Random(4)
    texts = [generate_prose(rng, rng.randint(1, 200)) for _ in range(400)] + [
        "oversized " * 300_000
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts))),
        "size",
        "shard",
        "slot",
        "item",
        "bin",
    )
    write_shards(
        shard_by_capacity(with_text_sizes(documents_df), 20_000, lane_items=250),
        f"{tmp_path}/shards",
    )

    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sorted(text for shard in shards for text in shard["text"]) == sorted(texts)
    assert all(
        shard["slot"] == list(range(len(shard["slot"]))) and shard["bin"][0] == "extra"
        for shard in shards
    )
    *other_sizes, largest_size = sorted(sum(shard["size"]) for shard in shards)
    assert (
        largest_size == 3_000_001
        and max(other_sizes) <= 20_000
        and len(other_sizes) <= math.ceil(sum(other_sizes) / 20_000) + 1
    )
