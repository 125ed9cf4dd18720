"""Test chunking against a reference tokenizer, and packing against best-fit decreasing and a lower bound."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpulse.llm.best_fit import best_fit_decreasing
from roadpulse.llm.genetic import Island
from roadpulse.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from roadpulse.llm.tokens import tokenize_documents
from tests.builders import frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [*"aZs'  \n\n\t\r.,1_#éя😀\xa0 \x85", "ll", "<|endoftext|>"]


def compute_expected_chunks(
    tokenizer_file: str, documents: list[tuple], max_tokens: int
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = Counter()
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            sorted(range(len(token_ids), 0, -max_tokens))
        ):
            start = max(0, end - max_tokens)
            chunks[
                doc_id, chunk_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    return chunks


def generate_adversarial_lengths(n_bins: int) -> list[int]:
    """Generate triples of lengths that exactly fill bins of size 1000 but that best-fit decreasing packs poorly."""
    rng = Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(n_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


@pytest.mark.parametrize(
    "vocabulary, with_ranks",
    [("byte_bpe_50k", True), ("byte_bpe_50k", False), ("word_bpe_49k", False)],
)
def test_chunks_match_reference_tokenizer_with_partial_chunk_first(
    spark, tokenizer_stem, vocabulary, with_ranks
):
    rng = Random(10)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    documents = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                generate_prose(rng, 20_000),
                " a" * 15,
                " a" * 16,
            ]
        )
    ]
    documents += [(3, "Word"), (None, "x")]
    tokenizer_file = f"{tokenizer_stem}.json".replace("byte_bpe_50k", vocabulary)
    documents_df = add_conflicting_columns(
        make_documents_df(spark, documents), "ids", "length"
    )
    chunks_df = tokenize_documents(
        documents_df,
        tokenizer_file,
        16,
        2,
        f"{tokenizer_stem}.tiktoken" if with_ranks else None,
    )
    assert Counter(rows(chunks_df)) == compute_expected_chunks(
        tokenizer_file, documents, 16
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=40),
    st.integers(30, 31),
    st.integers(0, 99),
)
def test_crossover_assigns_each_item_once_within_bin_capacity(lengths, capacity, seed):
    island = Island(np.array(lengths), capacity, [seed])
    bin_loads = np.bincount(island.crossover(*island.founders(2)), lengths)
    assert 0 < bin_loads.min() and bin_loads.max() <= capacity
    assert math.ceil(sum(lengths) / capacity) <= island.fewest_bins() <= len(bin_loads)


def test_genetic_packing_is_deterministic_and_beats_best_fit_decreasing(
    spark, large_spark
):
    lengths = generate_adversarial_lengths(120)
    config = EvolutionConfig(pool_pieces=180, epochs=3, children=60)

    def run_packing(session, records):
        return rows(
            pack_pieces(
                frame(session, "doc_id bigint, length bigint", records), 1000, config
            )
        )

    actual = run_packing(spark, list(enumerate(lengths)))
    assert actual == run_packing(large_spark, list(enumerate(lengths))[::-1])
    n_greedy_bins = best_fit_decreasing(np.array(lengths), 1000).max() + 1
    assert (
        120
        <= len({sequence_id for _, _, sequence_id, _ in actual})
        <= n_greedy_bins - 4
    )


def test_assembled_sequences_contain_each_chunk_exactly_once(
    large_spark, tokenizer_stem
):
    rng = Random(11)
    documents = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [generate_prose(rng, rng.randint(1, 90)) for _ in range(400)]
        )
    ]
    documents += documents[:50] + [(None, "x")]
    chunks_df = tokenize_documents(
        make_documents_df(large_spark, documents), f"{tokenizer_stem}.json", 64, 2
    )
    packed_df = pack_pieces(
        add_conflicting_columns(chunks_df, "rank", "offset", "draw"),
        64,
        EvolutionConfig(pool_pieces=150),
    )
    sequences = defaultdict(list)
    for sequence_id, token_bytes, offsets in rows(assemble_sequences(packed_df)):
        assert len(token_bytes) <= 4 * 64 and offsets[0] == 0
        sequences[sequence_id] = [
            chunk.tobytes()
            for chunk in np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        ]
    expected = [
        chunk[-1]
        for chunk in compute_expected_chunks(
            f"{tokenizer_stem}.json", documents, 64
        ).elements()
    ]
    assert sorted(chunk for chunks in sequences.values() for chunk in chunks) == sorted(
        expected
    )
    assert (
        len(sequences)
        <= best_fit_decreasing(
            np.array([len(token_bytes) // 4 for token_bytes in expected]), 64
        ).max()
        + 1
        + 4
    )


def test_packing_rejects_oversized_chunk(spark):
    with pytest.raises(Exception, match="cannot be packed"):
        pack_pieces(frame(spark, "length bigint", [(9,)]), 8)
