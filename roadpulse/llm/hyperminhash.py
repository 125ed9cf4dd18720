"""HyperMinHash sketches of word shingles (Yu and Weber, IEEE TKDE 2020).

Shingles are hashed into 256 buckets. Each bucket stores its minimum hash in a 16-bit floating-point register:
six bits for the leading zero count plus one, and the ten bits after the first set bit. 0 marks an empty bucket.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.words import Words, combine_hashes

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_VALUE_BITS = 52
N_REGISTERS = 1 << _BUCKET_BITS

_BUCKET_STARTS = np.arange(N_REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
_OCTAVES = 2.0 ** -np.arange(1, 33)
_MARGIN_STDDEVS = 5


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words is a single shingle. A text with no words yields an empty array.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingle_hashes = combine_hashes(
        word_hashes[offset : offset - width] for offset in range(width)
    )
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield (
                combine_hashes(word_hashes[start:end, None])
                if end > start
                else word_hashes[:0]
            )


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    min_hashes = np.zeros((len(hash_sets), N_REGISTERS), np.uint64)
    for row, hashes in enumerate(hash_sets):
        min_hashes[row] = (
            hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip")
            if len(hashes)
            else ~_BUCKET_STARTS
        )
    values = (min_hashes - _BUCKET_STARTS) >> np.uint64(64 - _BUCKET_BITS - _VALUE_BITS)
    fraction, n_bits = np.frexp(np.maximum(values, 1).astype(float))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS - n_bits + 1) << _MANTISSA_BITS | mantissa
    return np.where(values >> np.uint64(_VALUE_BITS), 0, registers).astype(np.uint16)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (N_REGISTERS // width) <= max_miss_rate
    ]
    return max(widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one LSH key per band of ``width`` registers. The sketched sets must be non-empty.

    Sketches are densified first: each empty bucket copies the first non-empty register in its own probe order
    (Shrivastava, ICML 2017). Otherwise all short texts would collide on their empty bands.
    """
    buckets = np.arange(N_REGISTERS, dtype=np.uint64)
    probe_ranks = (
        combine_hashes([buckets[:, None], buckets, np.uint64(1)])
        .argsort(axis=1)
        .astype(np.uint8)
    )
    dense = registers | buckets << np.uint64(16)
    for row in np.flatnonzero((registers == 0).any(axis=1)):
        empty = np.flatnonzero(registers[row] == 0)
        filled = np.flatnonzero(registers[row])
        dense[row, empty] = dense[
            row, filled[probe_ranks[empty].take(filled, axis=1).argmin(axis=1)]
        ]
    n_bands = N_REGISTERS // width
    columns = (dense[:, i * n_bands : (i + 1) * n_bands] for i in range(width))
    return combine_hashes([buckets[:n_bands] + np.uint64(1), *columns]).view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to each other set, and the number of buckets used per estimate.

    Registers are short enough for different hashes to collide, so the expected number of collisions, computed from
    the set sizes, is subtracted from the match count.
    """
    n_both_empty = np.count_nonzero(other_sketches[:, sketch == 0] == 0, axis=1)
    n_matches = np.count_nonzero(other_sketches == sketch, axis=1) - n_both_empty
    n_buckets = np.maximum(N_REGISTERS - n_both_empty, 1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_buckets, n_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between a set and disjoint sets of ``other_sizes``.

    A bucket's minimum hash is approximately exponentially distributed. The probability that two minima fall in the
    same mantissa step is summed over the octaves, one per leading zero count.
    """
    rate = size / N_REGISTERS
    other_rates = other_sizes / N_REGISTERS
    survival = np.exp(-np.outer(rate + other_rates, _OCTAVES))
    collision_prob = (
        rate
        * other_rates
        / (rate + other_rates)
        * ((survival - survival * survival) @ _OCTAVES)
        / (1 << _MANTISSA_BITS)
    )
    return N_REGISTERS * collision_prob


def may_reach_threshold(
    similarity: np.ndarray, n_buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each estimate is at most five standard deviations (plus one match) below ``threshold``."""
    match_margin = (
        _MARGIN_STDDEVS * np.sqrt(threshold * (1 - threshold) * n_buckets) + 1
    )
    return similarity >= threshold - match_margin / n_buckets
