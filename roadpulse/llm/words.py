"""Word tokenization helpers for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("bigint")


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``max_bytes`` of data in ``text_columns``."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in text_columns
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating null as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one count or flag per vocabulary entry) over the words of each text."""
        return np.diff(
            lengths_to_offsets(vocab_values.to_numpy(zero_copy_only=False)[self.codes])[
                self.bounds
            ]
        )

    def hashed_shares(self, n_buckets: int) -> np.ndarray:
        """Hash each text's words into ``n_buckets`` buckets and return the square roots of the relative frequencies."""
        flat_indices = self.owners * n_buckets + (
            self.hashes() % np.uint64(n_buckets)
        ).astype(np.int64)
        bucket_counts = (
            np.bincount(flat_indices, minlength=len(self.counts) * n_buckets)
            .reshape(-1, n_buckets)
            .astype(np.float32)
        )
        return np.sqrt(
            bucket_counts / np.maximum(self.counts, 1).astype(np.float32)[:, None]
        )


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into order-sensitive 64-bit hashes."""
    state = np.uint64(0)
    for values in arrays:
        state = (state ^ values) * _ODD_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
