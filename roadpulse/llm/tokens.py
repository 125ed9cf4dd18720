"""Tokenize documents and split them into pieces that fit in a training sequence."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadpulse.llm.words import lengths_to_offsets, slice_batches
from roadpulse.session import configure

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 5 << 20
_CHUNKS_PER_CALL = 256
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]{1,64}$"
_LETTER, _MARK, _SIGN, _SPACE, _NEWLINE, _OTHER = range(6)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    ranks_file: str | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, piece, start, length, ids``, with ``ids`` as little-endian uint32.

    Each text is encoded in full, without adding special tokens, and ``eos_token_id`` is appended, so a null or empty
    text yields only that id. Only documents longer than ``max_tokens`` are split: the first piece holds the remainder
    and all later pieces are full. Every row is treated as a document, including duplicates and rows with a null id.

    ``ranks_file`` optionally provides the same vocabulary in tiktoken format, which encodes plain words to the same
    ids several times faster. Both files are read on the driver and broadcast to the executors.
    """
    file_contents = [
        path and Path(path).read_text(encoding="utf-8")
        for path in (tokenizer_file, ranks_file)
    ]
    broadcast_files = configure(documents.sparkSession).sparkContext.broadcast(
        file_contents
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", max_bytes=_SLICE_BYTES):
            encoder = encoder or _Encoder(*broadcast_files.value)
            ids, offsets = encoder.encode(batch["text"])
            yield _build_pieces_batch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    return documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class _Encoder:
    """Tokenizer wrapper that produces the same ids but encodes each distinct chunk only once per batch.

    Texts are split only at guaranteed byte-level pre-tokenizer boundaries, so most chunks are single words. Other
    tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, ranks: str | None):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._may_cut = (
            is_byte_level
            and tokenizer.normalizer is None
            and all(map(_is_split_safe, added_tokens))
        )
        self._merger = None
        if ranks and self._may_cut:
            bpe_ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, ranks.splitlines())
            }
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=r"[^\n]+|\n",
                mergeable_ranks=bpe_ranks,
                special_tokens={},
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit each text."""
        text_offsets, data = _get_offsets_and_data(texts.fill_null(""))
        is_boundary = (
            _safe_split_mask(data.tobytes())
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()
        id_offsets, ids = _get_offsets_and_data(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._merger is None:
            return self._tokenised(chunks)
        is_word = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                self._merged(chunks.filter(is_word)),
                self._tokenised(chunks.filter(~is_word)),
            ]
        )
        return ids.take(
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        offsets, data = _get_offsets_and_data(words)
        ids = self._merger.encode_to_numpy(
            np.insert(data, offsets, ord("\n")).tobytes().decode()
        )
        separator_indices = np.flatnonzero(
            ids == self._merger.encode_single_token("\n")
        )
        return _to_binary_array(
            np.delete(ids, separator_indices), np.diff(separator_indices) - 1
        )

    def _tokenised(self, chunks: pa.Array) -> pa.Array:
        ids = []
        lengths = []
        batch_size = _CHUNKS_PER_CALL if self._may_cut else 1
        for start in range(0, len(chunks), batch_size):
            batch = chunks[start : start + batch_size].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return _to_binary_array(np.array(ids), np.array(lengths, int))


def _safe_split_mask(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to ``len(text)`` inclusive, where a byte-level tokenizer always splits."""
    byte_classes = np.frombuffer(
        (b"\0\0" + text + b"\0\0").translate(bytes(map(_classify_byte, range(256)))),
        np.uint8,
    )
    prev2 = byte_classes[:-3]
    prev1 = byte_classes[1:-2]
    next1 = byte_classes[2:-1]
    next2 = byte_classes[3:]
    mask = (prev1 <= _SIGN) & ((next1 == _SPACE) | (next1 == _NEWLINE))
    mask |= (prev1 == _LETTER) & (next1 == _MARK)
    mask |= (next1 == _SPACE) & (next2 == _LETTER)
    mask |= (prev2 <= _SIGN) & (prev1 == _NEWLINE) & (next1 == _LETTER)
    return mask


def _classify_byte(byte: int) -> int:
    if not 0x20 < byte < 0x7F:
        return {0x20: _SPACE, 0x0A: _NEWLINE}.get(byte, _OTHER)
    return (
        _LETTER
        if chr(byte).isalpha()
        else _SIGN if chr(byte) in "<|>_0123456789" else _MARK
    )


def _is_split_safe(token: AddedToken) -> bool:
    is_plain_tag = token.content.startswith("<") and not (
        token.lstrip or token.rstrip or token.single_word
    )
    return (
        is_plain_tag and not _safe_split_mask(token.content.encode() + b"a")[:-2].any()
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive token id sequences of the given lengths into an Arrow binary array."""
    offsets = (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _to_binary_array(ids, lengths),
        }
    )
