"""Per-text counts and derived ratios, used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.words import Words

# Maps each ratio to its numerator and denominator counts.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("dup_line_bytes", "line_bytes"),
    "words_without_letters": ("n_letterless_words", "n_words"),
    "words_with_digits": ("n_digit_words", "n_words"),
    "words_in_capitals": ("n_capital_words", "n_words"),
    "words_with_punctuation": ("n_punctuated_words", "n_words"),
}
PROFILE_METRICS = (*RATIOS, "word_length")


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Return exact counts for each text, all 0 for null or empty texts. ``words`` must be built from ``texts``."""
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, r"[#*$%&|<>]")),
        "n_repeat_words": _words_in_repeated_trigrams(words),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_digit_words": words.total(pc.match_substring_regex(vocabulary, "[0-9]")),
        "n_capital_words": words.total(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_punctuated_words": words.total(
            pc.not_equal(pc.ascii_rtrim(vocabulary, ".,;:!?"), vocabulary)
        ),
        **_line_counts(texts),
    }


def profiles(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of :data:`PROFILE_METRICS` per text, with variance-stabilising transforms applied.

    Ratios use the arcsine square root transform, and mean word length uses half its logarithm.
    """
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    mean_word_length = np.maximum(counts["word_chars"], 1) / np.maximum(
        counts["n_words"], 1
    )
    return np.column_stack([*np.arcsin(np.sqrt(ratios)), np.log(mean_word_length) / 2])


def _words_in_repeated_trigrams(words: Words) -> np.ndarray:
    counts = np.zeros(len(words.counts), np.int64)
    vocab_size = len(words.vocabulary)
    for text_index in np.flatnonzero(words.counts > 3):
        codes = words.codes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ].astype(np.int64)
        bigrams = codes[:-2] * vocab_size + codes[1:-1]
        if vocab_size >= 1 << 21:
            # Re-encode bigrams as dense ids so that trigram codes fit in 64 bits.
            bigrams = np.unique(bigrams, return_inverse=True)[1]
        trigrams = bigrams * vocab_size + codes[2:]
        sorted_trigrams = np.sort(trigrams)
        repeated = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
        if len(repeated):
            is_repeated = (
                repeated.take(repeated.searchsorted(trigrams), mode="clip") == trigrams
            )
            counts[text_index] = np.count_nonzero(
                np.convolve(is_repeated, [True, True, True])
            )
    return counts


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    is_blank = pc.ascii_is_space(lines.dictionary)
    sizes = pc.if_else(is_blank, 0, pc.binary_length(lines.dictionary)).to_numpy()[
        codes
    ]
    is_duplicate = sizes > 0
    is_duplicate[
        np.unique(text_indices * len(lines.dictionary) + codes, return_index=True)[1]
    ] = False
    weights = {
        "n_lines": sizes > 0,
        "line_bytes": sizes,
        "n_dup_lines": is_duplicate,
        "dup_line_bytes": sizes * is_duplicate,
    }
    return {
        name: np.bincount(text_indices, weight, len(texts)).astype(np.int64)
        for name, weight in weights.items()
    }
