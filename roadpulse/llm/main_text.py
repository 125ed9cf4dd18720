"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt et al., WWW 2020).

Each leaf block is represented by its tag path, its hashed words and a few layout features. A bidirectional LSTM runs
over all blocks of a page, so each prediction uses the full context before and after the block.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from roadpulse.llm.corpus import sample_by_hash
from roadpulse.llm.html_blocks import Block, extract_leaf_blocks
from roadpulse.llm.page_examples import PageComposer, infer_labels_from_markup
from roadpulse.llm.recurrent import BiLstm
from roadpulse.llm.words import Words, lengths_to_offsets, slice_batches

_PATH_LABELS = 192
_WORD_BUCKETS = 32
_SLICE_BYTES = 1 << 20
_MAX_EXAMPLE_BLOCKS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the block labeller.

    Uses up to ``sample_pages`` real pages of at most ``max_page_bytes`` each, plus ``composed_pages`` synthetic pages.
    """

    sample_pages: int = 300
    max_page_bytes: int = 200_000
    composed_pages: int = 3000
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its vocabulary of tags and attribute tokens, in input feature order."""

    network: BiLstm
    labels: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[list[Block], np.ndarray]],
        n_steps: int,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on per-page ``(blocks, targets)`` pairs: 1 for main text, 0 for boilerplate and NaN for unlabelled."""
        pages, page_targets = zip(
            *[
                (blocks, targets)
                for blocks, targets in examples
                if not np.isnan(targets).all()
            ]
        )
        doc_freq = Counter(
            label
            for page in pages
            for label in set().union(*[block.elements[0].path for block in page])
        )
        vocabulary = sorted(doc_freq, key=lambda label: (-doc_freq[label], label))[
            :_PATH_LABELS
        ]
        sequences = np.split(
            _extract_features(pages, vocabulary),
            lengths_to_offsets([len(page) for page in pages])[1:-1],
        )
        return cls(BiLstm.fit(sequences, page_targets, n_steps, seed), vocabulary)

    def main_texts(self, html_pages: Iterable[str | None]) -> list[str]:
        """Return each page's main text blocks, joined by newlines."""
        pages = [extract_leaf_blocks(page) for page in html_pages]
        lengths = np.array([len(page) for page in pages])
        predictions = iter(
            (
                self.network.chances(_extract_features(pages, self.labels), lengths)
                >= 0.5
            ).tolist()
        )
        return [
            "\n".join(block.text for block in compress(page, predictions))
            for page in pages
        ]


def train_block_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Train a labeller on rows of ``page_id, html``. No labelled data is required, and ``pages`` may be empty."""
    sample = sample_by_hash(
        pages.select("page_id", "html"), "page_id", config.sample_pages, config.seed
    )
    html_rows = (
        sample.filter(octet_length("html") <= config.max_page_bytes)
        .select("html")
        .collect()
    )
    parsed_pages = [
        extract_leaf_blocks(page) for page in sorted({row.html for row in html_rows})
    ]
    composer = PageComposer(
        [block.text for page in parsed_pages for block in page if len(block.text) > 80],
        config.seed,
    )
    examples = [
        (page, infer_labels_from_markup(page))
        for page in parsed_pages
        if len(page) <= _MAX_EXAMPLE_BLOCKS
    ]
    examples += [composer.page() for _ in range(config.composed_pages)]
    return BlockLabeller.fit(examples, config.steps, config.seed)


def with_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``. Rows are processed independently, with no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. The text is empty if
    ``html`` is null or has no main text.
    """

    @arrow_udf("string")
    def main_text(html_pages: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"html": html_pages})], "html", max_bytes=_SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                pa.array(labeller.main_texts(batch["html"].to_pylist()))
                for batch in batches
            ]
        )

    return pages.withColumn("text", main_text(col("html").cast("string")))


def _extract_features(
    pages: Sequence[list[Block]], vocabulary: Sequence[str]
) -> np.ndarray:
    """Build one uint8 feature row per block: path labels, innermost element labels, hashed words and layout."""
    blocks = [block for page in pages for block in page]
    words = Words.of(pa.array([block.text for block in blocks], pa.string()))
    numeric_features = np.hstack(
        [
            words.hashed_shares(_WORD_BUCKETS) / 4,
            _extract_layout_features(pages, blocks, words.counts),
        ],
        dtype="f4",
    )
    path_features = _multi_hot_encode(
        [block.elements[0].path for block in blocks], vocabulary
    )
    element_features = _multi_hot_encode(
        [block.elements[0].labels for block in blocks], vocabulary
    )
    return np.hstack(
        [
            path_features,
            element_features,
            (255 * np.clip(numeric_features, 0, 1)).astype(np.uint8),
        ]
    )


def _multi_hot_encode(
    label_sets: list[frozenset[str]], vocabulary: Sequence[str]
) -> np.ndarray:
    set_to_row = {}
    label_to_column = {label: i for i, label in enumerate(vocabulary)}
    rows = [
        set_to_row.setdefault(label_set, len(set_to_row)) for label_set in label_sets
    ]
    encoded = np.zeros((len(set_to_row), len(vocabulary)), np.uint8)
    for label_set, row in set_to_row.items():
        encoded[
            row,
            [label_to_column[label] for label in label_set if label in label_to_column],
        ] = 255
    return encoded[rows]


def _extract_layout_features(
    pages: Sequence[list[Block]], blocks: list[Block], n_words: np.ndarray
) -> np.ndarray:
    """Compute each block's size, link density, DOM transition and ancestor text features, scaled to about [0, 1]."""
    lengths = np.array([len(page) for page in pages])
    page_idx = np.repeat(np.arange(len(pages)), lengths)
    raw_features = [
        (block.link_share, block.n_closed, block.n_opened, block.text[-1] in ".!?")
        for block in blocks
    ]
    link_density, n_closed, n_opened, ends_sentence = (
        np.array(raw_features, float).reshape(-1, 4).T
    )
    non_link_words = n_words * (1 - link_density)
    page_totals = np.bincount(page_idx, non_link_words, len(pages))
    preceding_words = (
        np.cumsum(non_link_words)
        - non_link_words
        - (np.cumsum(page_totals) - page_totals)[page_idx]
    )
    total = page_totals[page_idx] + 1
    columns = [
        np.log1p(n_words) / 6,
        link_density,
        ends_sentence,
        non_link_words / total,
        preceding_words / total + 1e-6,
    ]
    columns += [
        counts >= threshold
        for counts in (n_closed, n_opened)
        for threshold in (1, 2, 3, 4)
    ]
    common_ancestors = np.array([*(block.junction for block in blocks), 0])
    columns += [
        common_ancestors[:-1] < common_ancestors[1:],
        common_ancestors[:-1] > common_ancestors[1:],
    ]
    # A block's container is its nearest ancestor that also contains another block, skipping any wrapper elements.
    containers = np.maximum(common_ancestors[:-1], common_ancestors[1:])
    for ancestors in (
        containers,
        np.array([block.elements[2].number for block in blocks], np.int64),
    ):
        group_idx = np.unique(page_idx << 32 | ancestors, return_inverse=True)[1]
        group_non_link, group_words = (
            np.bincount(group_idx, weights)[group_idx]
            for weights in (non_link_words, n_words)
        )
        page_max = np.zeros(len(pages))
        np.maximum.at(page_max, page_idx, group_non_link)
        columns += [
            group_non_link / total,
            group_non_link / group_words,
            group_non_link == page_max[page_idx],
        ]
        columns += [np.log(np.bincount(group_idx)[group_idx]) / 3]
    return np.column_stack(columns)
