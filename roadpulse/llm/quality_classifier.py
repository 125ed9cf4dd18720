"""A quality classifier trained on trusted positives and unlabelled text (PU learning). Scores depend only on the text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from roadpulse.llm.corpus import sample_by_hash
from roadpulse.llm.positive_unlabelled import (
    MLPClassifier,
    estimate_prior,
    minimise_risk,
)
from roadpulse.llm.text_statistics import PROFILE_METRICS, profiles, text_counts
from roadpulse.llm.words import Words, to_list_array, to_matrix, slice_batches
from roadpulse.operators.layout import prepare_lookup_table

_WORD_BUCKETS = 256
_N_FEATURES = len(PROFILE_METRICS) + 3 + _WORD_BUCKETS
# Scales a meaningful difference in a statistic to about 1, well above the noise in any single word bucket.
_STATISTICS_SCALE = 5


@dataclass(frozen=True)
class QualityClassifier:
    """An MLP over centred features, and the class prior (estimated fraction of good documents) used to train it."""

    network: MLPClassifier | None
    centre: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. Texts without words score 0, as do all texts if there was no training data."""
        if self.network is None:
            return np.zeros(len(texts))
        words = Words.of(texts)
        return np.where(
            words.counts > 0,
            self.network.scores(_extract_features(texts, words) - self.centre),
            0.0,
        )


def train_quality_classifier(
    documents: DataFrame, trusted: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityClassifier:
    """Train on ``documents`` (``doc_id, text``), using the ``doc_id`` values in ``trusted`` as positive labels.

    Samples up to ``max_examples`` trusted ids as positives, and up to as many documents from the full corpus as the
    unlabelled set. Executors reduce each full text to about 1 KB of features, and only the features are collected to
    the driver. Null and unknown ids are ignored, and duplicate ids count once.
    """
    positive_ids = prepare_lookup_table(
        sample_by_hash(
            trusted.select("doc_id").distinct(), "doc_id", max_examples, seed
        )
    )
    documents = documents.select("doc_id", col("text").cast("string"))
    positive = _collect_features(
        documents.join(positive_ids, "doc_id", "left_semi"), max_examples
    )
    if not len(positive):
        return QualityClassifier(None, np.zeros(_N_FEATURES), 0.0)
    unlabelled = _collect_features(
        sample_by_hash(documents, "doc_id", max_examples, seed + 1), max_examples
    )
    centre = positive.mean(axis=0)
    positive = positive - centre
    unlabelled = unlabelled - centre
    prior = estimate_prior(positive, unlabelled, seed)
    return QualityClassifier(
        minimise_risk(positive, unlabelled, prior, seed), centre.astype(float), prior
    )


def with_quality_score(
    documents: DataFrame, classifier: QualityClassifier
) -> DataFrame:
    """Add a ``score`` computed from each row's full ``text``, without a shuffle. Identical texts get the same score."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([classifier.scores(batch["text"]) for batch in batches])
        )

    # Round off floating-point noise, which depends on a row's position in the batched matrix multiplication.
    return documents.withColumn("score", F.round(score(col("text").cast("string")), 12))


def _extract_features(texts: pa.Array, words: Words) -> np.ndarray:
    counts = text_counts(texts, words)
    text_indices = words.owners
    n_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    statistics = [
        profiles(counts),
        np.arcsin(
            np.sqrt(
                np.bincount(
                    text_indices[1:][is_consecutive_repeat], minlength=len(texts)
                )
                / n_words
            )
        ),
        np.log(n_words) / 30,
        np.log(n_words / np.maximum(counts["n_lines"], 1)) / 10,
    ]
    return np.hstack(
        [
            _STATISTICS_SCALE * np.column_stack(statistics),
            words.hashed_shares(_WORD_BUCKETS),
        ],
        dtype="f4",
    )


def _collect_features(documents: DataFrame, max_rows: int) -> np.ndarray:
    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            features = to_list_array(
                _extract_features(batch["text"], Words.of(batch["text"]))
            )
            yield pa.record_batch({"draw": batch["draw"], "features": features})

    texts = documents.select(xxhash64("doc_id", "text").alias("draw"), "text")
    feature_table = (
        texts.mapInArrow(extract_batch_features, "draw bigint, features array<float>")
        .limit(max_rows)
        .toArrow()
    )
    return to_matrix(feature_table.sort_by("draw")["features"], _N_FEATURES)
