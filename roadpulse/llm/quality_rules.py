"""Quality filtering with two fixed rules and robust multivariate outlier detection on text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from roadpulse.llm.text_statistics import PROFILE_METRICS, profiles, text_counts
from roadpulse.llm.words import Words, to_list_array, slice_batches
from roadpulse.operators.layout import prepare_lookup_table
from roadpulse.session import configure, staged

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum spread assumed for each transformed statistic. Most prose has no symbols, digits or repetition, so without
# these floors a single phone number or repeated heading would give an infinite distance.
FEATURE_RESOLUTIONS = {
    "symbols": 0.045,
    "repeated_words": 0.15,
    "repeated_lines": 0.1,
    "words_without_letters": 0.07,
    "words_with_digits": 0.07,
    "words_in_capitals": 0.07,
    "words_with_punctuation": 0.06,
    "word_length": 0.04,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and outlier detection.

    A text fails the fixed rules if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of its words
    are in repeated trigrams.

    The remaining texts are scored against two models: one for their language and source, and one for their language.
    Each model treats the ``support`` fraction of its texts as inliers and needs ``min_texts`` distinct texts; languages
    with fewer fall back to a corpus-wide model. A text is rejected only if it exceeds the cutoff for Gaussian tail
    probability ``tail`` under every applicable model, so ordinary prose is kept even in a mostly low-quality source.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    min_texts: int = 20
    tail: float = 1e-6


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``doc_id, text, lang, source``.

    Returns ``doc_id``, the :data:`COUNT_COLUMNS` and ``base_failed, kept, distance``. ``distance`` is the minimum
    Mahalanobis distance, or null if a fixed rule failed. Null and empty texts have zero counts and fail. A null
    language or source is treated like any other value. Duplicate texts get the same result and count once in the
    models, so they cannot skew the fit.
    """
    return _apply_quality_rules(documents, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected_keys = prepare_lookup_table(
        _apply_quality_rules(documents, rules).filter("NOT kept").select("row_key")
    )
    keyed_df = documents.select(struct("*").alias("row"), _row_key())
    return keyed_df.join(rejected_keys, "row_key", "left_anti").select("row.*")


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when ids are null or duplicated."""
    content_hash = xxhash64("text", _stratum_key("lang", "source")).alias("content")
    return struct(xxhash64("doc_id").alias("id"), content_hash).alias("row_key")


def _stratum_key(*columns: str) -> Column:
    return xxhash64(
        lit(0), *[part for name in columns for part in (isnull(name), col(name))]
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    configure(documents.sparkSession)
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    df = staged(_with_text_counts(documents), "text-statistics").withColumn(
        "base_failed", base_failed
    )

    distinct_profiles = staged(
        df.filter("NOT base_failed").select("own", "language", "point").distinct(),
        "profiles",
    )
    points = distinct_profiles.select(
        explode(array("own", "language", _stratum_key())).alias("stratum"), "point"
    )
    is_eligible = (col("count") >= rules.min_texts) | (col("stratum") == _stratum_key())
    eligible_strata = prepare_lookup_table(
        points.groupBy("stratum").count().filter(is_eligible).select("stratum")
    )
    models = fit_robust_covariance(
        points.join(eligible_strata, "stratum"),
        [FEATURE_RESOLUTIONS[name] for name in PROFILE_METRICS],
        rules.support,
    )

    for name, stratum in {
        "to_own": col("own"),
        "to_language": col("language"),
        "to_corpus": _stratum_key(),
    }.items():
        df = df.withColumn("stratum", when(~col("base_failed"), stratum)).join(
            models, "stratum", "left"
        )
        df = df.withColumn(
            name, sqrt(squared_mahalanobis_distance(len(PROFILE_METRICS)))
        ).drop(*models.columns)
    df = df.withColumn(
        "distance", least("to_own", coalesce("to_language", "to_corpus"))
    )
    is_inlier = (
        col("distance")
        <= chi_square_quantile(1 - rules.tail, len(PROFILE_METRICS)) ** 0.5
    )
    return df.withColumn("kept", coalesce(is_inlier, lit(False)))


def _with_text_counts(documents: DataFrame) -> DataFrame:
    strata = _stratum_key("lang", "source").alias("own"), _stratum_key("lang").alias(
        "language"
    )
    texts = documents.select("doc_id", _row_key(), *strata, col("text").cast("string"))
    added_fields = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "point array<double>",
    ]
    return texts.mapInArrow(
        _compute_batch_counts,
        ", ".join([texts.drop("text").schema.toDDL(), *added_fields]),
    )


def _compute_batch_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        counts = text_counts(batch["text"], Words.of(batch["text"]))
        batch = batch.drop_columns("text")
        for name in COUNT_COLUMNS:
            batch = batch.append_column(name, pa.array(counts[name]))
        yield batch.append_column("point", to_list_array(profiles(counts)))
