"""Mix sources to target weights: set word targets, fit sampling rates by entropy balancing, then round to copy counts.

Document text is never shuffled. The plan is a few parameters per source, which determine each row's copy count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadpulse.llm import balancing
from roadpulse.llm.corpus import uniform
from roadpulse.llm.words import word_count
from roadpulse.operators.layout import prepare_lookup_table, with_columns_evaluated_once
from roadpulse.operators.ordering import OrderedRows
from roadpulse.session import checkpointed, configure, staged


class MeanConstraint(NamedTuple):
    """The target word-weighted ``mean`` of a numeric or boolean document feature in the mix. Null counts as 0.

    ``feature`` is a SQL expression over the document's columns and its ``size``:
    ``MeanConstraint("lang = 'de'", 0.2)``.
    """

    feature: str
    mean: float


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_copies`` copies per document.

    Words are allocated to sources by ``weights``: either a mapping by source name, where unlisted sources get 0, or a
    sequence cycled over the sources in code point order, nulls last. Any shortfall in a source is redistributed to the
    others. Source targets take precedence over ``constraints``, which are met as closely as possible.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 4
    constraints: Sequence[MeanConstraint] = ()
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, rate`` for each row of ``doc_id, text, source``.

    ``size`` is the word count and ``taken`` is ``copies * size``. A source's total ``taken`` is within half a document
    of its ``target``. Null is treated as a regular source, and text that is null or has no words gets zero copies.
    Duplicate rows are each counted and get the same number of copies. The result is deterministic.
    """
    doc_features = staged(
        _extract_document_features(documents, config).drop("row"), "sizes"
    )
    planned_docs = _assign_copy_counts(doc_features, doc_features, config).withColumn(
        "taken", col("copies") * col("size")
    )
    return planned_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by the copy count that :func:`plan_mix` assigns it, preserving all columns."""
    doc_features = _extract_document_features(documents, config)
    planned_docs = _assign_copy_counts(
        doc_features, staged(doc_features.drop("row"), "sizes"), config
    )
    return planned_docs.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def _extract_document_features(documents: DataFrame, config: MixConfig) -> DataFrame:
    configure(documents.sparkSession)
    df = documents.withColumn("row", struct("*")).drop("size")
    features = [
        coalesce(expr(sql).cast("double"), lit(0.0)) - mean
        for sql, mean in config.constraints
    ]
    return with_columns_evaluated_once(df, size=word_count(col("text"))).select(
        "row",
        "doc_id",
        "size",
        "source",
        xxhash64("source").alias("source_key"),
        array(*features).cast("array<double>").alias("features"),
    )


def _assign_copy_counts(
    df: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Plan the mix from the materialised ``doc_sizes`` and add ``copies`` to ``df``, which holds the same documents."""
    strata = checkpointed(
        doc_sizes.groupBy("source", "source_key", "features").agg(
            F.sum("size").alias("words")
        )
    )
    sources = strata.groupBy("source", "source_key").agg(
        F.sum("words").alias("source_size")
    )
    sources = _with_targets(
        checkpointed(_with_weights(sources, config.weights)), config
    )
    tilt = balancing.fit_tilt(
        strata, sources, len(config.constraints), config.max_copies
    )
    plan = prepare_lookup_table(sources.join(tilt.levels, "source_key"))
    cutoffs = _find_priority_cutoffs(
        _with_priorities(
            doc_sizes.filter("size > 0").join(plan, "source_key"), tilt.slopes, config
        ),
        doc_sizes.count(),
    )
    df = df.join(
        prepare_lookup_table(plan.join(cutoffs, "source_key", "left")), "source_key"
    )
    is_rounded_up = col("priority") < coalesce("cut", lit(math.inf))
    copies = when(
        col("size") > 0, col("sure_copies") + is_rounded_up.cast("int")
    ).otherwise(0)
    return _with_priorities(df, tilt.slopes, config).withColumn(
        "copies", copies.cast("int")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    sorted_sources = sources.orderBy(asc_nulls_last("source")).withColumn(
        "place", monotonically_increasing_id()
    )
    ordered = OrderedRows(checkpointed(sorted_sources), [], [col("place")])
    weight_array = array(*[lit(float(weight)) for weight in weights])
    return ordered.rows.withColumn(
        "weight", weight_array[ordered.earlier_count() % len(weights)]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute word targets by water-filling, redistributing the shortfall of exhausted sources to the others."""
    capacity = col("source_size") * float(config.max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = weight * words_per_weight >= capacity
        remaining_words = F.sum("source_size") * config.scale - F.sum(
            when(is_exhausted, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_exhausted, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source_key",
                "source_size",
                least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_priorities(df: DataFrame, slopes: np.ndarray, config: MixConfig) -> DataFrame:
    """Split each sampling rate into guaranteed copies and a priority for one extra copy.

    Uses Pareto sampling (Rosén, 1997): the lowest priority values are rounded up first.
    """
    df = df.withColumn("rate", balancing.rate(slopes, config.max_copies))
    base_copies = least(floor("rate"), lit(config.max_copies - 1))
    probability = least(greatest(col("rate") - base_copies, lit(1e-9)), lit(1 - 1e-9))
    priority = _logit(uniform("doc_id", "size", lit(config.seed))) - _logit(probability)
    return df.withColumns({"sure_copies": base_copies, "priority": priority})


def _find_priority_cutoffs(df: DataFrame, n_rows: int) -> DataFrame:
    """Return ``source_key, cut``, where rounding up documents with priority below ``cut`` comes closest to the target.

    If a source is missing from the result, all its documents are rounded up.

    A histogram locates the bin where each source reaches its target, so only that bin's documents are sorted. The bin
    count and bin size both grow with the square root of ``n_rows``, and neither affects the result.
    """
    bins_per_unit = 2.0 ** (n_rows.bit_length() // 2 - 3)
    df = df.withColumn("bin", floor(col("priority") * bins_per_unit))
    total_words = F.sum("size").alias("words")
    source_window = Window.partitionBy("source_key")
    bins = df.groupBy("source_key", "target", "bin").agg(
        total_words, expr("sum(size * sure_copies) AS sure_words")
    )
    words_before_bin = (
        F.sum("sure_words").over(source_window)
        + F.sum("words").over(source_window.orderBy("bin"))
        - col("words")
    )
    bins_over_target = bins.withColumn(
        "wanted", col("target") - words_before_bin
    ).filter("words > wanted")
    cutoff_bins = bins_over_target.groupBy("source_key").agg(
        F.min("bin").alias("bin"), min_by("wanted", "bin").alias("wanted")
    )

    join_keys = ["source_key", "bin"]
    candidates = (
        df.join(prepare_lookup_table(cutoff_bins), join_keys)
        .groupBy(*join_keys, "wanted", "priority")
        .agg(total_words)
    )
    midpoint = F.sum("words").over(source_window.orderBy("priority")) - col("words") / 2
    candidates = candidates.withColumn(
        "refused", when(midpoint > col("wanted"), col("priority"))
    )
    cutoff = coalesce(F.min("refused"), (col("bin") + 1) / bins_per_unit)
    return candidates.groupBy(*join_keys).agg(cutoff.alias("cut")).drop("bin")


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
