"""Test text counts against plain Python, robust covariance on contaminated samples, and quality filtering."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.covariance import chi_square_quantile, fit_robust_covariance
from roadpulse.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
)
from roadpulse.llm.text_statistics import text_counts
from roadpulse.llm.words import Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    collect_as_dicts,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(str(i * 7919) for i in range(len(text) // 6)),
]


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab#é😀   \n\n\t\r\x0b\x0c\x1c\x85\xa0", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_text_counts_match_python_reference(texts):
    text_array = pa.array(texts, pa.string())
    counts = text_counts(text_array, Words.of(text_array))
    assert list(zip(*[counts[name].tolist() for name in COUNT_COLUMNS])) == list(
        map(plain_counts, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 7),
    ] == pytest.approx([7.3778, 6.3458], abs=1e-4)


def test_robust_covariance_fits_each_stratum_with_one_third_outliers(large_spark):
    rng = np.random.default_rng(0)
    covariances = {
        0: np.array([[1.0, 0.9], [0.9, 1.0]]),
        5: np.array([[1.0, -0.5], [-0.5, 2.0]]),
    }
    tables = []
    for centre, covariance in covariances.items():
        points = [
            *rng.multivariate_normal([centre] * 2, covariance, 2000),
            *rng.normal([-9, 9], 0.5, (1000, 2)),
        ]
        tables.append(pa.table({"stratum": [centre] * 3000, "point": points}))
    models = collect_as_dicts(
        fit_robust_covariance(
            large_spark.createDataFrame(pa.concat_tables(tables)), [0.01, 0.01], 0.6
        )
    )
    assert len(models) == 2
    for model in models:
        whitening = np.reshape(model["whitening"], (2, 2))
        assert model["centre"] == pytest.approx([model["stratum"]] * 2, abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariances[model["stratum"]], rel=0.25
        )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return the rows expected to pass the quality filter and the rows expected to be rejected."""
    rng = Random(9)

    def generate_text() -> str:
        return generate_prose(rng, rng.randint(60, 300))

    accepted = [(generate_text(), "en", "news") for _ in range(150)]
    accepted += [
        (generate_text(), None, None),
        (generate_text(), "en", "posters"),
        (generate_prose(rng, 80_000), "xx", "news"),
    ]
    accepted += [
        (
            generate_text() + " Call +1 (555) 010-0000 or write to a.1@example.com.",
            "en",
            "news",
        )
    ]
    # This style is an outlier in the "news" source but typical of "posters".
    accepted += [
        (TEXT_CORRUPTIONS[2](generate_text()), "en", "posters") for _ in range(30)
    ]
    rejected = [
        (corrupt(generate_text()), lang, "news")
        for corrupt in TEXT_CORRUPTIONS
        for lang in ("en", "en", "xx", None)
    ]
    rejected += [(TEXT_CORRUPTIONS[0](generate_text()), "en", "news")] * 400
    rejected += [
        (text, "en", "news")
        for text in [*EDGE_CASE_TEXTS, generate_prose(rng, 49), "again and again " * 40]
    ]
    documents = [(doc_id, *row) for doc_id, row in enumerate(accepted + rejected)]
    id_edge_cases = [
        [(None, *records[0]), (9000, *records[1])] for records in (accepted, rejected)
    ]
    return (
        documents[: len(accepted)] + id_edge_cases[0] + documents[:1],
        documents[len(accepted) :] + id_edge_cases[1],
    )


def test_rejects_per_source_outliers_and_keeps_clean_prose(spark, corpus):
    actual = rows(
        evaluate_quality(make_documents_df(spark, corpus[0] + corpus[1])).drop(
            "distance"
        )
    )
    expected = []
    for should_keep, documents in zip((True, False), corpus):
        for doc_id, text, *_ in documents:
            counts = plain_counts(text)
            expected.append(
                (
                    doc_id,
                    *counts,
                    counts[0] < 50 or 2 * counts[4] > counts[0],
                    should_keep,
                )
            )
    assert Counter(actual) == Counter(expected)


def test_drops_low_quality_rows_and_preserves_columns(large_spark, corpus):
    documents_df = add_conflicting_columns(
        make_documents_df(large_spark, corpus[0] + corpus[1]),
        "kept",
        "row_key",
        "point",
        "own",
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(rows(filtered_df, "doc_id", "text", "lang", "source")) == Counter(
        corpus[0]
    )
