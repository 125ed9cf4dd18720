"""Test positive-unlabelled learning on known mixtures and classifier accuracy on held-out labels."""

import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpulse.llm.positive_unlabelled import (
    estimate_prior,
    minimise_risk,
    risk_gradient,
)
from roadpulse.llm.quality_classifier import (
    train_quality_classifier,
    with_quality_score,
)
from roadpulse.llm.queries import score_quality
from tests.builders import frame, write_parquet_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    generate_prose,
    collect_as_dicts,
    add_conflicting_columns,
)
from tests.support import rows, require_sample_data_dir


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    positive = rng.normal(size=(2000, 4))
    unlabelled = rng.normal(size=(4000, 4)) + 2.5 * ~is_positive[:, None]
    estimated_prior = estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.05)
    assert (
        np.mean(
            (
                minimise_risk(positive, unlabelled, estimated_prior).scores(unlabelled)
                > 0.5
            )
            == is_positive
        )
        > 0.95
    )


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    assert [
        np.sign(gradient[0])
        for gradient in risk_gradient(np.array([0.9]), np.array([0.8]), 0.5)
    ] == [-1, 1]
    assert [
        np.sign(gradient[0])
        for gradient in risk_gradient(np.array([0.9]), np.array([0.1]), 0.5)
    ] == [1, -1]


def test_predicts_held_out_labels(spark):
    data_dir = require_sample_data_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    scored_rows = collect_as_dicts(score_quality(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.93


def test_scores_ignore_held_out_and_negative_labels_and_metadata(spark, tmp_path):
    texts = [generate_prose(Random(seed), 60) for seed in range(80)]
    results = []
    for variant in (0, 1):
        is_train = [zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in range(80)]
        labels = [
            (i, variant if not is_train[i] else 1 if i % 2 else [0, None][variant])
            for i in range(80)
        ]
        write_parquet_file(
            tmp_path / f"{variant}/labels.parquet", "doc_id bigint, quality int", labels
        )
        documents = [
            (doc_id, text, f"lang{variant}", f"{doc_id * variant}")
            for doc_id, text in enumerate(texts)
        ]
        pq.write_table(
            make_documents_table(documents), tmp_path / f"{variant}/documents.parquet"
        )
        results.append(rows(score_quality(spark, tmp_path / f"{variant}")))
    assert results[0] == results[1]


def test_classifier_trained_on_bounded_sample_scores_edge_cases_on_full_text(spark):
    rng = Random(7)
    clean_texts = [generate_prose(rng, rng.randint(50, 300)) for _ in range(400)]
    # Synthetic low-quality text: uppercase prose with exclamation marks.
    noisy_texts = [
        generate_prose(rng, 100).upper().replace(" ", "!! ") for _ in range(100)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        clean_texts[0],
        clean_texts[1] + " " + " ".join(noisy_texts * 10),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *enumerate(clean_texts + noisy_texts + edge_cases),
                (None, clean_texts[0]),
            ],
        ),
        "score",
        "draw",
    )
    positive_ids_df = frame(
        spark, "doc_id bigint", [*zip(range(0, 400, 2)), (0,), (None,), (9999,)]
    )
    classifier = train_quality_classifier(
        documents_df, positive_ids_df, max_examples=180
    )
    scores = dict(rows(with_quality_score(documents_df, classifier), "doc_id", "score"))
    assert (
        np.mean([scores[i] > 0.7 for i in range(1, 400, 2)]) > 0.9
        and max(scores[i] for i in range(400, 500)) < 0.3
    )
    assert [scores[i] for i in (500, 501, 502)] == [0, 0, 0] and scores[0] == scores[
        506
    ] == scores[None]
    assert scores[507] < 0.3
