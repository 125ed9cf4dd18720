"""Tests for source mixing: targets against a reference loop, rates against constraints, and copies against targets."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from roadpulse.llm.mixing import MeanConstraint, MixConfig, mix_sources, plan_mix
from roadpulse.llm.queries import RECIPE
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_as_dicts,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, large_spark
):
    rng = Random(5)
    sources = ["hot"] * 6 + ["Z", "", "é", "😀", "～", None]
    documents = [
        (n, "w " * rng.randint(1, 90), "en", rng.choice(sources)) for n in range(900)
    ]
    documents += [
        (1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        (2000, None, "en", "wordless"),
        (2001, "w " * 5000, "en", "one"),
        (None, "a b", "en", "Z"),
    ] * 2
    df = add_conflicting_columns(
        make_documents_df(large_spark, documents),
        "size",
        "target",
        "rate",
        "copies",
        "level",
        "col",
    )
    plan = collect_as_dicts(plan_mix(df, RECIPE))

    source_by_id = {row[0]: row[3] for row in documents}
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in documents
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected
    for row in plan:
        source = source_by_id[row["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
        assert abs(row["copies"] - row["rate"]) < 1.001 or row["size"] == 0
        sampled_sizes[source] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= (5000 if source == "one" else 45)
        for source in sizes
    )

    mixed_df = mix_sources(
        add_conflicting_columns(
            make_documents_df(spark, documents[::-1]), "size", "copies"
        ),
        RECIPE,
    )
    expected_rows = [
        (row["doc_id"], "extra") for row in plan for _ in range(row["copies"])
    ]
    assert Counter(rows(mixed_df, "doc_id", "size")) == Counter(expected_rows)


def test_constraints_shift_log_odds_equally_across_sources(spark):
    rng = Random(6)
    documents = [
        (n, "w " * rng.randint(5, 50), rng.choice(["en", "en", "de"]), "abc"[n % 3])
        for n in range(900)
    ]
    config = MixConfig(
        {"a": 3, "b": 1},
        constraints=[MeanConstraint("lang = 'de'", 0.5), MeanConstraint("size", 36)],
    )
    plan = collect_as_dicts(plan_mix(make_documents_df(spark, documents), config))
    expected_sizes = np.array([row["rate"] * row["size"] for row in plan])
    sizes_by_target = defaultdict(list)
    features = np.array(
        [(documents[row["doc_id"]][2] == "de", row["size"]) for row in plan], float
    )
    assert expected_sizes @ features / expected_sizes.sum() == pytest.approx(
        [0.5, 36], rel=2e-3
    )
    for row, expected_size in zip(plan, expected_sizes):
        sizes_by_target[row["target"]].append(expected_size)
    assert (
        all(
            sum(sizes) == pytest.approx(target, rel=1e-4)
            for target, sizes in sizes_by_target.items()
        )
        and 0 in sizes_by_target
    )

    nonzero_mask = expected_sizes > 0
    log_odds = np.log([row["rate"] / (4 - row["rate"]) for row in plan if row["rate"]])
    design_matrix = np.column_stack(
        [features, np.eye(3)[[row["doc_id"] % 3 for row in plan]]]
    )[nonzero_mask]
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-9
    )


def test_source_targets_take_precedence_over_infeasible_constraint(spark):
    documents = [(n, "w " * 10, "de" if n < 5 else "en", "a") for n in range(50)]
    config = MixConfig(
        [1], max_copies=2, constraints=[MeanConstraint("lang = 'de'", 0.9)]
    )
    copies = [
        n
        for _, n in rows(
            plan_mix(make_documents_df(spark, documents), config), "doc_id", "copies"
        )
    ]
    assert copies[:5] == [2] * 5 and sum(copies) == 50
