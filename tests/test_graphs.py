"""Tests for connected components and shortest-path searches against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from roadpulse.analytics import detours
from roadpulse.operators.components import connected_components
from roadpulse.operators.layout import BROADCAST_BYTES
from roadpulse.operators.routes import (
    MAX_STORED_PAIRS,
    _count_routes,
    build_step_lookup,
    betweenness,
    fastest_routes,
)
from roadpulse.plans.network.queries import closure_detours
from roadpulse.session import staged
from tests.brute_force import (
    enumerate_simple_paths,
    find_connected_components,
    compute_shortest_travel_times,
)
from tests.builders import at, frame, write_data_folder
from tests.odd_data import generate_city_tables
from tests.support import rows, collect_stage_metrics

LINKS_SCHEMA = "from_code bigint, to_code bigint, travel_s double"


@pytest.fixture(scope="module")
def roads() -> dict[tuple[int, int], float]:
    """Build a graph where a random subgraph, a diamond and a cycle lead to sink node 99, plus one isolated link."""
    rng = random.Random(8)
    random_links = {tuple(rng.sample(range(8), 2)) for _ in range(22)}
    diamond = [(10, 11), (10, 12), (11, 13), (12, 13)]
    cycle = [(20, 21), (21, 22), (22, 20)]
    fixed_links = [*diamond, (13, 99), *cycle, (22, 99), (3, 99), (-1, -2)]
    return {
        link: rng.choice([0.0, 50.0, 100.0, 150.0, 301.0])
        for link in sorted(random_links) + fixed_links
    }


def test_connected_components_are_correct_across_many_batches(large_spark):
    rng = random.Random(9)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    edges = [
        *pairwise(nodes[:250]),
        *pairwise(range(100)),
        *[(nodes[250], leaf) for leaf in nodes[251:400]],
        (-7, -7),
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(60)] + edges[:20]
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")

    labels = rows(
        connected_components(
            frame(large_spark, "a bigint, b bigint", edges), batch_edges=40
        )
    )
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len(labels) == len(dict(labels))
    assert len(set(dict(labels).values())) == len(find_connected_components(edges))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_finds_fastest_routes_within_time_limit(request, roads, session):
    spark = request.getfixturevalue(session)
    times_by_pair = defaultdict(list)
    for route in enumerate_simple_paths(roads):
        times_by_pair[route[0], route[-1]].append(
            sum(roads[link] for link in pairwise(route))
        )
    links_df = frame(
        spark, LINKS_SCHEMA, [(*link, seconds) for link, seconds in roads.items()]
    )
    expected = sorted(
        (*pair, min(times))
        for pair, times in times_by_pair.items()
        if min(times) <= 300
    )
    assert rows(fastest_routes(links_df, 300)) == expected


@pytest.mark.parametrize(
    "session, max_stored_pairs", [("spark", 40), ("large_spark", MAX_STORED_PAIRS)]
)
def test_betweenness_sums_fractions_of_shortest_routes(
    request, roads, session, max_stored_pairs
):
    spark = request.getfixturevalue(session)
    shortest_routes = defaultdict(list)
    for route in enumerate_simple_paths(roads):
        pair_routes = shortest_routes[route[0], route[-1]]
        if not pair_routes or len(route) == len(pair_routes[0]):
            pair_routes.append(route)
    expected_scores = dict.fromkeys({node for link in roads for node in link}, 0.0)
    for routes in shortest_routes.values():
        for node, n_routes in Counter(
            node for route in routes for node in route[1:-1]
        ).items():
            expected_scores[node] += n_routes / len(routes)

    actual = rows(
        betweenness(
            frame(spark, LINKS_SCHEMA, [(*link, 1.0) for link in roads]),
            max_stored_pairs,
        )
    )
    assert {code: score for code, _, score in actual} == pytest.approx(expected_scores)
    assert Counter({code: n for code, n, _ in actual}) == Counter(
        src for src, _ in shortest_routes
    )


def test_routes_spanning_multiple_passes_are_counted_once(spark):
    n = 19
    chain = list(pairwise(range(n)))
    cycle = list(pairwise([*range(100, 100 + n), 100]))
    two_way_chain = [
        link for a, b in pairwise(range(200, 200 + n)) for link in ((a, b), (b, a))
    ]
    links_df = frame(
        spark, LINKS_SCHEMA, [(*link, 1.0) for link in chain + cycle + two_way_chain]
    )
    assert rows(betweenness(links_df)) == [
        *[(i, n - 1 - i, i * (n - 1 - i)) for i in range(n)],
        *[(100 + i, n - 1, (n - 1) * (n - 2) / 2) for i in range(n)],
        *[(200 + i, n - 1, 2 * i * (n - 1 - i)) for i in range(n)],
    ]
    expected_routes = [
        (a, b, b - a) for a in range(n) for b in range(a + 1, min(a + 17, n))
    ]
    assert (
        rows(fastest_routes(links_df, 16).filter("from_code < 100")) == expected_routes
    )


def test_high_in_degree_node_does_not_cause_quadratic_shuffle(large_spark):
    n, actual = 1_000, []
    links_df = frame(large_spark, LINKS_SCHEMA, [(src, n, 1.0) for src in range(n)])
    metrics = collect_stage_metrics(
        large_spark, lambda: actual.extend(rows(betweenness(links_df)))
    )
    assert actual == [*[(src, 1, 0) for src in range(n)], (n, 0, 0)]
    assert max(stage.rows_shuffled for stage in metrics) < 10 * n


def test_large_frontier_is_distributed_across_partitions(spark):
    links_df = spark.range(40_000).selectExpr(
        "id AS node", "-1L AS next_node", "1 AS cost"
    )
    (routes_df,) = _count_routes(
        links_df.selectExpr("node AS start"), build_step_lookup(links_df)
    )
    partition_sizes = rows(
        routes_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 80_000
    assert max(partition_sizes) < (25_000,)


def test_detours_are_fastest_routes_avoiding_overlapping_closures(spark, tmp_path):
    tables = generate_city_tables(random.Random(3), side=7)
    link_times = defaultdict(lambda: math.inf)
    for _, a, b, length_m, limit_kmh in (
        row for row in tables["city_links"] if None not in row
    ):
        if a != b and length_m > 0 and limit_kmh > 0:
            link_times[a, b] = min(link_times[a, b], 3.6 * length_m / limit_kmh)
    complete_reports = [row for row in tables["city_reports"] if None not in row]
    closures = {
        row[:4] for row in complete_reports if row[4] == "closure" and row[2] <= row[3]
    }
    expected = []
    for report_id, code, start, end in closures:
        closed = {
            other
            for _, other, other_start, other_end in closures
            if other_start <= end and start <= other_end
        }
        for src in (a for a, b in link_times if b == code and a not in closed):
            times = compute_shortest_travel_times(
                src,
                {
                    link: seconds
                    for link, seconds in link_times.items()
                    if closed.isdisjoint(link)
                },
            )
            targets = [
                b for a, b in link_times if a == code and b not in closed and b != src
            ]
            expected += [
                (
                    report_id,
                    src,
                    b,
                    link_times[src, code] + link_times[code, b],
                    times.get(b),
                )
                for b in targets
            ]
    actual = rows(closure_detours(spark, write_data_folder(tmp_path, **tables)))
    assert actual == [pytest.approx(row) for row in sorted(expected)]
    assert 10 < sum(row[4] is None for row in actual) < len(actual) - 10


def test_detour_searches_avoid_reshuffling_when_links_exceed_broadcast_threshold(
    large_spark, monkeypatch
):
    large_spark.conf.set(BROADCAST_BYTES, "10000")
    cycle = [(code, (code + step) % 6, 1.0) for code in range(6) for step in (1, -1)]
    links_df = frame(
        large_spark,
        LINKS_SCHEMA,
        cycle + [(code, code + 1, 1.0) for code in range(10, 500)],
    )
    reports = [
        (n, 0, at(f"{2000 + n}-01-01"), at(f"{2000 + n}-01-02")) for n in range(120)
    ]
    closures_df = frame(
        large_spark,
        "report_id bigint, tmc_code bigint, from_ts timestamp, to_ts timestamp",
        reports,
    )
    shuffled_rows = Counter()

    def stage_with_metrics(df, label):
        staged_dfs = []
        metrics = collect_stage_metrics(
            large_spark, lambda: staged_dfs.append(staged(df, label))
        )
        shuffled_rows[label] += sum(stage.rows_shuffled for stage in metrics)
        return staged_dfs[0]

    monkeypatch.setattr(detours, "staged", stage_with_metrics)
    expected = [(n, *pair, 2, 4) for n in range(120) for pair in ((1, 5), (5, 1))]
    assert rows(detours.find_detours(links_df, closures_df)) == expected
    n_searches = 4 * len(reports)
    assert n_searches <= shuffled_rows["detour-labels"] < 1.5 * n_searches
