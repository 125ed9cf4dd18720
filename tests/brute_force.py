"""Brute-force reference implementations of the spatial and graph algorithms."""

import math
from collections.abc import Iterable, Iterator


def great_circle_distance_m(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the great-circle distance in metres between two (lat, lon) points, computed from the chord length."""

    def to_unit_vector(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
        )
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node: dict[int, frozenset[int]] = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset({src, dst}).union(
                component_by_node.get(src, ()), component_by_node.get(dst, ())
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def enumerate_simple_paths(
    edges: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield every path with no repeated nodes."""
    edges = list(edges)
    paths = list(edges)
    while paths:
        yield from paths
        paths = [
            (*path, dst)
            for path in paths
            for src, dst in edges
            if src == path[-1] and dst not in path
        ]


def compute_shortest_travel_times(
    start: int, edge_weights: dict[tuple[int, int], float]
) -> dict[int, float]:
    """Return the shortest travel time from ``start`` to each reachable node, using Bellman-Ford edge relaxation."""
    times, previous_times = {start: 0.0}, {}
    while times != previous_times:
        previous_times = dict(times)
        for (src, dst), seconds in edge_weights.items():
            if src in times and (dst not in times or times[src] + seconds < times[dst]):
                times[dst] = times[src] + seconds
    return times
