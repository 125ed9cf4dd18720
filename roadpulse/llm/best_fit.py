"""Best-fit-decreasing bin packing within a task. Open bins are kept in an AVL tree keyed by remaining capacity."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, assigning items largest first to the fullest bin they fit in.

    Items of equal size keep their input order. An item larger than ``capacity`` gets its own bin.
    """
    bins = np.empty(len(sizes), np.int64)
    tree = None
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        tree, best_fit = _pop_ceiling(tree, (size, 0))
        remaining_capacity, bins[item] = best_fit or (capacity, n_bins)
        n_bins += best_fit is None
        if remaining_capacity >= size:
            tree = _insert(tree, (remaining_capacity - size, int(bins[item])))
    return bins


def pack_multifit(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each item's bin index at the smallest capacity where best-fit decreasing needs at most ``n_bins`` bins.

    This is the MULTIFIT search (Coffman, Garey and Johnson, 1978). It leaves all slack in the last bins, so items
    are then moved to the least loaded bin for as long as that reduces the load imbalance.
    """
    capacities = range(int(sizes.sum()))
    min_capacity = bisect_left(
        capacities,
        True,
        key=lambda capacity: best_fit_decreasing(sizes, capacity).max() < n_bins,
    )
    bins = best_fit_decreasing(sizes, min_capacity)
    while len(sizes):
        loads = np.bincount(bins, sizes, n_bins)
        gains = sizes * (loads[bins] - loads.min() - sizes)
        if gains.max() <= 0:
            break
        bins[gains.argmax()] = loads.argmin()
    return bins


@dataclass
class _Node:
    key: tuple[int, int]
    children: list["_Node | None"]
    height: int = 1


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key, [None, None])
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple[int, int]
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest key >= ``lower_bound``. Return the new root and that key (None if there is no such key)."""
    if node is None:
        return None, None
    side = node.key < lower_bound
    node.children[side], ceiling_key = _pop_ceiling(node.children[side], lower_bound)
    if ceiling_key is None and not side:
        ceiling_key = node.key
        if node.children[1] is None:
            return node.children[0], ceiling_key
        node.children[1], node.key = _pop_ceiling(node.children[1], lower_bound)
    return _rebalance(node), ceiling_key


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    node.height = 1 + max(left_height, right_height)
    if abs(left_height - right_height) < 2:
        return node
    side = right_height > left_height
    child = node.children[side]
    if _height(child.children[not side]) > _height(child.children[side]):
        node.children[side] = _rotate(child, not side)
    return _rotate(node, side)


def _rotate(node: _Node, side: bool) -> _Node:
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child


def _height(node: _Node | None) -> int:
    return node.height if node else 0
