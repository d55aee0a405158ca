"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming radius.

A node splits points by their distance d to a vantage point. By the triangle inequality two points
within the radius differ in d by at most the radius. So if the outer branch takes d > threshold and
the inner one d <= threshold + radius, every close pair shares a branch and all other pairs across
the branches are pruned. See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search
in General Metric Spaces" (SODA 1993).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VANTAGE_TRIALS = 3
_MAX_LEAF_POINTS = 192
_MIN_SAMPLE_POINTS = 32
_COMPARISONS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Split:
    """A node's vantage point and the overlapping distance bounds of its branches."""

    vantage: np.uint64
    threshold: int
    radius: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points in the inner branch and the points in the outer branch."""
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances <= self.threshold + self.radius],
            points[distances > self.threshold],
        )


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf.

    `nodes` maps each internal node to its split and the id of its first child.
    """

    nodes: dict[int, tuple[Split, int]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: int, min_shards: int, max_share: float
    ) -> "ShardTree":
        """Split the largest leaf until there are `min_shards` and none exceeds `max_share`."""
        nodes: dict[int, tuple[Split, int]] = {}
        leaves = [(-len(sample), 0, sample)]
        while leaves:
            _, node, points = heapq.heappop(leaves)
            targets_met = len(nodes) + 1 >= min_shards and len(
                points
            ) <= max_share * len(sample)
            if targets_met or len(points) < _MIN_SAMPLE_POINTS:
                break
            if split := _find_best_split(points, radius):
                first_child = 2 * len(nodes) + 1
                nodes[node] = split, first_child
                for child, branch in enumerate(split.branches(points), first_child):
                    heapq.heappush(leaves, (-len(branch), child, branch))
        return cls(nodes)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard id, points) pairs. Points near a boundary are replicated across shards."""
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if node not in self.nodes:
                yield node, node_points
            elif len(node_points):
                split, first_child = self.nodes[node]
                stack.extend(enumerate(split.branches(node_points), first_child))


def find_connected_components(points: np.ndarray, radius: int) -> np.ndarray:
    """Return, for each point, the smallest index in its connected component.

    `points` must be sorted and distinct. Edges are merged with union-find as they are found, so
    the full pair list of a dense cluster is never materialized.
    """
    parents = np.arange(len(points))
    for leaf in _iter_leaves(points, radius):
        chunk_size = max(_COMPARISONS_PER_STEP // len(leaf), 1)
        for start in range(0, len(leaf), chunk_size):
            chunk = leaf[start : start + chunk_size]
            candidates = leaf[start:]
            matches = np.flatnonzero(
                np.bitwise_count(chunk[:, None] ^ candidates) <= radius
            )
            if len(matches) > len(chunk):
                indices = np.searchsorted(points, candidates)
                _union_sets(
                    parents,
                    indices[matches // len(candidates)],
                    indices[matches % len(candidates)],
                )
    return _find_roots(parents, np.arange(len(points)))


def _iter_leaves(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    stack = [points]
    while stack:
        node_points = stack.pop()
        if len(node_points) > _MAX_LEAF_POINTS and (
            split := _find_best_split(node_points, radius)
        ):
            stack.extend(split.branches(node_points))
        elif len(node_points) > 1:
            yield node_points


def _find_best_split(points: np.ndarray, radius: int) -> Split | None:
    """Return the split that leaves the fewest pairs to compare, or None unless it prunes over 10%."""
    best_split, best_cost = None, 0.9
    for vantage in points[
        len(points) // (2 * _VANTAGE_TRIALS) :: len(points) // _VANTAGE_TRIALS
    ]:
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + radius)
        distance_cdf = np.cumsum(counts) / len(points)
        costs = distance_cdf[radius:] ** 2 + (1 - distance_cdf[:65]) ** 2
        if costs.min() < best_cost:
            best_split = Split(vantage, int(costs.argmin()), radius)
            best_cost = costs.min()
    return best_split


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parents[members]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = parents[members] = ancestors
    return roots
