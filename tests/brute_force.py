"""Brute-force reference implementations used to verify the library's optimized algorithms."""

from __future__ import annotations

import heapq
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np


class Shape:
    def __init__(self, geometry: list):
        edges = [
            (*p, *q)
            for polygon in geometry
            for ring in polygon
            for p, q in pairwise(ring)
            if p != q
        ]
        self.edges = np.array(edges, dtype=float)
        self.low = np.minimum(self.edges[:, :2], self.edges[:, 2:])
        self.high = np.maximum(self.edges[:, :2], self.edges[:, 2:])
        self.box = (*self.low.min(axis=0), *self.high.max(axis=0))
        self.ring_starts = [ring[0] for polygon in geometry for ring in polygon]

    def cross_section(self, x: Fraction) -> list[tuple[Fraction, Fraction]]:
        """Return the y-intervals where the vertical line at ``x`` lies inside the shape."""
        candidate_edges = self.edges[
            (self.low[:, 0] <= float(x)) & (float(x) <= self.high[:, 0])
        ]
        crossing_ys = sorted(
            y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            for x1, y1, x2, y2 in (map(Fraction, edge) for edge in candidate_edges)
            if min(x1, x2) <= x < max(x1, x2)
        )
        return list(zip(crossing_ys[::2], crossing_ys[1::2]))

    def holds(self, point: list[float]) -> bool:
        return any(
            low < point[1] < high
            for low, high in self.cross_section(Fraction(point[0]))
        )


def shapes_intersect(a: Shape, b: Shape) -> bool:
    if (
        a.box[0] > b.box[2]
        or b.box[0] > a.box[2]
        or a.box[1] > b.box[3]
        or b.box[1] > a.box[3]
    ):
        return False
    is_nested = any(map(a.holds, b.ring_starts)) or any(map(b.holds, a.ring_starts))
    return is_nested or next(_intersection_xs(a, b), None) is not None


def distance(a: Shape, b: Shape) -> float:
    """Return the minimum vertex-to-edge distance between two shapes, or 0 if they intersect."""

    def min_distance_to_edges(points: np.ndarray, edges: np.ndarray) -> float:
        starts, ends = edges.view(complex).T
        relative_coords = (points.view(complex)[:, :1] - starts) / (ends - starts)
        return float(
            np.abs(
                (relative_coords - relative_coords.real.clip(0, 1)) * (ends - starts)
            ).min()
        )

    return (
        0.0
        if shapes_intersect(a, b)
        else min(
            min_distance_to_edges(a.edges, b.edges),
            min_distance_to_edges(b.edges, a.edges),
        )
    )


def overlap(a: Shape, b: Shape) -> bool:
    """Return whether the interiors of two shapes overlap.

    Edge order is constant between consecutive vertices and intersections, so one scanline per slab is enough.
    """
    left = max(a.box[0], b.box[0])
    right = min(a.box[2], b.box[2])
    xs = {
        Fraction(x) for shape in (a, b) for x in shape.edges[:, 0] if left <= x <= right
    }
    for x1, x2 in pairwise(sorted(xs | set(_intersection_xs(a, b)))):
        b_intervals = b.cross_section((x1 + x2) / 2)
        for low, high in a.cross_section((x1 + x2) / 2):
            if any(
                max(low, interval[0]) < min(high, interval[1])
                for interval in b_intervals
            ):
                return True
    return False


def _intersection_xs(a: Shape, b: Shape):
    bbox_overlaps = (
        (a.low[:, None] <= b.high[None]) & (b.low[None] <= a.high[:, None])
    ).all(axis=2)
    for i, j in zip(*np.nonzero(bbox_overlaps)):
        (ax, ay, bx, by), (cx, cy, dx, dy) = map(Fraction, a.edges[i]), map(
            Fraction, b.edges[j]
        )
        determinant = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        numerator_a = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
        numerator_b = (cx - ax) * (by - ay) - (cy - ay) * (bx - ax)
        if determinant == 0:
            if numerator_a == 0:
                yield max(min(ax, bx), min(cx, dx))
        elif (
            0 <= numerator_a / determinant <= 1 and 0 <= numerator_b / determinant <= 1
        ):
            yield ax + numerator_a / determinant * (bx - ax)


def shortest_path_costs(goals: set, edge_costs: dict[tuple, float]) -> dict:
    """Return each node's cost to the nearest goal, using Dijkstra's algorithm on the reversed graph."""
    incoming_edges = defaultdict(list)
    for (source, target), cost in edge_costs.items():
        incoming_edges[target].append((source, cost))
    settled = {}
    queue = sorted((0, goal) for goal in goals)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for source, edge_cost in incoming_edges[node]:
                heapq.heappush(queue, (cost + edge_cost, source))
    return settled


def stationary_distribution(weights: dict[tuple, float], damping: float = 0.85) -> dict:
    """Compute the random walk's stationary distribution (PageRank) by solving its balance equations."""
    nodes = sorted({node for edge in weights for node in edge})
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport
            ).tolist(),
        )
    )


def least_squares(records: list[tuple]) -> tuple[list[float], list[float]]:
    """Return OLS coefficients and standard errors, intercept first, for (target, *features) records."""
    data = np.array(records, dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, 1:]])
    coefficients, rss, _, _ = np.linalg.lstsq(design, data[:, 0])
    variance = rss[0] / (len(data) - design.shape[1])
    return (
        coefficients.tolist(),
        np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design))).tolist(),
    )
