"""Task-local operations on unit vectors: node splitting, per-block cover trees and dual-tree traversal."""

from __future__ import annotations

import io
from collections.abc import Collection
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np

# The first level's radius is twice the search distance, and each subsequent level halves it.
_NUM_LEVELS = 5
# Margin for rounding error in distance bounds. Borderline pairs fall back to a direct cosine comparison.
EPSILON = 1e-6

_APART, _OPEN, _LINKED = 0, 1, 2

# Minimum average sample points per pivot when using more pivots than the node's size requires.
_SAMPLE_PER_PIVOT = 8
# Minimum sample points in a pivot's ball to justify a separate node.
_SAMPLE_PER_BALL = 3


def chord(cosine: float | np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def unit_vector(vector: list[float], dimensions: int) -> np.ndarray:
    padded = np.zeros(dimensions)
    padded[: len(vector)] = vector
    padded /= np.abs(padded).max()
    return padded / np.sqrt(padded @ padded)


def stack_vectors(vectors: Collection[bytes]) -> np.ndarray:
    """Deserialize binary vectors into a matrix with one row per vector."""
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


class _SerializableArrays:
    """Base class for records of arrays that serialize to a single binary column."""

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))


@dataclass(frozen=True)
class NodeSplit(_SerializableArrays):
    """A plan for partitioning a large node's points among its children.

    Each point goes to one of its nearest pivot's two cells: the ball if it is within the pivot's `cover`
    radius, otherwise the fringe. The radius halves at each level, down to a minimum at which all points in
    a ball match. `ways[pivot]` holds the number of children that the ball and the fringe are randomly split
    into. It exceeds one only where distance can no longer separate the points: in a minimum-radius ball, or
    in a fringe that holds most of the node. `centres` interleaves ball and fringe centres. Centroids are
    used because they give a smaller radius than pivots, which prunes more pairs.
    """

    pivots: np.ndarray
    cover: np.ndarray
    ways: np.ndarray
    centres: np.ndarray

    @classmethod
    def choose(
        cls,
        sample: np.ndarray,
        radius: float,
        max_distance: float,
        num_blocks: int,
        max_pivots: int,
    ) -> NodeSplit:
        """Select one pivot per block by farthest-first traversal, or a few more if they then cover `sample`."""
        max_cosines = sample @ sample[0]
        min_radius = max(max_distance / 2 - EPSILON, EPSILON)
        cover_radius = max(min(radius, chord(max_cosines.min())) / 2, min_radius)
        num_blocks = min(num_blocks, max_pivots)
        at_min_radius = cover_radius == min_radius
        selected = [0]
        while len(selected) < max(
            num_blocks, min(max_pivots, len(sample) // _SAMPLE_PER_PIVOT)
        ):
            if chord(max_cosines.min()) <= (
                cover_radius if len(selected) >= num_blocks else min_radius
            ):
                break
            selected.append(int(max_cosines.argmin()))
            max_cosines = np.maximum(max_cosines, sample @ sample[selected[-1]])
        pivots = sample[
            (
                selected
                if chord(max_cosines.min()) <= cover_radius
                else selected[:num_blocks]
            )
        ]

        nearest_pivots, distances = _find_nearest_pivots(sample, pivots)
        ball_sizes = np.bincount(
            nearest_pivots[distances <= cover_radius], minlength=len(pivots)
        )
        cover_radii = np.where(ball_sizes >= _SAMPLE_PER_BALL, cover_radius, -1.0)
        cells = 2 * nearest_pivots + (distances > cover_radii[nearest_pivots])
        cell_fractions = np.bincount(cells, minlength=2 * len(pivots)).reshape(
            -1, 2
        ) / len(sample)
        split_randomly = np.column_stack(
            [np.full(len(pivots), at_min_radius), cell_fractions[:, 1] > 1 / 2]
        )
        fanout = (
            np.where(split_randomly, np.ceil(cell_fractions * num_blocks), 1)
            .clip(1)
            .astype(int)
        )
        centres = pivots.repeat(2, axis=0)
        for cell in np.unique(cells):
            centres[cell] = sample[cells == cell].mean(axis=0)
        return cls(pivots, cover_radii, fanout, centres)

    def deal(
        self, points: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's child index, child centre and pivot distance, given a random integer per point."""
        nearest_pivots, distances = _find_nearest_pivots(points, self.pivots)
        cells = 2 * nearest_pivots + (distances > self.cover[nearest_pivots])
        fanout = self.ways.ravel()
        return (
            (np.cumsum(fanout) - fanout)[cells] + salts % fanout[cells],
            self.centres[cells],
            distances,
        )


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cosines = points @ pivots.T
    return cosines.argmax(axis=1), chord(cosines.max(axis=1))


@dataclass(frozen=True)
class CoverTree(_SerializableArrays):
    """A cover tree whose points are ordered so that each node is a contiguous range starting at its centre.

    `owner[level, point]` is the centre that covers the point, and `radius[level, centre]` is the distance to
    that centre's farthest point. A centre remains a centre at all deeper levels. `weights` holds the number
    of vectors each point represents.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    owner: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, points: np.ndarray, threshold: float
    ) -> CoverTree:
        num_points = len(points)
        distances = chord(points @ points.T)
        np.fill_diagonal(distances, 0)
        owner = np.zeros((_NUM_LEVELS, num_points), int)
        parent = np.zeros(num_points, int)
        for level in range(_NUM_LEVELS):
            covers = (distances <= 2 * chord(threshold) / 2**level) & (
                parent[:, None] == parent
            )
            parent = np.where(covers.sum(axis=1) == 1, np.arange(num_points), -1)
            for point in np.flatnonzero(parent < 0):
                if parent[point] < 0:
                    parent[covers[point] & (parent < 0)] = point
            owner[level] = parent
        order = np.lexsort(owner[::-1])
        positions = np.argsort(order)
        radius = np.zeros((_NUM_LEVELS, num_points))
        for level in range(_NUM_LEVELS):
            np.maximum.at(
                radius[level],
                positions[owner[level]],
                distances[owner[level], np.arange(num_points)],
            )
        return cls(
            ids[order],
            weights[order],
            points[order],
            positions[owner[:, order]],
            radius,
        )

    def links(
        self, other: CoverTree, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices from each tree and their adjacency matrix. Omitted points have no matches.

        In a self-join, a point that matches only itself may be omitted.

        Singleton nodes are traversed separately from larger ones. A node with a large radius is near many
        points, which would otherwise all stay in the matrix and be compared again at the next level.
        """
        parts = [
            self._links_below(other, rows, columns, threshold)
            for rows, columns in product(self._first_centres(), other._first_centres())
        ]
        rows, columns = (
            np.unique(np.concatenate([part[axis] for part in parts])) for axis in (0, 1)
        )
        adjacency = np.zeros((len(rows), len(columns)), bool)
        for part_rows, part_columns, submatrix in parts:
            adjacency[
                np.ix_(rows.searchsorted(part_rows), columns.searchsorted(part_columns))
            ] = submatrix
        return rows, columns, adjacency

    def _first_centres(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-level centres, split into singleton and multi-point nodes."""
        sizes = np.bincount(self.owner[0])
        return np.flatnonzero(sizes == 1), np.flatnonzero(sizes > 1)

    def _links_below(
        self, other: CoverTree, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute `links` for the subtrees of the given first-level centres.

        At each level, a node pair is pruned if its centre distance minus both radii exceeds the search
        distance, accepted in full if even its farthest points are within it, and expanded otherwise.
        """
        max_distance = chord(threshold)
        rows, columns = self._near_centres(other, rows, columns, max_distance)
        state = np.full((len(rows), len(columns)), _OPEN, np.int8)
        for level in range(_NUM_LEVELS):
            is_open = state == _OPEN
            centre_distance = chord(
                (self.points[rows] @ other.points[columns].T)[is_open]
            )
            radius_sum = (
                self.radius[level, rows][:, None] + other.radius[level, columns]
            )[is_open] + EPSILON
            next_state = np.full(len(centre_distance), _OPEN, np.int8)
            next_state[centre_distance - radius_sum > max_distance] = _APART
            next_state[centre_distance + radius_sum <= max_distance] = _LINKED
            state[is_open] = next_state
            rows, row_parents = self._children(level, rows, state.any(axis=1))
            columns, column_parents = other._children(level, columns, state.any(axis=0))
            state = state.take(row_parents, axis=0).take(column_parents, axis=1)
        is_similar = self.points[rows] @ other.points[columns].T >= threshold
        return rows, columns, (state == _LINKED) | ((state == _OPEN) & is_similar)

    def _near_centres(
        self,
        other: CoverTree,
        rows: np.ndarray,
        columns: np.ndarray,
        max_distance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the given first-level centres to those whose nodes may match a node in the other tree.

        This is an all-pairs comparison, so it runs in float32 and allows for worst-case rounding error.
        """
        cosines = (
            self.points[rows].astype(np.float32)
            @ other.points[columns].astype(np.float32).T
        )
        rounding_error = (self.points.shape[1] + 2) * np.finfo(np.float32).eps
        if other is self:
            # Every node is near itself, but a singleton has no internal pairs to match.
            singletons = np.intersect1d(
                np.intersect1d(rows, columns), self._first_centres()[0]
            )
            cosines[rows.searchsorted(singletons), columns.searchsorted(singletons)] = (
                -np.inf
            )

        def may_match(
            cosines: np.ndarray, radii: np.ndarray, other_radii: np.ndarray
        ) -> np.ndarray:
            nearest_distance = chord(
                cosines.max(axis=1, initial=-np.inf).astype(float) + rounding_error
            )
            return (
                nearest_distance - radii - other_radii.max(initial=0)
                <= max_distance + EPSILON
            )

        row_radii = self.radius[0, rows]
        column_radii = other.radius[0, columns]
        row_mask = may_match(cosines, row_radii, column_radii)
        return (
            rows[row_mask],
            columns[may_match(cosines[row_mask].T, column_radii, row_radii[row_mask])],
        )

    def _children(
        self, level: int, centres: np.ndarray, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active centres' children (points, at the last level) and each child's parent index."""
        children = np.flatnonzero(np.isin(self.owner[level], centres[is_active]))
        if level + 1 < _NUM_LEVELS:
            children = np.unique(self.owner[level + 1, children])
        return children, np.searchsorted(centres, self.owner[level, children])
