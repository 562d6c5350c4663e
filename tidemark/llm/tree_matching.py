"""Simple tree matching: the maximum matching between two trees that preserves labels, depth and sibling order.

The implementation is iterative, so tree depth is unlimited. See Yang, "Identifying syntactic differences between
two programs", and Hirschberg, "A linear space algorithm for computing maximal common subsequences".
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import xxhash

# The number of matched nodes, and the ordered index pairs of the matched children.
Match = tuple[int, list[tuple[int, int]]]


class Shape:
    """A labelled tree. `key` is a structural hash shared by identical trees, and `size` is the node count."""

    __slots__ = ("children", "key", "label", "size")

    def __init__(self, label: str, children: Sequence[Shape] = ()):
        self.label, self.children = label, children
        self.key = xxhash.xxh3_128_digest(
            b"".join([label.encode(), b"\0", *(child.key for child in children)])
        )
        self.size = 1 + sum(child.size for child in children)

    def to_json(self) -> str:
        """Serialise each distinct subtree once as its label and child indices, with children before parents."""
        subtrees, stack = {}, [self]
        while stack:
            if (shape := stack.pop()).key not in subtrees:
                subtrees[shape.key] = shape
                stack += shape.children
        sorted_subtrees = sorted(subtrees.values(), key=lambda shape: shape.size)
        index_by_key = {shape.key: index for index, shape in enumerate(sorted_subtrees)}
        return json.dumps(
            [
                [shape.label, *(index_by_key[child.key] for child in shape.children)]
                for shape in sorted_subtrees
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> Shape:
        shapes = []
        for label, *child_indices in json.loads(text):
            shapes.append(cls(label, [shapes[index] for index in child_indices]))
        return shapes[-1]


class TreeMatcher:
    """Matches trees and caches subtree results, since pages from the same host share most subtrees."""

    _REMEMBERED = 20_000

    def __init__(self):
        self._known: dict[tuple[bytes, bytes], Match] = {}

    def forget_if_full(self) -> None:
        if len(self._known) > self._REMEMBERED:
            self._known.clear()

    def match(self, left_root: Shape, right_root: Shape) -> Match:
        stack = [(left_root, right_root)]
        while stack:
            left, right = stack[-1]
            if self._size(left, right) is None:
                prefix_len, left_middle, right_middle = _trim_common_ends(
                    left.children, right.children
                )
                left_distinct, right_distinct = (
                    {shape.key: shape for shape in side}
                    for side in (left_middle, right_middle)
                )
                pairs = [
                    (a, b)
                    for a in left_distinct.values()
                    for b in right_distinct.values()
                ]
                if unresolved := [pair for pair in pairs if self._size(*pair) is None]:
                    stack += unresolved
                    continue
                scores = np.array([self._size(*pair) for pair in pairs], np.int32)
                middle_pairs = _align_sequences(
                    scores.reshape(len(left_distinct), len(right_distinct)),
                    _encode_shapes(left_middle),
                    _encode_shapes(right_middle),
                )
                self._known[left.key, right.key] = self._completed(
                    left, right, prefix_len, len(left_middle), middle_pairs
                )
            stack.pop()
        if left_root.key == right_root.key:
            return left_root.size, [(i, i) for i in range(len(left_root.children))]
        return self._known.get((left_root.key, right_root.key)) or (
            self._size(left_root, right_root),
            [],
        )

    def _size(self, left: Shape, right: Shape) -> int | None:
        """Return the number of matched nodes for a trivial or cached pair, otherwise None."""
        if left.key == right.key:
            return left.size
        if left.label != right.label or not (left.children and right.children):
            return int(left.label == right.label)
        return self._known.get((left.key, right.key), (None,))[0]

    def _completed(
        self,
        left: Shape,
        right: Shape,
        prefix_len: int,
        left_middle_len: int,
        middle_pairs: list,
    ) -> Match:
        """Build the full match by adding the children's common prefix and suffix to `middle_pairs`."""
        offset = len(right.children) - len(left.children)
        pairs = [(i, i) for i in range(prefix_len)] + [
            (prefix_len + a, prefix_len + b) for a, b in middle_pairs
        ]
        pairs += [
            (i, i + offset)
            for i in range(prefix_len + left_middle_len, len(left.children))
        ]
        return (
            1 + sum(self._size(left.children[a], right.children[b]) for a, b in pairs),
            pairs,
        )


def _trim_common_ends(
    left: Sequence[Shape], right: Sequence[Shape]
) -> tuple[int, Sequence[Shape], Sequence[Shape]]:
    """Strip the common prefix and suffix, which match trivially. Return the prefix length and both remainders."""
    prefix_len = 0
    suffix_len = 0
    min_len = min(len(left), len(right))
    while prefix_len < min_len and left[prefix_len].key == right[prefix_len].key:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and left[-1 - suffix_len].key == right[-1 - suffix_len].key
    ):
        suffix_len += 1
    return (
        prefix_len,
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _encode_shapes(shapes: Sequence[Shape]) -> np.ndarray:
    """Dictionary-encode shapes by key, assigning codes in order of first occurrence."""
    code_by_key = {}
    return np.array(
        [code_by_key.setdefault(shape.key, len(code_by_key)) for shape in shapes],
        np.intp,
    )


def _align_sequences(
    scores: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[tuple[int, int]]:
    """Return the index pairs of the highest-scoring alignment of two encoded sequences (Hirschberg's algorithm)."""

    def compute_prefix_scores(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        best = np.zeros(len(columns) + 1, np.int32)
        scores_by_code = {code: scores[code, columns] for code in set(rows.tolist())}
        for code in rows.tolist():
            np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + scores_by_code[code]), out=best[1:]
            )
        return best

    pairs, stack = [], [(0, len(left), 0, len(right))]
    while stack:
        row_start, row_end, col_start, col_end = stack.pop()
        if row_start == row_end or col_start == col_end:
            continue
        columns, row_mid = right[col_start:col_end], (row_start + row_end) // 2
        if row_mid > row_start:
            split_scores = (
                compute_prefix_scores(left[row_start:row_mid], columns)
                + compute_prefix_scores(left[row_mid:row_end][::-1], columns[::-1])[
                    ::-1
                ]
            )
            # Take the last optimal split, so that ties are broken in favour of earlier siblings.
            col_split = col_end - int(split_scores[::-1].argmax())
            stack += [
                (row_mid, row_end, col_split, col_end),
                (row_start, row_mid, col_start, col_split),
            ]
        elif scores[left[row_start], columns].any():
            pairs.append(
                (row_start, col_start + int(scores[left[row_start], columns].argmax()))
            )
    return pairs
