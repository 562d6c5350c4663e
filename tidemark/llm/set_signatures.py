"""Executor-side computation of a text's shingle set and its signatures for the Jaccard similarity join.

Shingles are hashed, and the hash range is partitioned into segments. Two sets that differ in at most
H shingles cannot differ in H + 1 segments. A segment accounts for one *unit* of that distance budget if
only identical subsets are probed, and two if subsets that differ by one shingle are probed as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

# A signature's tag stores these flags in its low bits and the segment index above them.
VISITING, DELETION, WIDE, FLAG_BITS = 1, 2, 4, 3

PARITY_WORDS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (`words`) and the minimum Jaccard similarity (`percent`) for two sets to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie from 50 to 100 percent"
            )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def distance(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.words, len(words)))))
        )

    def hashes(self, text: bytes | None) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        words = (text or b"").lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        shingle_size = min(self.words, len(words))
        num_shingles = len(words) - shingle_size + 1
        shingle_hashes = word_hashes[:num_shingles].copy()
        for start in range(1, shingle_size):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += word_hashes[start : start + num_shingles]
        shingle_hashes = np.sort(_mix_hashes(shingle_hashes))
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]


def compute_set_profile(hashes: np.ndarray) -> tuple[int, bytes, np.ndarray]:
    """Return a set's size, fingerprint and parity bitmap, in which each differing shingle flips one bit."""
    num_bits = 64 * PARITY_WORDS
    counts = np.bincount(
        (hashes % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    parity = np.packbits(counts & 1).view(np.int64)
    return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), parity


class SizeBand:
    """The segment layout for sets that are too large for the previous band and no larger than `max_size`."""

    def __init__(self, max_size: int, similarity: SimilarityConfig):
        self.top = max_size
        self.segments = (
            similarity.distance(max_size, similarity.largest_partner(max_size)) + 1
        )
        # A deletion neighborhood costs one signature per shingle, so only the leading (*wide*) segments get one.
        self.wide = min(self.segments, 6 + self.segments // 32)
        segment_indices = np.arange(self.segments)
        self._edges = segment_indices.astype(np.uint64) * np.uint64(
            (2**64 - 1) // self.segments
        )
        self._salts = _mix_hashes(
            segment_indices.astype(np.uint64) + (np.uint64(max_size) << _HALF_WORD_BITS)
        )
        self._tags = (
            segment_indices << FLAG_BITS
            | np.where(segment_indices < self.wide, WIDE, 0)
        ).astype(np.int32)

    def signatures(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and tags for each segment's subset, then for each single-shingle deletion in wide segments."""
        bounds = np.append(np.searchsorted(hashes, self._edges), len(hashes))
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))[bounds]
        subset_keys = prefix_sums[1:] - prefix_sums[:-1] + self._salts
        segment_indices = np.repeat(
            np.arange(self.wide), np.diff(bounds[: self.wide + 1])
        )
        keys = np.append(
            subset_keys, subset_keys[segment_indices] - hashes[: len(segment_indices)]
        )
        return keys.view(np.int64), np.append(
            self._tags, self._tags[segment_indices] | DELETION
        )


class SizeBands:
    """Size bands wide enough that a set's smaller matches fall in its own band or the previous one."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._bands = [SizeBand(3, similarity)]

    def signatures(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the slack (units that may go unused), keys and tags for each band that the set probes."""
        size = len(hashes)
        while (max_size := self._bands[-1].top) < size:
            self._bands.append(
                SizeBand(
                    max(max_size * 3 // 2, self._similarity.largest_partner(max_size)),
                    self._similarity,
                )
            )
        for band in self._bands:
            if self._similarity.largest_partner(band.top) < size:
                continue
            keys, tags = band.signatures(hashes)
            required_units = self._similarity.distance(size, min(size, band.top)) + 1
            yield band.segments + band.wide - required_units, keys, tags | (
                VISITING if size > band.top else 0
            )
            if size <= band.top:
                return


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF_WORD_BITS)) * _HASH_MULTIPLIER
    return (values ^ (values >> _HALF_WORD_BITS)) * _HASH_MULTIPLIER
