"""Task-local, vectorized operations on batches of lines: segment and probe hashing, and pair verification.

A line that allows t edits starts with t + 1 segments, whose width depends only on its length band.
If another line is within t edits, some segment i appears in it unchanged with i edits before it, so it
is shifted by at most i positions. A key therefore encodes the band and the segment index. Once those
ranges would overlap, segments share an index, so a line never probes the same offset twice per band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.segments import EditTolerance
from tidemark.llm.word_grams import ngram_keys

# Minimum and maximum allowed edits for the lines in each band.
_BANDS = ((1, 1), (2, 3), (4, 2**31))

_WORD_BITS = 64
_COLUMN_BATCH_SIZE = 32
_PADDING = _WORD_BITS + _COLUMN_BATCH_SIZE
_SENTINEL_CODE_POINT = 2**32 - 1

_LINE_BATCH_SIZE = 512
_PAIRS_AT_ONCE = 2**17
_PAIR_BATCH_SIZE = 2048

# Odd multipliers from xxHash: one for a segment's 64-bit words, and one for each character of a trigram.
_WORD_HASH_MULTIPLIER = 0x165667B19E3779F9
_TRIGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


class PackedLines:
    """Non-null strings packed into a single array of code points, padded at both ends."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths + _PADDING
        encoded = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        self.letters = np.pad(np.frombuffer(encoded, np.uint32), _PADDING)

    def __getitem__(self, line: int) -> np.ndarray:
        return self.letters[self.starts[line] :][: self.lengths[line]]

    def segments(self, tolerance: EditTolerance) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and hash key of each segment, ordered by line."""
        edits = _allowed_edits(self.lengths, tolerance)
        words = self._words()
        band_segments = []
        for band_min, band_max in _BANDS:
            width = _segment_width(band_min, tolerance)
            lines, segment_indices = _expand_counts(
                np.where((edits >= band_min) & (edits <= band_max), edits + 1, 0)
            )
            band_segments.append(
                (
                    lines,
                    _hash_segments(
                        words, self.starts[lines], segment_indices * width, width
                    ),
                )
            )
        lines, keys = map(np.concatenate, zip(*band_segments))
        order = np.argsort(lines, kind="stable")
        return lines[order], keys[order]

    def probes(
        self, tolerance: EditTolerance
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per band, the substrings that could be a segment of a matching line.

        Each result holds line indices, hash keys and whether each substring is one of its own line's segments.
        """
        edits = _allowed_edits(self.lengths, tolerance)
        words = self._words()
        min_edits, max_edits = (
            _allowed_edits(self.lengths + sign * edits, tolerance) for sign in (-1, 1)
        )
        for band_min, band_max in _BANDS:
            width = _segment_width(band_min, tolerance)
            max_offsets = np.minimum(
                np.minimum(max_edits, band_max) * (width + 1), self.lengths - width
            )
            max_offsets[(max_edits < band_min) | (min_edits > band_max)] = -1
            all_offsets = np.arange(max_offsets.max() + 1)
            indices = _segment_index(all_offsets, width)
            valid_offsets = all_offsets[
                (indices == width // 2)
                | (np.abs(all_offsets - indices * width) <= indices)
            ]
            lines, probe_indices = _expand_counts(
                valid_offsets.searchsorted(max_offsets, "right")
            )
            offsets = valid_offsets[probe_indices]
            last_segment_offsets = np.where(
                (edits >= band_min) & (edits <= band_max), edits * width, -1
            )
            is_own_segment = (valid_offsets % width == 0)[probe_indices] & (
                offsets <= last_segment_offsets[lines]
            )
            yield lines, _hash_segments(
                words, self.starts[lines], offsets, width
            ), is_own_segment

    def parities(self, words: int) -> np.ndarray:
        """Return each line's parity signature, in which every trigram flips one bit.

        `words` is the signature size in 64-bit words and must be a power of two.
        """
        num_bits = words * _WORD_BITS
        hashes = np.uint32(0)
        for shift, multiplier in enumerate(_TRIGRAM_HASH_MULTIPLIERS):
            hashes = (hashes ^ np.roll(self.letters, -shift)) * np.uint32(multiplier)
        lines, offsets = _expand_counts(
            np.maximum(self.lengths - len(_TRIGRAM_HASH_MULTIPLIERS) + 1, 0)
        )
        bit_indices = hashes[self.starts[lines] + offsets] >> 33 - num_bits.bit_length()
        flip_counts = np.bincount(
            lines * num_bits + bit_indices, minlength=len(self.lengths) * num_bits
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(-1, words)
        )

    def _words(self) -> np.ndarray:
        """Pack the eight characters at each offset into a word, one byte each. Collisions only add candidates."""
        folded = (self.letters ^ self.letters >> 8).astype(np.uint8)
        return np.ndarray(len(folded) - 7, "<i8", folded, strides=(1,)).copy()


def are_within_distance(
    one: pa.Array, other: pa.Array, edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of texts is within its `edits` limit, using the banded `edit_distance` algorithm."""
    lines = PackedLines(pa.concat_arrays([one, other]))
    pairs = np.arange(len(one))
    return _are_within(lines, pairs, pairs + len(one), edits)


def match_earlier(
    texts: pa.Array,
    tiles: np.ndarray,
    is_query: np.ndarray,
    tolerance: EditTolerance,
    words: int,
) -> np.ndarray:
    """Flag each query text that matches an earlier non-query text in the same tile. `tiles` must be sorted.

    Candidates are checked in order of Hamming distance between parity signatures of size `words`,
    and each query stops once it finds a match.
    """
    lines = PackedLines(texts)
    matched = np.zeros(len(texts), bool)
    text_batches = (
        texts[start : start + _LINE_BATCH_SIZE]
        for start in range(0, len(texts), _LINE_BATCH_SIZE)
    )
    parities = np.concatenate(
        [PackedLines(text_batch).parities(words) for text_batch in text_batches]
    ).view(np.uint64)
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    tile_starts = tiles[candidates].searchsorted(tiles[queries])
    counts = candidates.searchsorted(queries) - tile_starts
    batch_bounds = np.flatnonzero(
        np.diff(np.cumsum(counts) // _PAIRS_AT_ONCE, prepend=-1, append=-1)
    )
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        query_indices, offsets = _expand_counts(counts[start:end])
        pairs = (
            queries[start + query_indices],
            candidates[tile_starts[start + query_indices] + offsets],
        )
        left, right, edits = _rank_candidate_pairs(lines, parities, *pairs, tolerance)
        ranks = np.arange(len(left)) - left.searchsorted(left)
        num_checked = 0
        while len(
            pending := np.flatnonzero(
                (ranks >= num_checked) & (ranks <= 4 * num_checked) & ~matched[left]
            )
        ):
            for batch in np.array_split(pending, len(pending) // _PAIR_BATCH_SIZE + 1):
                matched[
                    left[batch][
                        _are_within(lines, left[batch], right[batch], edits[batch])
                    ]
                ] = True
            num_checked = 4 * num_checked + 1
    return matched


def _rank_candidate_pairs(
    lines: PackedLines,
    parities: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    tolerance: EditTolerance,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that pass the length and parity filters, with their edit limits.

    Pairs are sorted by `one`, then by the Hamming distance between their parity signatures.
    """
    edits = _allowed_edits(
        np.minimum(lines.lengths[one], lines.lengths[other]), tolerance
    )
    length_mask = np.abs(lines.lengths[one] - lines.lengths[other]) <= edits
    one = one[length_mask]
    other = other[length_mask]
    edits = edits[length_mask]
    hamming_distances = np.bitwise_count(parities[one] ^ parities[other]).sum(
        axis=1, dtype=np.int64
    )
    candidates = np.flatnonzero(
        hamming_distances <= 2 * len(_TRIGRAM_HASH_MULTIPLIERS) * edits
    )
    order = candidates[np.lexsort((hamming_distances[candidates], one[candidates]))]
    return one[order], other[order], edits[order]


def _are_within(
    lines: PackedLines, one: np.ndarray, other: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    swap = lines.lengths[one] < lines.lengths[other]
    longer = np.where(swap, other, one)
    shorter = np.where(swap, one, other)
    within_limit = lines.lengths[longer] - lines.lengths[shorter] <= edits
    fits_word = within_limit & (edits < _WORD_BITS - 1)
    needs_bigint = within_limit & (edits >= _WORD_BITS - 1)
    within_limit[fits_word] = _check_distance_vectorized(
        lines, longer[fits_word], shorter[fits_word], edits[fits_word]
    )
    for pair in np.flatnonzero(needs_bigint):
        within_limit[pair] = _check_distance_bigint(
            lines[longer[pair]], lines[shorter[pair]], int(edits[pair])
        )
    return within_limit


def _allowed_edits(lengths: np.ndarray, tolerance: EditTolerance) -> np.ndarray:
    return np.clip(lengths // tolerance.chars_per_edit, 0, tolerance.max_edits)


def _segment_width(min_edits: int, tolerance: EditTolerance) -> int:
    return min_edits * tolerance.chars_per_edit // (min_edits + 1)


def _segment_index(places: np.ndarray, width: int) -> np.ndarray:
    """Return the index encoded in the key of a segment that starts at or near each offset in `places`."""
    return np.minimum((places + width // 2) // width, width // 2)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, along with a zero-based counter for its repeats."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _hash_segments(
    words: np.ndarray, starts: np.ndarray, places: np.ndarray, width: int
) -> np.ndarray:
    keys = _segment_index(places, width) + (width << 32)
    starts = starts + places
    for offset in range(0, width, 8):
        keys *= _WORD_HASH_MULTIPLIER
        keys += words[offset:][starts] << 8 * max(offset + 8 - width, 0)
    return ngram_keys(keys, keys)


def _next_column(pos_delta, neg_delta, match_mask, full_mask):
    """Advance the bit-parallel edit distance by one column, on either arrays or integers.

    Returns bitmasks of the zero diagonal deltas and the next positive and negative vertical deltas.
    """
    diag_zero = (
        ((match_mask & pos_delta) + pos_delta) ^ pos_delta | match_mask | neg_delta
    ) & full_mask
    horizontal_pos = neg_delta | ~(diag_zero | pos_delta)
    diag_shifted = diag_zero >> 1
    return (
        diag_zero,
        (diag_zero & pos_delta | ~(diag_shifted | horizontal_pos)) & full_mask,
        diag_shifted & horizontal_pos,
    )


def _check_distance_vectorized(
    lines: PackedLines, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check many pairs at once, using one 64-bit word each. A pair stops once it ends or exceeds its limit."""
    lengths = lines.lengths[shorter]
    full_mask = ~np.uint64(0)
    edits = lines.lengths[longer] - lengths
    band_offset = (limits - edits) // 2
    target_bit = (band_offset + edits).astype(np.uint64)
    pos_delta = full_mask << band_offset.astype(np.uint64)
    neg_delta = np.zeros(len(lengths), np.uint64)
    windows = sliding_window_view(lines.letters, _PADDING - 1)
    active = np.flatnonzero(lengths)
    column_indices = np.arange(_COLUMN_BATCH_SIZE)[:, None]
    while len(active):
        rows = windows[
            lines.starts[longer[active]] - band_offset[active] + column_indices[0]
        ]
        columns = windows[
            lines.starts[shorter[active]] + column_indices[0], :_COLUMN_BATCH_SIZE
        ]
        matches = sliding_window_view(rows, _WORD_BITS, axis=1) == columns[:, :, None]
        bits = (
            np.packbits(matches, bitorder="little")
            .view("<u8")
            .reshape(len(active), -1)
            .T.copy()
        )
        # Mask out positions before the first row, which hold characters from the previous text.
        bits &= full_mask << np.maximum(band_offset[active] - column_indices, 0).astype(
            np.uint64
        )
        state = pos_delta[active], neg_delta[active]
        for column, match_mask in enumerate(bits):
            bits[column], *state = _next_column(*state, match_mask, full_mask)
        pos_delta[active], neg_delta[active] = state
        edits[active] += (
            (bits >> target_bit[active] & 1 == 0) & (column_indices < lengths[active])
        ).sum(axis=0)
        column_indices = column_indices + _COLUMN_BATCH_SIZE
        active = active[
            (lengths[active] > column_indices[0]) & (edits[active] <= limits[active])
        ]
    return edits <= limits


def _check_distance_bigint(longer: np.ndarray, shorter: np.ndarray, limit: int) -> bool:
    """Check one pair using arbitrary-precision integers, after trimming the common prefix and suffix."""
    for _ in range(2):
        prefix_length = np.append(longer[: len(shorter)] != shorter, True).argmax()
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    edits = len(longer) - len(shorter)
    band_offset = (limit - edits) // 2
    target_bit = band_offset + edits
    full_mask = (4 << limit) - 1
    neg_delta = 0
    pos_delta = full_mask << band_offset & full_mask
    windows = sliding_window_view(
        np.pad(longer, (band_offset, limit + 1), constant_values=_SENTINEL_CODE_POINT),
        limit + 1,
    )
    for start in range(0, len(shorter), _COLUMN_BATCH_SIZE):
        columns = shorter[start : start + _COLUMN_BATCH_SIZE, None]
        for match_mask in np.packbits(
            windows[start:][: len(columns)] == columns, axis=1, bitorder="little"
        ):
            diag_zero, pos_delta, neg_delta = _next_column(
                pos_delta,
                neg_delta,
                int.from_bytes(match_mask.tobytes(), "little"),
                full_mask,
            )
            edits += 1 - (diag_zero >> target_bit & 1)
        if edits > limit:
            return False
    return True
