"""Test vectorized segments, probes, parities and edit distance against a reference Levenshtein DP."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import edit_distance
from tests.llm.test_lines import LETTERS, add_typos
from tidemark.llm import edit_arrays, edit_batches
from tidemark.llm.edit_arrays import PackedLines, are_within_distance, match_earlier
from tidemark.llm.segments import EditTolerance


def random_text(rng, length):
    return "".join(rng.choices(LETTERS[: rng.randrange(2, 7)], k=length))


def test_distance_threshold_check_matches_reference():
    rng, rows = random.Random(1), []
    for length, edits in (
        [(12, 6)] * 400 + [(90, 20)] * 40 + [(260, 110), (260, 300)] * 12
    ):
        left = random_text(rng, rng.randrange(length))
        right = add_typos(rng, left[rng.choice([0, 0, 3, 40]) :], rng.randrange(edits))
        distance = edit_distance(left, right)
        rows += [
            (left, right, limit, distance <= limit)
            for limit in (distance, max(distance - 1, 0), 62, 63)
        ]
    left_texts, right_texts, limits, expected = zip(*rows)
    assert sum(limit > 63 for limit in limits) > 5
    assert are_within_distance(
        pa.array(left_texts), pa.array(right_texts), np.array(limits)
    ).tolist() == list(expected)


@pytest.mark.parametrize(
    "tolerance",
    [
        EditTolerance(),
        EditTolerance(3, 4),
        EditTolerance(None, 2),
        EditTolerance(None, 9),
    ],
)
def test_segment_probes_have_no_false_negatives(tolerance):
    rng = random.Random(2)

    def get_max_edits(text):
        return min(
            len(text) // tolerance.chars_per_edit, tolerance.max_edits or len(text)
        )

    for _ in range(400):
        length = rng.choice(
            [1, 2, 3, 4, 5, 14, 30]
        ) * tolerance.chars_per_edit + rng.randrange(4)
        original = edited = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé🌱", k=length)
        )
        # Worst case: evenly spaced edits alter the most segments, and edits of one type shift the rest furthest.
        replacement, num_removed = rng.choice([("#", 0), ("", 1), ("#", 1)])
        spacing = rng.choice([1 / 2, 2 / 3, 4 / 5]) * tolerance.chars_per_edit
        for edit_index in reversed(range(get_max_edits(original) - rng.randrange(2))):
            position = int(spacing) * edit_index + int(spacing) // 2
            edited = edited[:position] + replacement + edited[position + num_removed :]
        if abs(len(original) - len(edited)) <= get_max_edits(edited) > 0:
            for indexed_text, probe_text in ((original, edited), (edited, original)):
                probe_keys = np.concatenate(
                    [
                        keys
                        for _, keys, _ in PackedLines(pa.array([probe_text])).probes(
                            tolerance
                        )
                    ]
                )
                assert np.isin(
                    PackedLines(pa.array([indexed_text])).segments(tolerance)[1],
                    probe_keys,
                ).any(), (indexed_text, probe_text)


def test_probe_mask_selects_exactly_the_segments():
    rng = random.Random(3)
    lines = PackedLines(
        pa.array([random_text(rng, length) for length in range(30, 700, 7)])
    )
    segment_probes = [
        pair
        for rows, keys, mask in lines.probes(EditTolerance())
        for pair in zip(rows[mask], keys[mask])
    ]
    assert sorted(segment_probes) == sorted(zip(*lines.segments(EditTolerance())))


def test_single_edit_flips_at_most_six_parity_bits():
    rng = random.Random(4)
    texts = [random_text(rng, rng.randrange(40)) for _ in range(300)]
    edited_texts = [add_typos(rng, text, 1) for text in texts]
    flipped_bits = PackedLines(pa.array(texts)).parities(16) ^ PackedLines(
        pa.array(edited_texts)
    ).parities(16)
    assert np.bitwise_count(flipped_bits.view(np.uint64)).sum(axis=1).max() == 6


@pytest.mark.parametrize("pairs_at_once", [7, 10_000])
def test_indexed_rows_match_earlier_probe_rows_in_same_tile(monkeypatch, pairs_at_once):
    monkeypatch.setattr(edit_arrays, "_PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(5)
    base_text = "ab cé ba🌱 cab abc éa"
    texts = [add_typos(rng, base_text, rng.randrange(1, 6)) for _ in range(200)]
    tiles = sorted(rng.choices([-4, 0, 9], k=200))
    is_indexed = rng.choices([True, False], k=200)

    def is_match(i, j):
        max_edits = min(len(texts[i]), len(texts[j])) // 8
        is_candidate = is_indexed[i] and not is_indexed[j] and tiles[i] == tiles[j]
        return is_candidate and edit_distance(texts[i], texts[j]) <= max_edits

    expected = [any(is_match(i, j) for j in range(i)) for i in range(200)]
    assert 15 < sum(expected) < sum(is_indexed) - 15
    actual = match_earlier(
        pa.array(texts),
        np.array(tiles),
        np.array(is_indexed),
        EditTolerance(None, 8),
        16,
    )
    assert actual.tolist() == expected


def test_each_near_duplicate_is_verified_once(monkeypatch):
    original_verify = edit_arrays._are_within
    verified_rows = []

    def verify_spy(lines, left, right, max_edits):
        verified_rows.extend(left)
        return original_verify(lines, left, right, max_edits)

    monkeypatch.setattr(edit_arrays, "_are_within", verify_spy)
    base_text = random_text(random.Random(6), 200)
    texts = pa.array([f"{base_text} {i // 2}" for i in range(1000)])
    is_indexed = np.arange(1000) % 2 == 0
    assert (
        match_earlier(texts, np.zeros(1000), is_indexed, EditTolerance(), 16).sum()
        == len(verified_rows)
        == 499
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_tiles_are_not_split_across_batches(size):
    rows = pa.record_batch({"tile": [-1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 4, 4]})
    batches = edit_batches._rebatch_by_tile(
        rows[start : start + size] for start in range(0, len(rows), size)
    )
    tiles_per_batch = [batch["tile"].to_pylist() for batch in batches]
    assert sum(tiles_per_batch, []) == rows["tile"].to_pylist()
    assert sum(len(set(tiles)) for tiles in tiles_per_batch) == 4
