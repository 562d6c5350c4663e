"""Test line deduplication and edit distance against a brute-force, all-pairs Levenshtein reference."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tests.llm.corpus import (
    create_documents_df,
    edit_distance,
    generate_text,
    perturb_words,
)
from tests.support import collect_multiset, create_df, get_executed_plan, collect_tuples
from tidemark import tuning
from tidemark.llm import edit_join, lines
from tidemark.llm.edit_batches import NUMPY_KERNELS
from tidemark.llm.edit_distance import banded_distance, piecewise_distance
from tidemark.storage import scratch

LETTERS = "ab cé🌱"


@pytest.fixture(
    params=[edit_join.NATIVE_KERNELS, NUMPY_KERNELS], ids=["native", "arrays"]
)
def kernels(request):
    return request.param


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("band", [0, 1, 2, 5])
def test_banded_distance_is_exact_within_the_band(spark, band):
    rng = random.Random(band)
    words = [
        "".join(rng.choices(LETTERS[: rng.randrange(2, 7)], k=rng.randrange(16)))
        for _ in range(1500)
    ]
    pairs_df = create_df(
        spark,
        [(word, add_typos(rng, word, rng.randrange(9))) for word in words],
        "a string, b string",
    )
    for left, right, actual in collect_tuples(
        pairs_df, "a", "b", banded_distance(col("a"), col("b"), band)
    ):
        assert min(actual, band + 1) == min(edit_distance(left, right), band + 1), (
            left,
            right,
        )


def test_banded_distance_is_exact_across_multiple_machine_words(spark):
    rng, rows = random.Random(4), []
    for _ in range(40):
        left = "".join(
            rng.choices(LETTERS[: rng.randrange(2, 7)], k=rng.randrange(150, 320))
        )
        shift = rng.choice([0, 0, 35, 70])
        right = add_typos(
            rng, left[shift:] + "#" * rng.choice([0, shift]), rng.choice([5, 100, 300])
        )
        distance = edit_distance(left, right)
        rows += [
            (left, right, band, distance)
            for band in (61, 62, 124, max(distance - 1, 0), distance, 400)
        ]
    assert sum(distance > 124 for *_, distance in rows) > 10
    pairs_df = create_df(spark, rows, "a string, b string, band int, distance int")
    distance_col = banded_distance(col("a"), col("b"), col("band"))
    for band, distance, actual in collect_tuples(
        pairs_df, "band", "distance", distance_col
    ):
        assert min(actual, band + 1) == min(distance, band + 1)


def test_piecewise_distance_is_an_upper_bound_and_usually_exact(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randrange(60), 50) for _ in range(150)]
    rows = [
        (text, perturb_words(rng, text, rng.choice([0, 1, 3, 30]))) for text in texts
    ] + [("ab" * 99, "b")]
    bounds = collect_tuples(
        create_df(spark, rows, "a string, b string"),
        "a",
        "b",
        piecewise_distance(col("a"), col("b")),
    )
    errors = sorted(bound - edit_distance(left, right) for left, right, bound in bounds)
    assert errors[0] == errors[len(errors) * 2 // 3] == 0


def test_gram_parities_give_a_lower_bound_on_edit_distance(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices(LETTERS, k=rng.randrange(4, 40))) for _ in range(300)]
    pairs_df = create_df(
        spark,
        [(word, add_typos(rng, word, rng.randrange(4))) for word in words],
        "a string, b string",
    )
    texts_df = (
        pairs_df.select(explode(array("a", "b")).alias("id"))
        .distinct()
        .withColumn("line", col("id"))
    )
    parities_df = edit_join.gram_parities(texts_df)
    joined_df = pairs_df.join(parities_df.toDF("a", "one"), "a").join(
        parities_df.toDF("b", "other"), "b"
    )
    bounds = collect_tuples(
        joined_df,
        "a",
        "b",
        edit_join.edit_distance_lower_bound(col("one"), col("other")),
    )
    assert all(bound <= edit_distance(left, right) for left, right, bound in bounds)
    assert max(bound for *_, bound in bounds) == 3


@pytest.mark.parametrize(
    "tolerance", [lines.EditTolerance(2, 6), lines.EditTolerance(3, 4)], ids=str
)
def test_duplicate_lines_match_brute_force(spark, any_plan, kernels, tolerance):
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (3, 5, 7, 11, 12, 13, 18, 25)
    ]

    def generate_line():
        return rng.choice(
            [add_typos(rng, rng.choice(base_lines), rng.randrange(6))] * 4
            + ["", " ", "hot line"]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6)))
        for doc_id in rng.sample(range(-50, 50), 40)
    ]
    numbered_lines = [
        (doc_id, line_no, text)
        for doc_id, doc_text in sorted(rows)
        for line_no, text in enumerate(doc_text.split("\n"))
    ]
    numbered_lines = [entry for entry in numbered_lines if entry[2].strip()]

    def is_match(left, right):
        max_edits = min(
            tolerance.max_edits, min(len(left), len(right)) // tolerance.chars_per_edit
        )
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    expected = {
        (doc_id, line_no, any(text == earlier for _, _, earlier in numbered_lines[:i]))
        for i, (doc_id, line_no, text) in enumerate(numbered_lines)
        if any(is_match(text, earlier) for _, _, earlier in numbered_lines[:i])
    }
    assert sum(not is_exact for _, _, is_exact in expected) > 20
    assert (
        set(
            collect_tuples(
                lines.find_duplicate_lines(
                    create_documents_df(spark, rows), tolerance, kernels
                )
            )
        )
        == expected
    )


def test_edit_tolerance_scales_with_line_length(spark, kernels):
    rng, rows, expected = random.Random(2), [], set()
    for length in (89, 90, 119, 120, 149, 150, 629, 3000):
        for alphabet in (LETTERS, "abcdefghé🌱"):
            for extra_edits in (0, 1):
                # Synthetic lines with an out-of-alphabet character inserted or substituted at regular intervals.
                base_line = "".join(rng.choices(alphabet, k=length))
                num_edits = length // 30 + extra_edits
                for is_substitution in (0, 1):
                    base_line = base_line[::-1]
                    edited_chars = list(base_line)
                    for i in range(num_edits):
                        position = (2 * i + 1) * length // (2 * num_edits)
                        edited_chars[position] = (
                            "#" if is_substitution else "#" + edited_chars[position]
                        )
                    pair = rng.sample([base_line, "".join(edited_chars)], 2)
                    rows.append((len(rows), "\n".join(pair)))
                    if not extra_edits:
                        expected.add((len(rows) - 1, 1, False))
    assert (
        set(
            collect_tuples(
                lines.find_duplicate_lines(
                    create_documents_df(spark, rows), kernels=kernels
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("chars_per_edit", [4, 12])
def test_long_duplicate_lines_match_brute_force(
    spark, any_plan, kernels, chars_per_edit
):
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length)) for length in (14, 17, 46, 49, 60, 90)
    ] + ["ab" * 30]
    texts = list(
        dict.fromkeys(
            add_typos(rng, rng.choice(base_lines), rng.randrange(12)) for _ in range(90)
        )
    )

    def is_match(left, right):
        max_edits = min(len(left), len(right)) // chars_per_edit
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    expected = {
        (doc_id, 0, False)
        for doc_id, text in enumerate(texts)
        if any(is_match(text, earlier) for earlier in texts[:doc_id])
    }
    assert 15 < len(expected) < len(texts) - len(base_lines)
    tolerance = lines.EditTolerance(chars_per_edit=chars_per_edit)
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert (
        set(collect_tuples(lines.find_duplicate_lines(docs, tolerance, kernels)))
        == expected
    )


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the executed plan, columns and row count of each materialized intermediate DataFrame."""
    recorded_steps = []
    original_write = scratch._written

    def spy_write(df, *args, **kwargs):
        materialized = original_write(df, *args, **kwargs)
        recorded_steps.append((get_executed_plan(df), df.columns, materialized.count))
        return materialized

    monkeypatch.setattr(scratch, "_written", spy_write)
    return recorded_steps


def test_templated_lines_and_near_duplicates_avoid_all_pairs_verification(
    spark, kernels, stored_steps
):
    rng = random.Random(6)
    template = generate_text(rng, 40)
    shared_prefix = generate_text(rng, 60)
    texts = [
        f"{generate_text(rng, 8)} {template} {generate_text(rng, 8)}"
        for _ in range(1500)
    ]
    # The first line with the shared prefix matches none of the near-duplicates that follow it.
    texts += [
        f"{shared_prefix} {generate_text(rng, 9)}",
        *(f"{shared_prefix} {i}" for i in range(1500)),
    ]
    duplicates_df = lines.find_duplicate_lines(
        create_documents_df(spark, [*enumerate(texts)]), kernels=kernels
    )
    duplicate_ids = {doc_id for (doc_id,) in collect_tuples(duplicates_df, "doc_id")}
    assert duplicate_ids == set(range(1502, 3001))
    assert sum(
        count for _, columns, count in stored_steps if "other_id" in columns
    ) < 25 * len(texts)


def test_materialized_row_count_is_linear_for_near_misses(spark, kernels, stored_steps):
    rng = random.Random(9)
    base_line, texts = "".join(rng.choices("abcdefgh ", k=120)), []
    for i in range(200):
        # Each synthetic line gets five substitutions with a character unique to it; only four edits are allowed.
        position = rng.randrange(115)
        texts.append(
            base_line[:position] + chr(0x4E00 + i) * 5 + base_line[position + 5 :]
        )
    texts += [f"{text}!" for text in texts[::10]]
    duplicates_df = lines.find_duplicate_lines(
        create_documents_df(spark, [*enumerate(texts)]), kernels=kernels
    )
    assert sorted(collect_tuples(duplicates_df, "doc_id")) == [
        (doc_id,) for doc_id in range(200, 220)
    ]
    assert max(count for *_, count in stored_steps) < 25 * len(texts)


def test_drop_duplicate_lines_preserves_edge_case_rows_and_other_columns(
    spark, kernels, stored_steps
):
    long_line = "long " * 20_000
    rows = [
        (1, f"a\n\na\n{long_line}."),
        (1, f"a\n\na\n{long_line}."),
        (2, f"{long_line}!\nb"),
        (3, f"b\n!{long_line}?"),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = lines.drop_duplicate_lines(
        docs.withColumn("lines_removed", lit("extra")), kernels=kernels
    )
    assert deduplicated_df.columns == [*docs.columns, "lines_removed"]
    assert collect_multiset(deduplicated_df, "doc_id", "text", "lines_removed") == {
        (1, f"a\n\n{long_line}.", 1): 2,
        (2, "b", 1): 1,
        (3, "", 2): 1,
        (4, None, 0): 1,
        (5, "", 0): 1,
        (None, "a", 0): 1,
    }
    plans = get_executed_plan(deduplicated_df) + "".join(
        plan for plan, _, _ in stored_steps
    )
    assert len(stored_steps) > 10
    assert any(name in plans for name in ("Python", "Arrow", "Pandas")) == (
        kernels is NUMPY_KERNELS
    )


def test_drop_duplicate_lines_handles_empty_input(spark, kernels):
    assert lines.drop_duplicate_lines(
        create_documents_df(spark, []), kernels=kernels
    ).isEmpty()


def test_multi_pass_bloom_filtering_preserves_all_matches(spark, kernels):
    rng, keys_per_pass = random.Random(8), []
    originals = [
        "".join(rng.choices("abcdefgh ", k=length)) for length in range(60, 240)
    ]
    texts = [*originals, *(text + "#" * (len(text) // 30) for text in originals)]

    def spy_shared_keys(batch, tolerance, steps):
        keys_per_pass.append(
            batch.rows.agg(F.sum(tolerance.edits(col("length")) + 1)).first()[0]
        )
        return kernels.shared_keys(batch, tolerance, steps)

    with tuning.applied(spark, {tuning.BLOOM_FILTER_KEYS: "1100"}):
        spy_kernels = kernels._replace(shared_keys=spy_shared_keys)
        duplicates_df = lines.find_duplicate_lines(
            create_documents_df(spark, [*enumerate(texts)]), kernels=spy_kernels
        )
    assert sorted(collect_tuples(duplicates_df, "doc_id")) == [
        (doc_id,) for doc_id in range(180, 360)
    ]
    assert max(keys_per_pass) < 1250 < sum(keys_per_pass)
