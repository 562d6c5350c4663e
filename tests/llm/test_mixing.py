"""Test curriculum planning against hand-computed targets and schedules."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_tuples
from tidemark.llm import queries
from tidemark.llm.mixing import WordBudget, apply_curriculum, plan_curriculum


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, source string, text string")
    )


def create_schedules_df(spark, rows):
    return create_df(spark, rows, "source string, weights array<double>")


def test_targets_are_capped_and_excess_is_redistributed(spark, any_plan):
    rng = random.Random(11)
    doc_counts = {"B": 10, "a": 40, "é": 200, None: 250}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w\t" * rng.randrange(1, 20))
        for doc_id, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "a", "no id"), (1000, "a", None), (1001, "zero", " ")]
    docs = create_documents_df(spark, rows)
    plan_rows = plan_curriculum(
        docs, queries.build_ramp_schedules(docs), WordBudget(1.5, 2)
    ).collect()

    source_sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len((text or "").split())
    # In code point order, B, a, zero, é and null have weights 5, 2, 1, 5 and 2; all but null are capped.
    targets = {source: 2.0 * size for source, size in source_sizes.items()}
    targets[None] = 1.5 * source_sizes.total() - 2 * (
        source_sizes.total() - source_sizes[None]
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert len(plan_rows) == len(rows)
    assert all(
        abs(sampled_words[source] - target) <= 10 for source, target in targets.items()
    )


def test_cumulative_word_counts_follow_the_schedule(spark):
    weights = {
        "rises": [0.0, 4.0],
        "pauses": [3.0, 0.0, 0.0, 3.0],
        "steady": [1.0],
        "never": [None, -1.0],
    }
    rows = [
        (doc_id, source, "one")
        for doc_id, source in enumerate([*weights, "unplanned"] * 400)
    ]
    docs = create_documents_df(spark, rows)
    plan_df = plan_curriculum(
        docs, create_schedules_df(spark, weights.items()), WordBudget(share=0.2)
    ).cache()
    scheduled = sorted(
        (position, doc_id, source)
        for doc_id, source, positions in collect_tuples(
            plan_df, "doc_id", "source", "positions"
        )
        for position in positions
    )
    assert Counter(source for _, _, source in scheduled) == {
        "rises": 200,
        "pauses": 100,
        "steady": 100,
    }
    for source in ("rises", "pauses", "steady"):
        for cutoff in (0.1, 0.3, 0.5, 0.8):
            grid = np.linspace(0, cutoff, 2001)
            rate = np.interp(
                grid, np.linspace(0, 1, len(weights[source])), weights[source]
            )
            assert (
                abs(
                    sum(
                        position <= cutoff and doc_source == source
                        for position, _, doc_source in scheduled
                    )
                    - 100 * rate.mean() * cutoff
                )
                <= 1
            )
    ordered_df = apply_curriculum(docs, plan_df)
    assert ordered_df.columns == docs.columns
    assert collect_tuples(ordered_df, "doc_id") == [
        (doc_id,) for _, doc_id, _ in scheduled
    ]


def test_duplicate_rows_are_sampled_as_often_as_planned(spark):
    docs = create_documents_df(
        spark, [(1, "a", "x " * 50_000)] * 2 + [(None, "a", "y")]
    )
    plan_df = plan_curriculum(
        docs, create_schedules_df(spark, [("a", [1.0])]), WordBudget(5, 2)
    )
    assert Counter(collect_tuples(apply_curriculum(docs, plan_df), "doc_id")) == {
        (1,): 4,
        (None,): 2,
    }


def test_empty_input_produces_empty_plan(spark):
    docs = create_documents_df(spark, [])
    assert plan_curriculum(docs, queries.build_ramp_schedules(docs)).isEmpty()


def test_positions_match_discrete_time_simulation(spark):
    schedules = {"early": [3.0, 0.5, 0.0], "late": [0.0, 1.0, 1.0, 4.0]}
    docs = create_documents_df(
        spark,
        [(doc_id, list(schedules)[doc_id % 2], "w " * 10) for doc_id in range(100)],
    )
    plan_df = plan_curriculum(
        docs,
        create_schedules_df(spark, schedules.items()),
        WordBudget(share=1.2, max_repeats=2),
    )
    time_steps = (np.arange(100_000) + 0.5) / 100_000
    rates = {
        source: np.interp(time_steps, np.linspace(0, 1, len(weights)), weights)
        for source, weights in schedules.items()
    }
    words_per_weight = 1200 / sum(rate.sum() for rate in rates.values())
    for source, rate in rates.items():
        word_deficit, expected = 0, []
        for time_step, weight in zip(time_steps, rate):
            word_deficit += weight * words_per_weight
            if word_deficit >= 5:
                word_deficit -= 10
                expected.append(time_step)
        actual = collect_tuples(
            plan_df.where(f"source = '{source}'").selectExpr("explode(positions)")
        )
        assert sorted(position for (position,) in actual) == pytest.approx(
            expected, abs=1e-4
        )
