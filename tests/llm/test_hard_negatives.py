"""Test hard negative mining against brute-force ranking, and Strassen multiplication against NumPy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, get_executed_plan, collect_tuples
from tidemark.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tidemark.llm.strassen import inner_products

IS_ANCHOR = "vec_id % 5 = 0"


def run_mining(spark, rows, config=MiningConfig()):
    vectors_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, label int, embedding array<double>")
    )
    input_df = vectors_df.withColumns(
        {name: lit("extra") for name in ("vector", "is_anchor", "score")}
    )
    return mine_hard_negatives(input_df, expr(IS_ANCHOR), config)


def brute_force_hard_negatives(rows, config):
    quantized = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor_vector in quantized:
        if anchor_id % 5:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in quantized
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label
                and config.low_percent * positive_score
                <= -100 * score
                <= config.high_percent * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (0, 3, 2), (3, 2, 0), (7, 13, 5), (33, 65, 17), (64, 64, 64)]
)
@pytest.mark.parametrize("largest", [300, 2**62])
def test_strassen_matches_matmul_including_integer_overflow(shape, largest):
    rng, (rows, columns, width) = np.random.default_rng(1), shape
    left, right = (
        rng.integers(-largest, largest, (size, width)) for size in (rows, columns)
    )
    assert np.array_equal(
        inner_products(left, right, leaf=max(1, width // 8)), left @ right.T
    )


@pytest.mark.parametrize("panel_rows", [25, 16_384])
def test_triplets_match_brute_force(spark, panel_rows):
    rng = random.Random(1)
    config = MiningConfig(panel_rows=panel_rows)
    frequent_vector = [0.5] * 40

    def random_vector():
        return (
            frequent_vector
            if rng.random() < 1 / 3
            else rng.choices([-0.3, 0, 0.5, 1], k=rng.choice([0, 3, 40, 40]))
        )

    rows = [
        (vec_id, rng.choice([0, 0, 1, 2]), random_vector())
        for vec_id in range(-100, 200)
    ] + [(500, 9, frequent_vector)]
    expected = sorted(brute_force_hard_negatives(rows, config))
    assert len(expected) > 1000
    assert sorted(collect_tuples(run_mining(spark, rows, config))) == expected


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    rows = [
        (0, 1, [1.0]),
        (1, 1, [100.0]),
        (1, 1, [100.0]),
        (1, 0, [7.0]),
        (2, 1, [-100.0]),
    ]
    rows += [(11, 2, [29.0]), (12, 2, [30.0]), (13, 2, [90.0]), (14, 2, [91.0])]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [1e300], [50.0, math.nan]]
    rows += [(21 + 5 * i, 2, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(16, None, [50.0]), (None, 2, [50.0])]
    result_df = run_mining(spark, rows, MiningConfig(scale=1))
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 13, 100, 90),
        (0, 1, 2, 12, 100, 30),
    ]
    assert "WindowGroupLimit" in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_large_scores_are_exact_and_do_not_overflow(spark):
    large_value = float(2**30 + 1)
    rows = [
        (0, 1, [large_value]),
        (1, 1, [large_value]),
        (2, 1, [2.0**40]),
        (3, 2, [float(2**29 + 1)]),
    ]
    scores = (2**30 + 1) ** 2, (2**30 + 1) * (2**29 + 1)
    assert collect_tuples(run_mining(spark, rows, MiningConfig(scale=1))) == [
        (0, 1, 1, 3, *scores)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, [1.0])], [(0, 1, [1.0])]], ids=["empty", "no anchor", "alone"]
)
def test_too_few_vectors_return_no_rows(spark, rows):
    assert run_mining(spark, rows).isEmpty()
