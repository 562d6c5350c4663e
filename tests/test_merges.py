"""Test SCD Type 2 merges: the versions a chunk opens and closes, and the resulting query plans."""

import re
from collections import Counter

from pyspark.sql.functions import col, lit, raise_error

from tests.support import collect_multiset, create_df, get_executed_plan
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import cut_chunk, profile_cursors
from tidemark.operators.merges import compute_scd2_changes


def changes(spark):
    history = [
        ("a", 1, "x", 1, None),
        ("a", 1, "x", 1, 2),
        ("a", 2, "y", 2, None),
        ("b", 1, "x", 1, None),
    ]
    updates = [
        ("a", "y", 5, 0),
        ("a", "z", 6, None),
        ("a", "x", 6, 1),
        ("a", "x", 6, 1),
        ("c", None, 7, 0),
    ]
    updates += [
        ("hot", str(ts // 10), ts, arrived)
        for ts in range(10, 40)
        for arrived in (0, 1)
    ]
    return compute_scd2_changes(
        create_df(
            spark,
            history,
            "id string, version_no long, name string, valid_from long, valid_to long",
        ),
        create_df(spark, updates, "id string, name string, ts long, arrived int"),
        ["id"],
        ["name"],
        "ts",
        ["arrived"],
    )


def test_scd2_merge_resolves_ties_and_ignores_superseded_versions(spark, any_plan):
    expected = [("a", 2, "y", 2, 6), ("a", 3, "x", 6, None), ("c", 1, None, 7, None)]
    expected += [
        ("hot", 1, "1", 10, 20),
        ("hot", 2, "2", 20, 30),
        ("hot", 3, "3", 30, None),
    ]
    assert collect_multiset(changes(spark)) == Counter(expected)


def test_scd2_merge_shuffles_and_sorts_once(spark):
    operator_counts = Counter(
        re.findall(r"Exchange hash|Sort ", get_executed_plan(changes(spark)))
    )
    assert operator_counts == {"Exchange hash": 1, "Sort ": 1}


def test_large_chunk_is_merged_without_materialization(spark, split_plans):
    history_df = create_df(
        spark,
        [],
        "id long, version_no long, name string, valid_from long, valid_to long",
    )
    updates_df = spark.range(4).select(
        "id", lit("x").alias("name"), col("id").alias("ts")
    )
    changes_df = compute_scd2_changes(
        history_df, updates_df, ["id"], ["name"], "ts", []
    )
    assert "ExistingRDD" not in get_executed_plan(
        changes_df
    ) and "Range" in get_executed_plan(changes_df)
    assert collect_multiset(changes_df) == Counter(
        (i, 1, "x", i, None) for i in range(4)
    )


def test_large_chunk_end_position_is_computed_from_staged_rows(spark, split_plans):
    df = spark.range(10_000).toDF("ts")
    order = Order("ts")
    unreadable_df = df.where(raise_error("the source was searched again").isNull())

    def stage_rows(_candidates_df, row_count):
        assert 5000 <= row_count < 5100
        return df.where(col("ts") < row_count)

    chunk = cut_chunk(
        unreadable_df,
        order,
        None,
        5000,
        surveyed=profile_cursors(df, order, None),
        stage=stage_rows,
    )
    assert (chunk.end, chunk.rows_in, chunk.rows.count()) == (
        Position(4999),
        5000,
        5000,
    )
