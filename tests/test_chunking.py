"""Tests for chunking, checked against a sort-based Python reference implementation."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import (
    HIGHEST,
    LOWEST,
    collect_multiset,
    create_df,
    nulls_first,
    get_executed_plan,
    collect_tuples,
)
from tidemark import Order, Position, SettingsError
from tidemark.operators.chains import plan_chunks
from tidemark.operators.chunking import cut_chunk, preview

SCHEMA = "ts bigint, id string"
ORDERS = {
    "with ties": Order("ts"),
    "by key": Order("ts", ("id",)),
    "strict": Order("ts", ("id",), strict=True),
}

cursors = st.one_of(
    st.sampled_from([None, LOWEST, -1, 0, 2**53, 2**53 + 1, HIGHEST]), st.integers(5, 8)
)
sources = st.lists(
    st.tuples(cursors, st.sampled_from([None, "", "a", "b"])), min_size=8, max_size=40
)


def reference_chunk(rows, order, position, chunk_size):
    num_sort_cols = len(order.columns)
    pending = sorted((row for row in rows if row[0] is not None), key=nulls_first)
    if position is not None:
        lower_bound = (position.offset, *position.key)
        pending = [
            row
            for row in pending
            if nulls_first(row[: len(lower_bound)]) > nulls_first(lower_bound)
        ]
    chunk_rows = pending[:chunk_size]
    if not order.strict:
        chunk_rows += [
            row
            for row in pending[chunk_size:]
            if row[:num_sort_cols] == chunk_rows[-1][:num_sort_cols]
        ]
    return chunk_rows, (
        sum(row[0] == chunk_rows[-1][0] for row in pending[len(chunk_rows) :])
        if order.strict
        else 0
    )


@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=sources, size=st.integers(1, 20))
def test_consecutive_chunks_contain_oldest_pending_rows(
    spark, split_plans, order, rows, size
):
    source_df = create_df(spark, rows, SCHEMA)
    position = None
    for _ in range(2):
        expected, expected_skipped = reference_chunk(rows, order, position, size)
        chunk = cut_chunk(source_df, order, position, size)
        if not expected:
            assert chunk is None
            return
        assert collect_multiset(chunk.rows) == Counter(expected)
        assert (chunk.rows_in, chunk.rows_skipped) == (len(expected), expected_skipped)
        assert chunk.end.offset == expected[-1][0]
        position = chunk.end


@pytest.mark.parametrize(
    ("order", "expected"),
    [("with ties", ["abc", "d"]), ("by key", ["ab", "cd"]), ("strict", ["ab", "d"])],
)
def test_handles_ties_at_chunk_boundary(spark, order, expected):
    source_df = create_df(spark, [(30, "d"), (20, "c"), (10, "a"), (20, "b")], SCHEMA)
    chunks, position = [], None
    while chunk := cut_chunk(source_df, ORDERS[order], position, 2):
        chunks.append(
            "".join(sorted(row_id for (row_id,) in collect_tuples(chunk.rows, "id")))
        )
        position = chunk.end
    assert chunks == expected


def test_strict_chunk_enforces_size_on_duplicate_rows(spark, any_plan):
    source_df = create_df(spark, [(1, "a"), *[(2, None)] * 30, (3, "c")], SCHEMA)
    chunk = cut_chunk(source_df, Order("ts", strict=True), None, 11)
    assert collect_multiset(chunk.rows) == {(1, "a"): 1, (2, None): 10}
    assert (chunk.end, chunk.rows_skipped) == (Position(2), 20)


def test_distinguishes_adjacent_cursors_far_from_offset(spark, split_plans):
    source_df = create_df(spark, [(HIGHEST - i, "a") for i in range(40)], SCHEMA)
    chunk = cut_chunk(source_df, Order("ts"), Position(LOWEST), 17)
    assert (chunk.end.offset, chunk.rows_in) == (HIGHEST - 23, 17)


@pytest.mark.parametrize("size", [None, 0, -1, 2.0, "5", True])
def test_rejects_invalid_chunk_sizes(spark, size):
    with pytest.raises(SettingsError, match="chunk size"):
        cut_chunk(create_df(spark, [], SCHEMA), Order("ts"), None, size)


def test_chunk_bounds_are_pushed_down_without_shuffle(spark, sample_folder):
    people_df = spark.read.parquet(f"{sample_folder}/db_people.parquet")
    order = Order("updated_at", ("person_id",))
    second_chunk = cut_chunk(
        people_df, order, cut_chunk(people_df, order, None, 50).end, 50
    )
    scan = second_chunk.rows._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pushed_filters = scan.metadata().get("PushedFilters").get()
    assert "GreaterThanOrEqual(updated_at" in pushed_filters
    assert "LessThanOrEqual(updated_at" in pushed_filters
    assert "GreaterThan(person_id" in pushed_filters
    assert "Exchange" not in get_executed_plan(second_chunk.rows)


def test_preview_uses_top_k_plan(spark, sample_folder):
    events_df = spark.read.parquet(f"{sample_folder}/events.parquet")
    assert "TakeOrderedAndProject" in get_executed_plan(
        preview(events_df, Order("ts"), Position(0), 10)
    )


@pytest.mark.parametrize("seed", range(3))
def test_plan_chunks_matches_sequential_reference(spark, any_plan, seed):
    rng = random.Random(seed)
    tie_groups, row_no = [], 0
    for cursor in range(-20, 130):
        size = rng.choice([1, 1, 1, 1, 2, 3, 19, 20, 21, 70])
        tie_groups.append((cursor, row_no + 1, row_no + size))
        row_no += size
    backlogs, expected = [], Counter()
    for job_id in range(60):
        first, last = sorted(rng.choices(range(len(tie_groups)), k=2))
        size = rng.choice([1, 2, 5, 19, 20, 21, 64, 5000])
        offset = rng.choice([None, -99])
        backlogs.append(
            (str(job_id), offset, size, tie_groups[first][1], tie_groups[last][2])
        )
        chunk_no, chunk_start = 0, tie_groups[first][1]
        for cursor, _, group_end in tie_groups[first : last + 1]:
            if group_end - chunk_start + 1 >= size or group_end == tie_groups[last][2]:
                chunk_no += 1
                expected[
                    str(job_id), chunk_no, offset, cursor, chunk_start, group_end
                ] += 1
                offset, chunk_start = cursor, group_end + 1
    planned_df = plan_chunks(
        create_df(
            spark, tie_groups, "cursor bigint, first_row bigint, last_row bigint"
        ),
        create_df(
            spark,
            backlogs,
            "job_id string, offset_value bigint, chunk_size int, first_row bigint, last_row bigint",
        ),
    )
    assert collect_multiset(planned_df) == expected
