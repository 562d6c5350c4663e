"""Incremental two-source joins on bucketed indexes, whose cost must not grow with the job's history."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.support import collect_multiset, create_df
from tidemark import tuning
from tidemark.plans.paired import PairedJob, JoinSource
from tidemark.storage.batches import BatchStore
from tidemark.storage.key_index import KeyIndex
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import collect_stats


@pytest.fixture
def small_buckets(spark):
    with tuning.applied(spark, {tuning.TASK_ROWS: "5"}):
        yield


def build_index(spark, base_dir, batches, schema="`the.key` long, value string"):
    index = KeyIndex(base_dir, "rows", "the.key", StructType.fromDDL(schema), fan_in=2)
    for batch_id, rows in enumerate(batches, 1):
        with BatchStore(base_dir).writing(batch_id) as staging_dir:
            index.write(
                collect_stats(create_df(spark, rows, schema)), staging_dir, batch_id
            )
    return index


def test_lookup_file_count_stays_bounded_as_batches_accumulate(
    spark, place, small_buckets
):
    batches = [
        [(10 * batch_idx + row_idx, "v") for row_idx in range(10)]
        for batch_idx in range(9)
    ]
    index = build_index(spark, place, batches)
    keys_df = create_df(spark, [(3,), (None,)], "wanted int")
    for before_batch, max_files in [(2, 1), (4, 2), (9, 1), (10, 2)]:
        candidates_df = index.near(keys_df, before_batch)
        assert (
            collect_multiset(candidates_df)[3, "v"] == 1
            and len(candidates_df.inputFiles()) <= max_files
        )
    for before_batch in (1, 7, 10):
        expected = Counter(row for rows in batches[: before_batch - 1] for row in rows)
        assert collect_multiset(index.near(spark.range(90), before_batch)) == expected


def test_index_keeps_duplicates_and_ignores_null_keys_and_empty_batches(
    spark, place, small_buckets
):
    index = build_index(
        spark, place, [[], [(1, "a")] * 20 + [(None, "b")], [(1, None)], []]
    )
    assert collect_multiset(index.near(spark.range(50), 5)) == {
        (1, "a"): 20,
        (1, None): 1,
    }


def test_key_type_mismatch_disables_bucket_pruning(spark, place, small_buckets):
    rows = [(f"{i:03}", "v") for i in range(40)]
    index = build_index(spark, place, [rows], "`the.key` string, value string")
    assert collect_multiset(index.near(spark.range(1), 2)) == Counter(rows)


def make_paired_job(spark, base_dir, parents, children, launches):
    def make_source(rows, schema, cursor, join_key):
        return JoinSource(
            lambda: create_df(spark, rows, schema),
            cursor,
            join_key,
            len(rows) // launches,
        )

    return PairedJob(
        "pairs",
        make_source(parents, "parent_id long, made long", "made", "parent_id"),
        make_source(children, "owner int, sent long", "sent", "owner"),
        base_dir / "output",
        Ledger(base_dir / "ledger"),
    )


def test_each_pair_is_delivered_once_when_both_sides_have_arrived(
    spark, place, small_buckets
):
    rng = random.Random(1)
    parents = [
        (key, parent_ts) for parent_ts, key in enumerate(rng.sample(range(50), 50))
    ]
    hot_key = parents[45][0]
    children = [
        (rng.choice([hot_key, hot_key, None, 99, *rng.sample(range(50), 3)]), child_ts)
        for child_ts in range(100)
    ]
    job = make_paired_job(spark, place, parents, children, launches=5)
    job.drain()
    assert collect_multiset(job.delivered(), "parent_id", "sent", "run_seq") == Counter(
        (key, child_ts, max(parent_ts // 10, child_ts // 20) + 1)
        for key, parent_ts in parents
        for foreign_key, child_ts in children
        if foreign_key == key
    )


def test_retry_after_failure_before_commit_is_idempotent(
    spark, place, split_plans, monkeypatch
):
    def fail_commit(*_args, **_kwargs):
        raise OSError("stopped")

    job = make_paired_job(spark, place, [(1, 0), (2, 1)], [(2, 0), (1, 1)], launches=2)
    job.launch()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Ledger, "commit", fail_commit)
        job.launch()
    assert job.delivered().isEmpty()
    job.drain()
    assert collect_multiset(job.delivered(), "parent_id", "run_seq") == {
        (1, 2): 1,
        (2, 2): 1,
    }
