"""Test what fleet operations write to disk. Their return values are checked in `test_queries`."""

from datetime import datetime

import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import Ledger, Position
from tidemark.fleet import delivery, outputs, repairs, retention
from tidemark.fleet.launch import catch_up_all, launch_all
from tidemark.fleet.offsets import get_latest_commits, with_offsets
from tidemark.fleet.pending import prefilter_next_chunks
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.storage.formats import PARQUET


@pytest.fixture
def jobs(spark):
    return create_df(
        spark,
        [
            ("a", 1, "csv", "ts", 2),
            ("b", 1, "mysql", "ts", 1),
            ("bad", 1, "xml", "ts", 1),
        ],
        "job_id string, feed_id bigint, source_type string, cursor_column string, chunk_size int",
    )


@pytest.fixture
def records(spark):
    return create_df(
        spark,
        [(1, 10), (1, 20), (1, 20), (1, 30), (1, 999)],
        "feed_id bigint, ts bigint",
    )


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


def test_launch_all_resumes_and_output_matches_commits(jobs, records, place):
    ledger = Ledger(place / "ledger")
    ledger.commit("b", ledger.commit("b", None, Position(20), 2, "b_20"), Position(10))
    for _ in range(2):
        launch_all(jobs, records, ledger, place / "out")
    output_df = PARQUET.read([place / "out" / 1, place / "out" / 2])
    assert collect_multiset(output_df, "output_path", "ts") == {
        ("a_20", 10): 1,
        ("a_20", 20): 2,
        ("a_999", 30): 1,
        ("a_999", 999): 1,
        ("b_20_3", 20): 2,
        ("b_30", 30): 1,
    }
    audit_df = outputs.audit_folders(ledger.commits(), output_df)
    assert collect_tuples(audit_df.where("verdict <> 'ok'"), "output_path") == [
        ("b_20",)
    ]
    assert ledger.last("bad") is None


def test_bulk_catch_up_matches_repeated_launches(jobs, records, place):
    incremental_ledger = Ledger(place / "looped")
    bulk_ledger = Ledger(place / "at_once")
    for _ in range(4):
        launch_all(jobs, records, incremental_ledger, place / "out")
    catch_up_all(jobs, records, bulk_ledger, place / "all")
    ignored_cols = "committed_at", "output_batch"
    assert collect_multiset(
        bulk_ledger.commits().drop(*ignored_cols)
    ) == collect_multiset(incremental_ledger.commits().drop(*ignored_cols))
    batch_paths = [place / "out" / batch_no for batch_no in range(1, 5)]
    assert collect_multiset(PARQUET.read([place / "all" / 1])) == collect_multiset(
        PARQUET.read(batch_paths)
    )


def test_prefilter_prunes_large_backlog_before_sorting(spark):
    feed_df = spark.range(1_700_000_000, 1_710_000_000, 100).selectExpr(
        "1 AS feed_id", "id AS ts"
    )
    offsets = [
        ("a", 1, 1_700_000_000, 50),
        ("b", 1, 1_708_000_000, 50),
        ("c", 1, None, 50),
    ]
    jobs = create_df(
        spark,
        offsets,
        "job_id string, feed_id int, offset_value bigint, chunk_size int",
    )
    assert 100 < prefilter_next_chunks(jobs, feed_df).count() < 3000
    clustered_offsets = [
        (f"{start}+{step}", 1, start + step, 50)
        for start in (1_700_000_000, 1_708_000_000)
        for step in range(40)
    ]
    assert (
        100
        < prefilter_next_chunks(
            create_df(spark, clustered_offsets, jobs.schema), feed_df
        ).count()
        < 300
    )


def test_recovers_lost_ledger_from_complete_folders(spark, jobs, place):
    rows = [
        ("a_20", 20),
        ("a_20_3", 20),
        ("a_30", 25),
        ("a_999", 999),
        ("b_-5", -5),
        ("a_b_7", 7),
    ]
    ledger = Ledger(place)
    recovery_df = repairs.recover_from_folders(
        jobs, create_df(spark, rows, "output_path string, ts bigint"), ledger, 100
    )
    assert set(
        collect_tuples(
            ledger.commits(),
            "job_id",
            "run_seq",
            "offset_value",
            "output_path",
            "rows_in",
        )
    ) == {
        ("a", 1, 20, "a_20", 1),
        ("a", 2, 20, "a_20_3", 1),
        ("b", 1, -5, "b_-5", 1),
    }
    assert dict(collect_tuples(recovery_df, "job_id", "doubt")) == {
        "a": "incomplete_folder",
        "b": None,
        "bad": None,
    }


def test_repairs_append_commits_and_preserve_history(jobs, records, place):
    ledger = Ledger(place / "ledger")
    ledger.commit("a", ledger.commit("a", None, Position(10)), Position(999))
    repairs.repair_future_offsets(jobs, records, ledger, 100, place / "quarantine")
    repairs.start_at_latest(jobs.where("job_id <> 'bad'"), records, ledger, 100)
    assert set(
        collect_tuples(ledger.commits(), "job_id", "run_seq", "offset_value")
    ) == {
        ("a", 1, 10),
        ("a", 2, 999),
        ("a", 3, 10),
        ("b", 1, 30),
    }
    assert collect_tuples(PARQUET.read([place / "quarantine" / 1 / "future_rows"])) == [
        (1, 999)
    ]


def test_rewind_restores_offset_and_key(place):
    ledger = Ledger(place)
    first_commit = ledger.commit("a", None, Position(10, ("k",)))
    rewind_time = collect_tuples(
        ledger.commits().selectExpr("committed_at + INTERVAL 1 MICROSECOND")
    )[0][0]
    ledger.commit("a", first_commit, Position(10, ("z",)))
    repairs.rewind_to_time(ledger, rewind_time)
    assert ledger.last("a").position == first_commit.position


def test_ledger_compaction_preserves_offsets_and_is_idempotent(tables, place):
    commits = tables["offset_commits"]
    cutoff = datetime(2024, 3, 15)
    retention.compact_ledger(commits, place / "once", 3, cutoff)
    retained_commits = Ledger(place / "once" / "kept").commits()
    assert collect_multiset(get_latest_commits(retained_commits)) == collect_multiset(
        get_latest_commits(commits)
    )
    assert (
        retention.compact_ledger(retained_commits, place / "twice", 3, cutoff)
        .where("location = 'archived'")
        .isEmpty()
    )


def test_archived_and_retained_rows_together_match_input(tables, place):
    jobs = with_offsets(tables["extract_jobs"], tables["offset_commits"]).dropna(
        subset="offset_value"
    )
    retention.archive_processed_rows(
        jobs, tables["feed_rows"], "ts_text", place / "new"
    )
    archived, retained = (
        collect_multiset(PARQUET.read([place / "new" / subdir]))
        for subdir in ("archived", "kept")
    )
    assert archived
    assert archived + retained == collect_multiset(tables["feed_rows"])


def test_backfill_is_idempotent(tables, place):
    inputs = (
        tables["extract_jobs"],
        tables["offset_commits"],
        tables.records(),
        tables["chunk_outputs"],
    )
    assert not delivery.backfill(*inputs, RECORD_COLUMNS, place).isEmpty()
    assert delivery.backfill(*inputs, RECORD_COLUMNS, place).isEmpty()


def test_output_compaction_is_idempotent_and_limits_file_count(tables, place):
    inputs = tables["offset_commits"], tables["chunk_outputs"], RECORD_COLUMNS, place
    first_df = outputs.compact_outputs(*inputs)
    second_df = outputs.compact_outputs(*inputs)
    assert collect_multiset(first_df) == collect_multiset(second_df)
    assert len(second_df.inputFiles()) <= 2
