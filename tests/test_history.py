"""Test that launches and reads behave the same regardless of commit history length and need no renames."""

import sqlite3
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import (
    ChunkFolders,
    Csv,
    DatabaseLedger,
    Job,
    Ledger,
    Location,
    Order,
    Parquet,
    Position,
    StaleOffsetError,
    UniqueFolders,
)
from tidemark.fleet.launch import launch_all
from tidemark.fleet.offsets import get_latest_commits
from tidemark.plans.backlog import drain_in_bulk

COMMITS_SCHEMA = "job_id string, run_seq bigint, offset_value bigint"
RECORDS_SCHEMA = "feed_id bigint, id string, ts bigint"


@pytest.fixture(params=["files", "database"])
def open_ledger(request, spark, place, tmp_path):
    """Return a factory that opens a new handle to the same ledger on each call."""
    if request.param == "files":
        return lambda **settings: Ledger(place / "ledger", **settings)
    return lambda **settings: DatabaseLedger(
        spark,
        sqlite3.connect(tmp_path / "offsets.db"),
        root=place / "ledger",
        **settings,
    )


def commit_offset(ledger, job_id, offset):
    commit = ledger.commit(job_id, ledger.last(job_id), Position(offset))
    return job_id, commit.run_seq, offset


def append(ledger, *commits):
    ledger.append(create_df(ledger.spark, commits, COMMITS_SCHEMA), ledger.next_batch())
    return commits


def test_snapshots_do_not_drop_or_duplicate_commits(open_ledger):
    ledger, expected_commits = open_ledger(tail=2), []
    for step in range(7):
        expected_commits.append(commit_offset(ledger, "mixed", 100 - step))
        expected_commits += append(
            ledger, ("mixed", 2 * step + 2, 50 - step), ("batched", 10 * step, step)
        )
        expected_commits.append(commit_offset(ledger, f"single{step % 3}", step))
    expected_commits.append(commit_offset(ledger, "mixed", 5))
    reopened = open_ledger()
    assert collect_multiset(
        reopened.commits(), "job_id", "run_seq", "offset_value"
    ) == Counter(expected_commits)
    assert collect_multiset(reopened.commits(["mixed"]), "run_seq") == {
        (run_seq,): 1 for run_seq in range(1, 16)
    }
    recent_commits = reopened.recent()
    assert dict(
        collect_tuples(get_latest_commits(recent_commits), "job_id", "offset_value")
    ) == {job_id: offset for job_id, _, offset in expected_commits}
    assert recent_commits.count() < len(expected_commits) / 2
    assert (reopened.last("mixed").run_seq, reopened.last("mixed").peak) == (15, 100)


def test_files_and_batches_older_than_snapshot_are_not_read(spark, place, tmp_path):
    ledger = Ledger(place)
    for offset in range(5):
        commit_offset(ledger, "a", offset)
    append(ledger, ("b", 1, 7))
    assert ledger.take_snapshot()
    for path in [
        *(tmp_path / "jobs").rglob("*.json"),
        *(tmp_path / "batches").rglob("*.parquet"),
    ]:
        path.write_text("spoiled for the test")

    ledger = Ledger(place)
    assert commit_offset(ledger, "a", 9) == ("a", 6, 9)
    with pytest.raises(StaleOffsetError, match="commit 6"):
        append(ledger, ("a", 6, 0))
    append(ledger, ("b", 2, 8))
    assert ledger.last("b").position == Position(8) and ledger.commits().count() == 8


def test_stale_writers_are_rejected_across_snapshots(spark, open_ledger):
    stale_writer = open_ledger()
    current_writer = open_ledger()
    batch = stale_writer.next_batch()
    commit_offset(current_writer, "a", 1)
    assert current_writer.take_snapshot()
    with pytest.raises(StaleOffsetError):
        stale_writer.append(
            create_df(spark, [("a", 1, 2), ("b", 1, 2)], COMMITS_SCHEMA), batch
        )
    append(current_writer, ("c", 1, 3))
    with pytest.raises(StaleOffsetError):
        stale_writer.append(create_df(spark, [("b", 1, 2)], COMMITS_SCHEMA), batch)
    assert current_writer.take_snapshot()
    with pytest.raises(StaleOffsetError):
        stale_writer.commit("c", None, Position(4))
    assert sorted(collect_tuples(stale_writer.commits(), "job_id", "offset_value")) == [
        ("a", 1),
        ("c", 3),
    ]


def test_database_ledger_supports_launch_and_drain_without_renames(
    spark, place, monkeypatch
):
    df = create_df(spark, [(1, f"{ts:02}", ts) for ts in range(20)], RECORDS_SCHEMA)
    job = Job(
        "a",
        lambda: df,
        Order("ts", ("id",)),
        3,
        ChunkFolders(place / "out"),
        Ledger(place / "old"),
    )
    job.launch()
    monkeypatch.delattr(Location, "move_to")
    db_ledger = DatabaseLedger(
        spark, sqlite3.connect(":memory:"), root=place / "offsets"
    )
    db_ledger.adopt(job.ledger)
    job = replace(job, ledger=db_ledger, sink=UniqueFolders(job.sink.root))
    jobs = create_df(
        spark,
        [("a", 1, "csv", "ts", 3)],
        "job_id string, feed_id long, source_type string, cursor_column string, chunk_size int",
    )
    launch_all(jobs, df, db_ledger, job.sink.root, key=["id"])
    job.launch()
    drain_in_bulk(job)
    assert collect_multiset(job.delivered(), "run_seq", "ts") == {
        (ts // 3 + 1, ts): 1 for ts in range(20)
    }


def test_bulk_drain_commits_nothing_if_concurrent_launch_commits_first(
    spark, place, open_ledger
):
    df = create_df(spark, [(1, str(ts), ts) for ts in range(6)], RECORDS_SCHEMA)
    job = Job(
        "a",
        lambda: df,
        Order("ts", ("id",)),
        2,
        ChunkFolders(place / "out"),
        open_ledger(),
    )
    with pytest.raises(StaleOffsetError):
        drain_in_bulk(replace(job, transform=lambda chunks: job.launch() and chunks))
    assert sorted(collect_tuples(job.delivered(), "ts")) == [(0,), (1,)]


@pytest.mark.parametrize("format", [Csv(), Parquet()], ids=["csv", "parquet"])
def test_task_based_read_of_long_history_matches_spark_reader(
    request, spark, place, tmp_path, monkeypatch, format
):
    texts = [None, "", " a ", 'q"\n,\r\n\r"', "\\N", "é\r", "\ufeff", "x" * 2_000_000]
    typed_values = [
        Decimal("1.10"),
        datetime(1, 1, 2, 0, 0, 0, 1),
        datetime(2024, 3, 10, 10, tzinfo=UTC),
        date(2024, 2, 29),
    ]
    df = create_df(
        spark,
        [
            (ts, text, *(value if ts % 2 else None for value in typed_values))
            for ts, text in enumerate(texts * 2)
        ],
        "ts long, `a.b` string, money decimal(12,2), plain timestamp_ntz, zoned timestamp, label date",
    )
    if format == Parquet():
        df = df.selectExpr(
            "*", "named_struct('list', array(ts, null), 'map', map('k', ts)) AS row"
        )
    sink = ChunkFolders(place / "out", format)
    job = Job(
        "a", lambda: df, Order("ts", ("money",)), 2, sink, Ledger(place / "ledger")
    )
    folder = job.launch().folder
    drain_in_bulk(
        replace(job, transform=lambda chunks: chunks.where("ts NOT IN (8, 9)"))
    )
    spark_reader_rows = job.delivered().orderBy("ts").toArrow().to_pylist()
    assert [row["a.b"] for row in spark_reader_rows] == texts + texts[2:]
    assert list(spark_reader_rows[0]) == ["run_seq", "folder", *df.columns]

    request.getfixturevalue("split_plans")
    collected, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    assert job.delivered().orderBy("ts").toArrow().to_pylist() == spark_reader_rows
    assert max(map(len, collected)) <= 2
    (tmp_path / "out" / folder).rename(tmp_path / "elsewhere")
    with pytest.raises(PythonException, match="FileNotFoundError"):
        job.delivered().count()
