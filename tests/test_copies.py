"""Tests that draining a staged copy of the backlog matches a direct drain with fewer source scans."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, least, lit, when

from tests.support import HIGHEST, LOWEST, collect_multiset, create_df
from tidemark.errors import InvalidCursorError
from tidemark.functions.positions import Order
from tidemark.operators.chunking import split_cursor_ranges, profile_cursors
from tidemark.plans.drills import DrillFault, failing_before_commit
from tidemark.plans.job import Job
from tidemark.queries.merges import incremental_history
from tidemark.queries.tables import Tables
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import DRAFTS


def make_job(location, rows, order=Order("ts")):
    source_df = create_df(location.spark, rows, "id string, ts string").coalesce(1)
    sink = ChunkFolders(location / "output")
    ledger = Ledger(location / "ledger")
    return Job("job", lambda: source_df, order, 4, sink, ledger, on_invalid="report")


@pytest.mark.parametrize("order", [Order("ts"), Order("ts", ("id",))])
def test_read_once_drain_matches_direct_drain_on_edge_cases(place, order):
    # Synthetic rows, some with deliberately invalid cursors.
    cursors = [LOWEST, None, "x", "", -3, 7, "+7", "007", 7, 8, 9, 9, 40, HIGHEST]
    rows = [
        (row_id, None if ts is None else str(ts))
        for row_id, ts in zip("abcdefghijkkmn", cursors)
    ]
    direct_job, staged_job = (
        make_job(place / name, [*rows, (None, "8")], order)
        for name in ("plain", "copied")
    )
    assert staged_job.launch() == direct_job.launch()
    assert staged_job.drain(read_once=True) == direct_job.drain()
    assert collect_multiset(staged_job.delivered()) == collect_multiset(
        direct_job.delivered()
    )
    assert (staged_job.sink.root / DRAFTS).names() == []


@pytest.mark.parametrize("rows", [[], [("a", None)]])
def test_source_without_valid_cursors_commits_nothing(place, rows):
    [report] = make_job(place, rows).drain(read_once=True)
    assert (report.status, report.position, report.rows_invalid) == (
        "empty",
        None,
        len(rows),
    )


def test_failed_drain_commits_nothing_and_removes_staged_copy(place):
    job = make_job(place, [("a", "1"), ("b", None)])
    with pytest.raises(InvalidCursorError):
        replace(job, on_invalid="fail").drain(read_once=True)
    with pytest.raises(DrillFault):
        failing_before_commit(job).drain(read_once=True)
    assert job.position() is None and (job.sink.root / DRAFTS).names() == []


def test_cursor_ranges_are_balanced_despite_outlier_and_skew(spark):
    ts = when(col("id") == 0, 10**15).otherwise(least("id", lit(1280)))
    df = spark.range(1600, numPartitions=1).select(ts.alias("ts"))
    order = Order("ts")
    sizes = sorted(
        cursor_range.rows
        for cursor_range in split_cursor_ranges(
            df, order, profile_cursors(df, order, None), 400, 16
        )
    )
    assert sum(sizes) == 1600 and sizes[-2] <= 110 and sizes[-1] <= 430


def test_incremental_history_scans_source_three_times(spark, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    person_exprs = [
        "string(id % 10) AS id",
        "string(id DIV 100) AS first_name",
        "string(NULL) AS last_name",
    ]
    feed_df = spark.range(400, numPartitions=4).selectExpr(
        "1L AS feed_id",
        *person_exprs,
        "string(id) AS ts_text",
        "timestamp_ntz'2024-01-01' AS arrived_at"
    )
    monkeypatch.setattr(
        Tables,
        "__getitem__",
        lambda *_: feed_df.mapInArrow(count_scanned_rows, feed_df.schema),
    )
    assert collect_multiset(incremental_history(spark, "unread"), "version_no") == {
        (version,): 10 for version in (1, 2, 3, 4)
    }
    assert 3 * 400 <= rows_scanned.value < 4 * 400
