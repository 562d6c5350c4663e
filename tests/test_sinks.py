"""Merge and partitioned sinks produce the same result regardless of chunk size or retries."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import collect_multiset, create_df
from tidemark import Job, Ledger, Order, Position, SettingsError
from tidemark.plans import drills, mirror
from tidemark.sinks.days import DayPartitions
from tidemark.sinks.tables import DailyTotalsSink, HistorySink, LatestRecordsSink

DAY = 86400
SCHEMA = "id string, name string, ts bigint"
ROWS = [
    ("7", "Ann", -1),
    ("7", "Ann", 1),
    ("7", "Bea", 2),
    ("7", None, 2),
    ("07", "Cy", 3),
    (None, "nobody", 3),
    ("7", "Ann", 4),
    ("7", None, DAY),
    ("7", None, 2**62),
]


@pytest.fixture(params=[3, 100], ids=["small chunks", "one chunk"])
def drained(spark, place, request):
    def drain(sink):
        source_df = create_df(spark, ROWS, SCHEMA)
        job = Job(
            "job",
            lambda: source_df,
            Order("ts"),
            request.param,
            sink,
            Ledger(place / "ledger"),
        )
        drills.drain_with_retry(job)
        return job

    return drain


def test_upsert_keeps_latest_record_including_null_values(drained, place):
    job = drained(
        LatestRecordsSink(place / "table", ["id"], ["ts", "name"], count_as="seen")
    )
    assert collect_multiset(job.delivered()) == {
        ("7", None, 2**62, 7): 1,
        ("07", "Cy", 3, 1): 1,
    }


def test_history_closes_versions_across_chunks(drained, place):
    job = drained(
        HistorySink(place / "table", ["id"], ["name"], "ts", tie_break=["name"])
    )
    assert set(collect_multiset(job.delivered())) == {
        ("7", 1, "Ann", -1, 2),
        ("7", 2, "Bea", 2, 4),
        ("7", 3, "Ann", 4, DAY),
        ("7", 4, None, DAY, None),
        ("07", 1, "Cy", 3, None),
    }


def test_history_rejects_chunks_that_could_split_cursor_tie(place):
    sink = HistorySink(place / "table", ["id"], ["name"], "ts", tie_break=["name"])
    with pytest.raises(SettingsError, match="cannot take chunks"):
        Job("job", list, Order("ts", ("id",)), 3, sink, Ledger(place / "ledger"))


def test_daily_totals_count_distinct_people_and_reject_replay(drained, place):
    job = drained(DailyTotalsSink(place / "table", by=[], person="id", cursor="ts"))
    assert set(collect_multiset(job.delivered())) == {
        ("1970-01-01", 6, 2, 1, 4),
        ("1970-01-02", 1, 1, DAY, DAY),
        ("other", 2, 1, -1, 2**62),
    }
    with pytest.raises(SettingsError, match="twice"):
        job.move_to(Position(0))


def test_day_partition_keeps_committed_chunks_and_discards_failed_attempt(spark, place):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    source_df = create_df(spark, [(1, day1), (2, day1), (4, day2)], "ts int, day date")
    sink = DayPartitions(place / "table", "day")
    job = Job("job", lambda: source_df, Order("ts"), 1, sink, Ledger(place / "ledger"))
    job.launch()
    with pytest.raises(drills.DrillFault):
        drills.failing_before_commit(replace(job, chunk_size=2)).launch()
    assert collect_multiset(job.delivered()) == {(1, day1, 1): 1}
    job.drain()
    assert set(collect_multiset(job.delivered())) == {
        (1, day1, 1),
        (2, day1, 2),
        (4, day2, 3),
    }
    assert (place / "table" / "day=2024-01-02").names() == ["run_seq=3"]


def test_manual_offset_commit_does_not_publish_failed_merge(spark, place):
    sink = LatestRecordsSink(place / "table", ["id"], ["ts"])
    job = Job(
        "job",
        lambda: create_df(spark, ROWS, SCHEMA),
        Order("ts"),
        9,
        sink,
        Ledger(place / "ledger"),
    )
    with pytest.raises(drills.DrillFault):
        drills.failing_before_commit(job).launch()
    job.move_to(Position(5))
    assert job.delivered().isEmpty()


def test_failed_sync_leaves_mirror_unchanged_and_repeated_sync_is_noop(spark, place):
    source_df = create_df(
        spark, [("a", None, 9), ("b", "new", 3), ("c", "C", 8)], SCHEMA
    )
    mirror_df = create_df(
        spark, [("a", "A", 1), ("b", "old", 5), ("gone", "G", None)], SCHEMA
    )
    ledger = Ledger(place / "ledger")
    job = mirror.bootstrap_mirror(
        "job", lambda: source_df, mirror_df, ["id"], "ts", place / "table", ledger
    )
    with pytest.raises(drills.DrillFault):
        drills.failing_before_commit(job).launch()
    assert collect_multiset(job.delivered(), *mirror_df.columns) == collect_multiset(
        mirror_df
    )
    first_sync, second_sync = job.drain()
    assert (first_sync.new_offset, second_sync.status) == (9, "empty")
    assert set(collect_multiset(mirror.with_sync_action(job, first_sync))) == {
        ("a", None, 9, "updated"),
        ("b", "old", 5, "kept"),
        ("c", "C", 8, "inserted"),
        ("gone", "G", None, "kept"),
    }
