"""Test a single job across launches: resuming, failure recovery, concurrency and replay."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import (
    ChunkFolders,
    InvalidCursorError,
    Job,
    Ledger,
    Order,
    Position,
    StaleOffsetError,
    per_batch,
    per_row,
)
from tidemark.plans import drills
from tidemark.plans.backlog import drain_in_bulk
from tidemark.plans.budget import drain_within_budget
from tidemark.plans.lookback import LookbackJob

KEYED_ORDER = Order("ts", ("id",))


@pytest.fixture
def job_on(spark, place):
    """Return a factory for jobs that read a list of (id, ts) rows, which may grow between launches."""

    def build_job(
        rows,
        size=2,
        order=Order("ts"),
        schema="id string, ts bigint",
        job_id="job",
        **settings,
    ):
        sink = ChunkFolders(place / "out")
        ledger = Ledger(place / "ledger")
        job_cls = LookbackJob if "lookback" in settings else Job
        return job_cls(
            job_id,
            lambda: create_df(spark, rows, schema),
            order,
            size,
            sink,
            ledger,
            **settings,
        )

    return build_job


def get_ids_by_folder(job) -> dict[str, str]:
    """Map each committed folder to its sorted, concatenated record ids."""
    ids_by_folder = {}
    for folder, record_id in sorted(collect_tuples(job.delivered(), "folder", "id")):
        ids_by_folder[folder] = ids_by_folder.get(folder, "") + record_id
    return ids_by_folder


def test_launches_resume_from_offset_and_empty_launch_is_noop(job_on):
    job = job_on([("c", 5), ("a", -5), ("b", 0)])
    reports = job.drain()
    assert [
        (report.status, report.previous_offset, report.new_offset, report.rows_in)
        for report in reports
    ] == [
        ("committed", None, 0, 2),
        ("committed", 0, 5, 1),
        ("empty", 5, 5, 0),
    ]
    assert get_ids_by_folder(job) == {"job_0": "ab", "job_5": "c"}
    assert job.sink.root.names() == ["job_0", "job_5"]
    assert job.ledger.commits().count() == 2


def test_empty_source_commits_nothing(job_on):
    job = job_on([])
    assert job.launch().status == "empty"
    assert job.position() is None
    assert job.delivered().columns == ["run_seq", "folder", "id", "ts"]


def test_chunks_with_same_cursor_value_get_separate_folders(job_on):
    job = job_on([(record_id, 10) for record_id in "abcde"], order=KEYED_ORDER)
    job.drain()
    assert get_ids_by_folder(job) == {"job_10": "ab", "job_10_2": "cd", "job_10_3": "e"}


def test_string_cursors_compare_numerically(job_on):
    job = job_on(
        [("c", "100"), ("a", "9"), ("b", "+010")], schema="id string, ts string"
    )
    job.drain()
    assert get_ids_by_folder(job) == {"job_10": "ab", "job_100": "c"}


@pytest.mark.parametrize(
    ("kind", "cursors"), [("string", [None, "x", "10"]), ("bigint", [None, None, 10])]
)
def test_invalid_cursors_raise_or_are_reported(job_on, kind, cursors):
    job = job_on(list(zip("abc", cursors)), schema=f"id string, ts {kind}")
    with pytest.raises(InvalidCursorError, match="2 rows"):
        job.launch()
    assert job.position() is None
    reports = replace(job, on_invalid="report").drain()
    assert [(report.rows_in, report.rows_invalid) for report in reports] == [
        (1, 2),
        (0, 2),
    ]


def test_late_rows_are_skipped_unless_within_lookback_window(job_on):
    rows = [("a", 10), ("b", 20), ("b", 20)]
    default_job = job_on(rows, 9)
    lookback_job = job_on(rows, 9, job_id="careful", lookback=6)
    for arrivals in ([], [("c", 15), ("x", 14), ("d", 30)], [("e", 25), ("d", 30)], []):
        rows += arrivals
        default_job.launch()
        lookback_job.launch()
    assert get_ids_by_folder(default_job) == {"job_20": "abb", "job_30": "d"}
    assert get_ids_by_folder(lookback_job) == {
        "careful_20": "ab",
        "careful_30": "cd",
        "careful_30_3": "e",
    }


def test_offset_advances_when_transform_drops_all_rows(job_on):
    report = job_on(
        [("a", 10), ("b", 20)], transform=lambda df: df.where("ts < 0")
    ).launch()
    assert (report.new_offset, report.rows_in, report.rows_out) == (20, 2, 0)


def test_python_transforms_change_schema_drop_rows_and_propagate_errors(job_on):
    def divide_by_ts(row):
        return None if row["id"] == "b" else {"id": row["id"], "half": 10 / row["ts"]}

    job = job_on(
        [("a", -4), ("b", -1), ("c", 0)],
        transform=per_row(divide_by_ts, "id string, half double"),
    )
    job.launch()
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        job.launch()
    assert job.position() == Position(-1)
    assert collect_tuples(job.delivered(), "id", "half") == [("a", -2.5)]

    select_ids = per_batch(
        lambda batch: pa.record_batch([batch["id"]], ["id"]), "id string"
    )
    assert replace(job, transform=select_ids).launch().rows_out == 1


def test_live_source_is_counted_and_written_from_single_read(spark, tmp_path, job_on):
    marker = tmp_path / "was read"

    def read_live_source(batches):
        """Simulate a source where row 'b' is updated right after the first read."""
        is_first_read = not marker.exists()
        marker.touch()
        for _ in batches:
            yield pa.record_batch(
                {"id": ["a", "b", "c"], "ts": [1, 2 if is_first_read else 9, 3]}
            )

    source_df = spark.range(1, numPartitions=1).mapInArrow(
        read_live_source, "id string, ts bigint"
    )
    job = replace(
        job_on([], order=KEYED_ORDER, on_invalid="skip", is_live=True),
        source=lambda: source_df,
    )
    assert [report.rows_in for report in job.drain()] == [1, 2, 0]
    assert get_ids_by_folder(job) == {"job_2": "a", "job_9": "bc"}


def test_failures_are_reported_and_leave_no_partial_output(job_on):
    job = job_on(list(zip("abcde", range(5))))
    errors = drills.run_failure_drill(job)
    for error, phase in zip(errors, ["transform", "write", "commit"], strict=True):
        assert phase in error
    assert get_ids_by_folder(job) == {"job_1": "ab", "job_3": "cd", "job_4": "e"}
    assert collect_tuples(job.ledger.commits().orderBy("run_seq"), "run_seq") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (job.sink.root / "_drafts").names() == []


def test_retry_archives_and_replaces_uncommitted_output(job_on):
    rows = [("b", 20)]
    job = job_on(rows)
    with pytest.raises(drills.DrillFault):
        drills.failing_before_commit(job).launch()
    assert job.delivered().isEmpty()
    rows.append(("a", 10))
    job.launch()
    assert get_ids_by_folder(job) == {"job_20": "ab"}
    assert len((job.sink.root / "_set_aside").names()) == 1


@pytest.mark.parametrize("rival_size", [2, 3])
def test_launch_with_stale_offset_is_rejected(job_on, rival_size):
    job = job_on(list(zip("abcd", range(4))))
    concurrent_job = replace(
        job, chunk_size=rival_size, transform=lambda df: df.withColumn("id", lit("?"))
    )
    assert [
        outcome.status for outcome in drills.run_overlap_drill([job, concurrent_job])
    ] == ["committed", "refused"]
    assert get_ids_by_folder(job) == {"job_1": "ab"}
    assert job.sink.root.names() == ["job_1"]


def test_commit_is_rejected_if_concurrent_launch_published_without_committing(job_on):
    job = job_on([("a", 1)])
    prepared = job.prepare()
    with pytest.raises(drills.DrillFault):
        drills.failing_before_commit(job).launch()
    with pytest.raises(StaleOffsetError):
        prepared.commit()


def test_replay_does_not_modify_committed_folders(job_on):
    job = job_on([("a", 10), ("b", 20), ("c", 30)], size=3)
    job.launch()
    (job.sink.root / "2" / "someone else's").write_text("")
    job.move_to(Position(10))
    job.launch()
    assert get_ids_by_folder(job) == {"job_30": "abc", "job_30_3": "bc"}
    assert job.sink.root.names() == ["2", "job_30", "job_30_3"]


def test_jobs_stay_isolated_when_folder_names_collide(job_on):
    keyed_job = job_on([("a", 1), ("b", 1)], size=1, order=KEYED_ORDER)
    other_job = job_on([("z", 2)], job_id="job_1")
    keyed_job.drain()
    other_job.drain()
    assert get_ids_by_folder(keyed_job) == {"job_1": "a", "job_1_2": "b"}
    assert get_ids_by_folder(other_job) == {"job_1_2_1": "z"}


def test_bulk_drain_matches_incremental_drain(job_on, place):
    rows = [("g", 9), *((record_id, 5) for record_id in "bcdef"), ("a", 1)]
    incremental_job = job_on(
        rows,
        order=KEYED_ORDER,
        transform=lambda chunk: chunk.where("id NOT IN ('c', 'd')"),
    )
    bulk_job = replace(
        incremental_job,
        sink=ChunkFolders(place / "out2"),
        ledger=Ledger(place / "ledger2"),
    )
    incremental_job.drain()
    assert drain_in_bulk(bulk_job).count() == 4
    assert bulk_job.launch().status == "empty"
    assert collect_multiset(bulk_job.delivered()) == collect_multiset(
        incremental_job.delivered()
    )
    ignored_cols = "committed_at", "output_folder"
    assert collect_multiset(
        bulk_job.ledger.commits().drop(*ignored_cols)
    ) == collect_multiset(incremental_job.ledger.commits().drop(*ignored_cols))


def test_drain_increases_chunk_size_and_stops_within_time_budget(job_on):
    job = job_on([(str(ts), ts) for ts in range(1000)], size=5)

    def fake_clock():
        """Return the simulated elapsed time: 10 seconds per launch plus 1 second per row."""
        last_commit = job.ledger.last("job")
        return (
            0
            if last_commit is None
            else 10 * last_commit.run_seq + last_commit.position.offset + 1
        )

    launches = drain_within_budget(job, 100, clock=fake_clock)
    assert [launch.chunk_size for launch in launches][:3] == [5, 14, 17]
    assert 85 <= fake_clock() <= 100
