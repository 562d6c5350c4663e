"""No rows are lost or duplicated by source changes, concurrent launches, or ledger compaction or recovery."""

import sqlite3
from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import (
    ChunkFolders,
    DatabaseLedger,
    Job,
    Ledger,
    Location,
    Order,
    Position,
    SettingsError,
    Source,
    SourceChangedError,
    StaleOffsetError,
    UniqueFolders,
    extraction,
    fail_jobs,
    per_job,
)
from tidemark.fleet import repairs, retention
from tidemark.fleet.launch import catch_up_all, launch_all
from tidemark.fleet.offsets import with_offsets
from tidemark.operators.chunking import cut_chunk
from tidemark.plans import mirror
from tidemark.plans.backlog import drain_in_bulk
from tidemark.plans.budget import drain_within_budget
from tidemark.sources.text_files import read_lines
from tidemark.streaming.takeover import Takeover

RECORDS_SCHEMA = "feed_id bigint, id string, ts bigint"
TIED_ROWS = [(1, name, 10) for name in "abcde"]
ASCENDING_ROWS = [(1, name, ts) for ts, name in enumerate("abcde", 1)]


def make_job(spark, base_dir, rows, size=2, key=()):
    sink = ChunkFolders(base_dir / "out")
    ledger = Ledger(base_dir / "ledger")
    return Job(
        "a",
        lambda: create_df(spark, rows, RECORDS_SCHEMA),
        Order("ts", key),
        size,
        sink,
        ledger,
    )


def create_settings_df(spark, *job_ids, size=2):
    rows = [
        (job_id, feed_id, "csv", "ts", size)
        for feed_id, job_id in enumerate(job_ids, 1)
    ]
    return create_df(
        spark,
        rows,
        "job_id string, feed_id bigint, source_type string, cursor_column string, chunk_size int",
    )


def launch_fleet(job, **options):
    df = job.source()
    return launch_all(
        create_settings_df(df.sparkSession, "a"),
        df,
        job.ledger,
        job.sink.root,
        **options,
    ).first()


def ids(job):
    return "".join(
        sorted(record_id for (record_id,) in collect_tuples(job.delivered(), "id"))
    )


def make_csv_job(spark, tmp_path, **options):
    source = Source("csv", {"path": str(tmp_path / "in"), "header": True, **options})
    return extraction(
        spark,
        source,
        "a",
        "timestamp",
        10**6,
        output=str(tmp_path / "out"),
        ledger=str(tmp_path / "ledger"),
    )


def write_files(tmp_path, *contents):
    (tmp_path / "in").mkdir()
    for i, text in enumerate(contents):
        (tmp_path / "in" / f"{i}.csv").write_text(text)


def test_no_lines_are_lost_when_splits_change_between_scans(spark, tmp_path):
    session = spark.newSession()
    write_files(
        tmp_path,
        *(
            "id,timestamp\n" + "".join(f"{i},{i}\n" for i in range(num_rows))
            for num_rows in (3000, 2)
        ),
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines_df = read_lines(session, str(tmp_path / "in"))

    def change_split_size(df):
        session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        return df

    report = replace(
        make_csv_job(session, tmp_path), transform=change_split_size
    ).launch()
    assert (report.rows_in, report.rows_out) == (3002, 3002)
    assert lines_df.count() == 3004
    assert (
        Source("csv", {"path": str(tmp_path / "in"), "header": True})
        .load(session)
        .count()
        == 3002
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, multi_line):
    write_files(tmp_path, "id,timestamp\n1,100\n", "timestamp,id\n300,3\n")
    job = make_csv_job(spark, tmp_path, multi_line=multi_line)
    with pytest.raises(Exception, match="header (differs|does not conform)"):
        job.launch()
    assert job.position() is None


def test_multiline_csv_preserves_quoted_newlines(spark, tmp_path):
    write_files(tmp_path, 'id,timestamp\n"x\n9,999\n",5\n')
    job = make_csv_job(spark, tmp_path, multi_line=True)
    assert job.launch().new_offset == 5
    assert ids(job) == "x\n9,999\n"


@pytest.mark.parametrize("settings", [{}, {"transform": lambda df: df.drop("id")}])
def test_chunk_with_row_count_mismatch_is_not_committed(
    spark, place, tmp_path, monkeypatch, settings
):
    write_files(tmp_path, "a,1\nb,2\nc,3\n")
    df = spark.read.csv(str(tmp_path / "in"), "id string, ts bigint")
    job = replace(make_job(spark, place, [], size=3), source=lambda: df, **settings)

    def cut_chunk_then_delete_row(*args, **kwargs):
        chunk = cut_chunk(*args, **kwargs)
        (tmp_path / "in" / "0.csv").write_text("a,1\nc,3\n")
        return chunk

    monkeypatch.setattr("tidemark.plans.job.cut_chunk", cut_chunk_then_delete_row)
    with pytest.raises(SourceChangedError):
        job.launch()
    assert job.position() is None and job.sink.root.names() == []


def test_string_cursor_scans_source_twice_and_cleans_up_staging(spark, place):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = spark.range(1000).selectExpr("string(id) AS id", "string(id % 700) AS ts")
    job = replace(
        make_job(spark, place, [], 5, ("id",)),
        source=lambda: df.mapInArrow(count_rows, df.schema),
    )
    job.move_to(Position(600))
    assert job.launch().position == Position(605, ("605",))
    assert rows_scanned.value == 2000
    assert (job.sink.root / "_drafts").names() == []


def test_single_and_fleet_launches_can_alternate_within_cursor_tie(spark, place):
    job = make_job(spark, place, TIED_ROWS, key=("id",))
    job.launch()
    outcome = launch_fleet(job)
    assert outcome.status == "rejected" and "key" in outcome.error
    assert catch_up_all(
        create_settings_df(spark, "a"), job.source(), job.ledger, job.sink.root
    ).isEmpty()
    assert launch_fleet(job, key=["id"]).rows_in == 2
    assert job.position() == Position(10, ("d",))
    job.drain()
    assert ids(job) == "abcde"


def test_repair_retention_and_takeover_respect_tiebreak_key(spark, place):
    job = make_job(spark, place, TIED_ROWS, key=("id",))
    jobs_df = create_settings_df(spark, "a")
    keyed_position = job.launch().position
    job.move_to(Position(999))
    repairs.repair_future_offsets(
        jobs_df, job.source(), job.ledger, 100, place / "quarantine"
    )
    assert job.position() == keyed_position
    string_cursor_df = job.source().withColumn("text", col("ts").cast("string"))
    summary_df = retention.archive_processed_rows(
        with_offsets(jobs_df, job.ledger.commits()),
        string_cursor_df,
        "text",
        place / "new",
    )
    assert collect_tuples(summary_df, "archived_rows", "kept_rows") == [(0, 5)]
    with pytest.raises(SettingsError, match="key with their offset: a"):
        Takeover(place / "stream", job.ledger).take_over(jobs_df)


def test_recovered_ledger_reads_same_output_and_resumes_within_cursor_tie(spark, place):
    job = make_job(spark, place, TIED_ROWS, key=("id",))
    job.launch()
    job.launch()
    recovered_job = replace(job, ledger=Ledger(place / "recovered"))
    output_df = job.delivered().withColumnRenamed("folder", "output_path")
    offsets_df = repairs.recover_from_folders(
        create_settings_df(spark, "a"), output_df, recovered_job.ledger, 100, key=["id"]
    )
    assert collect_tuples(offsets_df) == [("a", 10, 2, None)]
    assert collect_multiset(recovered_job.delivered()) == collect_multiset(
        job.delivered()
    )
    recovered_job.drain()
    assert ids(recovered_job) == "abcde"


def test_ledger_compaction_preserves_output_and_replay_moves_no_folders(spark, place):
    job = make_job(spark, place, ASCENDING_ROWS, size=1)
    job.drain()
    job.move_to(Position(0))
    original_output = collect_multiset(job.delivered())
    for name in ("once", "twice"):
        retention.compact_ledger(job.ledger, place / name, 1, datetime.max)
        job = replace(job, ledger=Ledger(place / name / "kept"))
    assert (
        job.ledger.commits().count() == 1
        and collect_multiset(job.delivered()) == original_output
    )
    assert job.launch().folder == "a_1_7"
    assert (
        job.ledger.last("a").peak == 5 and not (job.sink.root / "_set_aside").exists()
    )


def test_fleet_launch_is_rejected_when_concurrent_launch_commits_first(spark, place):
    job = make_job(spark, place, ASCENDING_ROWS)

    def launch_concurrently(df):
        job.launch()
        return df

    with pytest.raises(StaleOffsetError):
        launch_fleet(job, transform=launch_concurrently)
    assert launch_fleet(job).previous_offset == 2
    assert ids(job) == "abcd"


def test_stale_commit_after_batch_commit_is_rolled_back(spark, place):
    job = make_job(spark, place, ASCENDING_ROWS)
    launch_fleet(job)
    with pytest.raises(StaleOffsetError):
        job.ledger.commit("a", None, Position(1))
    assert collect_tuples(job.ledger.commits(), "run_seq", "offset_value") == [(1, 2)]


def test_batch_append_is_rejected_when_concurrent_commit_claims_run_seq(
    spark, place, monkeypatch
):
    ledger = Ledger(place)
    original_move_to = Location.move_to

    def commit_before_move(staging_dir, target):
        monkeypatch.undo()
        Ledger(place).commit("a", None, Position(1))
        original_move_to(staging_dir, target)

    monkeypatch.setattr(Location, "move_to", commit_before_move)
    with pytest.raises(StaleOffsetError):
        ledger.append(
            create_df(
                spark,
                [("a", 1, 2)],
                "job_id string, run_seq bigint, offset_value bigint",
            ),
            1,
        )
    assert collect_tuples(ledger.commits(), "offset_value") == [(1,)]


def test_transform_failure_is_isolated_to_its_job(spark, place):
    def fail_on_second_feed(table):
        if table["feed_id"][0].as_py() == 2:
            raise ValueError("no good")
        return table

    ledger = Ledger(place / "ledger")
    records_df = create_df(spark, [*ASCENDING_ROWS, (2, "z", 1)], RECORDS_SCHEMA)
    transform = per_job(fail_on_second_feed, "id string")
    outcomes_df = launch_all(
        create_settings_df(spark, "a", "b"),
        records_df,
        ledger,
        place / "out",
        transform,
    )
    assert set(collect_tuples(outcomes_df, "job_id", "status", "error")) == {
        ("a", "committed", None),
        ("b", "failed", "ValueError: no good"),
    }
    assert ledger.last("b") is None
    assert set(collect_tuples(ChunkFolders(place / "out").read(ledger.commits()))) == {
        (1, "a_2", "a"),
        (1, "a_2", "b"),
    }


@pytest.mark.parametrize("name", ["error", "ERROR", "row", "_error"])
def test_failed_job_is_not_committed_regardless_of_column_names(spark, place, name):
    def fail_on_second_feed(table):
        if table["feed_id"][0].as_py() == 2:
            raise ValueError("no good")
        return table

    def transform_and_drop_nulls(df):
        return per_job(fail_on_second_feed, f"`{name}` string")(df).dropna()

    ledger = Ledger(place / "ledger")
    records_df = create_df(spark, [*ASCENDING_ROWS, (2, "z", 1)], RECORDS_SCHEMA)
    jobs_df = create_settings_df(spark, "a", "b")
    records_df = records_df.withColumnRenamed("id", name)
    outcomes_df = launch_all(
        jobs_df, records_df, ledger, place / "out", transform_and_drop_nulls
    )
    assert set(collect_tuples(outcomes_df, "job_id", "status", "new_offset")) == {
        ("a", "committed", 2),
        ("b", "failed", None),
    }
    assert set(
        collect_tuples(
            ChunkFolders(place / "out").read(ledger.commits()), "folder", name
        )
    ) == {("a_2", "a"), ("a_2", "b")}


def test_expression_can_fail_job_and_reserved_column_is_rejected(spark, place):
    job = make_job(spark, place, ASCENDING_ROWS)
    outcome = launch_fleet(
        job, transform=lambda df: fail_jobs(df, when(col("id") == "b", "no b")).limit(0)
    )
    assert (outcome.status, outcome.error, job.position()) == ("failed", "no b", None)
    with pytest.raises(SettingsError, match="fleet launch"):
        fail_jobs(job.source(), lit("too early"))
    with pytest.raises(SettingsError, match="Job_ID"):
        launch_fleet(
            replace(job, source=lambda: job.source().withColumn("Job_ID", lit("b")))
        )


def test_bulk_drain_commits_backlog_in_single_batch(spark, place):
    job = make_job(
        spark, place, [(1, f"{i:03}", i // 3) for i in range(90)], size=2, key=("id",)
    )
    drain_in_bulk(job)
    assert (place / "ledger" / "batches").names() == ["1"] and not (
        place / "ledger" / "jobs"
    ).exists()
    assert job.position() == Position(29, ("089",)) and job.delivered().count() == 90


def test_short_time_budget_sizes_chunks_by_elapsed_time(spark, place):
    launches = drain_within_budget(
        make_job(spark, place, ASCENDING_ROWS), 7, clock=count().__next__
    )
    assert [(launch.chunk_size, launch.sized_by) for launch in launches] == [
        (2, "setting"),
        (3, "time"),
    ]


def test_file_ledger_rejects_object_store_path(place):
    s3_location = place / "ledger"
    s3_location.path = "s3a://bucket/ledger"
    with pytest.raises(SettingsError, match="atomically"):
        Ledger(s3_location)


def test_database_ledger_needs_no_rename_and_rejects_stale_commit(
    spark, place, monkeypatch
):
    job = make_job(spark, place, TIED_ROWS, key=("id",))
    job.launch()
    db_ledger = DatabaseLedger(spark, sqlite3.connect(":memory:"))
    db_ledger.adopt(job.ledger, "a")
    migrated_job = replace(job, ledger=db_ledger, sink=UniqueFolders(job.sink.root))
    monkeypatch.delattr(Location, "move_to")
    stale_launch = migrated_job.prepare()
    migrated_job.drain()
    with pytest.raises(StaleOffsetError):
        stale_launch.commit()
    assert ids(migrated_job) == "abcde"


def test_mirror_matches_source_after_drift_repair_and_sync(spark, place):
    source_df = create_df(
        spark,
        [(1, "same", 1), (2, "new name", 2), (3, "missed", None), (4, "pending", 9)],
        RECORDS_SCHEMA,
    )
    mirror_df = create_df(
        spark,
        [(1, "same", 1), (2, "old name", 2), (4, "old", 3), (5, "deleted", 1)],
        RECORDS_SCHEMA,
    )
    job = mirror.bootstrap_mirror(
        "a",
        lambda: source_df,
        mirror_df,
        ["feed_id"],
        "ts",
        place / "table",
        Ledger(place / "ledger"),
    )
    assert mirror.repair_drift(job) == mirror.RepairReport(
        2, removed=1, inserted=1, updated=1
    )
    assert mirror.repair_drift(job).run_seq is None
    job.drain()
    assert collect_multiset(job.delivered(), *source_df.columns) == collect_multiset(
        source_df
    )
