"""Queries that launch a single job repeatedly to resume, drain, replay and recover from failures."""

from __future__ import annotations

import sqlite3
from contextlib import closing, suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit

from tidemark.functions.columns import create_local_df
from tidemark.functions.positions import Order, Position
from tidemark.functions.times import EPOCH, datetime_to_micros, timestamp_ntz_lit
from tidemark.operators.chunking import pending_rows
from tidemark.operators.joins import lookup_join
from tidemark.plans.backlog import drain_in_bulk
from tidemark.plans.budget import drain_within_budget
from tidemark.plans.drills import (
    DrillFault,
    failing_before_commit,
    run_failure_drill,
    run_overlap_drill,
)
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import (
    csv_folders,
    create_feed_job,
    create_job,
    create_people_job,
    compute_chunk_size,
)
from tidemark.queries.tables import Tables
from tidemark.sinks.folders import UniqueFolders
from tidemark.storage.database_ledger import DatabaseLedger
from tidemark.storage.scratch import create_workspace


def resume_from_saved_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Run three launches of a tenth of the feed rows each, then read back the CSV output.

    The ledger and the output folders are the only state shared between launches.
    """
    job = create_feed_job(Tables(spark, folder), parts=10, sink=csv_folders)
    for _ in range(3):
        job.launch()
    return job.delivered()


FIRST_THREE_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(10)}
SELECT run_seq, 'job123_' || new_offset AS folder, feed_id, id, first_name, last_name, ts
FROM chunked WHERE run_seq <= 3
"""


def drain_until_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Launch until the job has caught up and return one row per launch, including the final empty one."""
    reports = create_feed_job(Tables(spark, folder), parts=5, sink=csv_folders).drain()
    rows = [
        (
            launch_no,
            report.status,
            report.previous_offset,
            report.new_offset,
            report.rows_in,
            report.folder,
        )
        for launch_no, report in enumerate(reports, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "launch_no bigint, status string, previous_offset bigint, new_offset bigint, "
        "rows_in bigint, folder string",
    )


DRAIN_LAUNCHES_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(5)}
SELECT run_seq AS launch_no, 'committed' AS status, previous_offset, new_offset, rows_in,
       'job123_' || new_offset AS folder
FROM chunks
UNION ALL
SELECT count(*) + 1, 'empty', max(new_offset), max(new_offset), 0, NULL FROM chunks
"""


def rewind_and_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Launch twice, rewind to the first offset, and replay the second chunk into a new folder."""
    job = create_feed_job(Tables(spark, folder), parts=4)
    first_report = job.launch()
    job.launch()
    if first_report.position is not None:
        job.move_to(first_report.position)
    job.launch()
    return job.delivered()


REPLAYED_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(4)}
SELECT run_seq, 'job123_' || new_offset AS folder, feed_id, id, first_name, last_name, ts
FROM chunked WHERE run_seq <= 2
UNION ALL
SELECT 4, 'job123_' || new_offset || '_4', feed_id, id, first_name, last_name, ts
FROM chunked WHERE run_seq = 2
"""


def retry_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Inject transform, write and pre-commit failures. Each row is still delivered exactly once."""
    job = create_people_job(Tables(spark, folder), parts=4)
    run_failure_drill(job)
    return job.delivered().drop("folder")


PEOPLE_IN_FOUR_CHUNKS_SQL = f"""
WITH {sql.keyed_chunks("db_people", "updated_at", "person_id", 4)}
SELECT run_seq, person_id, first_name, last_name, updated_at FROM chunked
"""


def competing_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap launches 'a' and 'b' so that 'b' hits a commit conflict, then resume with launch 'c'."""
    tables = Tables(spark, folder)
    job = create_feed_job(tables, parts=4)
    large_chunk_job = replace(
        job, chunk_size=compute_chunk_size(tables.records().count(), 2)
    )
    rows = [
        (name, status, report.previous_offset, saved and saved.offset, report.run_seq)
        for names, concurrent_jobs in (
            (["a", "b"], [job, large_chunk_job]),
            (["c"], [job]),
        )
        for name, (status, report, saved) in zip(
            names, run_overlap_drill(concurrent_jobs)
        )
    ]
    launches_df = create_local_df(
        spark,
        rows,
        "launch_name string, status string, previous_offset bigint, saved_offset bigint, seq bigint",
    )
    delivered_counts_df = job.delivered().groupBy("run_seq").count()
    is_own_commit = (col("seq") == col("run_seq")) & (col("status") == "committed")
    return launches_df.join(delivered_counts_df, is_own_commit, "left").select(
        *launches_df.drop("seq").columns,
        coalesce("count", lit(0)).alias("rows_delivered"),
    )


CONCURRENT_LAUNCHES_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(4)},
ends AS (
    SELECT max(new_offset) FILTER (run_seq = 1) AS first_offset,
           max(new_offset) FILTER (run_seq <= 2) AS second_offset,
           coalesce(max(rows_in) FILTER (run_seq = 1), 0) AS first_rows,
           coalesce(max(rows_in) FILTER (run_seq = 2), 0) AS second_rows
    FROM chunks
)
SELECT 'a' AS launch_name, if(first_rows > 0, 'committed', 'empty') AS status,
       NULL::BIGINT AS previous_offset, first_offset AS saved_offset, first_rows AS rows_delivered
FROM ends
UNION ALL SELECT 'b', if(first_rows > 0, 'refused', 'empty'), NULL, first_offset, 0 FROM ends
UNION ALL
SELECT 'c', if(second_rows > 0, 'committed', 'empty'), first_offset, second_offset, second_rows
FROM ends
"""


def backlog_drain_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the `db_people` rows updated since January 10 in twenty chunks and commits, sorting once."""
    job = create_people_job(Tables(spark, folder), parts=20)
    start_position = job.move_to(
        Position(datetime_to_micros(datetime(2024, 1, 10)))
    ).position
    backlog_count = pending_rows(job.typed_source(), job.order, start_position).count()
    chunks_df = drain_in_bulk(
        replace(job, chunk_size=compute_chunk_size(backlog_count, 20))
    )
    if job.launch().status != "empty":
        raise RuntimeError("the source grew while its backlog was drained")
    bound_columns = [
        col(bound)[name].alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in job.order.columns
    ]
    return chunks_df.select("chunk_no", "rows_in", *bound_columns)


BACKLOG_CHUNK_BOUNDS_SQL = f"""
WITH backlog AS (SELECT * FROM db_people WHERE updated_at > TIMESTAMP '2024-01-10'),
{sql.keyed_chunks("backlog", "updated_at", "person_id", 20)}
SELECT run_seq AS chunk_no, count(*) AS rows_in, min(updated_at) AS first_updated_at,
       first(person_id ORDER BY updated_at, person_id) AS first_person_id,
       max(updated_at) AS last_updated_at,
       last(person_id ORDER BY updated_at, person_id) AS last_person_id
FROM chunked GROUP BY run_seq
"""


def id_cursor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the embeddings table using its integer key as the cursor. The job is schema-agnostic."""
    job = create_job(
        lambda: Tables(spark, folder)["embeddings"], Order("vec_id"), parts=3
    )
    job.drain()
    offsets_df = job.ledger.commits().select(
        "run_seq", col("offset_value").alias("new_offset")
    )
    return (
        job.delivered()
        .join(offsets_df, "run_seq")
        .select("run_seq", "new_offset", "vec_id", "embedding", "label")
    )


VECTORS_IN_THREE_CHUNKS_SQL = f"""
WITH {sql.keyed_chunks("embeddings", "vec_id", "vec_id", 3)}
SELECT run_seq, max(vec_id) OVER (PARTITION BY run_seq) AS new_offset, vec_id, embedding, label
FROM chunked
"""


def time_budget_runs(
    spark: SparkSession, folder: str, slot_seconds: float = 10.0
) -> DataFrame:
    """Drain the feeds within a time budget, adapting the chunk size to launch duration.

    The first chunk is a twentieth of the rows. Returns one row per launch with its chunk size, sizing
    reason, duration and remaining rows. The last row has the stop reason: 'caught_up' or 'slot_was_used'.
    """
    tables = Tables(spark, folder)
    rows_left = tables.records().count()
    launches = drain_within_budget(create_feed_job(tables, parts=20), slot_seconds)
    rows = []
    for launch_no, launch in enumerate(launches, 1):
        report = launch.report
        rows_left -= report.rows_in
        stop_reason = (
            None
            if launch_no < len(launches)
            else "slot_was_used" if rows_left else "caught_up"
        )
        sizing = launch.chunk_size, launch.sized_by, launch.seconds
        rows.append(
            (
                launch_no,
                report.status,
                *sizing,
                report.rows_in,
                report.new_offset,
                rows_left,
                stop_reason,
            )
        )
    return create_local_df(
        spark,
        rows,
        "launch_no bigint, status string, chunk_size bigint, sized_by string, seconds double, "
        "rows_in bigint, new_offset bigint, rows_left bigint, stopped_because string",
    )


def separate_offset_store_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a job's commits to a database after its first launch, then drain it without file renames.

    The first launch after the migration fails between write and commit. The database is in-memory
    and lasts only for this run; a scheduled job would connect to a persistent one.
    """
    job = create_people_job(Tables(spark, folder), parts=4)
    job.launch()
    with closing(sqlite3.connect(":memory:")) as connection:
        db_ledger = DatabaseLedger(
            spark, connection, root=create_workspace(spark, "offsets")
        )
        db_ledger.adopt(job.ledger, job.job_id)
        job = replace(job, ledger=db_ledger, sink=UniqueFolders(job.sink.root))
        with suppress(DrillFault):
            failing_before_commit(job).launch()
        job.drain()
        delivered_df = job.delivered()
        commits_df = db_ledger.commits()
    positions_df = commits_df.select(
        "run_seq",
        (
            timestamp_ntz_lit(EPOCH)
            + col("offset_value") * lit(timedelta(microseconds=1))
        ).alias("saved_updated_at"),
        from_json("offset_key", "array<string>")[0]
        .cast("long")
        .alias("saved_person_id"),
    )
    return lookup_join(delivered_df.drop("folder"), positions_df, ["run_seq"])


PEOPLE_WITH_POSITIONS_SQL = f"""
WITH {sql.keyed_chunks("db_people", "updated_at", "person_id", 4)}
SELECT run_seq, person_id, first_name, last_name, updated_at,
       first(updated_at) OVER chunk AS saved_updated_at, first(person_id) OVER chunk AS saved_person_id
FROM chunked WINDOW chunk AS (PARTITION BY run_seq ORDER BY updated_at DESC, person_id DESC)
"""
