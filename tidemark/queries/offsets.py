"""Queries that look up, audit, reset and compact job offsets. Changes are written to a copy of the ledger."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.fleet import repairs, retention
from tidemark.fleet.launch import catch_up_all, launch_all
from tidemark.fleet.offsets import get_all_offsets
from tidemark.fleet.settings import has_chunk_size
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import create_seeded_ledger
from tidemark.queries.tables import NOW, RECORD_COLUMNS, Tables
from tidemark.reports.ledger import audit_commits
from tidemark.storage.database_ledger import DatabaseLedger
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import create_workspace


def offset_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's latest committed offset, or null if it has no commits."""
    tables = Tables(spark, folder)
    return get_all_offsets(tables["extract_jobs"], tables["offset_commits"]).select(
        "job_id", "offset_value", "run_seq", "committed_at", "configured"
    )


CURRENT_OFFSETS_SQL = f"""
WITH {sql.OFFSETS}
SELECT coalesce(j.job_id, c.job_id) AS job_id, offset_value, run_seq, committed_at,
       j.job_id IS NOT NULL AS configured
FROM extract_jobs j FULL JOIN last_commits c ON j.job_id = c.job_id
"""


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag offset rewinds, concurrent writers, missing commits and out-of-order commit timestamps."""
    return audit_commits(Tables(spark, folder)["offset_commits"])


COMMIT_FLAGS_SQL = """
SELECT job_id, run_seq, committed_at, offset_value, lag(offset_value) OVER job AS previous_offset,
       coalesce(offset_value < lag(offset_value) OVER job, false) AS is_rewind,
       count(*) OVER (PARTITION BY job_id, run_seq) > 1 AS has_rival,
       run_seq - coalesce(lag(run_seq) OVER job, 0) > 1 AS after_gap,
       coalesce(committed_at < lag(committed_at) OVER job, false) AS clock_back
FROM (SELECT DISTINCT job_id, run_seq, committed_at, offset_value FROM offset_commits)
WINDOW job AS (PARTITION BY job_id ORDER BY run_seq, committed_at, offset_value)
"""


def rewind_jobs_to_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rewind each job to its last offset committed before March, e.g. to recover from a bad release."""
    return repairs.rewind_to_time(
        create_seeded_ledger(Tables(spark, folder)), datetime(2024, 3, 1)
    )


REWOUND_OFFSETS_SQL = f"""
WITH {sql.OFFSETS},
earlier AS (
    SELECT job_id, first(offset_value ORDER BY {sql.NEWEST_COMMIT_FIRST}) AS earlier_offset
    FROM offset_commits WHERE committed_at < TIMESTAMP '2024-03-01' GROUP BY job_id
)
SELECT job_id, offset_value AS previous_offset,
       CASE WHEN earlier_offset IS NULL THEN 'no_history'
            WHEN earlier_offset = offset_value THEN 'unchanged' ELSE 'rewound' END AS status,
       coalesce(earlier_offset, offset_value) AS new_offset,
       run_seq + if(status = 'rewound', 1, 0) AS run_seq
FROM last_commits LEFT JOIN earlier USING (job_id)
"""


def start_new_jobs_at_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize jobs that have never run at their feed's latest cursor, skipping historical rows."""
    tables = Tables(spark, folder)
    records = tables.records("feed_id", "ts")
    return repairs.start_at_latest(
        tables["extract_jobs"], records, create_seeded_ledger(tables), NOW
    )


STARTING_OFFSETS_SQL = f"""
WITH {sql.RECORDS}, {sql.OFFSETS}
SELECT job_id, max(ts) FILTER (ts <= {NOW}) AS new_offset,
       count(*) FILTER (ts <= {NOW}) AS rows_skipped, count(*) FILTER (ts > {NOW}) AS rows_pending
FROM jobs LEFT JOIN records USING (feed_id) WHERE offset_value IS NULL GROUP BY job_id
"""


def future_offset_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Reset offsets that a bad cursor value advanced into the future, and quarantine the future-dated rows."""
    tables = Tables(spark, folder)
    return repairs.repair_future_offsets(
        tables["extract_jobs"],
        tables.records(),
        create_seeded_ledger(tables),
        NOW,
        create_workspace(spark, "quarantine"),
    )


REPAIRED_OFFSETS_SQL = f"""
WITH {sql.RECORDS}, {sql.OFFSETS},
sound AS (
    SELECT job_id, first(offset_value ORDER BY {sql.NEWEST_COMMIT_FIRST}) AS repaired_offset
    FROM offset_commits WHERE offset_value <= {NOW} GROUP BY job_id
)
SELECT job_id, offset_value AS bad_offset, repaired_offset,
       count(*) FILTER (ts <= {NOW} AND coalesce(ts > repaired_offset, true)) AS hidden_rows,
       count(*) FILTER (ts > {NOW}) AS future_rows
FROM jobs LEFT JOIN sound USING (job_id) LEFT JOIN records USING (feed_id)
WHERE offset_value > {NOW} GROUP BY ALL
"""


def recover_offsets_from_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ledger using only the output folders, e.g. after the original ledger is lost."""
    tables = Tables(spark, folder)
    ledger = Ledger(create_workspace(spark, "ledger"))
    return repairs.recover_from_folders(
        tables["extract_jobs"], tables["chunk_outputs"], ledger, NOW
    )


RECOVERED_OFFSETS_SQL = f"""
WITH ends AS (SELECT output_path, min(ts) AS first_ts, max(ts) AS ts FROM chunk_outputs GROUP BY ALL),
owned AS (
    SELECT *, regexp_extract(output_path[length(job_id) + 2:], '^(-?[0-9]+)(_[0-9]+)?$', 1) AS named
    FROM extract_jobs JOIN ends ON starts_with(output_path, job_id || '_')
    WHERE TRY_CAST(named AS BIGINT) <= {NOW}
),
whole AS (
    SELECT *, lag(ts) OVER (PARTITION BY job_id ORDER BY ts, length(output_path), output_path) AS before
    FROM owned WHERE named = ts::VARCHAR
)
SELECT job_id, max(ts) AS new_offset, count(ts) AS folders,
       CASE WHEN job_id IN (SELECT job_id FROM owned ANTI JOIN whole USING (output_path))
            THEN 'incomplete_folder' WHEN bool_or(first_ts <= before) THEN 'overlapping_folders' END AS doubt
FROM (SELECT job_id FROM extract_jobs) LEFT JOIN whole USING (job_id) GROUP BY job_id
"""


def ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Archive old commits, retaining each job's last three sequence numbers and all commits since March 15."""
    commits = Tables(spark, folder)["offset_commits"]
    return retention.compact_ledger(
        commits, create_workspace(spark, "compacted"), 3, datetime(2024, 3, 15)
    )


COMPACTED_LEDGER_SQL = """
SELECT *, if(dense_rank() OVER (PARTITION BY job_id ORDER BY run_seq DESC) <= 3
             OR committed_at >= TIMESTAMP '2024-03-15', 'kept', 'archived') AS location
FROM (SELECT DISTINCT * FROM offset_commits)
"""


def source_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows at or below the offset of every job on their feed, so launches scan less data."""
    tables = Tables(spark, folder)
    return retention.archive_processed_rows(
        tables.jobs_with_offsets(),
        tables["feed_rows"],
        "ts_text",
        create_workspace(spark, "retained"),
    )


RETAINED_ROWS_SQL = f"""
WITH {sql.RECORDS}, {sql.OFFSETS},
safe AS (
    SELECT feed_id, min(offset_value) AS safe_offset FROM jobs
    GROUP BY feed_id HAVING bool_and(offset_value IS NOT NULL)
)
SELECT feed_id, safe_offset, count(*) FILTER (ts <= safe_offset) AS archived_rows,
       count(*) - archived_rows AS kept_rows
FROM parsed LEFT JOIN safe USING (feed_id) GROUP BY feed_id, safe_offset
"""


def move_fleet_to_offset_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate all commits to a separate offset store, then use it to repair, launch and drain all jobs.

    Each phase appends one batch, committed by a database insert rather than a file rename. The database is
    in-memory and lasts only for this run. Returns the new commits with their `phase`.
    """
    tables = Tables(spark, folder)
    output_dir = create_workspace(spark, "chunks")
    jobs = tables["extract_jobs"]
    records = tables.records("feed_id", *RECORD_COLUMNS)
    eligible_df = records.where(col("ts") <= NOW)
    with closing(sqlite3.connect(":memory:")) as connection:
        ledger = DatabaseLedger(
            spark, connection, root=create_workspace(spark, "offsets")
        )
        ledger.append(tables["offset_commits"], ledger.next_batch())
        phases = {
            "repair": partial(
                repairs.repair_future_offsets, jobs, records, ledger, NOW
            ),
            "launch": partial(
                launch_all,
                jobs,
                eligible_df,
                ledger,
                output_dir,
                is_sound=has_chunk_size(),
            ),
            "drain": partial(
                catch_up_all,
                jobs,
                eligible_df,
                ledger,
                output_dir,
                is_sound=has_chunk_size(),
            ),
        }
        phase_commits = []
        for phase, run_phase in phases.items():
            batch = ledger.next_batch()
            run_phase()
            phase_commits.append(ledger.batch(batch).withColumn("phase", lit(phase)))
    return reduce(DataFrame.union, phase_commits).select(
        "job_id", "run_seq", "phase", "offset_value", "rows_in"
    )


COMMITS_BY_PHASE_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.OFFSETS},
sound AS (
    SELECT job_id, arg_max(offset_value, (run_seq, committed_at, offset_value)) AS sound_offset
    FROM offset_commits WHERE offset_value <= {NOW} GROUP BY job_id
),
starts AS (
    SELECT job_id, feed_id, chunk_size,
           coalesce(offset_value > {NOW} AND sound_offset IS NOT NULL, false) AS repaired,
           coalesce(run_seq, 0) + repaired::INT AS last_run, if(repaired, sound_offset, offset_value) AS start
    FROM jobs LEFT JOIN sound USING (job_id)
),
places AS MATERIALIZED (
    SELECT job_id, ts, row_number() OVER backlog AS place, count(*) OVER backlog AS tie_end,
           count(*) OVER (PARTITION BY job_id) AS total, chunk_size, last_run
    FROM starts JOIN records USING (feed_id)
    WHERE chunk_size >= 1 AND ts <= {NOW} AND coalesce(ts > start, true)
    WINDOW backlog AS (PARTITION BY job_id ORDER BY ts)
),
chunks AS (
    SELECT *, last_run + 1 AS run_seq, tie_end AS rows_in FROM places WHERE place = least(chunk_size, total)
    UNION ALL
    SELECT p.*, c.run_seq + 1, p.tie_end - c.tie_end
    FROM chunks c JOIN places p ON p.job_id = c.job_id AND p.place = least(c.tie_end + c.chunk_size, c.total)
    WHERE c.tie_end < c.total
)
SELECT job_id, last_run AS run_seq, 'repair' AS phase, start AS offset_value, NULL::BIGINT AS rows_in
FROM starts WHERE repaired
UNION ALL
SELECT job_id, run_seq, if(run_seq = last_run + 1, 'launch', 'drain'), ts, rows_in FROM chunks
"""
