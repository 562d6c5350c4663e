"""Queries that compute each configured job's backlog from its own offset and launch all jobs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet import pending
from tidemark.fleet.launch import catch_up_all, launch_all
from tidemark.fleet.settings import find_settings_problems
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import create_seeded_ledger
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.storage.scratch import create_workspace


def pending_rows_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unprocessed rows for each job."""
    tables = Tables(spark, folder)
    pending_df = pending.get_pending_records(
        tables.jobs_with_offsets(), tables.records("feed_id", *RECORD_COLUMNS)
    )
    return pending_df.select("job_id", "offset_value", *RECORD_COLUMNS)


PENDING_ROWS_SQL = f"""
WITH {sql.PENDING}
SELECT job_id, offset_value, id, first_name, last_name, ts FROM pending
"""


def backlog_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's backlog size and the number of launches needed to catch up."""
    tables = Tables(spark, folder)
    return pending.compute_backlogs(
        tables.jobs_with_offsets(), tables.records("feed_id", "ts")
    ).select(
        "job_id",
        "offset_value",
        "pending_rows",
        "oldest_pending",
        "newest_pending",
        "launches_needed",
    )


BACKLOG_SIZES_SQL = f"""
WITH {sql.PENDING}
SELECT j.job_id, j.offset_value, count(ts) AS pending_rows, min(ts) AS oldest_pending,
       max(ts) AS newest_pending,
       CASE WHEN j.chunk_size >= 1 THEN (count(ts) + j.chunk_size - 1) // j.chunk_size END
           AS launches_needed
FROM jobs j LEFT JOIN pending p USING (job_id)
GROUP BY j.job_id, j.offset_value, j.chunk_size
"""


def approx_pending_people(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct people in each job's backlog, to size the downstream merge."""
    tables = Tables(spark, folder)
    records = tables.records("feed_id", "id", "ts")
    counts_df = pending.count_pending_distinct(
        tables.jobs_with_offsets(), records, "id", "pending_people"
    )
    return counts_df.select("job_id", "pending_rows", "pending_people")


EXACT_PENDING_PEOPLE_SQL = f"""
WITH {sql.PENDING}
SELECT job_id, count(ts) AS pending_rows, count(DISTINCT id) AS pending_people
FROM jobs LEFT JOIN pending USING (job_id) GROUP BY job_id
"""


def next_chunk_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's next chunk, numbered in cursor order and capped at the job's chunk size."""
    tables = Tables(spark, folder)
    records = tables.records("feed_id", *RECORD_COLUMNS)
    tie_break = ("id", "first_name", "last_name")
    return pending.get_next_chunks(tables.jobs_with_offsets(), records, tie_break).drop(
        "feed_id"
    )


NEXT_CHUNKS_SQL = f"""
WITH {sql.PENDING}
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY ts, {sql.NAME_SORT_ORDER}) AS place,
       id, first_name, last_name, ts
FROM pending QUALIFY place <= chunk_size
"""


def catch_up_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the launches each job needs to catch up, with offsets and row counts. Nothing is written."""
    tables = Tables(spark, folder)
    return pending.plan_catch_up_chunks(
        tables.jobs_with_offsets(), tables.records("feed_id", "ts")
    )


_CATCH_UP_CTES = f"""{sql.PENDING},
places AS MATERIALIZED (
    SELECT job_id, offset_value, chunk_size, ts,
           row_number() OVER (PARTITION BY job_id ORDER BY ts) AS place,
           count(*) OVER (PARTITION BY job_id ORDER BY ts) AS tie_end,
           count(*) OVER (PARTITION BY job_id) AS total
    FROM pending WHERE chunk_size >= 1
),
chunks AS (
    SELECT job_id, 1::BIGINT AS chunk_no, offset_value AS previous_offset, ts AS new_offset,
           tie_end AS rows_in, tie_end, total, chunk_size
    FROM places WHERE place = least(chunk_size, total)
    UNION ALL
    SELECT c.job_id, c.chunk_no + 1, c.new_offset, p.ts, p.tie_end - c.tie_end, p.tie_end,
           c.total, c.chunk_size
    FROM chunks c
    JOIN places p ON p.job_id = c.job_id AND p.place = least(c.tie_end + c.chunk_size, c.total)
    WHERE c.tie_end < c.total
)"""

CATCH_UP_CHUNKS_SQL = f"""
WITH RECURSIVE {_CATCH_UP_CTES}
SELECT job_id, chunk_no, previous_offset, new_offset, rows_in FROM chunks
"""


def launch_all_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Launch each job with valid settings once, write the chunks and commit to a copy of the ledger."""
    tables = Tables(spark, folder)
    records = tables.records("feed_id", *RECORD_COLUMNS)
    output_dir = create_workspace(spark, "chunks")
    return launch_all(
        tables["extract_jobs"], records, create_seeded_ledger(tables), output_dir
    ).drop("error")


_RUNNABLE_PREDICATE = (
    "source_type IN ('csv', 'mysql') AND cursor_column <> '' AND chunk_size >= 1"
)

FLEET_LAUNCH_SQL = f"""
WITH {sql.PENDING},
chunks AS (
    SELECT job_id, max(ts) AS new_offset, count(*) AS rows_in
    FROM (SELECT * FROM pending QUALIFY rank() OVER (PARTITION BY job_id ORDER BY ts) <= chunk_size)
    GROUP BY job_id
),
checked AS (SELECT *, coalesce({_RUNNABLE_PREDICATE}, false) AS runnable FROM jobs)
SELECT j.job_id,
       CASE WHEN NOT runnable THEN 'rejected' WHEN rows_in IS NULL THEN 'empty' ELSE 'committed' END
           AS status,
       offset_value AS previous_offset, coalesce(new_offset, offset_value) AS new_offset,
       coalesce(rows_in, 0) AS rows_in,
       CASE WHEN rows_in IS NOT NULL THEN coalesce(run_seq, 0) + 1 END AS run_seq
FROM checked j LEFT JOIN chunks c ON c.job_id = j.job_id AND runnable
"""


def catch_up_all_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full backlog of each job with valid settings and return one row per new commit."""
    tables = Tables(spark, folder)
    records = tables.records("feed_id", *RECORD_COLUMNS)
    output_dir = create_workspace(spark, "chunks")
    return catch_up_all(
        tables["extract_jobs"], records, create_seeded_ledger(tables), output_dir
    )


CATCH_UP_COMMITS_SQL = f"""
WITH RECURSIVE {_CATCH_UP_CTES},
commits AS (
    SELECT job_id, coalesce(run_seq, 0) + chunk_no AS run_seq, new_offset, rows_in,
           job_id || '_' || new_offset AS plain
    FROM chunks JOIN (SELECT job_id, run_seq FROM jobs WHERE {_RUNNABLE_PREDICATE}) USING (job_id)
)
SELECT job_id, run_seq, new_offset, rows_in,
       if(plain IN (SELECT output_path FROM offset_commits), plain || '_' || run_seq, plain) AS output_path
FROM commits
"""


def job_settings_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each job's settings and report whether each problem blocks the job from launching."""
    tables = Tables(spark, folder)
    return find_settings_problems(tables["extract_jobs"], tables["feed_rows"])


SETTINGS_PROBLEMS_SQL = """
SELECT job_id, 'unknown_source_type' AS problem, true AS blocks FROM extract_jobs
WHERE source_type IS NULL OR source_type NOT IN ('csv', 'mysql')
UNION ALL SELECT job_id, 'no_cursor_column', true FROM extract_jobs WHERE coalesce(cursor_column, '') = ''
UNION ALL SELECT job_id, 'bad_chunk_size', true FROM extract_jobs WHERE coalesce(chunk_size, 0) < 1
UNION ALL SELECT job_id, 'no_path', false FROM extract_jobs
WHERE source_type = 'csv' AND coalesce(source_path, '') = ''
UNION ALL SELECT job_id, 'bad_header_option', false FROM extract_jobs
WHERE source_type = 'csv' AND header_option NOT IN ('true', 'false')
UNION ALL SELECT job_id, 'no_feed', false FROM extract_jobs WHERE feed_id IS NULL
UNION ALL SELECT job_id, 'empty_feed', false FROM extract_jobs ANTI JOIN feed_rows USING (feed_id)
WHERE feed_id IS NOT NULL
"""
