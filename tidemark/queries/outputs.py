"""Queries that reconcile the output of previous launches against the ledger and source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.fleet import delivery, outputs
from tidemark.fleet.loader import ChunkLoader
from tidemark.queries import shared_sql as sql
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.storage.scratch import create_workspace


def committed_output_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read only committed output, including each folder referenced by the ledger once."""
    tables = Tables(spark, folder)
    committed_df = outputs.get_committed_rows(
        tables["offset_commits"], tables["chunk_outputs"]
    )
    return committed_df.select("job_id", "run_seq", "output_path", *RECORD_COLUMNS)


COMMITTED_ROWS_SQL = f"""
WITH {sql.COMMITTED}
SELECT job_id, run_seq, output_path, id, first_name, last_name, ts FROM committed
"""


def output_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned, missing and partially written output folders."""
    tables = Tables(spark, folder)
    return outputs.audit_folders(tables["offset_commits"], tables["chunk_outputs"])


FOLDER_STATUS_SQL = """
WITH named AS (
    SELECT output_path, max(rows_in) AS rows_expected, max(offset_value) AS offset_value
    FROM offset_commits WHERE output_path IS NOT NULL GROUP BY ALL
),
found AS (SELECT output_path, count(*) AS n, max(ts) AS max_ts FROM chunk_outputs GROUP BY ALL)
SELECT output_path, rows_expected, offset_value, coalesce(n, 0) AS rows_found, max_ts,
       CASE WHEN offset_value IS NULL THEN 'orphan' WHEN n IS NULL THEN 'missing'
            WHEN rows_expected <> n THEN 'count_differs'
            WHEN max_ts <> offset_value THEN 'offset_differs' ELSE 'ok' END AS verdict
FROM named FULL JOIN found USING (output_path)
"""


def output_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact small output folders into a single table, deduplicating records per job."""
    tables = Tables(spark, folder)
    target_dir = create_workspace(spark, "compacted")
    return outputs.compact_outputs(
        tables["offset_commits"], tables["chunk_outputs"], RECORD_COLUMNS, target_dir
    )


DISTINCT_OUTPUT_SQL = f"""
WITH {sql.COMMITTED}
SELECT job_id, id, first_name, last_name, ts, min(run_seq) AS first_run_seq,
       max(run_seq) AS last_run_seq, count(DISTINCT output_path) AS folders, count(*) AS copies
FROM committed GROUP BY ALL
"""


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether all records up to each job's offset were delivered exactly once and unmodified."""
    return delivery.reconcile(*_load_delivery_tables(spark, folder), RECORD_COLUMNS)


_EXPECTED_RECORDS = f"""{sql.RECORDS}, {sql.OFFSETS}, {sql.COMMITTED},
due AS (
    SELECT job_id, id, first_name, last_name, ts, arrived_at
    FROM jobs JOIN records USING (feed_id) WHERE ts <= offset_value
),
due_records AS (SELECT * EXCLUDE (arrived_at) FROM due),
delivered AS (SELECT job_id, id, first_name, last_name, ts FROM committed)"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH {_EXPECTED_RECORDS},
missing AS (SELECT * FROM due_records EXCEPT ALL SELECT * FROM delivered),
surplus AS (SELECT * FROM delivered EXCEPT ALL SELECT * FROM due_records)
SELECT job_id,
       (SELECT count(*) FROM due t WHERE t.job_id = j.job_id) AS due_rows,
       (SELECT count(*) FROM delivered t WHERE t.job_id = j.job_id) AS delivered_rows,
       (SELECT count(*) FROM missing t WHERE t.job_id = j.job_id) AS missing_rows,
       (SELECT count(*) FROM surplus t WHERE t.job_id = j.job_id) AS surplus_rows
FROM extract_jobs j
"""


def backfill_undelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill records at or below each job's offset that are missing from its output."""
    return delivery.backfill(
        *_load_delivery_tables(spark, folder),
        RECORD_COLUMNS,
        create_workspace(spark, "backfill"),
    )


UNDELIVERED_RECORDS_SQL = f"""
WITH {_EXPECTED_RECORDS}
SELECT job_id, id, first_name, last_name, ts, min(arrived_at) AS first_arrived_at
FROM due d
WHERE NOT EXISTS (
    SELECT 1 FROM delivered o
    WHERE o.job_id = d.job_id AND o.ts = d.ts AND o.id IS NOT DISTINCT FROM d.id
      AND o.first_name IS NOT DISTINCT FROM d.first_name
      AND o.last_name IS NOT DISTINCT FROM d.last_name
)
GROUP BY ALL
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving rows whose cursor was at or below the job's offset at arrival time."""
    jobs, commits, records, _ = _load_delivery_tables(spark, folder)
    late_df = delivery.find_late_records(jobs, commits, records)
    return late_df.select("job_id", *RECORD_COLUMNS, "arrived_at", "offset_value")


LATE_ROWS_SQL = f"""
WITH {sql.RECORDS},
numbered AS (SELECT *, row_number() OVER () AS row_id FROM records)
SELECT job_id, id, first_name, last_name, ts, arrived_at, offset_value
FROM extract_jobs JOIN numbered USING (feed_id) JOIN offset_commits USING (job_id)
WHERE committed_at < arrived_at
QUALIFY row_number() OVER (PARTITION BY job_id, row_id ORDER BY {sql.NEWEST_COMMIT_FIRST}) = 1
    AND ts <= offset_value
"""


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each job's latency from record arrival to commit."""
    return delivery.compute_delivery_latency(
        *_load_delivery_tables(spark, folder), ("id", "ts")
    )


LATENCY_PERCENTILES_SQL = f"""
WITH {sql.RECORDS}, {sql.COMMITTED},
arrivals AS (SELECT feed_id, id, ts, min(arrived_at) AS arrived_at FROM records GROUP BY ALL),
deliveries AS (SELECT job_id, id, ts, min(committed_at) AS committed_at FROM committed GROUP BY ALL),
waits AS (
    SELECT job_id, greatest(epoch_us(committed_at) - epoch_us(arrived_at), 0) // 1000000 AS wait
    FROM deliveries d JOIN extract_jobs j USING (job_id)
    JOIN arrivals a ON a.feed_id = j.feed_id AND a.ts = d.ts AND a.id IS NOT DISTINCT FROM d.id
)
SELECT job_id, count(*) AS records, list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait,
       list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_wait, max(wait) AS max_wait
FROM waits GROUP BY job_id
"""


def _load_delivery_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    tables = Tables(spark, folder)
    return (
        tables["extract_jobs"],
        tables["offset_commits"],
        tables.records(),
        tables["chunk_outputs"],
    )


def load_committed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Load all jobs' chunks in three runs as the ledger grows, interrupting and retrying the second run."""
    tables = Tables(spark, folder)
    loader = ChunkLoader(create_workspace(spark, "target"))
    commits = tables["offset_commits"]
    chunk_outputs = tables["chunk_outputs"]
    loader.run(commits.where(col("run_seq") <= 2), chunk_outputs)
    loader.load(commits.where(col("run_seq") <= 5), chunk_outputs)
    loader.run(commits.where(col("run_seq") <= 5), chunk_outputs)
    loader.run(commits, chunk_outputs)
    return loader.read().select("job_id", "run_seq", *RECORD_COLUMNS)


LOADED_ROWS_SQL = """
WITH spans AS (
    SELECT *, lag(offset_value) OVER job AS above,
           min(offset_value) OVER (job ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS through
    FROM (SELECT DISTINCT job_id, run_seq, committed_at, offset_value, output_path FROM offset_commits)
    WINDOW job AS (PARTITION BY job_id ORDER BY run_seq, committed_at, offset_value, output_path NULLS FIRST)
)
SELECT job_id, run_seq, id, first_name, last_name, ts FROM spans JOIN chunk_outputs USING (output_path)
WHERE ts <= through AND coalesce(ts > above, true)
"""
