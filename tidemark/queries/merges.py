"""Jobs that incrementally merge chunks into a target table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tidemark.plans import mirror
from tidemark.plans.drills import drain_with_retry
from tidemark.plans.job import Job
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import (
    JOB_ID,
    PERSON_COLUMNS,
    create_feed_job,
    create_people_job,
    compute_chunk_size,
)
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.sinks.days import DayPartitions
from tidemark.sinks.tables import (
    DailyTotalsSink,
    HistorySink,
    LatestRecordsSink,
    has_key,
)
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import store, create_workspace

log = logging.getLogger(__name__)

PERSON_KEY = ("feed_id", "id")
RECENCY_COLUMNS = ("ts", "arrived_at", "first_name", "last_name")
LATEST_FIRST_SQL = (
    "ts DESC, arrived_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST"
)

# Cursor ties can push a chunk well past its target size; four parts still yield at least three chunks.
_PARTS = 4


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each person's latest record chunk by chunk, replaying one chunk."""
    sink = partial(LatestRecordsSink, key=PERSON_KEY, newest_by=RECENCY_COLUMNS)
    job = create_feed_job(
        Tables(spark, folder),
        _PARTS,
        ("feed_id", *RECORD_COLUMNS, "arrived_at"),
        sink=sink,
    )
    drain_with_retry(job)
    if (
        missing_key_count := job.typed_source()
        .where(col("ts").isNotNull() & ~has_key(PERSON_KEY))
        .count()
    ):
        log.warning("%d rows have no id and are left out", missing_key_count)
    return job.delivered()


LATEST_RECORDS_SQL = f"""
WITH {sql.RECORDS}
SELECT feed_id, id, first_name, last_name, ts, arrived_at FROM records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY {LATEST_FIRST_SQL}) = 1
"""


def incremental_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build an SCD Type 2 history of each person's name, with a validity period per version."""
    sink = partial(
        HistorySink,
        key=PERSON_KEY,
        values=("first_name", "last_name"),
        cursor="ts",
        tie_break=RECENCY_COLUMNS[1:],
    )
    job = create_feed_job(
        Tables(spark, folder),
        _PARTS,
        ("feed_id", *RECORD_COLUMNS, "arrived_at"),
        sink=sink,
    )
    job.drain(read_once=True)
    return job.delivered()


NAME_VERSIONS_SQL = f"""
WITH {sql.RECORDS},
latest AS (
    SELECT * FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, id, ts ORDER BY {LATEST_FIRST_SQL}) = 1
),
changes AS (
    SELECT * FROM latest WINDOW person AS (PARTITION BY feed_id, id ORDER BY ts)
    QUALIFY row_number() OVER person = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER person
         OR last_name IS DISTINCT FROM lag(last_name) OVER person
)
SELECT feed_id, id, row_number() OVER person AS version_no, first_name, last_name, ts AS valid_from,
       lead(ts) OVER person AS valid_to
FROM changes WINDOW person AS (PARTITION BY feed_id, id ORDER BY ts)
"""


def incremental_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate daily totals per feed without double-counting the replayed chunk."""
    sink = partial(DailyTotalsSink, by=("feed_id",), person="id", cursor="ts")
    job = create_feed_job(
        Tables(spark, folder), _PARTS, ("feed_id", "id", "ts"), sink=sink
    )
    drain_with_retry(job)
    return job.delivered()


DAILY_TOTALS_SQL = f"""
WITH {sql.RECORDS}
SELECT feed_id,
       CASE WHEN ts BETWEEN 0 AND 4102444799
            THEN strftime(DATE '1970-01-01' + (ts // 86400)::INT, '%Y-%m-%d') ELSE 'other' END
           AS cursor_day,
       count(*) AS row_count, count(DISTINCT id) AS people, min(ts) AS first_ts, max(ts) AS last_ts
FROM records GROUP BY ALL
"""


def daily_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load people into a table partitioned by update date, replaying the second chunk."""
    job = create_people_job(
        Tables(spark, folder),
        parts=5,
        sink=partial(DayPartitions, day="updated_on"),
        transform=lambda df: df.withColumn(
            "updated_on", col("updated_at").cast("date")
        ),
    )
    drain_with_retry(job)
    return job.delivered().select(*PERSON_COLUMNS, "updated_on", "run_seq")


PEOPLE_BY_DAY_SQL = f"""
WITH {sql.keyed_chunks("db_people", "updated_at", "person_id", 5)}
SELECT person_id, first_name, last_name, updated_at, updated_at::DATE AS updated_on, run_seq
FROM chunked
"""


def mirror_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the people mirror by upserting the rows changed since its high watermark."""
    job = _mirror_job(Tables(spark, folder))
    return mirror.with_sync_action(job, job.drain()[0])


def _mirror_job(tables: Tables) -> Job:
    workspace = create_workspace(tables.spark, "mirror")
    return mirror.bootstrap_mirror(
        JOB_ID,
        lambda: tables["db_people"],
        tables["people_mirror"],
        key=["person_id"],
        cursor="updated_at",
        root=workspace / "table",
        ledger=Ledger(workspace / "ledger"),
    )


_CHANGES_CTE = """
changes AS (
    SELECT person_id, first_name, last_name, updated_at FROM db_people
    WHERE updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM people_mirror)
)"""

SYNCED_MIRROR_SQL = f"""
WITH {_CHANGES_CTE}
SELECT *, if(person_id IN (SELECT person_id FROM people_mirror), 'updated', 'inserted') AS sync_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM people_mirror ANTI JOIN changes USING (person_id)
"""


def mirror_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find drift that incremental sync cannot fix: deletes, missed inserts and updates with no new timestamp."""
    tables = Tables(spark, folder)
    return mirror.detect_drift(
        tables["db_people"], tables["people_mirror"], ["person_id"], "updated_at"
    )


MIRROR_DRIFT_SQL = f"""
WITH {_CHANGES_CTE}
SELECT coalesce(s.person_id, m.person_id) AS person_id,
       CASE WHEN s.person_id IS NULL THEN 'deleted' WHEN m.person_id IS NULL THEN 'missed'
            ELSE 'stale' END AS drift,
       s.updated_at AS source_updated_at, m.updated_at AS mirror_updated_at
FROM db_people s FULL JOIN people_mirror m ON s.person_id = m.person_id
WHERE coalesce(s.person_id, m.person_id) NOT IN (SELECT person_id FROM changes)
  AND (s.person_id IS DISTINCT FROM m.person_id OR s.first_name IS DISTINCT FROM m.first_name
       OR s.last_name IS DISTINCT FROM m.last_name OR s.updated_at IS DISTINCT FROM m.updated_at)
"""


def mirror_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair mirror drift that incremental sync cannot fix and return the action taken for each person."""
    job = _mirror_job(Tables(spark, folder))
    report = mirror.repair_drift(job)
    log.info(
        "removed %d people, inserted %d and updated %d",
        report.removed,
        report.inserted,
        report.updated,
    )
    return mirror.with_sync_action(job, report).withColumnRenamed(
        "sync_action", "repair_action"
    )


REPAIRED_MIRROR_SQL = f"""
WITH {_CHANGES_CTE}
SELECT person_id, first_name, last_name, updated_at, 'kept' AS repair_action
FROM people_mirror SEMI JOIN changes USING (person_id)
UNION ALL
SELECT s.person_id, s.first_name, s.last_name, s.updated_at,
       CASE WHEN m.person_id IS NULL THEN 'inserted'
            WHEN s.first_name IS DISTINCT FROM m.first_name OR s.last_name IS DISTINCT FROM m.last_name
              OR s.updated_at IS DISTINCT FROM m.updated_at THEN 'updated' ELSE 'kept' END
FROM db_people s LEFT JOIN people_mirror m ON s.person_id = m.person_id
WHERE s.person_id NOT IN (SELECT person_id FROM changes)
"""


def change_log_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the people mirror from the CDC log in four chunks aligned to transaction boundaries."""
    tables = Tables(spark, folder)
    workspace = create_workspace(spark, "changes")
    changes = store(
        mirror.committed_changes(tables["db_changes"], tables["db_transactions"])
    )
    job = mirror.bootstrap_cdc_mirror(
        JOB_ID,
        lambda: changes.rows,
        tables["db_people"].select(*PERSON_COLUMNS),
        key=["person_id"],
        chunk_size=compute_chunk_size(changes.count, 4),
        root=workspace / "table",
        ledger=Ledger(workspace / "ledger"),
    )
    drain_with_retry(job)
    return job.delivered().select(
        *PERSON_COLUMNS, "txn_id", nullif("changed_in", lit(0)).alias("run_seq")
    )


CHANGED_PEOPLE_SQL = f"""
WITH RECURSIVE log AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY ended_at, txn_id) AS commit_no
    FROM db_changes JOIN db_transactions USING (txn_id) WHERE outcome = 'committed'
),
{sql.chunks_with_ties("chunks", "log", "commit_no", sql.share(4))},
last_changes AS (
    SELECT l.*, c.run_seq FROM log l ASOF JOIN chunks c ON l.commit_no <= c.new_offset
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY commit_no DESC, change_id DESC) = 1
)
SELECT person_id, first_name, last_name, updated_at, txn_id, run_seq FROM last_changes
WHERE operation <> 'delete'
UNION ALL
SELECT person_id, first_name, last_name, updated_at, NULL, NULL FROM db_people ANTI JOIN log USING (person_id)
"""
