"""Monthly launches against a growing source, with lookback or a settle delay to miss fewer late rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import DAY, datetime_to_seconds
from tidemark.operators.chunking import UNLIMITED
from tidemark.plans.job import Job
from tidemark.plans.lookback import LookbackJob
from tidemark.plans.schedule import Schedule
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import FEED_ORDER, JOB_ID, create_feed_job
from tidemark.queries.tables import Tables
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import create_workspace

MONTHLY = Schedule(
    [datetime(2024, 2, 1), datetime(2024, 3, 1), datetime(2024, 4, 1)], "arrived_at"
)


def scheduled_runs_growing_source(spark: SparkSession, folder: str) -> DataFrame:
    """Launch monthly with a quarter of the rows per chunk and return each row's delivery status."""
    job = create_feed_job(
        Tables(spark, folder), parts=4, columns=("feed_id", "id", "arrived_at", "ts")
    )
    return MONTHLY.run(job).fates()


def _launches_sql(filter_template: str) -> str:
    """Build the CTEs `taken_N` (rows launch N reads under `filter_template`) and `offset_N` (its new offset)."""
    ctes = ["offset_0 AS (SELECT NULL::BIGINT AS value)"]
    for launch_no, launch_time in enumerate(MONTHLY.times, 1):
        filter_sql = filter_template.format(
            time=f"TIMESTAMP '{launch_time}'", seconds=datetime_to_seconds(launch_time)
        )
        ctes.append(f"""
taken_{launch_no} AS (SELECT r.* FROM records r, offset_{launch_no - 1} saved {filter_sql}),
offset_{launch_no} AS (
    SELECT greatest(max(ts), (SELECT value FROM offset_{launch_no - 1})) AS value FROM taken_{launch_no}
)""")
    return ",".join(ctes)


_SIZED_LAUNCH = f"""
WHERE arrived_at < {{time}} AND coalesce(ts > saved.value, true)
QUALIFY rank() OVER (ORDER BY ts) <= (SELECT {sql.share(4, "count(*)")} FROM records)"""

ROW_DELIVERY_STATUS_SQL = f"""
WITH {sql.RECORDS}, {_launches_sql(_SIZED_LAUNCH)},
delivered AS (
    SELECT *, 1::BIGINT AS launch_no FROM taken_1
    UNION ALL SELECT *, 2 FROM taken_2 UNION ALL SELECT *, 3 FROM taken_3
),
undelivered AS (SELECT * FROM records EXCEPT ALL SELECT * EXCLUDE (launch_no) FROM delivered)
SELECT feed_id, id, arrived_at, ts, launch_no, 'delivered' AS fate FROM delivered
UNION ALL
SELECT feed_id, id, arrived_at, ts, NULL, if(ts <= value, 'late', 'pending')
FROM undelivered, offset_3
"""


def lookback_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Launch monthly with a three-day lookback from the offset, without delivering duplicates."""
    job = _create_unlimited_job(LookbackJob, Tables(spark, folder), lookback=3 * DAY)
    run = replace(MONTHLY, settle_delay=0).run(
        job, shape=lambda df: df.drop("arrived_at")
    )
    return run.delivered().drop("arrived_at")


_LOOKBACK_LAUNCH = """
WHERE arrived_at < {time} AND ts <= {seconds} AND coalesce(ts > saved.value::HUGEINT - 259200, true)"""

FIRST_READS_SQL = f"""
WITH {sql.RECORDS}, {_launches_sql(_LOOKBACK_LAUNCH)}
SELECT feed_id, id, first_name, last_name, ts, min(launch_no) AS launch_no
FROM (
    SELECT *, 1::BIGINT AS launch_no FROM taken_1
    UNION ALL SELECT *, 2 FROM taken_2 UNION ALL SELECT *, 3 FROM taken_3
)
GROUP BY ALL
"""


def settle_delay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Launch monthly with a one-day settle delay and count the deferred and missed rows per launch."""
    job = _create_unlimited_job(Job, Tables(spark, folder))
    return replace(MONTHLY, settle_delay=DAY).run(job).summary()


_SETTLED_LAUNCH = """
WHERE arrived_at < {time} AND ts <= {seconds} - 86400 AND coalesce(ts > saved.value, true)"""


def _settled_counts_sql(launch_no: int, launch_time: datetime) -> str:
    delivered_sql = " UNION ALL ".join(
        f"SELECT * FROM taken_{i}" for i in range(1, launch_no + 1)
    )
    arrived_sql = f"SELECT * FROM records WHERE arrived_at < TIMESTAMP '{launch_time}'"
    return f"""
SELECT {launch_no}::BIGINT AS launch_no, (SELECT count(*) FROM taken_{launch_no}) AS rows_in,
       value AS new_offset,
       (SELECT count(*) FROM ({arrived_sql}) WHERE ts > {datetime_to_seconds(launch_time)} - 86400) AS rows_held,
       (SELECT count(*) FROM ({arrived_sql} EXCEPT ALL ({delivered_sql})) WHERE ts <= value) AS rows_missed
FROM offset_{launch_no}"""


SETTLED_LAUNCHES_SQL = (
    f"WITH {sql.RECORDS}, {_launches_sql(_SETTLED_LAUNCH)}"
    + " UNION ALL ".join(
        _settled_counts_sql(launch_no, launch_time)
        for launch_no, launch_time in enumerate(MONTHLY.times, 1)
    )
)


def _create_unlimited_job(job_class: type[Job], tables: Tables, **kwargs) -> Job:
    workspace = create_workspace(tables.spark, "job")
    sink = ChunkFolders(workspace / "output")
    ledger = Ledger(workspace / "ledger")
    return job_class(
        JOB_ID,
        tables.records,
        FEED_ORDER,
        UNLIMITED,
        sink,
        ledger,
        on_invalid="skip",
        **kwargs,
    )
