"""Queries that transform chunks before writing them: map, filter, enrich and join."""

from __future__ import annotations

import logging
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.fleet.launch import launch_all
from tidemark.fleet.settings import has_chunk_size
from tidemark.functions.columns import create_local_df
from tidemark.functions.positions import Order
from tidemark.functions.times import (
    DAY,
    MAX_PLAUSIBLE_EPOCH_SECONDS,
    datetime_to_seconds,
)
from tidemark.operators.joins import lookup_join
from tidemark.operators.transforms import per_job, per_row
from tidemark.plans.paired import PairedJob, JoinSource
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import (
    JOB_ID,
    create_feed_job,
    create_seeded_ledger,
    create_job,
    compute_chunk_size,
)
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import collect_stats, create_workspace

log = logging.getLogger(__name__)


def row_transform_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the feeds through a row-level Python function that adds derived columns."""

    def with_full_name(row: dict) -> dict:
        names = [
            (row[column] or "").strip(" ") for column in ("first_name", "last_name")
        ]
        full_name = " ".join(name for name in names if name) or None
        return {
            **row,
            "full_name": full_name,
            "name_length": full_name and len(full_name),
        }

    schema = "feed_id bigint, id string, full_name string, name_length int, ts bigint"
    job = create_feed_job(
        Tables(spark, folder), parts=5, transform=per_row(with_full_name, schema)
    )
    job.drain()
    return job.delivered().drop("folder")


FULL_NAMES_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(5)}
SELECT run_seq, feed_id, id,
       nullif(concat_ws(' ', nullif(trim(first_name, ' '), ''), nullif(trim(last_name, ' '), '')), '')
           AS full_name,
       length(full_name)::INT AS name_length, ts
FROM chunked
"""


def filtering_transform_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the feeds through a filter. The offset advances even if an entire chunk is filtered out."""
    predicate = (col("id") != "") & (
        col("ts") >= datetime_to_seconds(datetime(2024, 2, 1))
    )
    job = create_feed_job(
        Tables(spark, folder), parts=4, transform=lambda df: df.where(predicate)
    )
    rows = [
        (report.run_seq, report.rows_in, report.rows_out, report.new_offset)
        for report in job.drain()
        if report.status == "committed"
    ]
    return create_local_df(
        spark,
        rows,
        "run_seq bigint, rows_in bigint, rows_out bigint, new_offset bigint",
    )


FILTERED_CHUNKS_SQL = f"""
WITH RECURSIVE {sql.feed_chunks(4)}
SELECT run_seq, count(*) AS rows_in, count(*) FILTER (id <> '' AND ts >= 1706745600) AS rows_out,
       max(ts) AS new_offset
FROM chunked GROUP BY run_seq
"""


def incremental_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the orders by date and key, enriching each with its customer and nation names."""
    tables = Tables(spark, folder)
    customers = collect_stats(
        tables["customer"].select(
            col("c_custkey").alias("o_custkey"), "c_name", "c_nationkey"
        )
    )
    nations = collect_stats(
        tables["nation"].select(col("n_nationkey").alias("c_nationkey"), "n_name")
    )

    def enrich_orders(df: DataFrame) -> DataFrame:
        enriched_df = lookup_join(
            lookup_join(df, customers, ["o_custkey"], "left"),
            nations,
            ["c_nationkey"],
            "left",
        )
        return enriched_df.select(
            "o_orderkey", "o_orderdate", "o_totalprice", "c_name", "n_name"
        )

    orders_df = tables["orders"]
    job = create_job(
        lambda: orders_df,
        Order("o_orderdate", ("o_orderkey",)),
        parts=4,
        transform=enrich_orders,
    )
    job.drain()
    return job.delivered().drop("folder")


ENRICHED_ORDERS_SQL = f"""
WITH {sql.keyed_chunks("orders", "o_orderdate", "o_orderkey", 4)}
SELECT run_seq, o_orderkey, o_orderdate, o_totalprice, c_name, n_name
FROM chunked LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
"""


def two_source_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally join orders and line items, each with its own date cursor.

    A joined row is delivered as soon as both sides have been read.
    """
    tables = Tables(spark, folder)
    orders_df = tables["orders"].select("o_orderkey", "o_orderdate")
    line_items_df = tables["lineitem"].select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_shipdate"
    )

    def create_join_source(df: DataFrame, cursor: str, join_key: str) -> JoinSource:
        return JoinSource(
            lambda: df,
            cursor,
            join_key,
            compute_chunk_size(df.dropna(subset=cursor).count(), 3),
        )

    workspace = create_workspace(spark, "job")
    job = PairedJob(
        JOB_ID,
        parents=create_join_source(orders_df, "o_orderdate", "o_orderkey"),
        children=create_join_source(line_items_df, "l_shipdate", "l_orderkey"),
        root=workspace / "output",
        ledger=Ledger(workspace / "ledger"),
    )
    job.drain()
    return job.delivered().select(
        col("run_seq").alias("round_no"),
        *orders_df.columns,
        "l_linenumber",
        "l_partkey",
        "l_shipdate",
    )


ORDER_LINE_PAIRS_SQL = f"""
WITH RECURSIVE {sql.chunks_with_ties("order_chunks", "orders", "o_orderdate", sql.share(3))},
{sql.chunks_with_ties("line_chunks", "lineitem", "l_shipdate", sql.share(3))},
pairs AS (
    SELECT * FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE l_shipdate IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT greatest(o.run_seq, l.run_seq) AS round_no, o_orderkey, o_orderdate, l_linenumber, l_partkey,
       l_shipdate
FROM pairs
ASOF JOIN order_chunks o ON o_orderdate <= o.new_offset
ASOF JOIN line_chunks l ON l_shipdate <= l.new_offset
"""


def fleet_transform_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Launch all jobs twice with a Python transform that adds `cursor_day` and fails on implausible cursors."""

    def with_cursor_day(batch: pa.RecordBatch) -> pa.RecordBatch:
        seconds = batch["ts"].to_numpy()
        if seconds.min() < 0 or seconds.max() > MAX_PLAUSIBLE_EPOCH_SECONDS:
            raise ValueError(
                f"the cursors from {seconds.min()} to {seconds.max()} are not all dates"
            )
        return batch.append_column(
            "cursor_day", pa.array((seconds // DAY).astype("int32")).cast(pa.date32())
        )

    tables = Tables(spark, folder)
    output_dir = create_workspace(spark, "chunks")
    ledger = create_seeded_ledger(tables)
    records_df = tables.records("feed_id", *RECORD_COLUMNS)
    transform = per_job(
        with_cursor_day,
        "id string, first_name string, last_name string, ts bigint, cursor_day date",
    )
    first_batch = ledger.next_batch()
    for _ in range(2):
        outcomes_df = launch_all(
            tables["extract_jobs"],
            records_df,
            ledger,
            output_dir,
            transform,
            ["id"],
            has_chunk_size(),
        )
        failures_df = outcomes_df.where(col("status") == "failed").select(
            "job_id", "error"
        )
        report_dir = create_workspace(spark, "failures")
        log.info(
            "%d failed jobs are listed with their errors in %s",
            PARQUET.write(failures_df, report_dir),
            report_dir.path,
        )
    commits_df = ledger.commits().where(col("output_batch").isNotNull())
    launches_df = commits_df.select(
        "job_id", "run_seq", (col("output_batch") - first_batch + 1).alias("launch_no")
    )
    delivered_df = ChunkFolders(output_dir).read(commits_df, with_job=True)
    if delivered_df is None:
        delivered_df = PARQUET.read([output_dir / first_batch]).withColumn(
            "run_seq", lit(None).cast("long")
        )
    return lookup_join(delivered_df, launches_df, ["job_id", "run_seq"]).select(
        "job_id", "launch_no", *RECORD_COLUMNS, "cursor_day"
    )


DATED_CHUNKS_SQL = f"""
WITH {sql.PENDING},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY job_id ORDER BY ts, id NULLS FIRST) AS place FROM pending
),
first_chunks AS (SELECT job_id, count(*) AS taken FROM ranked WHERE place <= chunk_size GROUP BY job_id),
chunked AS (
    SELECT *, if(place <= chunk_size, 1, 2)::BIGINT AS launch_no FROM ranked JOIN first_chunks USING (job_id)
    WHERE place <= taken + chunk_size
    QUALIFY bool_and(ts BETWEEN 0 AND {MAX_PLAUSIBLE_EPOCH_SECONDS}) OVER (PARTITION BY job_id ORDER BY launch_no)
)
SELECT job_id, launch_no, id, first_name, last_name, ts, DATE '1970-01-01' + (ts // 86400)::INT AS cursor_day
FROM chunked
"""
