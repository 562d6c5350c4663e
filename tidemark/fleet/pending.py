"""Compute each job's backlog. All functions expect `jobs` as returned by `with_offsets`.

Counts and listings ignore the offset key, so they omit a keyed job's pending rows that tie with its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    least,
    lit,
    row_number,
    when,
)

from tidemark import tuning
from tidemark.fleet.offsets import min_processed_offset, ensure_offset_key
from tidemark.fleet.settings import has_chunk_size
from tidemark.fleet.totals import row_count, aggregate_by_job
from tidemark.functions.columns import count_rows, ceil_div
from tidemark.functions.cursors import is_past_offset, log_bin
from tidemark.operators.chains import plan_chunks
from tidemark.operators.joins import lookup_join, range_join
from tidemark.operators.ordering import OrderedGroups, number_rows, running_sum
from tidemark.storage.scratch import checkpoint, materialize

# Log-scale bins per factor of e. Without an offset they start at 0, and must be much finer to separate days.
_BINS_PAST_OFFSET = 4
_BINS_WITHOUT_OFFSET = 8192


def get_pending_records(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records past each job's offset, with `job_id` and `offset_value`."""
    offsets = jobs.select("job_id", "feed_id", "offset_value")
    return lookup_join(
        records,
        offsets,
        ["feed_id"],
        where=is_past_offset(col("ts"), col("offset_value")),
    )


def compute_backlogs(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each job's pending row count, pending cursor range and number of launches needed."""
    totals = aggregate_by_job(
        jobs,
        records,
        pending_rows=row_count(),
        oldest_pending=(F.min, col("ts")),
        newest_pending=(F.max, col("ts")),
    )
    launches_needed = when(
        has_chunk_size(), ceil_div(col("pending_rows"), col("chunk_size"))
    )
    return totals.withColumn("launches_needed", launches_needed)


def count_pending_distinct(
    jobs: DataFrame, records: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add `pending_rows` and, as `output_col`, the count of distinct non-null `value_col` values among them.

    Each value is counted once, at its highest cursor, since it is pending for every offset below that.
    This gives an exact count without a set or sketch per job.
    """
    last_seen = (
        records.where(col(value_col).isNotNull())
        .groupBy("feed_id", value_col)
        .agg(F.max("ts").alias("ts"))
    )
    flagged_rows = records.select(
        "feed_id", "ts", lit(False).alias("is_last")
    ).unionByName(last_seen.select("feed_id", "ts", lit(True).alias("is_last")))
    aggregations = {
        "pending_rows": row_count(~col("is_last")),
        output_col: row_count(col("is_last")),
    }
    return aggregate_by_job(jobs, flagged_rows, **aggregations)


def get_pending_for_any_job(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records that are pending for at least one job, without duplicating them per job."""
    min_offsets = (
        ensure_offset_key(jobs)
        .groupBy("feed_id")
        .agg(min_processed_offset().alias("_lowest"))
    )
    return lookup_join(
        records,
        min_offsets,
        ["feed_id"],
        "left_semi",
        is_past_offset(col("ts"), col("_lowest")),
    )


def prefilter_next_chunks(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Filter the records to a small superset of all next chunks, including ties, regardless of backlog size.

    A coarse histogram of the cursors shows how far past its offset a job must read to fill a chunk.
    Each feed's jobs are grouped into a bounded number of buckets to limit join fan-out. The buckets
    are split at the largest gaps between offsets, so jobs with distant offsets do not share one.
    """
    ts = col("ts")
    max_offset = col("_highest")
    bucket_keys = ["feed_id", "_lane"]
    buckets = materialize(
        _bucket_offsets(ensure_offset_key(jobs))
        .groupBy(*bucket_keys)
        .agg(
            min_processed_offset().alias("_lowest"),
            F.max("offset_value").alias("_highest"),
            F.max("chunk_size").alias("_size"),
        )
    )
    resolution = when(max_offset.isNull(), _BINS_WITHOUT_OFFSET).otherwise(
        _BINS_PAST_OFFSET
    )
    histogram = (
        lookup_join(
            records.select("feed_id", "ts"),
            buckets,
            ["feed_id"],
            where=is_past_offset(ts, max_offset),
        )
        .groupBy(
            *bucket_keys, "_size", log_bin(ts, coalesce(max_offset, lit(0)), resolution)
        )
        .agg(count_rows().alias("_rows"), F.max(ts).alias("_top"))
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*bucket_keys).orderBy("_top")
    )
    is_full = col("_through") >= col("_size")
    upper_bounds = (
        histogram.withColumn("_through", cumulative_rows)
        .where(is_full)
        .groupBy(*bucket_keys)
        .agg(F.min("_top").alias("_top"))
    )
    in_range = is_past_offset(ts, col("_lowest")) & coalesce(
        ts <= col("_top"), lit(True)
    )
    return lookup_join(
        records,
        buckets.rows.join(upper_bounds, bucket_keys, "left"),
        ["feed_id"],
        "left_semi",
        in_range,
    )


def number_backlog_rows(
    jobs: DataFrame, records: DataFrame, tie_break: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Number the records with a single sort, regardless of how many jobs share a feed.

    Returns the records with a `row_no`, and the jobs that have a backlog with their `first_row`,
    `last_row` and `nth_row`, the row at which the job's chunk is full or its records end.
    """
    numbered_rows = number_rows(records, ["feed_id", "ts", *tie_break])
    row_ranges = _get_row_ranges(jobs, numbered_rows, col("row_no"), col("row_no"))
    nth_row = least(col("first_row") + col("chunk_size") - 1, "last_row")
    return numbered_rows, row_ranges.withColumn("nth_row", nth_row)


def get_next_chunks(
    jobs: DataFrame, records: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Return each job's first `chunk_size` pending records, with `job_id` and a 1-based index in `place`."""
    jobs = jobs.where(has_chunk_size())
    numbered_rows, backlogs = number_backlog_rows(
        jobs, checkpoint(prefilter_next_chunks(jobs, records)), tie_break
    )
    chunks = backlogs.select("job_id", "first_row", col("nth_row").alias("last_row"))
    index_in_chunk = col("row_no") - col("first_row") + 1
    return range_join(numbered_rows, chunks).select(
        "job_id", index_in_chunk.alias("place"), *records.columns
    )


def plan_catch_up_chunks(jobs: DataFrame, records: DataFrame) -> DataFrame:
    """Plan all chunks that each job needs to catch up, keeping tied rows in the same chunk."""
    jobs = jobs.where(has_chunk_size())
    pending = get_pending_for_any_job(jobs, records.select("feed_id", "ts"))
    counts = materialize(
        pending.groupBy("feed_id", "ts").agg(count_rows().alias("tied"))
    )
    ordered_counts = OrderedGroups.of(
        counts.rows, [], ["feed_id", "ts"], at_most=counts.count
    )
    cursor_ranges = checkpoint(
        ordered_counts.with_running(before=running_sum(col("tied"))).rows.select(
            "feed_id",
            "ts",
            (col("before") + 1).alias("first_row"),
            (col("before") + col("tied")).alias("last_row"),
        )
    )
    backlogs = _get_row_ranges(jobs, cursor_ranges, col("first_row"), col("last_row"))
    rows_in = col("last_row") - col("first_row") + 1
    return plan_chunks(
        cursor_ranges.withColumnRenamed("ts", "cursor"), backlogs
    ).select(
        "job_id", "chunk_no", "previous_offset", "new_offset", rows_in.alias("rows_in")
    )


def _bucket_offsets(jobs: DataFrame) -> DataFrame:
    """Assign each feed's distinct offsets to buckets (`_lane`), keeping the max `chunk_size` and any key."""
    offsets = jobs.groupBy("feed_id", "offset_value").agg(
        F.max("chunk_size").alias("chunk_size"), F.max("offset_key").alias("offset_key")
    )
    feed_window = Window.partitionBy("feed_id")
    offset = col("offset_value").cast("double")
    gap = coalesce(
        offset - lag(offset).over(feed_window.orderBy("offset_value")),
        lit(float("inf")),
    )
    starts_bucket = row_number().over(
        feed_window.orderBy(desc("_gap"), "offset_value")
    ) <= tuning.fan_out(jobs.sparkSession)
    flagged_offsets = offsets.withColumn("_gap", gap).withColumn(
        "_opens", starts_bucket
    )
    return flagged_offsets.withColumn(
        "_lane", count_if("_opens").over(feed_window.orderBy("offset_value"))
    )


def _get_row_ranges(
    jobs: DataFrame, numbered_rows: DataFrame, first_row: Column, last_row: Column
) -> DataFrame:
    row_ranges = aggregate_by_job(
        jobs, numbered_rows, first_row=(F.min, first_row), last_row=(F.max, last_row)
    )
    return row_ranges.where(col("first_row").isNotNull())
