"""Reconcile job outputs against their source feeds and backfill missing records.

`key_columns` lists the columns that identify a record. They are compared with exact, null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tidemark.fleet.offsets import fully_processed_offset, with_offsets
from tidemark.fleet.outputs import get_committed_folders
from tidemark.fleet.totals import row_count, aggregate_by_job
from tidemark.functions.columns import count_rows, ceil_div, fill_null_counts
from tidemark.functions.times import epoch_micros, seconds_between
from tidemark.operators.joins import as_of_join, lookup_join, split_hot_keys
from tidemark.operators.ordering import (
    OrderedGroups,
    adjacent_value,
    running_max,
    running_sum,
)
from tidemark.operators.ranges import threshold_join, box_range_join
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import COMMIT_ORDER
from tidemark.storage.locations import Location
from tidemark.storage.scratch import Materialized, checkpoint, materialize

# Maps each output column to the per-job latency percentile it reports.
_WAIT_PERCENTILES = {"median_wait": 50, "p95_wait": 95, "max_wait": 100}

_MAX_TIMESTAMP = 2**63 - 1


def reconcile(
    jobs: DataFrame,
    commits: DataFrame,
    records: DataFrame,
    outputs: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Match each job's output one-to-one against the source records at or below its offset.

    Returns `due_rows`, `delivered_rows`, `missing_rows` and `surplus_rows`. Only delivered records
    are joined to the feeds, which avoids fan-out when several jobs share a feed.
    """
    job_offsets = with_offsets(jobs.select("job_id", "feed_id"), commits).drop(
        "run_seq"
    )
    record_key = struct("feed_id", *key_columns).alias("record")
    delivered_counts = (
        _get_job_outputs(job_offsets, commits, outputs)
        .groupBy(
            "job_id", record_key, (col("ts") <= col("offset_value")).alias("is_due")
        )
        .agg(count_rows().alias("copies"))
    )
    source_counts = records.groupBy(record_key).agg(count_rows().alias("originals"))
    match_count = when(col("is_due"), least("copies", coalesce("originals", lit(0))))
    job_totals = (
        delivered_counts.join(source_counts, "record", "left")
        .groupBy("job_id")
        .agg(
            F.sum("copies").alias("delivered_rows"), F.sum(match_count).alias("matched")
        )
    )
    due_counts = aggregate_by_job(
        job_offsets, records, passed=True, due_rows=row_count()
    )
    return fill_null_counts(
        due_counts.join(job_totals, "job_id", "left"), "delivered_rows", "matched"
    ).select(
        "job_id",
        "due_rows",
        "delivered_rows",
        (col("due_rows") - col("matched")).alias("missing_rows"),
        (col("delivered_rows") - col("matched")).alias("surplus_rows"),
    )


def backfill(
    jobs: DataFrame,
    commits: DataFrame,
    records: DataFrame,
    outputs: DataFrame,
    key_columns: Sequence[str],
    target: Location,
) -> DataFrame:
    """Write records that each job's offset has passed but that are missing from its output and prior backfills.

    The records are written as the next batch in `target`, with `first_arrived_at`, sorted by `job_id`
    within each file. Offsets and output folders are not modified. Returns the added rows.
    """
    job_offsets = with_offsets(jobs.select("job_id", "feed_id"), commits).drop(
        "run_seq"
    )
    record_key = struct("job_id", *key_columns).alias("record")
    deduplicated = checkpoint(
        records.groupBy("feed_id", *key_columns).agg(
            F.min("arrived_at").alias("arrived_at")
        )
    )
    regular_jobs, hot_feed_jobs = split_hot_keys(job_offsets, ["feed_id"])
    expected = lookup_join(
        deduplicated,
        regular_jobs,
        ["feed_id"],
        where=col("ts") <= fully_processed_offset(),
    )
    if hot_feed_jobs is not None:
        hot_feed_records = _filter_to_job_feeds(deduplicated, hot_feed_jobs)
        expected = expected.unionByName(
            threshold_join(
                hot_feed_records,
                hot_feed_jobs.rows,
                ["feed_id"],
                col("ts"),
                fully_processed_offset(),
            )
        )
    delivered_keys = _get_job_outputs(job_offsets, commits, outputs).select(record_key)
    batch_store = BatchStore(target)
    batch_id = batch_store.next_number()
    prior_backfills = batch_store.read("records", before=batch_id)
    if prior_backfills is not None:
        delivered_keys = delivered_keys.unionByName(prior_backfills.select(record_key))
    # A single aggregation over the union computes the set difference and deduplicates before the shuffle.
    missing = (
        expected.select(record_key, "arrived_at", lit(False).alias("is_delivered"))
        .unionByName(
            delivered_keys.withColumn("is_delivered", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("record")
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("is_delivered").alias("is_delivered"),
        )
        .where(~col("is_delivered"))
        .select("record.*", "first_arrived_at")
    )
    with batch_store.writing(batch_id) as draft:
        PARQUET.write(missing.sortWithinPartitions("job_id", "ts"), draft / "records")
    return PARQUET.read([target / batch_id / "records"])


def find_late_records(
    jobs: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return records that arrived when a job's offset was already at or past their cursor.

    Adds `job_id` and the `offset_value` at arrival. Clock skew between writers can put timestamps out of
    commit order, so the effective offset comes from the last commit, in commit order, timestamped by then.

    Records are compared with each job directly only on feeds with few jobs. Hot feeds use a 2D range
    join instead, where each offset defines a box: an arrival-time interval and a cursor upper bound.
    """
    commits_by_time = materialize(
        commits.groupBy("job_id", "committed_at").agg(
            F.max(struct(*COMMIT_ORDER)).alias("commit")
        )
    )
    timeline = OrderedGroups.of(
        commits_by_time.rows,
        ["job_id"],
        ["committed_at"],
        at_most=commits_by_time.count,
    )
    effective_offset = greatest("commit", "earlier")["offset_value"].alias(
        "offset_value"
    )
    offsets = materialize(
        timeline.with_running(earlier=running_max(col("commit"))).rows.select(
            "job_id", "committed_at", effective_offset
        )
    )
    job_bounds = offsets.rows.groupBy("job_id").agg(
        F.max("offset_value").alias("_peak"), F.min("committed_at").alias("_since")
    )
    regular_jobs, hot_feed_jobs = split_hot_keys(
        jobs.select("job_id", "feed_id").dropna().join(job_bounds, "job_id"),
        ["feed_id"],
    )
    could_be_late = (col("ts") <= col("_peak")) & (col("arrived_at") > col("_since"))
    candidates = lookup_join(
        records, regular_jobs, ["feed_id"], where=could_be_late
    ).drop("_peak", "_since")
    candidates_with_offsets = as_of_join(
        candidates, offsets, ["job_id"], at="arrived_at", since="committed_at"
    )
    late_records = candidates_with_offsets.where(col("ts") <= col("offset_value")).drop(
        "committed_at"
    )
    return (
        late_records
        if hot_feed_jobs is None
        else late_records.unionByName(
            _find_late_by_range_join(hot_feed_jobs, offsets, records)
        )
    )


def _find_late_by_range_join(
    jobs: Materialized, offsets: Materialized, records: DataFrame
) -> DataFrame:
    offset_history = lookup_join(
        offsets.rows, jobs.select("job_id", "feed_id"), ["job_id"]
    ).select(
        "job_id",
        "feed_id",
        epoch_micros(col("committed_at")).alias("after"),
        col("offset_value").alias("top"),
    )
    timeline = OrderedGroups.of(
        offset_history, ["job_id"], ["after"], at_most=offsets.count
    )
    intervals = timeline.with_running(
        through=adjacent_value(col("after"), after=True)
    ).rows
    boxes = intervals.withColumn("through", coalesce("through", lit(_MAX_TIMESTAMP)))
    late_records = box_range_join(
        _filter_to_job_feeds(records, jobs),
        boxes,
        ["feed_id"],
        epoch_micros(col("arrived_at")),
        col("ts"),
    )
    return late_records.withColumnRenamed("top", "offset_value").drop(
        "after", "through"
    )


def _filter_to_job_feeds(records: DataFrame, jobs: Materialized) -> DataFrame:
    return lookup_join(
        records,
        jobs.reduced(jobs.rows.select("feed_id").distinct()),
        ["feed_id"],
        "left_semi",
    )


def compute_delivery_latency(
    jobs: DataFrame,
    commits: DataFrame,
    records: DataFrame,
    outputs: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Compute exact per-job percentiles of arrival-to-commit latency, in whole seconds.

    Returns `records`, `median_wait`, `p95_wait` and `max_wait`. Percentiles come from cumulative counts
    over the distinct latencies, so a job's records never need to be shuffled to a single task.
    """
    record_key = struct("feed_id", *key_columns).alias("record")
    first_commits = (
        _get_job_outputs(jobs.select("job_id", "feed_id"), commits, outputs)
        .groupBy("job_id", record_key)
        .agg(F.min("committed_at").alias("committed_at"))
    )
    first_arrivals = records.groupBy(record_key).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    latency_seconds = floor(
        seconds_between(col("arrived_at"), col("committed_at"))
    ).cast("long")
    histogram = materialize(
        first_commits.join(first_arrivals, "record")
        .groupBy("job_id", greatest(latency_seconds, lit(0)).alias("wait"))
        .agg(count_rows().alias("tied"))
    )
    ranked = OrderedGroups.of(
        histogram.rows, ["job_id"], ["wait"], at_most=histogram.count
    ).with_running(
        shorter=running_sum(col("tied")), longer=running_sum(col("tied"), after=True)
    )
    cumulative_count = col("shorter") + col("tied")
    total_count = cumulative_count + col("longer")
    percentiles = [
        F.min(
            when(cumulative_count >= ceil_div(total_count * percent, 100), col("wait"))
        ).alias(name)
        for name, percent in _WAIT_PERCENTILES.items()
    ]
    return ranked.rows.groupBy("job_id").agg(
        F.sum("tied").alias("records"), *percentiles
    )


def _get_job_outputs(
    jobs: DataFrame, commits: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return the rows in each given job's committed folders, joined with the job and commit columns."""
    folders = lookup_join(get_committed_folders(commits), jobs, ["job_id"])
    return lookup_join(outputs, folders, ["output_path"])
