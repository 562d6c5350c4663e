"""Per-job aggregates over pending or already processed records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemark.functions.columns import fill_null_counts
from tidemark.functions.cursors import is_past_offset
from tidemark.operators.joins import lookup_join, split_hot_keys
from tidemark.operators.ordering import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from tidemark.storage.scratch import Materialized, materialize

# An aggregate function (F.sum, F.min or F.max) and the column to apply it to.
AggregateSpec = tuple[Callable[[Column], Column], Column]

_RUNNING_AGGREGATES = {F.sum: running_sum, F.min: running_min, F.max: running_max}


def row_count(condition: Column | None = None) -> AggregateSpec:
    return F.sum, (lit(1) if condition is None else condition).cast("long")


def aggregate_by_job(
    jobs: DataFrame,
    records: DataFrame,
    passed: bool = False,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add aggregates over each job's pending records, or over its processed records if `passed` is set.

    Feeds with few jobs are joined to those jobs and aggregated directly. For feeds with many jobs, that
    join would pair every job with every record, so they use running totals from one sorted pass instead.
    If a job has no matching records, sums are 0 and other aggregates are null.
    """
    low_fanout_jobs, high_fanout_jobs = split_by_feed_fanout(jobs)
    is_pending = is_past_offset(col("ts"), col("offset_value"))
    joined = lookup_join(
        records,
        low_fanout_jobs,
        ["feed_id"],
        where=~is_pending if passed else is_pending,
    )
    job_totals = joined.groupBy("job_id").agg(*_build_aggregates(aggregates))
    if high_fanout_jobs is not None:
        job_totals = job_totals.unionByName(
            compute_running_totals(high_fanout_jobs, records, passed, **aggregates)
        )
    sum_columns = [
        name for name, (agg_func, _) in aggregates.items() if agg_func is F.sum
    ]
    return fill_null_counts(jobs.join(job_totals, "job_id", "left"), *sum_columns)


def split_by_feed_fanout(jobs: DataFrame) -> tuple[Materialized, Materialized | None]:
    """Split job offsets into low- and high-fanout sets by the number of jobs sharing each feed."""
    jobs_with_feed = jobs.where(col("feed_id").isNotNull())
    return split_hot_keys(
        jobs_with_feed.select("job_id", "feed_id", "offset_value"), ["feed_id"]
    )


def filter_to_job_feeds(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Keep only records from the feeds that `jobs` read."""
    return lookup_join(
        records, jobs.select("feed_id").distinct(), ["feed_id"], "left_semi"
    )


def compute_running_totals(
    jobs: Materialized, records: DataFrame, passed: bool, **aggregates: AggregateSpec
) -> DataFrame:
    """Insert a probe row at each job's offset and compute its feed's running totals up to or after it."""
    per_cursor = (
        filter_to_job_feeds(records, jobs.rows)
        .groupBy("feed_id", "ts")
        .agg(*_build_aggregates(aggregates))
    )
    probes = jobs.rows.withColumnRenamed("offset_value", "ts")
    combined = materialize(per_cursor.unionByName(probes, allowMissingColumns=True))
    running_aggs = {
        f"_{name}": _RUNNING_AGGREGATES[agg_func](col(name), after=not passed)
        for name, (agg_func, _) in aggregates.items()
    }
    # Nulls sort first: a job with no offset precedes all records, and records precede probes with equal `ts`.
    groups = OrderedGroups.of(
        combined.rows, ["feed_id"], ["ts", "job_id"], at_most=combined.count
    )
    job_totals = groups.with_running(**running_aggs).rows.where(
        col("job_id").isNotNull()
    )
    return job_totals.select(
        "job_id", *(col(f"_{name}").alias(name) for name in aggregates)
    )


def _build_aggregates(aggregates: dict[str, AggregateSpec]) -> list[Column]:
    return [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    ]
