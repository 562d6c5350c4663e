"""Derive each job's current offset from its commits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_subtract, when

from tidemark.functions.columns import count_rows
from tidemark.storage.ledger import COMMIT_ORDER, Ledger
from tidemark.storage.scratch import checkpoint


@dataclass(frozen=True)
class LedgerSnapshot:
    """Point-in-time ledger state: the next `batch` number, and `commits` that include each job's latest."""

    batch: int
    commits: DataFrame

    @classmethod
    def of(cls, ledger: Ledger) -> LedgerSnapshot:
        return cls(ledger.next_batch(), ledger.recent())


def last_commit(condition: Column | None = None) -> Column:
    """Aggregate a job's commits, optionally filtered by `condition`, to the latest one as a struct."""
    commit = struct(*COMMIT_ORDER, "offset_key")
    return F.max(commit if condition is None else when(condition, commit))


def ensure_offset_key(df: DataFrame) -> DataFrame:
    """Add a null `offset_key` column if it is missing, as in commit or job tables stored without keys."""
    return (
        df
        if "offset_key" in df.columns
        else df.withColumn("offset_key", lit(None).cast("string"))
    )


def fully_processed_offset() -> Column:
    """Return a job's highest fully processed cursor. A keyed job may still have pending rows at its offset."""
    return try_subtract("offset_value", col("offset_key").isNotNull().cast("long"))


def min_processed_offset() -> Column:
    """Aggregate jobs to their minimum `fully_processed_offset`, or to null if any job has no offset."""
    return when(
        count(fully_processed_offset()) == count_rows(), F.min(fully_processed_offset())
    )


def preview_job_ids(jobs: DataFrame) -> str:
    """Format the first few job IDs for a message. Returns an empty string if there are no jobs."""
    return ", ".join(
        job_id for (job_id,) in jobs.select("job_id").orderBy("job_id").take(20)
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each job's latest commit: `job_id`, `run_seq`, `committed_at`, `offset_value`, `offset_key`."""
    return (
        ensure_offset_key(commits)
        .groupBy("job_id")
        .agg(last_commit().alias("last"))
        .select("job_id", "last.*")
    )


def with_offsets(jobs: DataFrame, commits: DataFrame) -> DataFrame:
    """Add `offset_value`, `offset_key` and `run_seq` to each job, all null if it has never committed.

    The result is checkpointed because callers reuse it, and the ledger may grow in the meantime.
    """
    return checkpoint(
        jobs.join(get_latest_commits(commits).drop("committed_at"), "job_id", "left")
    )


def get_all_offsets(jobs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest commit of every job that is `configured` or has ever committed."""
    configured_jobs = jobs.select("job_id", lit(True).alias("configured"))
    return (
        get_latest_commits(commits)
        .join(configured_jobs, "job_id", "full")
        .fillna({"configured": False})
    )
