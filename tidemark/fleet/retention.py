"""Compact the ledger and archive processed source rows. Both write a new copy without modifying the input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, when

from tidemark.fleet.offsets import min_processed_offset, ensure_offset_key
from tidemark.functions.cursors import parse_cursor
from tidemark.functions.times import timestamp_ntz_lit
from tidemark.operators.joins import lookup_join
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import ARCHIVE_MARKER_FILE, Ledger, to_ledger_schema
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import checkpoint, materialize
from tidemark.storage.splits import publish_parts, read_parts

KEPT_DIR = "kept"
ARCHIVED_DIR = "archived"


def compact_ledger(
    commits: DataFrame | Ledger, target: Location, keep_runs: int, keep_since: datetime
) -> DataFrame:
    """Write a compacted ledger to `target/kept` and the older commits to `target/archived`.

    Retains each job's `keep_runs` highest commit numbers and all commits since `keep_since`, so no
    job's offset changes. Both folders are published atomically, and the old ledger stays complete until
    jobs are switched to the new one. The new ledger reads the archive to find folders referenced only
    by older commits, so keep the two side by side. If `commits` is a `Ledger`, its archive is included.

    Returns all distinct commits with their `location`.
    """
    commits = commits.history() if isinstance(commits, Ledger) else commits
    # Filtering on the rank lets Spark keep only the top N rows per job in each task before the shuffle.
    rank = row_number().over(Window.partitionBy("job_id").orderBy(desc("run_seq")))
    ranked_runs = (
        commits.select("job_id", "run_seq").distinct().withColumn("rank", rank)
    )
    cutoffs = (
        ranked_runs.where(col("rank") <= keep_runs)
        .groupBy("job_id")
        .agg(F.min("run_seq").alias("_cut"))
    )
    is_retained = (col("run_seq") >= col("_cut")) | (
        col("committed_at") >= timestamp_ntz_lit(keep_since)
    )
    max_offsets = commits.groupBy("job_id").agg(F.max("offset_value").alias("_peak"))
    enriched_commits = checkpoint(
        lookup_join(commits.distinct(), cutoffs.join(max_offsets, "job_id"), ["job_id"])
    )
    with Draft(target.parent) as staging:
        PARQUET.write(
            to_ledger_schema(enriched_commits.where(~is_retained)).sortWithinPartitions(
                "job_id"
            ),
            staging / ARCHIVED_DIR,
        )
        Ledger.starting_with(
            staging / KEPT_DIR,
            enriched_commits.where(is_retained).withColumn("peak", col("_peak")),
        )
        (staging / KEPT_DIR / ARCHIVE_MARKER_FILE).write_text(ARCHIVED_DIR)
        staging.move_to(target)
    retained = Ledger(target / KEPT_DIR).commits().select(*commits.columns)
    archived = PARQUET.read([target / ARCHIVED_DIR]).select(*commits.columns)
    return retained.withColumn("location", lit(KEPT_DIR)).unionByName(
        archived.withColumn("location", lit(ARCHIVED_DIR))
    )


def archive_processed_rows(
    jobs: DataFrame, raw_rows: DataFrame, raw_cursor_col: str, target: Location
) -> DataFrame:
    """Write the raw rows that all of their feed's jobs have processed to `target/archived`.

    The remaining rows go to `target/kept`, the new source. A feed's `safe_offset` is the minimum offset
    of its jobs, using offset - 1 for keyed jobs. It is null if the feed has no jobs or any job has no offset.
    Returns each feed's `safe_offset`, with `archived_rows` and `kept_rows` counted from the two folders.
    """
    safe_offsets = materialize(
        ensure_offset_key(jobs)
        .groupBy("feed_id")
        .agg(min_processed_offset().alias("safe_offset"))
    )
    is_processed = parse_cursor(col(raw_cursor_col)) <= col("safe_offset")
    publish_parts(
        lookup_join(raw_rows, safe_offsets, ["feed_id"], "left"),
        when(is_processed, ARCHIVED_DIR).otherwise(KEPT_DIR),
        [ARCHIVED_DIR, KEPT_DIR],
        target,
        columns=raw_rows.columns,
    )
    counts = (
        read_parts(target, [ARCHIVED_DIR, KEPT_DIR], "part")
        .groupBy("feed_id")
        .agg(
            *(
                count_if(col("part") == part).alias(f"{part}_rows")
                for part in (ARCHIVED_DIR, KEPT_DIR)
            )
        )
    )
    return counts.join(safe_offsets.rows, "feed_id", "left").select(
        "feed_id", "safe_offset", "archived_rows", "kept_rows"
    )
