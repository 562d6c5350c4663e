"""Repair job offsets in bulk. Each repair appends its commits atomically and never changes existing ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from tidemark.fleet.offsets import last_commit, get_latest_commits
from tidemark.fleet.totals import filter_to_job_feeds, row_count, aggregate_by_job
from tidemark.functions.columns import column, count_rows, fill_null_counts
from tidemark.functions.positions import Order
from tidemark.functions.times import timestamp_ntz_lit
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import OrderedGroups, adjacent_value, running_sum
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location
from tidemark.storage.scratch import checkpoint, materialize


def rewind_to_time(ledger: Ledger, time: datetime) -> DataFrame:
    """Rewind every job to the offset it had just before `time`.

    Returns one row per job with `previous_offset`, `status` ('no_history', 'unchanged' or 'rewound'),
    and the `new_offset` and `run_seq` read back from the ledger.
    """
    batch = ledger.next_batch()
    job_states = (
        ledger.history()
        .groupBy("job_id")
        .agg(
            last_commit().alias("now"),
            last_commit(col("committed_at") < timestamp_ntz_lit(time)).alias("then"),
        )
    )
    current, target = (
        struct(f"{state}.offset_value", f"{state}.offset_key")
        for state in ("now", "then")
    )
    status = (
        when(col("then").isNull(), "no_history")
        .when(current == target, "unchanged")
        .otherwise("rewound")
    )
    job_states = checkpoint(job_states.withColumn("status", status))
    rewinds = job_states.where(col("status") == "rewound").select(
        "job_id",
        (col("now.run_seq") + 1).alias("run_seq"),
        "then.offset_value",
        "then.offset_key",
    )
    ledger.append(rewinds, batch)
    return job_states.join(get_latest_commits(ledger.commits()), "job_id").select(
        "job_id",
        col("now.offset_value").alias("previous_offset"),
        "status",
        col("offset_value").alias("new_offset"),
        "run_seq",
    )


def start_at_latest(
    jobs: DataFrame, records: DataFrame, ledger: Ledger, now: int
) -> DataFrame:
    """Initialize each job without commits to its feed's highest cursor at or before `now`.

    Returns those jobs with `new_offset` (null if there is no such cursor), `rows_skipped`, and
    `rows_pending`, the number of records after `now`.
    """
    batch = ledger.next_batch()
    new_jobs = _get_jobs_without_commits(jobs.select("job_id", "feed_id"), ledger)
    is_historical = col("ts") <= now
    watermarks = records.groupBy("feed_id").agg(
        F.max(when(is_historical, col("ts"))).alias("new_offset"),
        count_if(is_historical).alias("rows_skipped"),
        count_if(~is_historical).alias("rows_pending"),
    )
    initial_offsets = lookup_join(new_jobs, watermarks, ["feed_id"], "left").drop(
        "feed_id"
    )
    initial_offsets = checkpoint(
        fill_null_counts(initial_offsets, "rows_skipped", "rows_pending")
    )
    ledger.append(_build_initial_commits(initial_offsets), batch)
    return initial_offsets


def repair_future_offsets(
    jobs: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    now: int,
    quarantine: Location | None = None,
) -> DataFrame:
    """Reset jobs whose offset is later than `now` to their last valid offset.

    If `quarantine` is given, their feeds' future-dated records are copied to its next batch for the source
    owner to correct. Returns those jobs with `bad_offset`, `repaired_offset` (null if they never had a
    valid offset), `hidden_rows` (rows skipped because of the bad offset) and `future_rows`.
    """
    batch = ledger.next_batch()
    job_states = (
        ledger.history()
        .groupBy("job_id")
        .agg(
            last_commit().alias("last"),
            last_commit(col("offset_value") <= now).alias("sound"),
        )
    )
    stalled_jobs = checkpoint(
        job_states.where(col("last.offset_value") > now)
        .join(jobs, "job_id")
        .select(
            "job_id",
            "feed_id",
            (col("last.run_seq") + 1).alias("run_seq"),
            col("last.offset_value").alias("bad_offset"),
            "sound.offset_value",
            "sound.offset_key",
        )
    )
    is_future = col("ts") > now
    if quarantine is not None:
        quarantine_store = BatchStore(quarantine)
        with quarantine_store.writing(quarantine_store.next_number()) as staging:
            PARQUET.write(
                filter_to_job_feeds(records.where(is_future), stalled_jobs),
                staging / "future_rows",
            )
    ledger.append(stalled_jobs.where(col("offset_value").isNotNull()), batch)
    counts = aggregate_by_job(
        stalled_jobs,
        records,
        hidden_rows=row_count(~is_future),
        future_rows=row_count(is_future),
    )
    repaired_offset = col("offset_value").alias("repaired_offset")
    return counts.select(
        "job_id", "bad_offset", repaired_offset, "hidden_rows", "future_rows"
    )


def recover_from_folders(
    jobs: DataFrame,
    outputs: DataFrame,
    ledger: Ledger,
    now: int,
    key: Sequence[str] = (),
) -> DataFrame:
    """For jobs without commits, create one commit per output folder, in cursor order.

    This rebuilds a lost ledger, or bootstraps one for jobs that stored their offsets elsewhere. A folder
    qualifies if it is named `<job_id>_<its max cursor>`, optionally followed by a commit number, and that
    cursor is not later than `now`. Pass `key` for jobs that use tie-breaker columns; otherwise they
    resume after all rows tied with their offset.

    Returns those jobs with `new_offset` (null if no folder qualifies), the number of `folders`, and `doubt`,
    the reason the offset may be unreliable: a folder is missing its last row ('incomplete_folder'), or two
    overlap, as after a rewind, so their commit order is unknown ('overlapping_folders'). Rows missing
    from the middle of a folder are not detected here; use `delivery.reconcile` to find them.
    """
    batch = ledger.next_batch()
    jobs_to_recover = materialize(
        _get_jobs_without_commits(jobs.select("job_id"), ledger)
    )
    position = struct("ts", *map(column, key))
    folder_stats = outputs.groupBy("output_path").agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        count_rows().alias("rows_in"),
    )
    # A job ID may itself end in a number, so a folder name can be parsed in two ways.
    parsed_names = (
        struct(
            *(
                regexp_extract("output_path", pattern, group).alias(name)
                for group, name in enumerate(("job_id", "named"), 1)
            )
        )
        for pattern in (r"\A(.+)_(-?[0-9]+)\z", r"\A(.+)_(-?[0-9]+)_[0-9]+\z")
    )
    is_complete = col("named") == col("last.ts").cast("string")
    candidates = lookup_join(
        folder_stats.select("*", inline(array(*parsed_names))),
        jobs_to_recover,
        ["job_id"],
        "left_semi",
    )
    candidates = materialize(
        candidates.where(col("named").try_cast("long") <= now).withColumn(
            "is_whole", is_complete
        )
    )
    # Among folders with the same end position, a longer name means a higher commit number.
    complete_folders = candidates.rows.where("is_whole").withColumn(
        "name_length", length("output_path")
    )
    ordered_folders = OrderedGroups.of(
        complete_folders,
        ["job_id"],
        ["last", "name_length", "output_path"],
        at_most=candidates.count,
    )
    folders = checkpoint(
        ordered_folders.with_running(
            earlier=running_sum(lit(1)), before=adjacent_value(col("last"))
        ).rows
    )

    end_positions = folders.select(struct("*").alias("_folder"), "last.*")
    offset_key = (
        to_json(Order("ts", tuple(key)).key_of(outputs.schema)) if key else lit(None)
    )
    commits = end_positions.select(
        "_folder.*", col("ts").alias("offset_value"), offset_key.alias("offset_key")
    )
    ledger.append(commits.withColumn("run_seq", col("earlier") + 1), batch)

    recovered_offsets = folders.groupBy("job_id").agg(
        F.max("last.ts").alias("new_offset"),
        count_rows().alias("folders"),
        F.max(col("first") <= col("before")).alias("overlaps"),
    )
    incomplete_folders = candidates.rows.where(~col("is_whole")).join(
        folders, "output_path", "left_anti"
    )
    incomplete_jobs = incomplete_folders.select(
        "job_id", lit(True).alias("is_incomplete")
    ).distinct()
    warning = when(col("is_incomplete"), "incomplete_folder").when(
        col("overlaps"), "overlapping_folders"
    )
    summary = fill_null_counts(
        jobs_to_recover.rows.join(recovered_offsets, "job_id", "left").join(
            incomplete_jobs, "job_id", "left"
        ),
        "folders",
    )
    return summary.select("job_id", "new_offset", "folders", warning.alias("doubt"))


def _get_jobs_without_commits(jobs: DataFrame, ledger: Ledger) -> DataFrame:
    return jobs.join(ledger.recent().select("job_id").distinct(), "job_id", "left_anti")


def _build_initial_commits(jobs: DataFrame) -> DataFrame:
    return jobs.where(col("new_offset").isNotNull()).select(
        "job_id", lit(1).alias("run_seq"), col("new_offset").alias("offset_value")
    )
