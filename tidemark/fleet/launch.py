"""Launch all jobs together, using a number of Spark jobs that is independent of the fleet size.

One folder per chunk would create millions of small files. Instead, all chunks are written to a single
Parquet folder, `output/<ledger batch>`, sorted by `job_id` within each file and tagged with their commit's
`new_offset` and `output_path`. The commits are then appended atomically and reference that batch, so
`ChunkFolders` on the same folder reads these chunks like those of single-job launches. Tied rows are never
split across chunks. If the ledger does not use renames, or the output is on an object store, the folder is
written in place under a random batch number.

A `transform` receives the chunks of all jobs and must preserve the three columns above. It can fail
individual jobs with `fail_jobs`; `per_job` does this for Python code that raises an exception.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    json_array_length,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tidemark import tuning
from tidemark.errors import SettingsError, StaleOffsetError
from tidemark.fleet.offsets import LedgerSnapshot, preview_job_ids, with_offsets
from tidemark.fleet.pending import (
    prefilter_next_chunks,
    number_backlog_rows,
    get_pending_for_any_job,
)
from tidemark.fleet.settings import is_runnable
from tidemark.functions.columns import column, trunc_div
from tidemark.operators.chains import plan_chunks
from tidemark.operators.failures import collecting_failures
from tidemark.operators.joins import lookup_join, range_join, with_join_hint
from tidemark.operators.transforms import Transform, unchanged
from tidemark.sinks.folders import SHARED_COLUMNS
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import checkpoint, store

log = logging.getLogger(__name__)

# Columns that a launch adds to the records during processing.
_RESERVED_COLUMNS = {*SHARED_COLUMNS, "row_no", "first_row", "last_row"}

_KEY_MISMATCH_MESSAGE = (
    "its saved position has a key that this launch does not order by"
)


def launch_all(
    jobs: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    output: Location,
    transform: Transform = unchanged,
    key: Sequence[str] = (),
    is_sound: Column | None = None,
    standing: LedgerSnapshot | None = None,
) -> DataFrame:
    """Write and commit the next chunk for each job. A job that cannot launch does not block the others.

    `key` lists the string or integer tie-breaker columns, whose values are saved with the offset. A job is
    rejected if its saved key has a different number of values, or if its settings fail `is_sound`
    (default: `is_runnable`). If `records` was already filtered by offset, pass the ledger snapshot that
    those offsets came from as `standing`.

    Returns one row per job with `status` ('rejected', 'empty', 'failed' or 'committed'), `previous_offset`,
    `new_offset`, `rows_in`, the new commit's `run_seq`, and any `error`.
    """
    _check_reserved_columns(records)
    launch = _FleetLaunch(
        jobs,
        ledger,
        output,
        transform,
        key,
        is_sound,
        standing or LedgerSnapshot.of(ledger),
    )
    # Checkpoint so that the sort's sampling pass does not scan the source again.
    candidates = checkpoint(prefilter_next_chunks(launch.runnable, records))
    chunks = launch.deliver(
        *(
            _plan_keyed_chunks(launch.runnable, candidates, key)
            if key
            else _plan_cursor_chunks(launch.runnable, candidates)
        )
    )
    status = (
        when(~col("runnable"), "rejected")
        .when(col("rows_in").isNull(), "empty")
        .when(col("error").isNotNull(), "failed")
        .otherwise("committed")
    )

    def if_committed(name: str) -> Column:
        return when(status == "committed", col(name))

    outcomes = launch.jobs.drop("run_seq").join(
        chunks.drop("offset_key"), "job_id", "left"
    )
    return outcomes.select(
        "job_id",
        status.alias("status"),
        col("offset_value").alias("previous_offset"),
        coalesce(if_committed("new_offset"), "offset_value").alias("new_offset"),
        coalesce(if_committed("rows_in"), lit(0)).alias("rows_in"),
        if_committed("run_seq").alias("run_seq"),
        coalesce("error", when(~col("key_fits"), _KEY_MISMATCH_MESSAGE)).alias("error"),
    )


def catch_up_all(
    jobs: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    output: Location,
    transform: Transform = unchanged,
    is_sound: Column | None = None,
) -> DataFrame:
    """Process every backlog with a single sort, producing the same chunks as repeated `launch_all` calls.

    Jobs that have an offset key or that fail in the transform are logged and keep their current offset.
    Returns the new commits: `job_id`, `run_seq`, `new_offset`, `rows_in` and `output_path`.
    """
    _check_reserved_columns(records)
    launch = _FleetLaunch(
        jobs, ledger, output, transform, (), is_sound, LedgerSnapshot.of(ledger)
    )
    if keyed_job_ids := preview_job_ids(launch.jobs.where(~col("key_fits"))):
        log.warning(
            "these jobs save a key with their offset, and are not caught up: %s",
            keyed_job_ids,
        )
    numbered_rows, backlogs = number_backlog_rows(
        launch.runnable, get_pending_for_any_job(launch.runnable, records)
    )
    cursor_ranges = numbered_rows.groupBy("feed_id", col("ts").alias("cursor")).agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    planned_chunks = checkpoint(plan_chunks(cursor_ranges, backlogs))
    row_ranges = lookup_join(
        planned_chunks, launch.jobs.select("job_id", "run_seq"), ["job_id"]
    )
    chunks = launch.deliver(
        numbered_rows, row_ranges.withColumn("offset_key", _null_string())
    )
    return chunks.where(col("error").isNull()).select(
        "job_id", "run_seq", "new_offset", "rows_in", "output_path"
    )


class _FleetLaunch:
    """Holds the job state at the start of a launch, and writes and commits chunks based on it."""

    def __init__(
        self,
        jobs: DataFrame,
        ledger: Ledger,
        output: Location,
        transform: Transform,
        key: Sequence[str],
        is_sound: Column | None,
        standing: LedgerSnapshot,
    ):
        self._ledger = ledger
        self._output = output
        self._transform = transform
        self._batch = standing.batch
        self._has_leftover = (output / self._batch).exists()
        is_valid = (is_runnable() if is_sound is None else is_sound).alias("sound")
        job_states = with_offsets(
            jobs.select("job_id", "feed_id", "chunk_size", is_valid), standing.commits
        )
        key_matches = col("offset_key").isNull() | (
            json_array_length("offset_key") == len(key)
        )
        self.jobs = job_states.withColumns(
            {"key_fits": key_matches, "runnable": col("sound") & key_matches}
        )
        self.runnable = self.jobs.where("runnable")

    def deliver(self, numbered_rows: DataFrame, row_ranges: DataFrame) -> DataFrame:
        """Write and commit one chunk per row range. Each range has a `chunk_no` and its job's last `run_seq`.

        Returns the commits with an `error` column, which is null for those that were saved.
        """
        chunks = checkpoint(self._as_commits(row_ranges))
        row_bucket = trunc_div(col("row_no"), tuning.task_rows(chunks.sparkSession))
        rows = (
            range_join(
                numbered_rows, chunks.select(*SHARED_COLUMNS, "first_row", "last_row")
            )
            .repartition("job_id", row_bucket)
            .sortWithinPartitions("job_id", "row_no")
        )
        rows, chunks = self._transformed(
            rows.drop("row_no", "first_row", "last_row"), chunks
        )
        commits = chunks.where(col("error").isNull()).withColumnRenamed(
            "new_offset", "offset_value"
        )
        self._ledger.append(
            commits.withColumn("output_batch", lit(self._write(rows))), self._batch
        )
        return chunks.drop("first_row", "last_row")

    def _write(self, rows: DataFrame) -> int:
        """Write the rows to a folder that no commit references yet, and return its batch number."""
        if not (self._ledger.renames and self._output.renames_atomically):
            batch = 2**62 + secrets.randbits(62)
            PARQUET.write(rows, self._output / batch)
            return batch
        with Draft(self._output) as staging:
            PARQUET.write(rows, staging)
            if self._ledger.next_batch() != self._batch:
                raise StaleOffsetError(
                    "the ledger was extended while the chunks were written"
                )
            if self._has_leftover:
                self._output.set_aside(str(self._batch))
            try:
                staging.move_to(self._output / self._batch)
            except FileExistsError as error:
                raise StaleOffsetError(
                    f"another launch has just written batch {self._batch}"
                ) from error
        return self._batch

    def _transformed(
        self, rows: DataFrame, chunks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the transformed rows of the successful jobs, and all chunks with their job's `error`."""
        with collecting_failures() as failure_dfs:
            result = self._transform(rows)
        if missing := [name for name in SHARED_COLUMNS if name not in result.columns]:
            raise SettingsError(f"the transform must keep the columns {missing}")
        if not failure_dfs:
            return result, chunks.withColumn("error", _null_string())
        failures = store(
            reduce(DataFrame.union, failure_dfs)
            .groupBy("job_id")
            .agg(F.min("error").alias("error"))
        )
        if failures.count:
            log.warning(
                "the transform failed %d jobs, among them %s",
                failures.count,
                preview_job_ids(failures.rows),
            )
        successful_rows = lookup_join(
            result, failures.select("job_id"), ["job_id"], "left_anti"
        )
        return successful_rows, lookup_join(chunks, failures, ["job_id"], "left")

    def _as_commits(self, row_ranges: DataFrame) -> DataFrame:
        """Build a commit per row range, with a `run_seq`, a row count and a previously unused `output_path`."""
        run_seq = coalesce("run_seq", lit(0)) + col("chunk_no")
        with_base_path = row_ranges.withColumn(
            "output_path", concat_ws("_", "job_id", "new_offset")
        )
        existing_paths = (
            self._ledger.history()
            .select("output_path", lit(True).alias("is_taken"))
            .distinct()
        )
        unique_path = concat_ws("_", "output_path", when(col("is_taken"), run_seq))
        return with_base_path.join(existing_paths, "output_path", "left").select(
            "job_id",
            run_seq.alias("run_seq"),
            "new_offset",
            "offset_key",
            (col("last_row") - col("first_row") + 1).alias("rows_in"),
            unique_path.alias("output_path"),
            "first_row",
            "last_row",
        )


def _check_reserved_columns(records: DataFrame) -> None:
    if conflicts := [
        name for name in records.columns if name.lower() in _RESERVED_COLUMNS
    ]:
        raise SettingsError(
            f"a fleet launch adds the columns {conflicts} itself; rename those of the records"
        )


def _plan_cursor_chunks(
    jobs: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered records and each job's first chunk, extended to all rows tied with its N-th row."""
    numbered_rows, backlogs = number_backlog_rows(jobs, records)
    cursors = numbered_rows.select("feed_id", col("ts").alias("new_offset"), "row_no")
    boundary_rows = backlogs.select(
        "job_id", "run_seq", "first_row", col("nth_row").alias("row_no")
    )
    end_offsets = cursors.join(with_join_hint(boundary_rows), "row_no").drop("row_no")
    last_row_per_cursor = cursors.groupBy("feed_id", "new_offset").agg(
        F.max("row_no").alias("last_row")
    )
    chunks = end_offsets.join(last_row_per_cursor, ["feed_id", "new_offset"])
    return numbered_rows, chunks.withColumns(
        {"chunk_no": lit(1), "offset_key": _null_string()}
    )


def _plan_keyed_chunks(
    jobs: DataFrame, records: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Plan chunks like `_plan_cursor_chunks`, using (cursor, key) as a composite cursor."""
    key_types = [records.schema[name].dataType for name in key]
    if not all(isinstance(dtype, (StringType, IntegralType)) for dtype in key_types):
        raise SettingsError(
            f"the key {list(key)} of a fleet launch must be text or integers"
        )

    def build_position(
        cursor: Column, is_after_ties: Column, key_values: list[Column]
    ) -> Column:
        key_fields = (value.alias(f"key_{i}") for i, value in enumerate(key_values))
        return struct(
            cursor.cast("long").alias("cursor"),
            is_after_ties.alias("is_behind_tie"),
            *key_fields,
        )

    parsed_key = from_json("offset_key", "array<string>")
    offset = col("offset_value")
    saved_key = [get(parsed_key, i).cast(dtype) for i, dtype in enumerate(key_types)]
    start_position = when(
        offset.isNotNull(), build_position(offset, parsed_key.isNull(), saved_key)
    )
    row_position = build_position(col("ts"), lit(False), [column(name) for name in key])
    numbered_rows, chunks = _plan_cursor_chunks(
        jobs.withColumn("offset_value", start_position),
        records.withColumn("ts", row_position),
    )
    end_position = col("new_offset")
    end_key = to_json(
        array(*(end_position[f"key_{i}"].cast("string") for i in range(len(key))))
    )
    return (
        numbered_rows.withColumn("ts", col("ts")["cursor"]),
        chunks.withColumns(
            {"new_offset": end_position["cursor"], "offset_key": end_key}
        ),
    )


def _null_string() -> Column:
    return lit(None).cast("string")
