"""Process an entire backlog in a fixed number of passes instead of one scan per chunk."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tidemark.errors import SettingsError
from tidemark.functions.columns import count_rows, ceil_div
from tidemark.functions.positions import Order
from tidemark.operators.chains import plan_chunks
from tidemark.operators.chunking import check_chunk_size, pending_rows
from tidemark.operators.joins import range_join
from tidemark.operators.ordering import number_rows
from tidemark.operators.transforms import unchanged
from tidemark.plans.job import Job
from tidemark.sinks.folders import CHUNK_NO, ChunkFolders
from tidemark.storage.ledger import Commit, candidate_job_ids, next_run_seq
from tidemark.storage.locations import FileSet, Location
from tidemark.storage.scratch import checkpoint

# Each task commits its own files to the final location instead of leaving that to the driver.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def drain_in_bulk(job: Job) -> DataFrame:
    """Produce the same chunks and commits as launching until empty, but sort the source only once.

    Requires a unique key and a `ChunkFolders` sink. The transform receives all chunks at once, so it
    must operate row by row and preserve the `chunk_no` column.

    Tasks write chunks directly to `<job_id>_backlog_<random suffix>/chunk_no=<number>`. A single batch of
    commits then records each chunk's usual name and physical location, so nothing is renamed and all
    chunks are committed atomically. A failed drain leaves an orphaned folder that no commit references.

    Returns one row per chunk with `chunk_no`, `rows_in`, and the order columns of its `first` and `last` row.
    """
    if not job.order.key or job.order.strict or not isinstance(job.sink, ChunkFolders):
        raise SettingsError(
            "draining at once needs an order with a unique key, and chunk folders"
        )
    batch = job.ledger.next_batch()
    last_commit = job.ledger.last(job.job_id)
    start_position = last_commit and last_commit.position
    source_df = job.read(start_position).rows
    numbered_df = number_rows(
        pending_rows(source_df, job.order, start_position), job.order.columns, "_row"
    )
    chunked_df = numbered_df.withColumn(
        CHUNK_NO, ceil_div(col("_row"), job.chunk_size)
    ).drop("_row")
    output_df = job.transform(chunked_df)
    if CHUNK_NO not in output_df.columns:
        raise SettingsError(f"the transform must keep the column {CHUNK_NO!r}")

    sort_key = struct(*job.order.columns)
    chunks_df = checkpoint(
        chunked_df.groupBy(CHUNK_NO).agg(
            count_rows().alias("rows_in"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    backlog_folder = f"{job.job_id}_backlog_{uuid.uuid4().hex}"
    job.sink.format.write(
        output_df, job.sink.root / backlog_folder, [CHUNK_NO], **_COMMITTER_V2_OPTIONS
    )
    commits_df = _as_commits(job, last_commit, chunks_df, source_df.schema)
    if job.transform is not unchanged:
        commits_df = _remap_empty_chunks(commits_df, job.sink.root / backlog_folder)
    output_folder = concat(
        lit(f"{backlog_folder}/{CHUNK_NO}="), col(CHUNK_NO).cast("string")
    )
    job.ledger.append(commits_df.withColumn("output_folder", output_folder), batch)
    return chunks_df


def _as_commits(
    job: Job, last_commit: Commit | None, chunks_df: DataFrame, schema: StructType
) -> DataFrame:
    """Build one commit per chunk, using the folder name an individual launch would have assigned."""
    end_offsets_df = chunks_df.select(
        struct(CHUNK_NO, "rows_in").alias("_chunk"), "last.*"
    ).select(
        "_chunk.*",
        job.order.offset_of(schema).alias("offset_value"),
        to_json(job.order.key_of(schema)).alias("offset_key"),
    )
    first_chunks_df = end_offsets_df.groupBy("offset_value").agg(
        F.min(CHUNK_NO).alias("first_chunk")
    )
    base_names_df = end_offsets_df.join(first_chunks_df, "offset_value").withColumn(
        "name", concat_ws("_", lit(job.job_id), "offset_value")
    )
    history_df = job.ledger.history(candidate_job_ids(f"{job.job_id}_"))
    used_names_df = history_df.select(
        col("output_path").alias("name"), lit(True).alias("is_taken")
    ).distinct()
    run_seq = col(CHUNK_NO) + (next_run_seq(last_commit) - 1)
    needs_suffix = col("is_taken").isNotNull() | (col(CHUNK_NO) > col("first_chunk"))
    return base_names_df.join(used_names_df, "name", "left").withColumns(
        {
            "job_id": lit(job.job_id),
            "run_seq": run_seq,
            "output_path": concat_ws("_", "name", when(needs_suffix, run_seq)),
            "peak": greatest("offset_value", lit(last_commit and last_commit.peak)),
        }
    )


def _remap_empty_chunks(commits_df: DataFrame, output_dir: Location) -> DataFrame:
    """Point chunks emptied by the transform, which have no folder, to a shared empty `chunk_no=0` folder."""
    (output_dir / f"{CHUNK_NO}=0").make_folder()
    files_df = FileSet(output_dir.spark, output_dir.path).load(
        "binaryFile", recursiveFileLookup=True
    )
    written_chunks_df = files_df.select(
        regexp_extract("path", r"=(\d+)/[^/]+$", 1).cast("long").alias("filled")
    ).distinct()
    joined_df = commits_df.join(
        written_chunks_df, col(CHUNK_NO) == col("filled"), "left"
    )
    return joined_df.withColumn(CHUNK_NO, coalesce("filled", lit(0)))


def simulate_strict_drain(df: DataFrame, order: Order, chunk_size: int) -> DataFrame:
    """Report which rows of `df` a strict-mode drain would deliver or skip, without running it.

    Adds `chunk_no` (the chunk that delivers or skips the row) and `delivered`. A strict chunk commits
    the same offset as one that keeps ties together, but stops writing after `chunk_size` rows.
    """
    check_chunk_size(chunk_size)
    numbered_df = number_rows(pending_rows(df, order, None), order.columns)
    row_bounds = [F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")]
    cursor_ranges_df = numbered_df.groupBy(
        order.offset_of(df.schema).alias("cursor")
    ).agg(*row_bounds)
    backlog_df = (
        numbered_df.agg(*row_bounds)
        .where(col("first_row").isNotNull())
        .withColumns(
            {
                "job_id": lit("strict"),
                "offset_value": lit(None).cast("long"),
                "chunk_size": lit(chunk_size),
            }
        )
    )
    chunks_df = plan_chunks(cursor_ranges_df, backlog_df).select(
        CHUNK_NO, "first_row", "last_row"
    )
    is_delivered = col("row_no") - col("first_row") < chunk_size
    return range_join(numbered_df, chunks_df).select(
        *df.columns, CHUNK_NO, is_delivered.alias("delivered")
    )
