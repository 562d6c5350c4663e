"""Tail append-only files, tracking one byte offset per file."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from tidemark.fleet.offsets import LedgerSnapshot, preview_job_ids, with_offsets
from tidemark.functions.columns import create_local_df
from tidemark.operators.joins import lookup_join
from tidemark.sinks.folders import UniqueFolders
from tidemark.sources.csv_files import has_header
from tidemark.storage.ledger import Ledger, check_job_id, next_run_seq
from tidemark.storage.locations import Location
from tidemark.storage.manifests import (
    check_tasks_can_open,
    read_manifest_lines,
    with_file_lengths,
)
from tidemark.storage.scratch import ScratchScope, store
from tidemark.storage.task_files import CODECS

log = logging.getLogger(__name__)

_LINE_SCHEMA = "file_id bigint, end_offset bigint, line_text string"


@dataclass(frozen=True)
class TailJob:
    """A job that delivers each line of the files in `landing` once, as soon as it is newline-terminated.

    `catalog` lists the files: a unique `file_id`, `file_name` and `header_option`. Empty lines and
    headers are skipped; all others are delivered unchanged, as `file_id`, `end_offset` and `line_text`.

    The ledger tracks each file as a job `<job_id>.<file_id>` with a byte offset. Every launch appends one
    batch, with a commit for each file that advanced and one for `job_id` that records the output folder.
    """

    job_id: str
    catalog: Callable[[], DataFrame]
    landing: Location
    output: Location
    ledger: Ledger

    def __post_init__(self) -> None:
        check_job_id(self.job_id)
        check_tasks_can_open(self.landing)

    def launch(self) -> DataFrame:
        """Ingest the bytes past each file's offset and return one result row per file.

        Results include `status`, `new_offset`, `rows_in` and `error`. A file that is shorter than its offset,
        compressed or unreadable is 'refused' and keeps its offset. All others are 'committed' or 'empty'.
        """
        snapshot = LedgerSnapshot.of(self.ledger)
        last_commit = self.ledger.last(self.job_id)
        files_df = self._files(snapshot)
        sink = UniqueFolders(self.output)
        run_seq = next_run_seq(last_commit)
        folder = sink.folder_name(self.ledger, self.job_id, last_commit, run_seq)
        with ScratchScope(self.landing.spark) as scratch:
            lines_df = scratch.store(self._new_lines(files_df)).rows
            outcomes = store(
                _build_file_outcomes(files_df, lines_df), refused=count("error")
            )
            rejected_ids = outcomes.reduced(
                outcomes.rows.dropna(subset="error").select("file_id")
            )
            valid_lines_df = lookup_join(
                lines_df.where("is_data"), rejected_ids, ["file_id"], "left_anti"
            )
            rows_in = sink.write(
                valid_lines_df.select("file_id", "end_offset", "line_text"),
                self.output / folder,
                run_seq,
            )
        if outcomes.measures["refused"]:
            log.warning(
                "these files are refused: %s",
                preview_job_ids(outcomes.rows.dropna(subset="error")),
            )

        advanced_df = outcomes.rows.where(col("status") == "committed")
        job_commit_df = create_local_df(
            self.landing.spark,
            [(self.job_id, run_seq, run_seq, rows_in, folder)],
            "job_id string, run_seq long, offset_value long, rows_in long, output_path string",
        )
        file_commits_df = advanced_df.select(
            "job_id", "run_seq", col("new_offset").alias("offset_value"), "rows_in"
        )
        self.ledger.append(
            file_commits_df.unionByName(job_commit_df, allowMissingColumns=True),
            snapshot.batch,
        )
        return outcomes.rows.drop("job_id", "run_seq")

    def delivered(self) -> DataFrame:
        """Return the committed lines, with their launch's `run_seq` and `folder` as the leading columns."""
        sink = UniqueFolders(self.output)
        lines_df = sink.read_committed(self.ledger, self.job_id)
        return (
            sink.layout(create_local_df(self.landing.spark, [], _LINE_SCHEMA))
            if lines_df is None
            else lines_df
        )

    def _files(self, snapshot: LedgerSnapshot) -> DataFrame:
        """Return the catalog's files with their saved offset (`start`), current `length` and any `fault`."""
        catalog_df = self.catalog().select(
            concat(lit(f"{self.job_id}."), col("file_id").cast("string")).alias(
                "job_id"
            ),
            col("file_id").cast("long"),
            concat(lit(f"{self.landing.path}/"), "file_name").alias("file_path"),
            has_header().alias("header"),
        )
        files_df = with_file_lengths(with_offsets(catalog_df, snapshot.commits))
        start = coalesce("offset_value", lit(0))
        error = coalesce(
            "fault",
            when(
                col("length") < start,
                format_string("it has %d bytes, but had %d", "length", start),
            ),
            when(
                substring_index("file_path", ".", -1).isin(*CODECS), "it is compressed"
            ),
        )
        return store(files_df.withColumns({"start": start, "fault": error})).rows

    def _new_lines(self, files_df: DataFrame) -> DataFrame:
        valid_files_df = files_df.where(col("fault").isNull())
        # Pack the header flag into `file_id` to avoid joining every line back to its file.
        lines_df = read_manifest_lines(
            valid_files_df.withColumn("file_id", struct("file_id", "header")),
            with_unfinished=False,
        )
        start = col("line_start")
        text = col("line_text")
        is_data = (text != "") & ~(col("file_id.header") & (start == 0))
        end = start + octet_length(text) + 1
        return lines_df.select(
            "file_id.file_id",
            end.alias("end_offset"),
            text,
            is_data.alias("is_data"),
            "fault",
        )


def _build_file_outcomes(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    read_stats_df = lines_df.groupBy("file_id").agg(
        F.max("end_offset").alias("end"),
        count_if("is_data").alias("lines"),
        F.min("fault").alias("read_fault"),
    )
    error = coalesce("fault", "read_fault")
    has_advanced = error.isNull() & col("end").isNotNull()
    return files_df.join(read_stats_df, "file_id", "left").select(
        "job_id",
        (coalesce("run_seq", lit(0)) + 1).alias("run_seq"),
        "file_id",
        when(has_advanced, "committed")
        .when(error.isNull(), "empty")
        .otherwise("refused")
        .alias("status"),
        when(has_advanced, col("end")).otherwise(col("start")).alias("new_offset"),
        when(has_advanced, col("lines")).otherwise(0).alias("rows_in"),
        error.alias("error"),
    )
