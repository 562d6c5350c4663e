"""Sinks that write each chunk to its own folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tidemark import tuning
from tidemark.errors import SettingsError
from tidemark.operators.joins import lookup_join
from tidemark.sinks.base import Sink
from tidemark.storage.formats import PARQUET, Format, load_schema
from tidemark.storage.ledger import Commit, Ledger, next_run_seq
from tidemark.storage.locations import Draft, Location, InPlaceDraft
from tidemark.storage.manifests import list_files, tasks_can_open
from tidemark.storage.scratch import materialize

# Metadata columns added to rows in folders shared by multiple jobs.
SHARED_COLUMNS = ("job_id", "new_offset", "output_path")

# Partition column that splits a backlog into one folder per chunk.
CHUNK_NO = "chunk_no"

# Commit columns that locate a chunk when it is not stored under its `output_path`.
_EXTERNAL_OUTPUT_COLUMNS = ("output_batch", "output_folder")


@dataclass(frozen=True)
class ChunkFolders(Sink):
    """Writes each chunk to `root/<job_id>_<offset>`. Multiple jobs can share a root.

    If an earlier commit references that folder (after a rewind, or when one cursor value spans
    several chunks), the sequence number is appended: `<job_id>_<offset>_<run_seq>`.
    """

    format: Format = PARQUET

    @property
    def stores_each_row(self) -> bool:
        return True

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        return self.format.write(rows, staging_dir)

    def folder_name(
        self, ledger: Ledger, job_id: str, previous: Commit | None, offset: int
    ) -> str:
        name = f"{job_id}_{offset}"
        suffix = f"_{next_run_seq(previous)}"
        if previous is not None and offset <= previous.peak:
            used_by_previous = (
                previous.output_path is not None and previous.position.offset == offset
            )
            if used_by_previous or ledger.names(name):
                name += suffix
        while (self.root / name).exists() and ledger.names(name):
            name += suffix
        return name

    def leftovers_of(self, run_seq: int) -> list[str]:
        """Return an empty list, since readers find these folders by committed path, not by `run_seq`."""
        return []

    def read_committed(self, ledger: Ledger, job_id: str) -> DataFrame | None:
        return self.read(ledger.history([job_id]))

    def layout(self, empty_df: DataFrame) -> DataFrame:
        null_lit = lit(None)
        return empty_df.select(
            null_lit.cast("long").alias("run_seq"),
            null_lit.cast("string").alias("folder"),
            "*",
        )

    def read(self, commits: DataFrame, with_job: bool = False) -> DataFrame | None:
        """Read the output of `commits`, prepending `job_id` (if `with_job`), `run_seq` and `folder`.

        Returns None if the commits reference no folders. Unreferenced folders are never opened. Chunks
        from fleet launches, which share one folder per batch, are read like any other chunk.
        """
        external = {
            name: col(name) if name in commits.columns else lit(None)
            for name in _EXTERNAL_OUTPUT_COLUMNS
        }
        is_shared = external["output_batch"].isNotNull().alias("is_shared")
        path = coalesce(
            *(value.cast("string") for value in external.values()), "output_path"
        ).alias("place")
        grouped = commits.where(col("output_path").isNotNull()).groupBy(
            "job_id", "output_path", path, is_shared
        )
        committed_at = (
            col("committed_at") if "committed_at" in commits.columns else lit(0)
        )
        chunks = materialize(
            grouped.agg(
                F.min("run_seq").alias("run_seq"), F.min(committed_at).alias("when")
            ),
            own=max_by("place", when(~col("is_shared"), col("run_seq"))),
            shared=max_by("place", when(col("is_shared"), struct("when", "run_seq"))),
        )
        dfs = []
        if latest_path := chunks.measures["own"]:
            df = self._rows_in(
                chunks.rows.where(~col("is_shared")), latest_path, self.format
            )
            dfs.append(df.select(col("label").alias("_chunk"), "row.*"))
        if latest_path := chunks.measures["shared"]:
            df = self._rows_in(chunks.rows.where("is_shared"), latest_path, PARQUET)
            join_key = concat_ws("/", "label", "row.output_path").alias("_chunk")
            dfs.append(df.select(join_key, "row.*").drop(*SHARED_COLUMNS))
        if not dfs:
            return None
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        join_key = concat_ws(
            "/", "place", when(col("is_shared"), col("output_path"))
        ).alias("_chunk")
        metadata = struct(
            *(["job_id"] if with_job else []),
            "run_seq",
            col("output_path").alias("folder"),
        ).alias("_front")
        joined = lookup_join(
            df, chunks.reduced(chunks.rows.select(join_key, metadata)), ["_chunk"]
        )
        return joined.select("_front.*", "*").drop("_front", "_chunk")

    def _rows_in(
        self, chunks: DataFrame, latest_path: str, format: Format
    ) -> DataFrame:
        """Read the chunks as `row` structs in the schema of `latest_path`, with their path as `label`.

        A small number of paths is passed to Spark's reader, which supports predicate pushdown and column
        pruning. Larger sets stay in a DataFrame and are listed and read on the executors where possible,
        so driver memory does not grow with the job's history.
        """
        folder, in_backlog, _ = latest_path.partition("/")
        stored_schema = load_schema(self.root / folder)
        schema = StructType(
            [
                field
                for field in stored_schema
                if not (in_backlog and field.name == CHUNK_NO)
            ]
        )
        paths_df = chunks.select("place").distinct()
        max_paths = tuning.listed_paths(self.root.spark)
        path_rows = (
            paths_df.limit(max_paths + 1) if tasks_can_open(self.root) else paths_df
        ).collect()
        if len(path_rows) <= max_paths or not tasks_can_open(self.root):
            df = format.read([self.root / path for (path,) in path_rows], schema)
            return df.select(
                _relative_file_folder().alias("label"), struct("*").alias("row")
            )
        folders = paths_df.select(
            concat(lit(f"{self.root.path}/"), "place"), "place"
        ).toDF("folder", "label")
        return format.read_listed(list_files(folders, must_exist=True), schema)


@dataclass(frozen=True)
class UniqueFolders(ChunkFolders):
    """Writes each chunk directly to `root/<job_id>_<offset>_<random suffix>`, with no rename.

    Suited to object stores. A folder is only read once committed. Folders from failed launches are
    not cleaned up.
    """

    def folder_name(
        self, ledger: Ledger, job_id: str, previous: Commit | None, offset: int
    ) -> str:
        return f"{job_id}_{offset}_{uuid.uuid4().hex}"

    def draft(self, folder: str) -> Draft:
        return InPlaceDraft(self.root / folder)

    def publish(self, staging_dir: Location, folder: str) -> None:
        if staging_dir.path != (self.root / folder).path:
            raise SettingsError("only plain launches can write to unique folders")


def _relative_file_folder() -> Column:
    """Return a file's folder relative to the root: one path segment, or two for a backlog chunk."""
    parent, name = (
        substring_index(substring_index("_metadata.file_path", "/", -depth), "/", 1)
        for depth in (3, 2)
    )
    return when(
        name.startswith(f"{CHUNK_NO}="), concat_ws("/", parent, name)
    ).otherwise(name)
