"""Job and ledger factories shared by the queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.positions import Order
from tidemark.operators.chunking import pending_rows
from tidemark.operators.transforms import Transform, unchanged
from tidemark.plans.job import Job
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.sinks.base import Sink
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.formats import CSV
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location
from tidemark.storage.scratch import create_workspace

JOB_ID = "job123"
FEED_ORDER = Order("ts")
PEOPLE_ORDER = Order("updated_at", ("person_id",))
PERSON_COLUMNS = ("person_id", "first_name", "last_name", "updated_at")

csv_folders = partial(ChunkFolders, format=CSV)


def compute_chunk_size(row_count: int, parts: int) -> int:
    """Return the chunk size (at least 1) needed to process `row_count` rows in `parts` launches."""
    return max(1, -(-row_count // parts))


def create_job(
    source: Callable[[], DataFrame],
    order: Order,
    parts: int,
    sink: Callable[[Location], Sink] = ChunkFolders,
    transform: Transform = unchanged,
) -> Job:
    """Create a job in a new workspace, with no saved offset and a chunk size of 1/`parts` of the source."""
    source_df = source()
    workspace = create_workspace(source_df.sparkSession, "job")
    job = Job(
        JOB_ID,
        source,
        order,
        1,
        sink(workspace / "output"),
        Ledger(workspace / "ledger"),
        transform,
        "skip",
    )
    return replace(
        job,
        chunk_size=compute_chunk_size(
            pending_rows(job.typed_source(), order, None).count(), parts
        ),
    )


def create_feed_job(
    tables: Tables, parts: int, columns=("feed_id", *RECORD_COLUMNS), **kwargs
) -> Job:
    """Create a job that reads all feeds as one source and keeps rows with equal cursors in the same chunk."""

    def read_source() -> DataFrame:
        return tables["feed_rows"].withColumnRenamed("ts_text", "ts").select(*columns)

    return create_job(read_source, FEED_ORDER, parts, **kwargs)


def create_people_job(tables: Tables, parts: int, **kwargs) -> Job:
    """Create a job that reads `db_people` ordered by update time and ID, so no chunk exceeds the chunk size."""
    return create_job(
        lambda: tables["db_people"].select(*PERSON_COLUMNS),
        PEOPLE_ORDER,
        parts,
        **kwargs,
    )


def create_seeded_ledger(tables: Tables) -> Ledger:
    """Create a ledger in a new workspace, seeded from the `offset_commits` table."""
    return Ledger.starting_with(
        create_workspace(tables.spark, "ledger"), tables["offset_commits"]
    )
