"""Resumable, incremental extraction on Spark: process a source in chunks and persist the offset."""

from tidemark.errors import (
    InvalidCursorError,
    SettingsError,
    SourceChangedError,
    StaleOffsetError,
)
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import UNLIMITED
from tidemark.operators.failures import fail_jobs
from tidemark.operators.transforms import per_batch, per_job, per_row
from tidemark.plans.extract import extract, extraction
from tidemark.plans.job import Job, LaunchReport
from tidemark.plans.tail import TailJob
from tidemark.sinks.folders import ChunkFolders, UniqueFolders
from tidemark.sources.dispatch import Source
from tidemark.storage.database_ledger import DatabaseLedger
from tidemark.storage.formats import Csv, Parquet
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location

__all__ = [
    "UNLIMITED",
    "ChunkFolders",
    "Csv",
    "DatabaseLedger",
    "InvalidCursorError",
    "Job",
    "LaunchReport",
    "Ledger",
    "Location",
    "Order",
    "Parquet",
    "Position",
    "SettingsError",
    "Source",
    "SourceChangedError",
    "StaleOffsetError",
    "TailJob",
    "UniqueFolders",
    "extract",
    "extraction",
    "fail_jobs",
    "per_batch",
    "per_job",
    "per_row",
]
