"""High-level entry points for configuring and launching an extraction job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import SettingsError
from tidemark.functions.positions import Order
from tidemark.operators.transforms import Transform, unchanged
from tidemark.plans.job import Job, LaunchReport, OnInvalid
from tidemark.sinks.folders import ChunkFolders, UniqueFolders
from tidemark.sources.dispatch import Source
from tidemark.sources.zones import ZoneMapSource
from tidemark.storage.formats import CSV, Format
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location


def extraction(
    spark: SparkSession,
    source: Source | Sequence[Source],
    job_id: str,
    cursor: str,
    chunk_size: int | None = None,
    *,
    output: str,
    ledger: str | Ledger,
    key: Sequence[str] = (),
    strict: bool = False,
    transform: Transform = unchanged,
    on_invalid: OnInvalid = "fail",
    output_format: Format = CSV,
    zones: str | bool = True,
) -> Job:
    """Build a job that writes each chunk of `source` to a folder under `output`.

    `ledger` is a folder path or a `DatabaseLedger`. Output to an object store is written without renames.
    Multiple sources with the same columns are unioned. `key` and `strict` configure the `Order`.
    Settings are validated before any data is read; a missing chunk size is rejected as invalid.

    File sources get a zone map, stored alongside a file-based ledger or in the `zones` folder. Set `zones`
    to False if files may be rewritten without changing their size or modification time.
    """
    sources = [source] if isinstance(source, Source) else list(source)
    if not sources:
        raise SettingsError("a job needs a source")
    first_source, *other_sources = sources
    is_plain_table = first_source.is_database and not (
        other_sources or first_source.schema or first_source.columns
    )
    is_live = any(src.is_database for src in sources)
    if not isinstance(ledger, Ledger):
        ledger = Ledger(Location(spark, ledger))
    sink_cls = (
        ChunkFolders if Location(spark, output).renames_atomically else UniqueFolders
    )

    def load_sources() -> DataFrame:
        last_commit = ledger.last(job_id) if is_live else None
        return reduce(
            DataFrame.unionByName,
            (
                src.load(spark, cursor, last_commit and last_commit.position)
                for src in sources
            ),
        )

    zone_root = (
        Location(spark, zones)
        if isinstance(zones, str)
        else ledger.renames and ledger.root / "zones"
    )
    return Job(
        job_id,
        source=(
            ZoneMapSource(sources, cursor, zone_root)
            if zones and zone_root and not is_live
            else load_sources
        ),
        order=Order(cursor, tuple(key), strict),
        chunk_size=chunk_size,
        sink=sink_cls(Location(spark, output), output_format),
        ledger=ledger,
        transform=transform,
        on_invalid=on_invalid,
        is_live=is_live,
        reach=first_source.table(spark).reach if is_plain_table else None,
    )


def extract(
    spark: SparkSession,
    source: Source | Sequence[Source],
    job_id: str,
    cursor: str,
    chunk_size: int | None = None,
    **settings,
) -> LaunchReport:
    """Build an `extraction` job with these settings and launch it once."""
    return extraction(spark, source, job_id, cursor, chunk_size, **settings).launch()
