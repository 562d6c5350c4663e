"""Launch all jobs in one batch, each using the source and cursor column from its own settings."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidemark.errors import SettingsError
from tidemark.fleet.launch import launch_all
from tidemark.fleet.offsets import (
    LedgerSnapshot,
    min_processed_offset,
    preview_job_ids,
    with_offsets,
)
from tidemark.fleet.settings import has_chunk_size
from tidemark.functions.columns import compute_once
from tidemark.functions.cursors import is_past_offset, parse_cursor
from tidemark.operators.joins import lookup_join
from tidemark.operators.transforms import Transform, unchanged
from tidemark.sources.csv_files import has_header
from tidemark.sources.dispatch import Source
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location
from tidemark.storage.scratch import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FleetReport:
    """The result of launching all jobs.

    `jobs` has one row per job with its `status`, `rows_in`, the `new_offset` if it committed, its
    source's `rows_invalid`, and any `error` with the `file_path` that caused it.

    `left_out` holds the rejected records: `source_type`, `source`, `cursor`, `file_path`,
    `line_text` and the `reason`, either 'bad_quoting' or 'bad_cursor'.
    """

    jobs: DataFrame
    left_out: DataFrame


def source_name() -> Column:
    """Return the `source_path` directory for CSV jobs, and the table name `feed_<feed_id>` otherwise."""
    table_name = concat(lit("feed_"), col("feed_id").cast("string"))
    return when(col("source_type") == "csv", col("source_path")).otherwise(table_name)


def launch_from_settings(
    jobs: DataFrame,
    sources: Mapping[str, Source],
    columns: Sequence[str],
    ledger: Ledger,
    output: Location,
    transform: Transform = unchanged,
    name: Column | None = None,
) -> FleetReport:
    """Deliver each job's next chunk as the string `columns` plus the cursor `ts`.

    `sources` maps each `source_type` to its location and read options. `name`, which defaults to
    `source_name`, selects each job's source; see `Source.load_each`. Settings are matched exactly. Columns
    are resolved from each file's own header, or from the source's `columns`. Jobs with the same source and
    cursor share one scan, which keeps only the records still pending for at least one of them.

    A job's status is the first of 'bad_type', 'bad_size', 'no_source', 'unreadable' and 'no_cursor_column'
    that applies, or else the status from `launch_all`. An unreadable file fails only the jobs that read its
    source. Those jobs deliver nothing, not even from their readable files.
    """
    if not sources or {"feed_id", "ts"} & {col_name.lower() for col_name in columns}:
        raise SettingsError(
            "a launch needs a type of source, and columns other than 'feed_id' and 'ts'"
        )
    snapshot = LedgerSnapshot.of(ledger)
    is_csv = col("source_type").isin(
        [kind for kind, source in sources.items() if source.type == "csv"]
    )
    job_settings = jobs.select(
        "job_id",
        "source_type",
        "chunk_size",
        (source_name() if name is None else name).alias("name"),
        (~is_csv | has_header()).alias("header"),
        col("cursor_column").alias("cursor"),
    )
    scan_id = xxhash64(to_json(struct("source_type", "name", "header", "cursor")))
    job_states = with_offsets(
        job_settings.withColumn("feed_id", scan_id), snapshot.commits
    )
    scans = job_states.where(has_chunk_size()).groupBy(
        "feed_id", "source_type", "name", "header", "cursor"
    )
    scans = scans.agg(min_processed_offset().alias("passed"))

    scan_results = [
        _read(source, scans.where(col("source_type") == kind), columns)
        for kind, source in sources.items()
    ]
    parts, records, invalid_records = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*scan_results)
    )
    validated = store(
        _with_validation_results(job_states, parts, invalid_records, list(sources)),
        unreadable=count("fault"),
    )
    if validated.measures["unreadable"]:
        log.warning(
            "some sources cannot be read, such as those of %s",
            preview_job_ids(validated.rows.dropna(subset="fault")),
        )

    value_cols = (
        col("values")[index].alias(col_name) for index, col_name in enumerate(columns)
    )
    pending = records.select("feed_id", *value_cols, "ts")
    outcomes = launch_all(
        validated.rows,
        pending,
        ledger,
        output,
        transform,
        (),
        col("flaw").isNull(),
        snapshot,
    )
    return FleetReport(
        outcomes.join(
            validated.rows.select("job_id", "flaw", "fault", "rows_invalid"), "job_id"
        ).select(
            "job_id",
            coalesce("flaw", "status").alias("status"),
            "rows_in",
            when(col("status") == "committed", col("new_offset")).alias("new_offset"),
            coalesce("rows_invalid", lit(0)).alias("rows_invalid"),
            "fault.file_path",
            coalesce("fault.fault", "error").alias("error"),
        ),
        invalid_records.dropna(subset="left_out").select("left_out.*"),
    )


def _read(
    source: Source, scans: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Return each scan's parts, pending records and invalid records (rejected rows and read errors).

    Scan settings are passed to the task that reads each part, so records are filtered without a shuffle.
    """
    loaded = source.load_each(scans.select("name", "header").distinct())
    column_names = (
        when(col("header"), col("columns"))
        if source.columns is None
        else lit(list(source.columns))
    )

    def column_index(name: Column) -> Column:
        return (array_position(column_names, name) - 1).cast("int")

    # An empty file has no header, so it does not count as missing the cursor column.
    has_cursor = coalesce(
        column_index(col("cursor")) >= 0, col("header") & col("columns").isNull()
    )
    indices = array(
        *(column_index(name) for name in (col("cursor"), *map(lit, columns)))
    )
    parts = lookup_join(loaded.parts, scans, ["name", "header"]).withColumns(
        {"has_cursor": has_cursor, "places": indices}
    )
    parts = store(parts.drop("columns"))
    valid_parts = parts.reduced(
        parts.rows.where(col("has_cursor") & col("fault").isNull()).drop("fault")
    )

    scan_settings = struct("feed_id", "header", "passed", "places")
    scans_by_file = valid_parts.rows.groupBy("file_id").agg(
        collect_list(scan_settings).alias("readings")
    )
    is_header = coalesce(col("header") & col("opens_file"), lit(False))
    raw_records = loaded.read(loaded.parts.join(scans_by_file, "file_id"), ["readings"])
    raw_records = raw_records.select("*", inline("readings")).where(~is_header)
    cursor, *values = (
        loaded.value(get("fields", col("places")[i])) for i in range(len(columns) + 1)
    )
    ts = col("ts")
    read_error = when(col("fault").isNotNull(), struct("file_path", "fault")).alias(
        "fault"
    )
    reason = (
        when(col("fields").isNull(), "bad_quoting")
        .otherwise("bad_cursor")
        .alias("reason")
    )
    filtered = compute_once(raw_records, "ts", parse_cursor(cursor)).where(
        ts.isNull() | is_past_offset(ts, col("passed"))
    )
    records = store(
        filtered.select(
            "feed_id",
            ts,
            when(ts.isNotNull(), array(*values)).alias("values"),
            when(ts.isNull(), struct("file_id", "line_text", reason, "fault")).alias(
                "unusable"
            ),
        )
    ).rows

    file_metadata = valid_parts.select(
        "feed_id", "file_id", "source_type", "name", "cursor", "file_path"
    )
    rejected_record = struct(
        "source_type",
        col("name").alias("source"),
        "cursor",
        "file_path",
        "line_text",
        "reason",
    )
    invalid_records = records.where(ts.isNull()).select("feed_id", "unusable.*")
    return (
        parts.rows.select("feed_id", "has_cursor", read_error),
        records.where(ts.isNotNull()).drop("unusable"),
        lookup_join(invalid_records, file_metadata, ["feed_id", "file_id"]).select(
            "feed_id",
            when(col("fault").isNull(), rejected_record).alias("left_out"),
            read_error,
        ),
    )


def _with_validation_results(
    jobs: DataFrame,
    parts: DataFrame,
    invalid_records: DataFrame,
    source_types: list[str],
) -> DataFrame:
    """Add each job's validation failure (`flaw`), first source read error (`fault`) and `rows_invalid`."""
    checks = parts.unionByName(invalid_records.select("feed_id", "fault"), True)
    feed_summary = checks.groupBy("feed_id").agg(
        F.min("has_cursor").alias("has_cursor"),
        F.min("fault").alias("fault"),
        count_if(col("has_cursor").isNull() & col("fault").isNull()).alias(
            "rows_invalid"
        ),
    )
    failure_reason = (
        when(~coalesce(col("source_type").isin(source_types), lit(False)), "bad_type")
        .when(~has_chunk_size(), "bad_size")
        .when(col("has_cursor").isNull(), "no_source")
        .when(col("fault").isNotNull(), "unreadable")
        .when(~col("has_cursor"), "no_cursor_column")
    )
    return lookup_join(jobs, feed_summary, ["feed_id"], "left").withColumn(
        "flaw", failure_reason
    )
