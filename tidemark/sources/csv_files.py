"""Parse CSV records into columns, either from files or from a DataFrame of their lines.

A `lines` DataFrame has `file_id`, `line_no` and `line_text`. The matching `files` DataFrame has
`file_id` and `header_option`; only the exact string 'true' marks line 1 as a header.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from tidemark.errors import SettingsError
from tidemark.functions.columns import compute_once, count_rows, fill_null_counts
from tidemark.functions.csv_fields import (
    field,
    header_names,
    header_position,
    split_line,
    unquote,
)
from tidemark.functions.cursors import parse_cursor
from tidemark.operators.joins import lookup_join
from tidemark.sources.csv_reader import CsvReader
from tidemark.storage.formats import csv_read_options
from tidemark.storage.locations import FileSet, Location
from tidemark.storage.splits import (
    ACCEPTED,
    QUARANTINE,
    publish_parts,
    quarantine_if,
    read_parts,
)

log = logging.getLogger(__name__)

# Default record schema: three string fields followed by the cursor.
RECORD_FIELDS = ("id", "first_name", "last_name", "ts")


def has_header() -> Column:
    return col("header_option").eqNullSafe("true")


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: bool = False,
    names: Sequence[str] | None = None,
    **reader_options,
) -> DataFrame:
    """Read well-formed CSV records as string columns plus `file_path`. `reader_options` go to `CsvReader`."""
    reader = CsvReader(header, **reader_options)
    parsed = parse_text_rows(reader.records(FileSet(spark, paths)), reader, names)
    return parsed.where(col("reason").isNull()).select("row.*", "file_path")


def parse_text_rows(
    records: DataFrame, reader: CsvReader, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop header records and add a `row` struct of string columns, without type inference.

    Leading fields are named by `names`, which defaults to the header names or to `_c0`, `_c1`, ...
    Missing fields are null and extra fields are dropped. A malformed record gets a row of nulls and
    the `reason` 'bad_quoting'. If the names come from a header, a file with a different header fails
    the scan, because its values would be mapped to the wrong columns.
    """
    is_header = col("opens_file")
    values = transform("fields", unquote)
    if names is None:
        first_row = records.where("near_start").select(values).first()
        if first_row is None or first_row[0] is None:
            raise SettingsError(
                "the CSV source has no sound first line to take its columns from"
            )
        names = [
            name if reader.header and name else f"_c{index}"
            for index, name in enumerate(first_row[0])
        ]
        is_mismatch = ~values.eqNullSafe(
            array(*(lit(name).cast("string") for name in first_row[0]))
        )
        error_message = concat(
            lit("the header differs from that of the other files: "), "file_path"
        )
        is_header = when(is_header & is_mismatch, raise_error(error_message)).otherwise(
            is_header
        )
    row = struct(
        *(
            field(col("fields"), position).alias(name)
            for position, name in enumerate(names, 1)
        )
    )
    data_records = records.where(~is_header) if reader.header else records
    return data_records.withColumns(
        {"row": row, "reason": when(col("fields").isNull(), "bad_quoting")}
    )


def parse_typed_rows(
    records: DataFrame, reader: CsvReader, schema: str, options: Mapping[str, object]
) -> DataFrame:
    """Like `parse_text_rows`, but parse fields by position into `schema` using Spark's CSV `options`.

    An empty quoted field is parsed as an empty string rather than null. A record with a type mismatch
    or the wrong number of fields gets a row of nulls and the `reason` 'bad_value'.
    """
    csv_options = {
        **csv_read_options(),
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_unfit",
    }
    csv_options |= {
        "sep": reader.sep,
        **{name: str(value) for name, value in options.items()},
    }
    is_well_formed = col("fields").isNotNull()
    corrupt_record = col("row._unfit")
    values = when(
        is_well_formed, from_csv("line_text", f"{schema}, _unfit string", csv_options)
    )
    parsed = compute_once(
        records.where(~col("opens_file")) if reader.header else records, "row", values
    )
    reason = when(~is_well_formed, "bad_quoting").when(
        corrupt_record.isNotNull(), "bad_value"
    )
    return parsed.withColumns(
        {
            "row": when(corrupt_record.isNull(), col("row").dropFields("_unfit")),
            "reason": reason,
        }
    )


def drop_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Drop headers and empty lines. Only the first line of each file is joined to `files`."""
    lines = lines.where(col("line_text") != "")
    is_first_line = col("line_no") == 1
    first_data_lines = lines.where(is_first_line).join(
        files.where(has_header()), "file_id", "left_anti"
    )
    return lines.where(~is_first_line).unionByName(first_data_lines)


def parse_by_position(
    lines: DataFrame, names: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Parse `line_text` into the columns `names` by position. The last column is an integer cursor.

    Adds `reason`, which is null for valid lines. Invalid lines get 'bad_quoting', 'too_few_fields'
    or 'bad_cursor', and all their parsed fields are null.
    """
    fields, (*string_cols, cursor) = col("_fields"), names
    parsed = compute_once(
        _with_fields(lines), cursor, parse_cursor(field(fields, len(names)))
    )
    reason = (
        when(fields.isNull(), "bad_quoting")
        .when(size(fields) < len(names), "too_few_fields")
        .when(col(cursor).isNull(), "bad_cursor")
    )
    is_valid = col(cursor).isNotNull()
    values = [
        when(is_valid, field(fields, position)).alias(name)
        for position, name in enumerate(string_cols, 1)
    ]
    return parsed.select(*lines.columns, reason.alias("reason"), *values, cursor)


def prepare_quarantine_split(records: DataFrame) -> tuple[DataFrame, Column]:
    """Prepare `parse_by_position` output for a quarantine split. Only rejected lines keep their raw text."""
    is_rejected = col("reason").isNotNull()
    prepared = records.withColumn("line_text", when(is_rejected, col("line_text")))
    return prepared, quarantine_if(is_rejected)


def parse_and_quarantine(
    lines: DataFrame, files: DataFrame, target: Location
) -> DataFrame:
    """Write parsed records to `target/accepted` and rejected lines to `target/quarantine`."""
    splits = [ACCEPTED, QUARANTINE]
    records, split_col = prepare_quarantine_split(
        parse_by_position(drop_headers(lines, files))
    )
    counts = publish_parts(records, split_col, splits, target)
    log.info("bound %d lines and quarantined %d", counts[ACCEPTED], counts[QUARANTINE])
    return read_parts(target, splits)


def check_headers(
    lines: DataFrame, files: DataFrame, cursor: str, expected_position: int
) -> DataFrame:
    """Report whether each file's header has the cursor column where positional parsing expects it."""
    counts = (
        drop_headers(lines, files)
        .groupBy("file_id")
        .agg(count_rows().alias("data_lines"))
    )
    joined = files.join(_parse_headers(lines, files), "file_id", "left").join(
        counts, "file_id", "left"
    )
    names = col("_names")
    position = col("cursor_position")
    status = (
        when(names.isNull(), "no_header")
        .when(position.isNull(), "cursor_missing")
        .when(position != expected_position, "cursor_moved")
        .otherwise("ok")
    )
    report = fill_null_counts(joined, "data_lines").withColumn(
        "cursor_position", header_position(names, cursor)
    )
    return report.select(
        "file_id",
        array_size(names).alias("column_count"),
        position,
        status.alias("verdict"),
        "data_lines",
    )


def parse_by_header(
    lines: DataFrame, files: DataFrame, column_mapping: Mapping[str, str], cursor: str
) -> DataFrame:
    """Parse data lines using each file's own header, ignoring ASCII case in column names.

    `column_mapping` maps each output column to its header name; `cursor` is the output column that
    must be an integer. Adds `reason`: null, 'no_header', 'bad_quoting' or 'bad_cursor'.
    """
    positions = array(
        *(header_position(col("_names"), name) for name in column_mapping.values())
    )
    positions_df = _parse_headers(lines, files).select(
        "file_id", positions.alias("_at")
    )
    joined = _with_fields(
        lookup_join(drop_headers(lines, files), positions_df, ["file_id"], "left")
    )
    values = {
        name: field(col("_fields"), col("_at")[index])
        for index, name in enumerate(column_mapping)
    }
    parsed = compute_once(joined, cursor, parse_cursor(values.pop(cursor))).withColumns(
        values
    )
    reason = (
        when(col("_at").isNull(), "no_header")
        .when(col("_fields").isNull(), "bad_quoting")
        .when(col(cursor).isNull(), "bad_cursor")
    )
    return parsed.select("file_id", "line_no", reason.alias("reason"), *column_mapping)


def left_out(parsed: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines and files rejected by `parse_by_header`, as `file_id`, `line_no` and `reason`.

    A file without a valid header gets its own row with a null `line_no`, even if the file is empty.
    """
    headerless_files = files.join(_parse_headers(lines, files), "file_id", "left_anti")
    rejected_files = headerless_files.select(
        "file_id", lit("no_header").alias("reason")
    )
    rejected_lines = parsed.where(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason"
    )
    return rejected_lines.unionByName(rejected_files, allowMissingColumns=True)


def _parse_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return `file_id` and the column names (`_names`) for each file with a valid header."""
    header_lines = lines.where(col("line_no") == 1).join(
        files.where(has_header()), "file_id", "left_semi"
    )
    headers = compute_once(header_lines, "_names", header_names(col("line_text")))
    return headers.where(col("_names").isNotNull()).select("file_id", "_names")


def _with_fields(lines: DataFrame) -> DataFrame:
    return compute_once(lines, "_fields", split_line(col("line_text")))
