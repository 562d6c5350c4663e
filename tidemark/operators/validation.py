"""Parse text records into typed columns and quarantine rows with an invalid cursor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tidemark.errors import InvalidCursorError, SettingsError
from tidemark.functions.columns import column, compute_once
from tidemark.functions.cursors import cursor_parse_status, parse_cursor
from tidemark.storage.locations import Draft, Location
from tidemark.storage.splits import (
    ACCEPTED,
    QUARANTINE,
    quarantine_if,
    read_parts,
    write_parts,
)


def bind_by_position(
    df: DataFrame, names: Sequence[str], kept: Sequence[str] = ()
) -> DataFrame:
    """Rename the leading columns to `names` by position, keep the trailing `kept` columns and drop the rest."""
    num_data_cols = len(df.columns) - len(kept)
    if num_data_cols < len(names):
        raise SettingsError(
            f"cannot bind {len(names)} names to the columns {df.columns[:num_data_cols]}"
        )
    placeholders = [f"_{i}" for i in range(len(df.columns))]
    return (
        df.toDF(*placeholders)
        .select(*placeholders[: len(names)], *placeholders[num_data_cols:])
        .toDF(*names, *kept)
    )


def with_typed_cursor(df: DataFrame, cursor: str) -> DataFrame:
    """Parse a string cursor column as a number (null if invalid); otherwise return `df` unchanged."""
    if cursor in df.columns and isinstance(df.schema[cursor].dataType, StringType):
        return with_cursor(df, cursor, cursor)
    return df


def with_cursor(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the numeric column `output_col`, which is null where parsing fails."""
    return compute_once(df, output_col, parse_cursor(column(input_col)))


def validate_cursors(
    df: DataFrame,
    input_col: str,
    output_col: str,
    target: Location,
    strict: bool = False,
) -> DataFrame:
    """Split rows into `accepted` and `quarantine` under `target`, with the cursor's parse status in `verdict`.

    With `strict`, any invalid cursor raises an error and nothing is published. Returns both parts.
    """
    validated_df = with_cursor(df, input_col, output_col).withColumn(
        "verdict", cursor_parse_status(column(input_col), column(output_col))
    )
    parts = [ACCEPTED, QUARANTINE]
    with Draft(target.parent) as draft:
        counts = write_parts(
            validated_df, quarantine_if(col("verdict") != "ok"), parts, draft
        )
        if strict and counts[QUARANTINE]:
            raise InvalidCursorError(
                f"{counts[QUARANTINE]} rows have no integer in {input_col!r}"
            )
        draft.move_to(target)
    return read_parts(target, parts)
