"""Compute prefix sums over groups that may be too large for one task, and recover the write order of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, shiftleft, struct

from tidemark.functions.columns import count_rows
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import OrderedGroups, number_rows, running_sum
from tidemark.storage.scratch import store

_ROW_INDEX_BITS = 36


def with_exclusive_prefix_sum(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each group. `max_rows` bounds the row count, if known."""
    return (
        OrderedGroups.of(df, by, order_by, max_rows)
        .with_running(**{output_col: running_sum(value)})
        .rows
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct with a unique `step` that increases in write order.

    Spark reads files in arbitrary order, but the order of a sorted write can be recovered from the file
    names and row indexes. Input that is not read directly from Parquet is first materialized as is.
    """
    try:
        with_position = _with_file_position(df)
    except AnalysisException:
        with_position = _with_file_position(store(df).rows)
    file_stats = store(
        with_position.groupBy("file").agg(
            (count_rows() - count_distinct("index")).alias("repeats")
        ),
        repeats=F.sum("repeats"),
    )
    if file_stats.measures["repeats"]:
        return with_stored_order(store(df).rows)
    # Sort by path length first, because part numbers can exceed their five-digit padding.
    file_paths = file_stats.rows.select("file", length("file").alias("digits"))
    file_numbers = store(
        number_rows(file_paths, ["digits", "file"], "file_no").drop("digits")
    )
    step = shiftleft("file_no", _ROW_INDEX_BITS) + col("index")
    return lookup_join(with_position, file_numbers, ["file"]).select(
        "row", step.alias("step")
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
