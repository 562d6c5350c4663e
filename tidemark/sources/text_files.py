"""Read text files as numbered lines. Large files are split across tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pandas_udf,
    when,
    xxhash64,
)

from tidemark.operators.joins import with_join_hint
from tidemark.storage.scratch import store


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the file path and split offset to batch or streaming rows from Spark's text reader."""
    return df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Convert `with_file_metadata` rows to `file_path`, 1-based `line_no` and `line_text`.

    Lines are materialized but never sorted. Spark sizes splits by the cores available at the time,
    so the counts and the lines must come from the same scan.
    """
    numbered_df = _to_file_offsets(df, monotonically_increasing_id(), lit(1), "line_no")
    return numbered_df.withColumn("line_no", col("line_no") + 1)


def add_line_offsets(df: DataFrame) -> DataFrame:
    """Like `number_lines`, but add the byte offset `line_start`. Assumes single-byte line terminators."""

    @pandas_udf("long")
    def exclusive_cumsum(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        total = 0
        for sizes in batches:
            yield total + sizes.cumsum() - sizes
            total += sizes.sum()

    line_size = octet_length("line_text").cast("long") + 1
    return _to_file_offsets(
        df, exclusive_cumsum.asNondeterministic()(line_size), line_size, "line_start"
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left after splitting CRLF text on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files or directories as numbered lines."""
    return number_lines(with_file_metadata(spark.read.text(paths)))


def filter_data_lines(df: DataFrame, header: bool) -> DataFrame:
    """Return `file_path` and `line_text` for non-empty lines, skipping each file's first line if `header`."""
    if header:
        df = df.withColumn("_is_first", opens_file()).where(~col("_is_first"))
    return df.where(col("line_text") != "").select("file_path", "line_text")


def opens_file() -> Column:
    """Return whether a `with_file_metadata` row is the first in the split that starts at byte 0.

    Uses a UDF because no built-in function can access the previous row without a shuffle. Only one
    hash per row is sent to Python.
    """

    @pandas_udf("boolean")
    def differs_from_previous(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        previous_id = None
        for split_ids in batches:
            changed = split_ids != split_ids.shift(fill_value=0)
            if len(split_ids):
                changed.iloc[0], previous_id = (
                    split_ids.iloc[0] != previous_id,
                    split_ids.iloc[-1],
                )
            yield changed

    # Mark the UDF nondeterministic so that downstream filters are not pushed below it.
    is_first_in_split = differs_from_previous.asNondeterministic()(
        xxhash64("file_path", "split_start")
    )
    return is_first_in_split & (col("split_start") == 0)


def _to_file_offsets(
    df: DataFrame, task_offset: Column, line_size: Column, output_col: str
) -> DataFrame:
    """Convert offsets (the total `line_size` of preceding lines) from task-relative to file-relative."""
    split_keys = ["file_path", "split_start"]
    lines_df = store(df.withColumn("_before", task_offset)).rows
    sizes_df = lines_df.groupBy(*split_keys).agg(
        F.min("_before").alias("_first"), F.sum(line_size).alias("_size")
    )
    running_size = F.sum("_size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    shifts_df = sizes_df.select(
        *split_keys, (running_size - col("_size") - col("_first")).alias("_shift")
    )
    file_offset = (col("_before") + col("_shift")).alias(output_col)
    return lines_df.join(with_join_hint(shifts_df), split_keys).select(
        "file_path", file_offset, "line_text"
    )
