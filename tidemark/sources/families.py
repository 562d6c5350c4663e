"""Groups of sources that share a type and options, opened together and read as strings.

A source consists of *parts*: its files or its table. Opening a group builds a manifest with one row per
part: the source's `name` and `header`, a `file_id`, the `file_path`, the part's `columns` and any error in
`fault`. Missing sources have no row, and only the named sources are opened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    to_json,
)

from tidemark.functions.columns import column, create_local_df
from tidemark.functions.csv_fields import unquote
from tidemark.operators.joins import lookup_join
from tidemark.sources.csv_reader import CsvReader
from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Location
from tidemark.storage.manifests import check_tasks_can_open, flat_map_rows, list_files
from tidemark.storage.scratch import store, create_workspace
from tidemark.storage.task_files import iter_parquet_batches, read_parquet_column_names

_MANIFEST_SCHEMA = "name string, header boolean, file_id long, file_path string, columns array<string>, fault string"

# Matches a normalized relative path that cannot escape its root.
_RELATIVE_PATH = r"\A(?!(?s:.*/)?\.\.?(?:/|\z))[^/\x00]+(?:/[^/\x00]+)*\z"
_TABLE_NAME = r"\A\w+(?:\.\w+)?\z"
_MAX_CONCURRENT_TABLES = 8

# SQLSTATE codes that databases return for a missing table.
_TABLE_NOT_FOUND_STATES = ("42S02", "42P01", "42X05")


@dataclass(frozen=True)
class SourceGroup:
    """A materialized manifest of `parts` and a function to `read` a subset of them.

    Records have the same `file_id`, `fields`, `line_text`, `opens_file` and `fault` columns that
    `CsvReader` produces, plus any manifest columns that `read` is asked to keep. `value` decodes a raw
    field into its value.
    """

    parts: DataFrame
    read: Callable[[DataFrame, Sequence[str]], DataFrame]
    value: Callable[[Column], Column] = lambda text: text


def create_csv_group(
    root: Location, names_df: DataFrame, reader: CsvReader
) -> SourceGroup:
    """Create a source group where each name is a directory of CSV files under `root`."""
    return SourceGroup(
        _build_manifest(root, names_df, reader.with_headers),
        reader.listed_records,
        unquote,
    )


def create_parquet_group(root: Location, names_df: DataFrame) -> SourceGroup:
    """Create a source group where each name is a directory of Parquet files under `root`.

    Nested and binary columns are read as null.
    """

    def read_footer_columns(path: str, *_args) -> Iterator[list]:
        yield [[read_parquet_column_names(path)]]

    def with_column_names(files_df: DataFrame) -> DataFrame:
        input_df = files_df.select(
            "file_path", *(set(files_df.columns) - {"file_path"})
        )
        return flat_map_rows(
            input_df,
            files_df.columns,
            read_footer_columns,
            "columns array<string>",
            "fault",
        )

    def cast_to_string(values: pa.Array) -> pa.Array:
        is_castable = not (
            pa.types.is_nested(values.type) or pa.types.is_binary(values.type)
        )
        return (
            values.cast(pa.string())
            if is_castable
            else pa.nulls(len(values), pa.string())
        )

    def read_records(_file_id: int, path: str, *_args) -> Iterator[list]:
        for batch in iter_parquet_batches(path):
            num_rows = batch.num_rows
            num_cols = batch.num_columns
            row_major_idx = (
                np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
            )
            strings = pa.concat_arrays(
                [cast_to_string(values) for values in batch.columns]
            ).take(row_major_idx)
            yield [
                pa.ListArray.from_arrays(
                    np.arange(num_rows + 1, dtype=np.int32) * num_cols, strings
                )
            ]

    def read_parts(parts_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        df = parts_df.select("file_id", "file_path", *keep_cols)
        return _as_records(
            flat_map_rows(
                df,
                ["file_id", *keep_cols],
                read_records,
                "fields array<string>",
                "fault",
            )
        )

    return SourceGroup(
        _build_manifest(
            root, names_df.withColumn("header", lit(True)).distinct(), with_column_names
        ),
        read_parts,
    )


def create_table_group(
    names_df: DataFrame, load_table: Callable[[str], DataFrame]
) -> SourceGroup:
    """Create a source group where each name is a database table read by `load_table`.

    Each table runs as a separate Spark job to isolate failures. It is snapshotted immediately because
    its contents may change.
    """
    spark = names_df.sparkSession
    snapshot_dir = create_workspace(spark, "tables")

    def snapshot_table(file_id: int, name: str) -> tuple | None:
        try:
            df = load_table(name)
            fields = array(
                *(column(col_name).cast("string") for col_name in df.columns)
            ).alias("fields")
            PARQUET.write(
                df.select(lit(file_id).cast("long").alias("file_id"), fields),
                snapshot_dir / file_id,
            )
        except (Py4JJavaError, PySparkException) as error:
            if _sql_state(error) in _TABLE_NOT_FOUND_STATES:
                return None
            return (
                name,
                True,
                file_id,
                name,
                None,
                str(getattr(error, "java_exception", error)).splitlines()[0],
            )
        return name, True, file_id, name, df.columns, None

    tables = (
        names_df.select("name")
        .where(col("name").rlike(_TABLE_NAME))
        .distinct()
        .toLocalIterator()
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        entries = filter(
            None,
            pool.map(
                lambda item: snapshot_table(item[0], item[1].name), enumerate(tables)
            ),
        )
        manifest_df = create_local_df(spark, entries, _MANIFEST_SCHEMA)

    def read_parts(parts_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        snapshot_dir.make_folder()
        reader = spark.read.schema("file_id long, fields array<string>").option(
            "recursiveFileLookup", True
        )
        df = lookup_join(
            reader.parquet(snapshot_dir.path),
            parts_df.select("file_id", *keep_cols),
            ["file_id"],
        )
        return _as_records(df.withColumn("fault", lit(None).cast("string")))

    return SourceGroup(manifest_df, read_parts)


def _build_manifest(
    root: Location,
    names_df: DataFrame,
    with_column_names: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    check_tasks_can_open(root)
    dirs_df = names_df.where(col("name").rlike(_RELATIVE_PATH))
    files_df = store(
        list_files(dirs_df.withColumn("folder", concat(lit(f"{root.path}/"), "name")))
    ).rows
    headers_df = with_column_names(files_df.where(col("fault").isNull()).drop("fault"))
    parts_df = headers_df.unionByName(
        files_df.dropna(subset="fault"), allowMissingColumns=True
    )
    return store(parts_df.withColumn("file_id", monotonically_increasing_id())).rows


def _as_records(df: DataFrame) -> DataFrame:
    return df.withColumns({"line_text": to_json("fields"), "opens_file": lit(False)})


def _sql_state(error: Exception) -> str | None:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return (
        cause.getSQLState()
        if cause is not None and "getSQLState" in dir(cause)
        else None
    )
