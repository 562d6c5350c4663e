"""Distributed file listing and reading using manifests: DataFrames with one row per file.

Paths are never collected to the driver, and only files in the manifest are opened. Read errors
are recorded per file in the `fault` column and do not affect other files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import tuning
from tidemark.errors import SettingsError
from tidemark.storage import task_files
from tidemark.storage.locations import Location
from tidemark.storage.task_files import (
    READ_ERRORS,
    children,
    get_file_info,
    iter_line_blocks,
)

# Maps the values of one input row to blocks of output rows, each a list of equal-length columns.
FlatMapFunction = Callable[..., Iterable[list]]

# Passing a batch to Spark costs more than reading a small file, so buffer blocks up to either limit.
_BATCH_ROWS = 4096
_BATCH_BYTES = 1024 * 1024


def tasks_can_open(location: Location) -> bool:
    return location.path.partition(":")[0] in task_files.SCHEMES


def check_tasks_can_open(location: Location) -> None:
    if not tasks_can_open(location):
        raise SettingsError(
            f"tasks cannot open {location.path}, only {', '.join(task_files.SCHEMES)}"
        )


def flat_map_rows(
    df: DataFrame,
    kept: list[str],
    func: FlatMapFunction,
    schema: str | StructType,
    error_col: str | None = None,
) -> DataFrame:
    """Repartition `df` and flat-map each row by calling `func` with all of its values.

    Output rows start with the `kept` columns. If `error_col` is set, a read error is reported in that
    column as one extra row, after any rows already read from the file. Otherwise it fails the task.
    """
    func_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    error_fields = StructType.fromDDL(f"{error_col} string") if error_col else []
    output_schema = StructType(
        [*(df.schema[name] for name in kept), *func_schema, *error_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def expand_row(row: dict) -> Iterator[list]:
        try:
            for columns in func(*row.values()):
                yield [*columns, None] if error_col else columns
        except READ_ERRORS as error:
            if not error_col:
                raise
            yield [*(None for _ in func_schema), [f"{type(error).__name__}: {error}"]]

    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, list[pa.Array]]]
    ) -> pa.RecordBatch:
        row_indices, blocks = zip(*buffer)
        source_indices = pa.array(
            np.repeat(row_indices, [len(arrays[0]) for arrays in blocks])
        )
        passthrough = [
            batch[name].take(source_indices).cast(arrow_schema.field(name).type)
            for name in kept
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough, *map(pa.concat_arrays, zip(*blocks))], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_types = arrow_schema.types[len(kept) :]
        for batch in batches:
            buffer, buffered_rows, buffered_bytes = [], 0, 0
            for row_index, row in enumerate(batch.to_pylist()):
                for columns in expand_row(row):
                    num_rows = max(
                        len(column) for column in columns if column is not None
                    )
                    arrays = [
                        (
                            pa.nulls(num_rows, data_type)
                            if column is None
                            else pa.array(column, data_type)
                        )
                        for column, data_type in zip(columns, arrow_types, strict=True)
                    ]
                    buffer.append((row_index, arrays))
                    buffered_rows += num_rows
                    buffered_bytes += sum(
                        array.get_total_buffer_size() for array in arrays
                    )
                    if buffered_rows >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_rows, buffered_bytes = [], 0, 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return df.repartition(tuning.partitions(df.sparkSession)).mapInArrow(
        process_partition, output_schema
    )


def list_files(folders_df: DataFrame, must_exist: bool = False) -> DataFrame:
    """List non-hidden files in each `folder`, returning the other columns, `file_path`, `length` and `fault`.

    A folder that cannot be listed produces a single error row, and a missing folder produces no rows.
    With `must_exist`, both cases fail the listing and there is no `fault` column.
    """

    def list_folder(folder: str, *_other_values) -> Iterator[list]:
        if (entries := children(folder)) is None and must_exist:
            raise FileNotFoundError(folder)
        entries = [entry for entry in entries or () if entry.is_file]
        yield [
            [f"{folder}/{file.base_name}" for file in entries],
            [file.size for file in entries],
        ]

    other_cols = [name for name in folders_df.columns if name != "folder"]
    error_col = None if must_exist else "fault"
    return flat_map_rows(
        folders_df.select("folder", *other_cols),
        other_cols,
        list_folder,
        "file_path string, length long",
        error_col,
    )


def with_file_lengths(manifest_df: DataFrame) -> DataFrame:
    """Add the byte `length` of each `file_path` (0 if the file is missing), recording errors in `fault`."""
    df = manifest_df.select(
        "file_path", *(name for name in manifest_df.columns if name != "file_path")
    )
    return flat_map_rows(
        df,
        df.columns,
        lambda path, *_: [[[get_file_info(path).size or 0]]],
        "length long",
        "fault",
    )


def read_manifest_lines(
    manifest_df: DataFrame, with_unfinished: bool = True, kept: Sequence[str] = ()
) -> DataFrame:
    """Read lines from each manifest file (`file_id`, `file_path`, `start`, `length`), beginning at byte `start`.

    Returns `file_id`, the file's `kept` columns, the byte offset `line_start`, `line_text` and `fault`. Lines
    end with a line feed; an unterminated last line is included only if `with_unfinished` is set. Large files
    are split unless they are compressed, and each line belongs to the split in which it starts.
    """
    split_bytes = (
        manifest_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    start = col("start")
    length = col("length")
    split = col("split")
    is_compressed = substring_index("file_path", ".", -1).isin(*task_files.CODECS)
    split_offsets = when(is_compressed, F.array(start)).otherwise(
        sequence(start, length - 1, lit(split_bytes))
    )

    def read_split(
        _file_id,
        path: str,
        length: int,
        split_start: int,
        has_prev_split: bool,
        split_end: int | None,
        *_kept,
    ) -> Iterator[list]:
        # Start later splits one byte early to detect a line that begins exactly on the split boundary.
        for offsets, lines in iter_line_blocks(
            path, split_start - has_prev_split, length, with_unfinished
        ):
            low = offsets.searchsorted(split_start)
            high = (
                len(offsets) if split_end is None else offsets.searchsorted(split_end)
            )
            yield [offsets[low:high], lines[low:high]]
            if high < len(offsets):
                return

    splits_df = manifest_df.where(start < length).withColumn(
        "split", explode(split_offsets)
    )
    splits_df = splits_df.select(
        "file_id",
        "file_path",
        length,
        split,
        split > start,
        when(~is_compressed, split + split_bytes),
        *kept,
    )
    renamed_df = splits_df.toDF(
        "file_id", "file_path", "length", "first", "is_inner", "end", *kept
    )
    lines_df = flat_map_rows(
        renamed_df,
        ["file_id", *kept],
        read_split,
        "line_start long, line_text binary",
        "fault",
    )
    return lines_df.withColumn("line_text", col("line_text").cast("string"))
