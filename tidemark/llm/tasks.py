"""Helpers for sizing tasks and applying row-level Python functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import tuning

# Convert rows in small chunks, since Python objects use several times the memory of Arrow data.
_MAX_ROWS_PER_STEP = 256
_BYTES_PER_STEP = 2 * 1024 * 1024


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce `df` so that its last stage runs no more tasks than `max_rows` input rows require.

    Otherwise, a loop over a small subset of the data would launch a task and write a file per partition.
    """
    return df.coalesce(max_rows // tuning.task_rows(df.sparkSession) + 1)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`, passing each row's values as positional arguments."""
    return map_stream(
        df,
        lambda rows: (output_row for row in rows for output_row in func(*row)),
        schema,
    )


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: str,
    rows_per_batch: int = _MAX_ROWS_PER_STEP,
) -> DataFrame:
    """Apply `func` to an iterator over each partition's rows and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for output_row in func(_iter_rows(batches)):
            buffer.append(output_row)
            if len(buffer) == rows_per_batch:
                yield _batch(buffer, arrow_schema)
                buffer = []
        if buffer:
            yield _batch(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes, for operations that need far more memory than their input."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > 2 * _BYTES_PER_STEP:
            mid = batch.num_rows // 2
            yield from slice_batches(iter([batch.slice(0, mid), batch.slice(mid)]))
        elif batch.num_rows:
            yield batch


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        chunk_size = min(
            _MAX_ROWS_PER_STEP,
            batch.num_rows * _BYTES_PER_STEP // (batch.nbytes + 1) + 1,
        )
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, chunk_size).columns
                )
            )


def _batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type)
        for values, field in zip(zip(*rows), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
