"""Adapters that wrap user-defined Python functions as job transforms.

A transform is any function from DataFrame to DataFrame. Built-in expressions are many times
faster than these adapters, so use them only for logic that requires Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators.failures import fail_jobs
from tidemark.sinks.folders import SHARED_COLUMNS
from tidemark.storage.scratch import store

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def per_batch(
    func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> Transform:
    """Apply `func` to each Arrow batch of the chunk. Its output must match `schema`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, batches)

    return lambda rows: rows.mapInArrow(map_batches, schema)


def per_row(func: Callable[[dict], dict | None], schema: str) -> Transform:
    """Apply `func` to each row as a dict. Returning None drops the row; an exception fails the launch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = (func(row) for row in batch.to_pylist())
        return pa.RecordBatch.from_pylist(
            [row for row in results if row is not None], arrow_schema
        )

    return per_batch(map_rows, schema)


def per_job(func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> Transform:
    """Like `per_batch`, for fleet launches: each batch holds one job's rows, and an error fails only that job."""
    shared_cols = list(SHARED_COLUMNS)
    output_schema = StructType.fromDDL(schema)
    output_cols = output_schema.names

    def transform(rows: DataFrame) -> DataFrame:
        # Nest the user's columns in a struct to keep them separate from the error column.
        result_schema = (
            StructType(list(rows.select(shared_cols).schema))
            .add("row", output_schema)
            .add("error", "string")
            .toNullable()
        )
        arrow_schema = to_arrow_schema(result_schema)

        def try_apply(job_batch: pa.RecordBatch) -> pa.RecordBatch:
            try:
                output = func(job_batch.drop_columns(shared_cols)).select(output_cols)
                output, error = (
                    output.to_struct_array().cast(arrow_schema.field("row").type),
                    None,
                )
            except Exception as exc:
                output, error = (
                    pa.nulls(1, arrow_schema.field("row").type),
                    f"{type(exc).__name__}: {exc}",
                )
            shared_arrays = [
                pa.repeat(job_batch[name][0], len(output)) for name in shared_cols
            ]
            errors = pa.repeat(pa.scalar(error, pa.string()), len(output))
            return pa.RecordBatch.from_arrays(
                [*shared_arrays, output, errors], schema=arrow_schema
            )

        def map_job_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = 0
                for _, group in groupby(
                    zip(batch["job_id"].to_pylist(), batch["output_path"].to_pylist())
                ):
                    row_count = sum(1 for _ in group)
                    yield try_apply(batch.slice(start, row_count))
                    start += row_count

        results_df = fail_jobs(
            store(rows.mapInArrow(map_job_batches, result_schema)).rows, col("error")
        )
        return results_df.where(col("error").isNull()).select(*shared_cols, "row.*")

    return transform
