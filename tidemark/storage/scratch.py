"""Scratch storage for intermediate results in the shared directory set by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
)

from tidemark import tuning
from tidemark.errors import SettingsError
from tidemark.functions.columns import column, count_rows
from tidemark.storage.locations import Draft, Location

_REMOVE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_FIELD_BYTES = 16
_FIXED_WIDTH = (NumericType, DatetimeType, BooleanType)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_workspace(spark: SparkSession, label: str) -> Location:
    """Return a unique, unused location under the checkpoint directory."""
    return (
        Location(spark, shared_folder(spark))
        / "tidemark"
        / f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, a conservative size estimate in bytes, and other metrics."""

    rows: DataFrame
    count: int
    size: int
    measures: dict[str, object]

    def select(self, *names: str) -> Materialized:
        """Select a subset of columns, keeping the size as an upper bound."""
        return replace(self, rows=self.rows.select(*names))

    def renamed(self, *names: str) -> Materialized:
        """Rename the columns by position."""
        return replace(self, rows=self.rows.toDF(*names))

    def reduced(self, rows: DataFrame) -> Materialized:
        """Wrap a filtered or aggregated result that is no larger, keeping the count and size as upper bounds."""
        return replace(self, rows=rows)

    def with_columns(self, **columns: Column) -> Materialized:
        """Add fixed-width columns, such as numbers and timestamps, and update the size estimate."""
        size = self.size + self.count * len(columns) * _FIELD_BYTES
        return replace(self, rows=self.rows.withColumns(columns), size=size)


def materialize(rows: DataFrame, **measures: Column) -> Materialized:
    """Checkpoint `rows`, collecting the row count, estimated size and `measures` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *_aggregates(rows, measures))
    )
    return _to_materialized(checkpointed_df, observation.get)


def store(rows: DataFrame, **measures: Column) -> Materialized:
    """Like `materialize`, but write Parquet, which is smaller on disk and supports column pruning."""
    return _written(rows, create_workspace(rows.sparkSession, "stored"), measures)


class ScratchScope:
    """A context manager that stores a computation's large intermediate results and deletes them on exit.

    Results that are needed afterwards must be written elsewhere before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._draft = Draft(Location(spark, shared_folder(spark)) / "tidemark")

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._draft.discard()

    def store(self, rows: DataFrame, **measures: Column) -> Materialized:
        """Like the module-level `store`, but write to this scope with zstd compression."""
        return _written(
            rows,
            self._draft.location / uuid.uuid4().hex,
            measures,
            **_COMPRESSION_OPTIONS,
        )

    def store_summary(self, rows: DataFrame, **measures: Column) -> Materialized:
        """Store the reduced output of a large shuffle and have Spark delete the shuffle files immediately."""
        with tuning.applied(rows.sparkSession, _REMOVE_SHUFFLE_FILES):
            return self.store(rows, **measures)


def collect_stats(stored_df: DataFrame, **measures: Column) -> Materialized:
    """Collect the same metrics as `materialize` for a file-backed DataFrame, without copying it."""
    return _to_materialized(
        stored_df, stored_df.agg(*_aggregates(stored_df, measures)).first().asDict()
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size of each row in bytes, erring on the high side."""
    return sum(
        (_estimate_field_bytes(field) for field in rows.schema), lit(0).cast("long")
    )


def _written(
    rows: DataFrame, folder: Location, measures: dict[str, Column], **options: str
) -> Materialized:
    observation = Observation()
    rows.observe(observation, *_aggregates(rows, measures)).write.options(
        **options
    ).parquet(folder.path)
    return _to_materialized(
        rows.sparkSession.read.schema(rows.schema).parquet(folder.path), observation.get
    )


def _aggregates(rows: DataFrame, measures: dict[str, Column]) -> list[Column]:
    agg_exprs = {
        "_count": count_rows(),
        "_size": F.sum(estimate_row_bytes(rows)),
        **measures,
    }
    return [expr.alias(name) for name, expr in agg_exprs.items()]


def _to_materialized(rows: DataFrame, metrics: dict[str, object]) -> Materialized:
    return Materialized(rows, metrics.pop("_count"), metrics.pop("_size") or 0, metrics)


def _estimate_field_bytes(field: StructField) -> Column | int:
    data_type = field.dataType
    value = column(field.name)
    if isinstance(data_type, _FIXED_WIDTH):
        return _FIELD_BYTES
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH
    ):
        return (coalesce(array_size(value), lit(0)).cast("long") + 1) * _FIELD_BYTES
    text = (
        value
        if isinstance(data_type, (StringType, BinaryType))
        else value.cast("string")
    )
    return coalesce(octet_length(text), lit(0)) + _FIELD_BYTES
