"""Partition rows into a few named directories, such as `accepted` and `quarantine`, in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from tidemark.functions.columns import column
from tidemark.storage.formats import PARQUET, save_schema
from tidemark.storage.locations import Draft, Location

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_PART = "_part"


def write_parts(
    df: DataFrame,
    partition_expr: Column,
    partition_names: Sequence[str],
    staging_dir: Location,
    columns: Sequence[str] | None = None,
) -> dict[str, int]:
    """Write `df` under `staging_dir`, partitioned by `partition_expr`, and return per-partition row counts.

    Only `columns` are written (all by default). Every named partition gets a directory, even if empty.
    """
    labelled_df = df.select(
        *map(column, columns or df.columns), partition_expr.alias(_PART)
    )
    observation = Observation()
    count_exprs = [count_if(col(_PART) == name).alias(name) for name in partition_names]
    with Draft(staging_dir) as temp_dir:
        labelled_df.observe(observation, *count_exprs).write.partitionBy(_PART).parquet(
            temp_dir.path
        )
        for name in partition_names:
            if (temp_dir / f"{_PART}={name}").exists():
                (temp_dir / f"{_PART}={name}").move_to(staging_dir / name)
            save_schema(labelled_df.drop(_PART).schema, staging_dir / name)
    return observation.get


def publish_parts(
    df: DataFrame,
    partition_expr: Column,
    partition_names: Sequence[str],
    target: Location,
    columns: Sequence[str] | None = None,
) -> dict[str, int]:
    """Like `write_parts`, but publish all partitions to `target` atomically."""
    with Draft(target.parent) as staging_dir:
        counts = write_parts(df, partition_expr, partition_names, staging_dir, columns)
        staging_dir.move_to(target)
    return counts


def read_parts(
    folder: Location, partition_names: Sequence[str], partition_col: str | None = None
) -> DataFrame:
    """Union the named partitions, optionally adding each row's partition name as `partition_col`."""
    dfs = [PARQUET.read([folder / name]) for name in partition_names]
    if partition_col is not None:
        dfs = [
            df.withColumn(partition_col, lit(name))
            for df, name in zip(dfs, partition_names)
        ]
    return reduce(DataFrame.unionByName, dfs)


def quarantine_if(is_invalid: Column) -> Column:
    return when(is_invalid, QUARANTINE).otherwise(ACCEPTED)
