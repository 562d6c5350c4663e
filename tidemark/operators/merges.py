"""Deduplicate records to their latest version, or build their SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tidemark import tuning
from tidemark.functions.columns import column
from tidemark.operators.joins import prefilter_by_keys
from tidemark.operators.ordering import (
    OrderedGroups,
    adjacent_value,
    running_sum,
    next_value,
    profile_groups,
)
from tidemark.storage.scratch import materialize


def get_latest_records(
    rows: DataFrame,
    key: Sequence[str],
    newest_by: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Return the latest row for each key, ordered by `newest_by` (nulls sort lowest).

    Columns named in `aggregations` are aggregated over all rows of the key instead. Unlike a window
    function, this partially aggregates hot keys before the shuffle.
    """
    other_cols = [
        name for name in rows.columns if name not in (*key, *newest_by, *aggregations)
    ]
    latest_record = F.max(struct(*map(column, [*newest_by, *other_cols]))).alias(
        "_newest"
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    aggregated_df = rows.groupBy(*map(column, key)).agg(latest_record, *agg_exprs)
    return aggregated_df.select("*", "_newest.*").select(
        [column(name) for name in rows.columns]
    )


def compute_scd2_changes(
    history_df: DataFrame | None,
    rows: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    cursor: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """Return the SCD2 versions that `rows` open or close, continuing the numbering in `history_df`.

    A row opens a version when its `values` differ from the previous row for the same key. Among rows
    with the same cursor, the highest by `tie_break` is kept. All rows must be newer than the history,
    which may still contain stale open records for versions that were later closed.

    A single shuffle and sort breaks ties, finds each key's current version and numbers the new ones. Only
    hot keys too large for one task are deduplicated first and then range-partitioned into slices. A large
    chunk is not materialized: its keys are scanned once up front to detect hot keys.
    """
    other_cols = [
        name for name in rows.columns if name not in (*key, cursor, *tie_break)
    ]
    tie_aliases = {
        name: name if name in values else f"_tie_{i}"
        for i, name in enumerate([*tie_break, *other_cols])
    }
    timeline_df = rows.select(
        *key,
        lit(None).cast("long").alias("version_no"),
        *values,
        column(cursor).alias("valid_from"),
        *(
            column(name).alias(alias)
            for name, alias in tie_aliases.items()
            if name not in values
        ),
    )
    order_cols = ["valid_from", *tie_aliases.values()]
    key_bytes, is_hot = profile_groups(timeline_df, key)
    if history_df is not None:
        open_df = history_df.where(col("valid_to").isNull()).drop("valid_to")
        if key_bytes <= tuning.broadcast_bytes(rows.sparkSession):
            updates = materialize(timeline_df)
            timeline_df = updates.rows
            open_df = prefilter_by_keys(
                open_df, replace(updates.select(*key), size=key_bytes)
            )
        timeline_df = timeline_df.unionByName(open_df, allowMissingColumns=True)

    if is_hot is None:
        return _build_versions(_effective_rows(timeline_df, key, order_cols), values)
    regular_df = _build_versions(
        _effective_rows(timeline_df.where(~is_hot), key, order_cols), values
    )
    return regular_df.unionByName(
        _build_versions(
            _effective_rows_sliced(timeline_df.where(is_hot), key, order_cols), values
        )
    )


def _is_stored() -> Column:
    return col("version_no").isNotNull()


def _effective_rows(
    timeline_df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Keep each key's latest stored version and its last incoming row for each cursor value."""
    row_metadata = struct("valid_from", _is_stored().alias("is_stored"))
    is_superseded = col("_next.is_stored") | col("_next.valid_from").eqNullSafe(
        col("valid_from")
    )
    groups = OrderedGroups(timeline_df, key, order_cols).with_running(
        _next=next_value(row_metadata)
    )
    return groups.where(col("_next").isNull() | ~is_superseded)


def _effective_rows_sliced(
    timeline_df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Like `_effective_rows`, but for hot keys that are too large for one task."""
    latest_df = get_latest_records(
        timeline_df.where(~_is_stored()), [*key, "valid_from"], order_cols[1:]
    )
    current_df = get_latest_records(
        timeline_df.where(_is_stored()), key, ["version_no"]
    )
    return OrderedGroups.sliced(latest_df.unionByName(current_df), key, ["valid_from"])


def _build_versions(effective_rows: OrderedGroups, values: Sequence[str]) -> DataFrame:
    tracked_values = struct(*map(column, values))
    version_increment = coalesce("version_no", lit(1))
    return (
        effective_rows.with_running(_before=adjacent_value(tracked_values))
        .where(~col("_before").eqNullSafe(tracked_values))
        .with_running(
            _versions=running_sum(version_increment),
            valid_to=next_value(col("valid_from")),
        )
        .rows.where(~_is_stored() | col("valid_to").isNotNull())
        .withColumn("version_no", col("_versions") + version_increment)
        .select(*effective_rows.by, "version_no", *values, "valid_from", "valid_to")
    )
