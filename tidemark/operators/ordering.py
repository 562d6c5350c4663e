"""Row numbers and running aggregates that avoid sending a whole table or large group to one task.

A window function processes each group in a single task. Here, large inputs are instead range-partitioned
into sorted slices, so a large group can span several tasks. Each slice is processed independently, and
the values it needs from other slices come from a summary with one row per slice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import column, count_rows
from tidemark.storage.scratch import checkpoint, estimate_row_bytes

_SLICE = "_slice"
_SLICE_POSITION = "_place"

# High enough that a bucket without hot groups holds far fewer rows than one task.
_BUCKETS_PER_TASK = 64


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global row number from 1 (ascending, nulls first), using one shuffle and a checkpoint."""
    sliced_df = _range_partition_and_sort(df, order_cols)
    slice_stats = (
        sliced_df.groupBy(_SLICE).agg(F.min(_SLICE_POSITION), count_rows()).collect()
    )
    offsets = [0] * (max((slice_id for slice_id, _, _ in slice_stats), default=0) + 1)
    preceding_count = 0
    for slice_id, first_position, row_count in sorted(slice_stats):
        offsets[slice_id] = preceding_count + 1 - first_position
        preceding_count += row_count
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(_SLICE)]
    return sliced_df.withColumn(output_col, col(_SLICE_POSITION) + offset).drop(
        _SLICE, _SLICE_POSITION
    )


@dataclass(frozen=True)
class RunningValue:
    """A value computed over the preceding rows, or over the following rows if `after` is set.

    If provided, `ahead` computes it over the following rows without a descending sort.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, bool], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False
    ahead: Callable[[Column, WindowSpec], Column] | None = None


def running_sum(value: Column, after: bool = False) -> RunningValue:
    """Return the sum over the preceding rows, or 0 if there are none."""

    def sum_over_window(expr: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(expr).over(_preceding_frame(window)), lit(0))

    def add_carry(local_sum: Column, carry: Column) -> Column:
        return local_sum + coalesce(carry, lit(0))

    return RunningValue(
        value, sum_over_window, lambda expr, _: F.sum(expr), add_carry, after
    )


def running_max(value: Column, after: bool = False) -> RunningValue:
    """Return the maximum over the preceding rows, or null if there is none."""
    return _running_extreme(value, F.max, greatest, after)


def running_min(value: Column, after: bool = False) -> RunningValue:
    """Return the minimum over the preceding rows, or null if there is none."""
    return _running_extreme(value, F.min, least, after)


def adjacent_value(value: Column, after: bool = False) -> RunningValue:
    """Return the adjacent row's value. It must be non-null, so wrap nullable values in a struct."""

    def get_boundary_value(expr: Column, backwards: bool) -> Column:
        return (min_by if backwards else max_by)(expr, _SLICE_POSITION)

    return RunningValue(
        value,
        lambda expr, window: lag(expr).over(window),
        get_boundary_value,
        coalesce,
        after,
    )


def next_value(value: Column) -> RunningValue:
    """Like `adjacent_value` with `after`, but shares a sort with values computed over preceding rows."""
    return replace(
        adjacent_value(value, after=True),
        ahead=lambda expr, window: lead(expr).over(window),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with the grouping and ordering columns used to compute running values."""

    _rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_cols: Sequence[str],
        at_most: int | None = None,
    ) -> OrderedGroups:
        """Create ordered groups, slicing the input if any group is too large for a plain window.

        The skew check costs an extra scan of `df`, unless `at_most` guarantees that each group fits in a task.
        """
        fits_in_task = at_most is not None and at_most <= tuning.task_rows(
            df.sparkSession
        )
        if fits_in_task or (by and not _has_hot_group(df, by)):
            return cls(df, by, order_cols)
        return cls.sliced(df, by, order_cols)

    @classmethod
    def sliced(
        cls, df: DataFrame, by: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Slice the input without a skew check. Use when a few groups are expected to hold most rows."""
        return cls(_range_partition_and_sort(df, [*by, *order_cols]), by, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _SLICE_POSITION)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def with_running(self, **values: RunningValue) -> OrderedGroups:
        """Add one column per running value."""
        if _SLICE not in self._rows.columns:
            return replace(
                self, _rows=_with_window_values(self._rows, self.by, self.order, values)
            )
        # Use one task per slice; hash partitioning would give some tasks several slices and others none.
        partitioned_df = self._rows.repartitionById(
            tuning.partitions(self._rows.sparkSession), _SLICE
        )
        partial_df = _with_window_values(
            partitioned_df, [*self.by, _SLICE], [_SLICE_POSITION], values
        )
        join_condition = col(_SLICE) == col("_carry.slice")
        for name in self.by:
            join_condition &= column(name).eqNullSafe(col("_carry.by")[name])
        # Only a slice's first and last groups can span slices, so it has at most two carry rows to broadcast.
        joined_df = partial_df.join(
            broadcast(self._carries(values)), join_condition, "left"
        )
        combined_cols = {
            name: value.combine(col(name), col("_carry.values")[name])
            for name, value in values.items()
        }
        return replace(self, _rows=joined_df.withColumns(combined_cols).drop("_carry"))

    def _carries(self, values: dict[str, RunningValue]) -> DataFrame:
        """For groups that span slices, compute the running values carried into each slice from the others."""
        group_cols = [column(name) for name in self.by]
        summary_df = self._rows.groupBy(*group_cols, _SLICE).agg(
            *(
                value.of_slice(value.value, value.after).alias(name)
                for name, value in values.items()
            )
        )
        carry_cols = [
            value.over(col(name), _window(self.by, [_SLICE], value.after)).alias(name)
            for name, value in values.items()
        ]
        carry = struct(
            col(_SLICE).alias("slice"),
            struct(*group_cols).alias("by"),
            struct(*carry_cols).alias("values"),
        )
        slice_count = count_rows().over(Window.partitionBy(*group_cols))
        carry_df = summary_df.select(carry.alias("_carry"), slice_count.alias("slices"))
        return carry_df.where(col("slices") > 1).select("_carry")


def profile_groups(df: DataFrame, by: Sequence[str]) -> tuple[int, Column | None]:
    """Return the estimated bytes of the `by` columns and a hot-group predicate (None if there is no skew).

    Rows are counted per hash bucket, so the shuffle stays small regardless of key cardinality. The
    predicate matches groups too large for one task, plus any others that share their buckets.
    """
    spark = df.sparkSession
    keys_df = df.select(*map(column, by))
    bucket = pmod(
        xxhash64(*map(column, by)), lit(_BUCKETS_PER_TASK * tuning.partitions(spark))
    )
    bucket_stats = (
        keys_df.groupBy(bucket)
        .agg(count_rows(), F.sum(estimate_row_bytes(keys_df)))
        .collect()
    )
    rows_per_task = max(
        tuning.task_rows(spark),
        sum(count for _, count, _ in bucket_stats) // tuning.partitions(spark),
    )
    # There are at most as many hot buckets as shuffle partitions.
    hot_buckets = [
        bucket_id for bucket_id, count, _ in bucket_stats if count > rows_per_task
    ]
    return sum(size for _, _, size in bucket_stats), (
        bucket.isin(hot_buckets) if hot_buckets else None
    )


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, assigning each a stable slice ID and position.

    The input partition ID is the last range key, so even identical rows can spread across slices.
    Checkpointing ensures that later passes and retries see the same slices.
    """
    sort_cols = [column(name) for name in order_cols]
    return checkpoint(
        df.withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(*sort_cols, _SLICE)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                _SLICE: spark_partition_id(),
                _SLICE_POSITION: monotonically_increasing_id(),
            }
        )
    )


def _has_hot_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds both the per-task row threshold and the average partition size."""
    spark = df.sparkSession
    counts_df = df.groupBy(*map(column, by)).agg(count_rows().alias("_rows"))
    total_rows, max_group_rows = counts_df.agg(F.sum("_rows"), F.max("_rows")).first()
    return bool(total_rows) and max_group_rows > max(
        tuning.task_rows(spark), total_rows / tuning.partitions(spark)
    )


def _with_window_values(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, RunningValue],
) -> DataFrame:
    def build_window_expr(value: RunningValue) -> Column:
        if value.ahead is not None:
            return value.ahead(value.value, _window(by, order_cols, backwards=False))
        return value.over(value.value, _window(by, order_cols, value.after))

    return df.withColumns(
        {name: build_window_expr(value) for name, value in values.items()}
    )


def _window(
    by: Sequence[str], order_cols: Sequence[str], backwards: bool
) -> WindowSpec:
    sort_cols = [
        column(name).desc() if backwards else column(name) for name in order_cols
    ]
    return Window.partitionBy(*map(column, by)).orderBy(*sort_cols)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_extreme(
    value: Column, agg_func: Callable, combine: Callable, after: bool
) -> RunningValue:
    def aggregate_over_window(expr: Column, window: WindowSpec) -> Column:
        return agg_func(expr).over(_preceding_frame(window))

    return RunningValue(
        value, aggregate_over_window, lambda expr, _: agg_func(expr), combine, after
    )
