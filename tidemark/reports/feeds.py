"""Profile each feed's cursor to assess its suitability for incremental extraction.

Input rows have `feed_id`, `arrived_at` and the cursor `ts`, which is expected to be in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from tidemark.functions.columns import count_rows, fill_null_counts
from tidemark.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    WEEK,
    epoch_seconds,
    timestamp_ntz_lit,
)
from tidemark.operators.ordering import OrderedGroups, running_max

_LAG_LIMITS = {"over_hour": HOUR, "over_day": DAY, "over_week": WEEK}


def profile_cursors(feed_df: DataFrame, raw_cursor_column: str, now: int) -> DataFrame:
    """Profile each feed's cursors: invalid values, range, ties, values after `now` and mixed string widths.

    `ts` is null where `raw_cursor_column` is invalid. Strings of mixed width do not sort numerically.
    """
    ts, tie_count = col("ts"), col("tied")
    width = when(ts.isNotNull(), length(raw_cursor_column))
    cursor_stats_df = feed_df.groupBy("feed_id", "ts").agg(
        count_rows().alias("tied"),
        F.min(width).alias("narrowest"),
        F.max(width).alias("widest"),
    )
    # Pick the most frequent cursor, preferring the smallest one when counts are equal.
    largest_tie = F.min(when(ts.isNotNull(), struct((-tie_count).alias("negated"), ts)))
    profile_df = cursor_stats_df.groupBy("feed_id").agg(
        F.sum(tie_count).alias("row_count"),
        F.sum(when(ts.isNull(), tie_count)).alias("invalid_rows"),
        F.min(ts).alias("min_cursor"),
        F.max(ts).alias("max_cursor"),
        count(ts).alias("distinct_cursors"),
        (-largest_tie["negated"]).alias("largest_tie"),
        largest_tie["ts"].alias("largest_tie_cursor"),
        F.sum(when(ts > now, tie_count)).alias("future_rows"),
        coalesce(F.min("narrowest") != F.max("widest"), lit(False)).alias(
            "mixed_width"
        ),
    )
    return fill_null_counts(profile_df, "invalid_rows", "largest_tie", "future_rows")


def summarize_out_of_order_rows(records_df: DataFrame) -> DataFrame:
    """Count the rows that arrived at or below each feed's high-water mark and summarize their lag.

    The high-water mark is the maximum cursor among earlier arrivals, so rows that arrive together never
    make each other late. Cursors that are negative or later than their own arrival are excluded, since
    a single outlier could make every subsequent row look late.
    """
    ts, arrival = col("ts"), col("arrival")
    valid_df = records_df.where(ts.between(0, epoch_seconds(col("arrived_at"))))
    arrivals_df = valid_df.select("feed_id", col("arrived_at").alias("arrival"), "ts")
    # Rows that arrive together are sorted by cursor, so preceding ones can equal a row's cursor but never
    # exceed it. The high-water mark tracks its first arrival to distinguish such ties from earlier arrivals.
    high_water_mark = struct(
        ts, (timestamp_ntz_lit(EPOCH) - arrival).alias("age"), arrival
    )
    ordered_groups = OrderedGroups.of(
        arrivals_df, ["feed_id"], ["arrival", "ts"]
    ).with_running(mark=running_max(high_water_mark))
    lag = when(
        (col("mark.ts") >= ts) & (col("mark.arrival") < arrival), col("mark.ts") - ts
    )
    return ordered_groups.rows.groupBy("feed_id").agg(
        count_rows().alias("row_count"),
        count(lag).alias("behind_rows"),
        *(
            count_if(lag > threshold).alias(name)
            for name, threshold in _LAG_LIMITS.items()
        ),
        F.max(lag).alias("max_lag"),
    )
