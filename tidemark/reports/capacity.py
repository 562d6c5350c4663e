"""Capacity planning: check whether each job's chunk size and launch rate keep up with its feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, lit, try_divide, when

from tidemark.fleet.settings import is_runnable
from tidemark.functions.columns import count_rows, fill_null_counts
from tidemark.functions.times import timestamp_ntz_lit
from tidemark.operators.joins import lookup_join

_LAUNCH_HISTORY_WEEKS = 4


def advise_chunk_sizes(
    jobs_df: DataFrame,
    forecast_df: DataFrame,
    launches_df: DataFrame,
    week_start: datetime,
    largest_chunk: int | None,
) -> DataFrame:
    """Compare each job's `chunk_size` with the `needed_chunk_size` for the coming week.

    The needed size is the feed's `forecast_rows` divided by the recent weekly average of successful
    launches. `largest_chunk` is the maximum chunk size that fits a launch's time budget, if known.
    `advice` is the first that applies of: 'blocked' (by the job's settings), 'not_scheduled', 'failing'
    (no recent launch succeeded), 'launch_more_often' (the needed size exceeds the maximum),
    'lower_chunk_size' (the current size exceeds the maximum), 'raise_chunk_size' and 'keeps_up'.
    """
    history_start = week_start - timedelta(weeks=_LAUNCH_HISTORY_WEEKS)
    started_at = col("started_at")
    is_successful = col("outcome").isin("committed", "empty")
    launch_rates_df = (
        launches_df.where(
            (started_at >= timestamp_ntz_lit(history_start))
            & (started_at < timestamp_ntz_lit(week_start))
        )
        .groupBy("job_id")
        .agg(
            (count_if(is_successful) / _LAUNCH_HISTORY_WEEKS).alias("weekly_launches"),
            count_rows().alias("tried"),
        )
    )
    job_forecast_df = lookup_join(
        jobs_df, forecast_df.select("feed_id", "forecast_rows"), ["feed_id"], "left"
    )
    capacity_df = fill_null_counts(
        job_forecast_df.join(launch_rates_df, "job_id", "left"),
        "forecast_rows",
        "weekly_launches",
    )
    needed_size = ceil(try_divide("forecast_rows", "weekly_launches"))
    advice = (
        when(~is_runnable(), "blocked")
        .when(col("tried").isNull(), "not_scheduled")
        .when(needed_size.isNull(), "failing")
        .when(needed_size > lit(largest_chunk), "launch_more_often")
        .when(col("chunk_size") > lit(largest_chunk), "lower_chunk_size")
        .when(col("chunk_size") < needed_size, "raise_chunk_size")
        .otherwise("keeps_up")
    )
    return capacity_df.select(
        "job_id",
        "chunk_size",
        "forecast_rows",
        "weekly_launches",
        needed_size.alias("needed_chunk_size"),
        advice.alias("advice"),
    )
