"""Reports on a scheduler's launch history.

`launches` has the columns `launch_id` (unique), `job_id`, `started_at`, `ended_at` (null if killed),
`outcome`, `rows_read` and `error_text`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tidemark.functions.columns import count_rows, fill_null_counts
from tidemark.functions.times import seconds_between, timestamp_ntz_lit
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import OrderedGroups, running_max, running_sum
from tidemark.storage.scratch import materialize


def find_overlapping_launches(
    launches: DataFrame, kill_timeout: timedelta
) -> DataFrame:
    """Return the launches that started while earlier launches of the same job were running.

    `running_launches` counts those earlier launches, and `blocker_id` is the one that ends last.
    A launch with no end time is assumed to run for `kill_timeout`. Uses a running sum over each
    job's start and end events to avoid a self-join.
    """
    start = col("started_at")
    end = coalesce("ended_at", start + lit(kill_timeout))
    has_duration = end > start
    # Break end-time ties by smallest ID. Bitwise NOT reverses the order and cannot overflow.
    blocker_key = struct(
        end.alias("end"), bitwise_not("launch_id").alias("inverted_id")
    )
    start_events = launches.select(
        "job_id",
        start.alias("moment"),
        "launch_id",
        has_duration.cast("long").alias("change"),
        blocker_key.alias("claim"),
    )
    # End events have a null ID and sort first, so back-to-back launches do not count as overlapping.
    end_events = (
        launches.where(has_duration)
        .groupBy("job_id", end.alias("moment"))
        .agg((-count_rows()).alias("change"))
    )
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    timeline = OrderedGroups.of(
        events, ["job_id"], ["moment", "launch_id"]
    ).with_running(
        running_launches=running_sum(col("change")), blocker=running_max(col("claim"))
    )
    return timeline.rows.where(
        col("launch_id").isNotNull() & (col("running_launches") > 0)
    ).select(
        "launch_id",
        "job_id",
        col("moment").alias("started_at"),
        "running_launches",
        bitwise_not("blocker.inverted_id").alias("blocker_id"),
    )


def summarize_job_health(launches: DataFrame) -> DataFrame:
    """Return each job's launch counts by outcome, last success, failures since then and last error."""
    outcome = col("outcome")
    sort_key = struct("started_at", "launch_id")
    is_success = coalesce(outcome.isin("committed", "empty"), lit(False))
    errors = when(
        col("error_text").isNotNull(), struct("started_at", "launch_id", "error_text")
    )
    job_stats = materialize(
        launches.groupBy("job_id").agg(
            count_rows().alias("launches"),
            count_if(outcome == "committed").alias("committed_launches"),
            count_if(outcome == "empty").alias("empty_launches"),
            count_if(~is_success).alias("bad_launches"),
            F.sum(when(outcome == "committed", col("rows_read"))).alias(
                "rows_committed"
            ),
            F.max(when(is_success, sort_key)).alias("last_good"),
            F.max(errors)["error_text"].alias("last_error"),
        )
    ).rows
    after_last_success = col("last_good").isNull() | (sort_key > col("last_good"))
    recent_failures = lookup_join(
        launches.where(~is_success),
        job_stats.select("job_id", "last_good"),
        ["job_id"],
        where=after_last_success,
    )
    streaks = recent_failures.groupBy("job_id").agg(count_rows().alias("bad_streak"))
    return fill_null_counts(
        job_stats.join(streaks, "job_id", "left"), "rows_committed", "bad_streak"
    ).select(
        "job_id",
        "launches",
        "committed_launches",
        "empty_launches",
        "bad_launches",
        "rows_committed",
        col("last_good.started_at").alias("last_good_at"),
        "bad_streak",
        "last_error",
    )


@dataclass(frozen=True)
class RunTimeModel:
    """Linear model of run time against rows read. The coefficients are None if no fit was possible."""

    train_launches: int
    test_launches: int
    base_seconds: float | None
    seconds_per_row: float | None
    test_mae: float | None

    def chunk_size_for(self, seconds: float) -> int | None:
        """Return the largest chunk size expected to finish in `seconds`, or None without a positive slope."""
        if self.seconds_per_row is None or self.seconds_per_row <= 0:
            return None
        return max(0, int((seconds - self.base_seconds) / self.seconds_per_row))


def fit_run_time(launches: DataFrame, test_start: datetime) -> RunTimeModel:
    """Fit a least-squares model to committed launches before `test_start` and evaluate it on the rest."""
    is_valid = (
        (col("outcome") == "committed")
        & col("rows_read").isNotNull()
        & (col("ended_at") >= col("started_at"))
    )
    valid_df = launches.where(is_valid)
    duration = seconds_between(col("started_at"), col("ended_at")).cast("double")
    is_test = col("started_at") >= timestamp_ntz_lit(test_start)
    train_rows_read = when(~is_test, col("rows_read"))
    fit = valid_df.agg(
        count(train_rows_read).alias("train"),
        count_if(is_test).alias("test"),
        (F.min(train_rows_read) < F.max(train_rows_read)).alias("varies"),
        regr_intercept(duration, train_rows_read).alias("base"),
        regr_slope(duration, train_rows_read).alias("slope"),
    ).first()
    if not fit.varies or fit.slope is None:
        return RunTimeModel(fit.train, fit.test, None, None, None)
    abs_error = F.abs(duration - (col("rows_read") * fit.slope + fit.base))
    [(test_mae,)] = valid_df.where(is_test).agg(avg(abs_error)).collect()
    return RunTimeModel(fit.train, fit.test, fit.base, fit.slope, test_mae)
