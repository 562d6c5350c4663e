"""Simulate scheduled launches against a source that records each row's arrival time.

Replaying a schedule over historical data shows which rows it delivers, defers or misses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from tidemark.functions.columns import column, create_local_df
from tidemark.functions.times import datetime_to_seconds, timestamp_ntz_lit
from tidemark.plans.job import Job, LaunchReport

_SUMMARY_SCHEMA = "launch_no bigint, rows_in bigint, new_offset bigint, rows_held bigint, rows_missed bigint"


@dataclass(frozen=True)
class Schedule:
    """A sequence of launch times. Each launch sees only rows whose `arrived` column is before its time.

    If `settle_delay` (seconds) is set, rows are deferred until their cursor (epoch seconds) is at
    least that old. This gives late rows time to arrive and prevents a future-dated cursor from
    advancing the offset.
    """

    times: Sequence[datetime]
    arrived: str
    settle_delay: int | None = None

    def run(
        self, job: Job, shape: Callable[[DataFrame], DataFrame] | None = None
    ) -> ScheduledRun:
        """Launch `job` once per scheduled time, applying `shape` to each launch's visible rows."""

        def read_source_as_of(time: datetime) -> DataFrame:
            df = job.typed_source().where(
                self.is_seen(time) & self.is_settled(job, time)
            )
            return df if shape is None else shape(df)

        reports = [
            replace(job, source=partial(read_source_as_of, time)).launch()
            for time in self.times
        ]
        return ScheduledRun(self, job, reports)

    def is_seen(self, time: datetime) -> Column:
        return column(self.arrived) < timestamp_ntz_lit(time)

    def is_settled(self, job: Job, time: datetime) -> Column:
        if self.settle_delay is None:
            return lit(True)
        return column(job.order.cursor) <= datetime_to_seconds(time) - self.settle_delay


@dataclass(frozen=True)
class ScheduledRun:
    """The results of running a schedule. Assumes the job started without an offset."""

    schedule: Schedule
    job: Job
    reports: Sequence[LaunchReport]

    def delivered(self) -> DataFrame:
        """Return the output rows with `launch_no`, which unlike `run_seq` also counts empty launches."""
        launch_no_col = lit(None).cast("long")
        for launch_no, report in enumerate(self.reports, 1):
            if report.run_seq is not None:
                launch_no_col = when(
                    col("run_seq") == report.run_seq, launch_no
                ).otherwise(launch_no_col)
        return (
            self.job.delivered()
            .withColumn("launch_no", launch_no_col)
            .drop("run_seq", "folder")
        )

    def fates(self) -> DataFrame:
        """Return every row that has a cursor, with its status in `fate`: 'delivered', 'late' or 'pending'.

        Each launch processed exactly the visible rows between two positions, so a filter finds the
        undelivered rows without joining the source to the output.
        """
        df = self.job.typed_source()
        order = self.job.order
        is_processed = lit(False)
        for time, report in zip(self.schedule.times, self.reports):
            if report.run_seq is not None:
                is_processed |= (
                    self.schedule.is_seen(time)
                    & order.is_after(df.schema, report.previous)
                    & ~order.is_after(df.schema, report.position)
                )
        is_pending = order.is_after(df.schema, self.reports[-1].position)
        remaining_df = df.where(
            column(order.cursor).isNotNull() & ~coalesce(is_processed, lit(False))
        )
        undelivered_df = remaining_df.withColumn(
            "fate", when(is_pending, "pending").otherwise("late")
        )
        delivered_df = self.delivered().withColumn("fate", lit("delivered"))
        return delivered_df.unionByName(undelivered_df, allowMissingColumns=True)

    def summary(self) -> DataFrame:
        """Return per-launch counts of processed, deferred and (cumulative) permanently missed rows."""
        df = self.job.typed_source()
        order = self.job.order
        count_exprs = []
        for time, report in zip(self.schedule.times, self.reports):
            is_visible = self.schedule.is_seen(time) & column(order.cursor).isNotNull()
            deferred = count_if(is_visible & ~self.schedule.is_settled(self.job, time))
            behind_offset = count_if(
                is_visible & ~order.is_after(df.schema, report.position)
            )
            count_exprs.append(array(deferred, behind_offset))
        [(totals,)] = df.agg(array(*count_exprs)).collect()
        cumulative_rows_in = accumulate(report.rows_in for report in self.reports)
        summary_rows = [
            (
                launch_no,
                report.rows_in,
                report.new_offset,
                deferred,
                behind_offset - processed,
            )
            for launch_no, (report, (deferred, behind_offset), processed) in enumerate(
                zip(self.reports, totals, cumulative_rows_in), 1
            )
        ]
        return create_local_df(df.sparkSession, summary_rows, _SUMMARY_SCHEMA)
