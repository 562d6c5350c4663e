"""Validate the settings of all jobs before any of them is launched."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tidemark.operators.joins import lookup_join

# Supported values for a job's `source_type` setting.
SOURCE_TYPES = ("csv", "mysql")


def has_chunk_size() -> Column:
    return coalesce(col("chunk_size") >= 1, lit(False))


def is_runnable() -> Column:
    """Check whether a job has a supported source type, a cursor column and a valid chunk size."""
    return ~reduce(or_, _blocking_checks().values())


def find_settings_problems(jobs: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Validate job settings and return one row per job and `problem`.

    `blocks` is true if the problem would cause a launch to reject the job. Other problems are
    warnings: the job can run, but probably not as intended.
    """
    is_csv = col("source_type") == "csv"
    warnings = {
        "no_path": is_csv & _is_blank("source_path"),
        "bad_header_option": is_csv & ~col("header_option").isin("true", "false"),
        "no_feed": col("feed_id").isNull(),
        "empty_feed": col("feed_id").isNotNull() & col("has_rows").isNull(),
    }
    problems = [
        when(
            has_problem,
            struct(lit(name).alias("problem"), lit(is_blocking).alias("blocks")),
        )
        for is_blocking, checks in ((True, _blocking_checks()), (False, warnings))
        for name, has_problem in checks.items()
    ]
    non_empty_feeds = feed_rows.select(
        "feed_id", lit(True).alias("has_rows")
    ).distinct()
    jobs_with_feed_status = lookup_join(jobs, non_empty_feeds, ["feed_id"], "left")
    return jobs_with_feed_status.select(
        "job_id", inline(array_compact(array(*problems)))
    )


def _blocking_checks() -> dict[str, Column]:
    return {
        "unknown_source_type": ~coalesce(
            col("source_type").isin(*SOURCE_TYPES), lit(False)
        ),
        "no_cursor_column": _is_blank("cursor_column"),
        "bad_chunk_size": ~has_chunk_size(),
    }


def _is_blank(name: str) -> Column:
    return coalesce(col(name), lit("")) == ""
