"""Per-job failure reporting, which lets a transform fail some of the jobs it processes without affecting the rest.

Failures are reported directly to the launch as a separate DataFrame. They add no column to the chunk,
so they cannot cause a name collision, and later steps of the transform cannot drop or filter them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame

from tidemark.errors import SettingsError

_reported: ContextVar[list[DataFrame] | None] = ContextVar("reported", default=None)


@contextmanager
def collecting_failures() -> Iterator[list[DataFrame]]:
    """Collect the failure DataFrames (`job_id`, `error`) that transforms report inside the `with` block."""
    token = _reported.set([])
    try:
        yield _reported.get()
    finally:
        _reported.reset(token)


def fail_jobs(rows: DataFrame, error: Column) -> DataFrame:
    """Fail every job that has a row with a non-null `error`. Only valid inside the transform of a fleet launch.

    A failed job writes no output and its position does not advance. Returns `rows` unchanged.
    """
    if _reported.get() is None:
        raise SettingsError(
            "only the transform of a fleet launch can fail jobs one by one"
        )
    _reported.get().append(
        rows.select("job_id", error.cast("string"))
        .toDF("job_id", "error")
        .dropna(subset="error")
    )
    return rows
