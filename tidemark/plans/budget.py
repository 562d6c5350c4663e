"""Drain as much of a backlog as possible within a time budget."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from tidemark.plans.job import Job, LaunchReport


@dataclass(frozen=True)
class TimedLaunch:
    """Launch timing. `sized_by` records what set the chunk size: the job's 'setting', the 'growth' cap or 'time'."""

    chunk_size: int
    seconds: float
    report: LaunchReport
    sized_by: str


def drain_within_budget(
    job: Job,
    budget_seconds: float,
    max_growth: float = 4.0,
    time_fraction: float = 0.5,
    clock: Callable[[], float] = time.monotonic,
) -> list[TimedLaunch]:
    """Launch with adaptive chunk sizes until the job catches up or the time budget runs out.

    The first chunk uses the job's configured size. Each later chunk is sized to take `time_fraction` of
    the remaining time at the previous launch's throughput. Growth is capped at a factor of `max_growth`
    so that one bad estimate cannot overrun the budget. No launch starts with less time remaining than
    the fastest launch took.
    """
    deadline = clock() + budget_seconds
    launches: list[TimedLaunch] = []
    chunk_size = job.chunk_size
    sized_by = "setting"
    min_duration = 0.0
    while deadline - clock() > min_duration:
        start_time = clock()
        report = replace(job, chunk_size=chunk_size).launch()
        launches.append(TimedLaunch(chunk_size, clock() - start_time, report, sized_by))
        if report.status == "empty":
            break
        min_duration = min(launch.seconds for launch in launches)
        rows_per_second = report.rows_in / max(launches[-1].seconds, 1e-9)
        row_budget = rows_per_second * time_fraction * (deadline - clock())
        sized_by = "time" if row_budget < chunk_size * max_growth else "growth"
        chunk_size = max(1, int(min(chunk_size * max_growth, row_budget)))
    return launches
