"""Fault injection drills that verify a job's output survives failures and concurrent launches."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from tidemark.errors import StaleOffsetError
from tidemark.functions.positions import Position
from tidemark.plans.job import Job, LaunchReport
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location

_FAULT_MESSAGE = "drill fault"


class DrillFault(OSError):
    """A failure deliberately injected by a drill."""


def failing_in_transform(job: Job) -> Job:
    """Return a copy of the job whose transform raises on the executors when it processes rows."""

    def transform(rows: DataFrame) -> DataFrame:
        return job.transform(rows).where(
            raise_error(f"{_FAULT_MESSAGE} in the transform").isNull()
        )

    return replace(job, transform=transform)


def failing_in_write(job: Job) -> Job:
    """Return a copy of the job whose sink fails after writing part of the chunk."""
    return replace(job, sink=_FailingFolderSink(job.sink.root, job.sink.format))


def failing_before_commit(job: Job) -> Job:
    """Return a copy of the job whose ledger commit fails after the chunk is written and published."""
    return replace(job, ledger=_make_unreachable_ledger(job.ledger))


def run_failure_drill(job: Job) -> list[str]:
    """Launch once, inject transform, write and commit faults, then drain. Returns the error messages.

    No faults are triggered if the job has already caught up after its first launch.
    """
    job.launch()
    errors = []
    for inject_fault in (failing_in_transform, failing_in_write, failing_before_commit):
        position_before = job.position()
        try:
            inject_fault(job).launch()
        except (DrillFault, PySparkException) as error:
            if _FAULT_MESSAGE not in str(error):
                raise
            errors.append(str(error))
        if job.position() != position_before:
            raise RuntimeError(
                f"a launch {inject_fault.__name__} moved job {job.job_id}"
            )
    job.drain()
    return errors


def drain_with_retry(job: Job) -> None:
    """Drain the job, injecting one failure after its second chunk is published but before it is committed."""
    job.launch()
    with suppress(DrillFault):
        failing_before_commit(job).launch()
    job.drain()


class Outcome(NamedTuple):
    """A launch's status ('refused' on a commit conflict), its report, and the job's resulting position."""

    status: str
    report: LaunchReport
    saved: Position | None


def run_overlap_drill(concurrent_jobs: Sequence[Job]) -> list[Outcome]:
    """Simulate concurrent launches that all read the offset and write their chunks before any commits."""
    outcomes = []
    for job, launch in [(job, job.prepare()) for job in concurrent_jobs]:
        try:
            status = launch.commit().status
        except StaleOffsetError:
            status = "refused"
        outcomes.append(Outcome(status, launch.report, job.position()))
    return outcomes


@dataclass(frozen=True)
class _FailingFolderSink(ChunkFolders):
    def write(self, rows: DataFrame, draft: Location, run_seq: int) -> int:
        super().write(rows.sample(0.5, seed=0), draft, run_seq)
        raise DrillFault(f"{_FAULT_MESSAGE} partway through the write")


def _make_unreachable_ledger(ledger: Ledger) -> Ledger:
    def fail_commit(*_args, **_kwargs):
        raise DrillFault(f"{_FAULT_MESSAGE} before the commit")

    failing_ledger = copy.copy(ledger)
    failing_ledger.commit = fail_commit
    return failing_ledger
