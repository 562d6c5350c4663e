"""Base classes for job output targets and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.positions import Order
from tidemark.storage.ledger import Commit, Ledger, next_run_seq
from tidemark.storage.locations import Draft, Location


@dataclass(frozen=True)
class Target:
    """A root folder where staged output is published, by default under its commit sequence number.

    Sequence numbers are only unique per job, so a target that uses them cannot be shared by jobs.
    """

    root: Location

    def folder_name(
        self, ledger: Ledger, job_id: str, previous: Commit | None, offset: int
    ) -> str:
        """Return the folder name for the commit after `previous`. No earlier commit may reference it."""
        return self.numbered(next_run_seq(previous))

    def numbered(self, run_seq: int) -> str:
        """Return the folder name for commit `run_seq`."""
        return str(run_seq)

    def leftovers(self, folder: str) -> list[str]:
        """Return the orphaned paths that a failed launch published as `folder`, relative to `root`."""
        return [folder] if (self.root / folder).exists() else []

    def leftovers_of(self, run_seq: int) -> list[str]:
        """Return the orphaned paths that readers would attribute to commit `run_seq` if it had no output."""
        return self.leftovers(self.numbered(run_seq))

    def draft(self, folder: str) -> Draft:
        """Return the staging area for output that will be published as `folder`."""
        return Draft(self.root)

    def publish(self, staging_dir: Location, folder: str) -> None:
        """Move staged output to `folder`, raising `FileExistsError` instead of overwriting."""
        staging_dir.move_to(self.root / folder)


@dataclass(frozen=True)
class Sink(Target, ABC):
    """A target that writes chunks and reads back committed output."""

    @property
    def allows_replay(self) -> bool:
        """Whether rows can be replayed after a rewind without corrupting the result."""
        return True

    @property
    def stores_each_row(self) -> bool:
        """Whether `write` stores exactly one row per input row."""
        return False

    def accepts(self, order: Order) -> bool:
        """Return whether chunking in this order produces a correct result."""
        return True

    @abstractmethod
    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        """Write the chunk for commit `run_seq` to `staging_dir` and return the number of rows written."""

    @abstractmethod
    def read_committed(self, ledger: Ledger, job_id: str) -> DataFrame | None:
        """Return the job's committed output, or None if there is none yet."""

    @abstractmethod
    def layout(self, empty_df: DataFrame) -> DataFrame:
        """Project an empty chunk to the sink's output schema."""
