"""An append-only store of numbered batch directories, and a keyed merge-on-read table built on it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Draft, Location


@dataclass(frozen=True)
class BatchStore:
    """Immutable batch directories `root/0`, `root/1`, ..., each published atomically and only once."""

    root: Location

    def numbers(self, before: int | None = None) -> list[int]:
        batch_numbers = sorted(
            int(name) for name in self.root.names() if name.isdigit()
        )
        return [number for number in batch_numbers if before is None or number < before]

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    @contextmanager
    def writing(self, number: int) -> Iterator[Location]:
        """Stage a batch and publish it on exit. Raises `FileExistsError` if another writer published first."""
        with Draft(self.root) as staging_dir:
            yield staging_dir
            staging_dir.move_to(self.root / number)

    def read(self, subdir: str, before: int | None = None) -> DataFrame | None:
        """Read a Parquet subdirectory across all batches, or return None if there are no batches yet."""
        folders = [self.root / number / subdir for number in self.numbers(before)]
        return PARQUET.read(folders) if folders else None


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the size of the changes.

    Each batch stores either a full snapshot or a delta, which readers merge into the latest snapshot.
    The table is compacted into a new snapshot once the deltas reach the size of the old one or span
    `max_changes` batches. Earlier batches are immutable, so a failed merge leaves the table intact and a
    retry starts from the same state.

    `merge` reduces rows to one per key. It must accept its own output as part of its input.
    """

    batches: BatchStore
    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_changes: int = 64

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the merged table from the batches numbered below `before`, or return None if there are none."""
        folders = self._parts(before)
        if not folders:
            return None
        return (
            PARQUET.read(folders)
            if len(folders) == 1
            else self.merge(PARQUET.read(folders))
        )

    def unmerged(self, before: int | None = None) -> DataFrame | None:
        """Return the stored rows, including superseded ones, for readers that filter before merging."""
        folders = self._parts(before)
        return PARQUET.read(folders) if folders else None

    def write(
        self,
        changes_df: DataFrame,
        staging_dir: Location,
        number: int,
        is_merged: bool = False,
    ) -> int:
        """Stage this table's delta or snapshot for batch `number` and return the number of rows written.

        Set `is_merged` if the changes already have one row per key.
        """
        folders = self._parts(number)
        table_dir = staging_dir / self.name
        if folders and self._is_due(folders):
            snapshot_df = self.merge(PARQUET.read(folders).unionByName(changes_df))
            return PARQUET.write(snapshot_df, table_dir / "snapshot")
        merged_df = changes_df if is_merged else self.merge(changes_df)
        return PARQUET.write(
            merged_df, table_dir / ("changes" if folders else "snapshot")
        )

    def replace(self, rows: DataFrame, staging_dir: Location) -> int:
        """Stage `rows` (one per key) as a full snapshot and return the number of rows written."""
        return PARQUET.write(rows, staging_dir / self.name / "snapshot")

    def _parts(self, before: int | None) -> list[Location]:
        """Return the directories of the latest snapshot and its subsequent deltas, in order."""
        delta_dirs: list[Location] = []
        for number in reversed(self.batches.numbers(before)):
            table_dir = self.batches.root / number / self.name
            if (table_dir / "snapshot").exists():
                return [table_dir / "snapshot", *delta_dirs]
            delta_dirs.insert(0, table_dir / "changes")
        return delta_dirs

    def _is_due(self, folders: list[Location]) -> bool:
        snapshot_dir, *delta_dirs = folders
        if len(delta_dirs) >= self.max_changes:
            return True
        return (
            bool(delta_dirs)
            and sum(folder.size() for folder in delta_dirs) >= snapshot_dir.size()
        )
