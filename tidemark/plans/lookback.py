"""Capture late-arriving rows by rereading a lookback window behind the committed offset."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.errors import SettingsError
from tidemark.functions.positions import Position
from tidemark.operators.chunking import Chunk
from tidemark.operators.joins import null_safe_anti_join
from tidemark.operators.transforms import unchanged
from tidemark.plans.job import Job, SourceSnapshot
from tidemark.sinks.folders import ChunkFolders
from tidemark.storage.locations import Location
from tidemark.storage.scratch import materialize

_MIN_OFFSET = -(2**63)


@dataclass(frozen=True)
class LookbackJob(Job):
    """A job that also delivers late-arriving rows up to `lookback` (in offset units) behind its offset.

    Each distinct row is delivered once. Rows are deduplicated against the committed output, reading
    only the folders that overlap the lookback window.
    """

    lookback: int = field(kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.lookback < 0:
            raise SettingsError(f"the look-back cannot be negative: {self.lookback}")
        is_supported = (
            not self.order.key and not self.order.strict and self.transform is unchanged
        )
        if not is_supported or not isinstance(self.sink, ChunkFolders):
            raise SettingsError(
                "a look-back needs chunk folders, a plain cursor and no transform"
            )

    def _open(self, start: Position | None, scratch: Location) -> SourceSnapshot:
        return self.read(start)

    def _cut(
        self, snapshot: SourceSnapshot, start: Position | None, scratch: Location
    ) -> Chunk | None:
        next_chunk = super()._cut(snapshot, start, scratch)
        if next_chunk is None:
            late = start and materialize(self._latecomers(snapshot.rows, start))
            return Chunk(late.rows, start, late.count) if late and late.count else None
        records_df = next_chunk.rows.distinct()
        if start is not None:
            records_df = records_df.unionByName(self._latecomers(snapshot.rows, start))
        return Chunk(records_df, next_chunk.end, rows_in=None)

    def _latecomers(self, df: DataFrame, start: Position) -> DataFrame:
        """Return the distinct rows in the lookback window that are missing from the committed output."""
        commits_df = self.ledger.history([self.job_id])
        lower_bound = None
        if start.offset - self.lookback >= _MIN_OFFSET:
            lower_bound = Position(start.offset - self.lookback)
            commits_df = commits_df.where(col("offset_value") > lower_bound.offset)
        in_window = self.order.is_after(df.schema, lower_bound) & ~self.order.is_after(
            df.schema, start
        )
        window_df = df.where(in_window).distinct()
        output_df = self.sink.read(commits_df)
        return (
            window_df
            if output_df is None
            else null_safe_anti_join(window_df, output_df.where(in_window), df.columns)
        )
