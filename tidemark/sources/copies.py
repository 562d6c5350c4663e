"""Stage a job's backlog once, partitioned by cursor range, so each launch scans little more than its chunk."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark import tuning
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import CursorHistogram, pending_rows, profile_cursors

# Each task keeps one file open per range. Beyond the concurrent writer limit, Spark falls back to sorting.
MAX_RANGES = 16
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_RANGES + 1)}

_RANGE_COLUMN = "_stretch"


def stage_by_range(
    df: DataFrame,
    order: Order,
    start: Position | None,
    ranges: Sequence[CursorHistogram],
    stage: Callable[[DataFrame, int, Sequence[str]], DataFrame],
) -> DataFrame:
    """Write the pending rows after `start` using `stage`, with one partition per cursor range."""
    range_id = lit(0)
    for histogram in ranges[1:]:
        range_id += (order.offset_of(df.schema) >= histogram.bins[0].low).cast("int")
    pending_df = pending_rows(df, order, start).withColumn(_RANGE_COLUMN, range_id)
    with tuning.applied(df.sparkSession, _UNSORTED_WRITE):
        return stage(
            pending_df, sum(histogram.rows for histogram in ranges), [_RANGE_COLUMN]
        )


@dataclass(frozen=True)
class StagedSource:
    """A `source`, its staged `copy` from `stage_by_range`, and its count of rows without a cursor."""

    source: Callable[[], DataFrame]
    copy: DataFrame
    stretches: Sequence[CursorHistogram]
    rows_invalid: int | None

    def __call__(self) -> DataFrame:
        return self.source()

    def near(
        self, order: Order, start: Position | None, chunk_size: int
    ) -> tuple[DataFrame, CursorHistogram]:
        """Return the rows of the ranges covering the next chunk, and a histogram of those still pending."""
        range_ids, combined = [], CursorHistogram([], 0)
        for range_id, histogram in enumerate(self.stretches):
            if combined.rows >= chunk_size:
                break
            if start and start.offset > histogram.bins[-1].high:
                continue
            if start and start.offset >= histogram.bins[0].low:
                histogram = profile_cursors(self._rows([range_id]), order, start)
            if histogram.rows:
                range_ids = [*range_ids, range_id]
                combined = CursorHistogram(combined.bins + histogram.bins, 0)
        return self._rows(range_ids), combined

    def _rows(self, range_ids: list[int]) -> DataFrame:
        return self.copy.where(col(_RANGE_COLUMN).isin(range_ids)).drop(_RANGE_COLUMN)
