"""A resumable incremental job that writes the next chunk of a source to a sink on each launch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.errors import InvalidCursorError, SettingsError, SourceChangedError
from tidemark.functions.columns import column
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import (
    Chunk,
    CursorHistogram,
    check_chunk_size,
    cut_chunk,
    split_cursor_ranges,
    pending_rows,
    profile_cursors,
)
from tidemark.operators.transforms import Transform, unchanged
from tidemark.operators.validation import with_typed_cursor
from tidemark.plans.delivery import Delivery
from tidemark.sinks.base import Sink
from tidemark.sources.copies import MAX_RANGES, StagedSource, stage_by_range
from tidemark.sources.zones import ZoneMapSource
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Commit, Ledger, check_job_id, next_run_seq
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

OnInvalid = Literal["fail", "report", "skip"]

# Maps (cursor column, start position, chunk size) to an inclusive upper bound for the chunk, if known.
PositionResolver = Callable[[str, Position | None, int], Position | None]

# A chunk often spans only a few input splits. Small row groups let all tasks read the staged copy in
# parallel. The copy is too short-lived to benefit from dictionary encoding.
_STAGING_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LaunchReport:
    """The result of one launch. An empty launch has no `run_seq` or `folder` and keeps its position.

    `rows_in` is the chunk's row count before the transform; `rows_out` is the number of rows written.
    `rows_invalid` counts source rows without a valid cursor, or is None if the job skipped the count.
    """

    job_id: str
    status: Literal["committed", "empty"]
    previous: Position | None
    position: Position | None
    run_seq: int | None = None
    folder: str | None = None
    rows_in: int = 0
    rows_out: int = 0
    rows_skipped: int = 0
    rows_invalid: int | None = None

    @property
    def previous_offset(self) -> int | None:
        return self.previous and self.previous.offset

    @property
    def new_offset(self) -> int | None:
        return self.position and self.position.offset


class SourceSnapshot(NamedTuple):
    """The source rows for one launch.

    `surveyed` holds the cursor histogram if already computed, e.g. while validating a string cursor.
    If `is_copy` is set, `rows` is an immutable staged copy of only the range around the next chunk.
    """

    rows: DataFrame
    surveyed: CursorHistogram | None
    rows_invalid: int | None
    is_copy: bool = False


@dataclass(frozen=True)
class PreparedLaunch:
    """A launch whose chunk is written but not yet published. `report` is valid only once committed."""

    report: LaunchReport
    delivery: Delivery | None = None
    draft: Draft | None = None

    def commit(self) -> LaunchReport:
        """Publish the chunk and save its position, unless a concurrent launch committed first."""
        if self.delivery is not None:
            with self.draft as draft_dir:
                self.delivery.commit(draft_dir, self.report.rows_in)
        return self.report


@dataclass(frozen=True)
class Job:
    """An incremental job that stores its position in the ledger and is stateless between launches.

    `source` is called on every launch. A string cursor is parsed as a 64-bit integer. Rows without
    a valid cursor are never delivered: `on_invalid` controls whether they fail the launch, are
    counted in its report, or are skipped without an extra scan to count them.

    A launch raises `SourceChangedError` if the chunk's row count differs from the expected count.
    The position is computed before `transform`, so the job advances even when the transform drops
    rows. Set `is_live` if the source can change during a launch (e.g. a database): its cursors and
    then the chunk are each read once and checkpointed. If the source can compute an upper bound for
    the chunk cheaply, provide `reach` to avoid scanning the whole backlog.
    For a `ZoneMapSource`, a launch reads only new files and those in range of its chunk.
    """

    job_id: str
    source: Callable[[], DataFrame]
    order: Order
    chunk_size: int
    sink: Sink
    ledger: Ledger
    transform: Transform = unchanged
    on_invalid: OnInvalid = "fail"
    is_live: bool = False
    reach: PositionResolver | None = None

    def __post_init__(self) -> None:
        check_job_id(self.job_id)
        check_chunk_size(self.chunk_size)
        if not self.sink.accepts(self.order):
            raise SettingsError(
                f"a {type(self.sink).__name__} cannot take chunks in {self.order}"
            )
        if self.on_invalid not in ("fail", "report", "skip"):
            raise SettingsError(
                f"on_invalid is fail, report or skip, not {self.on_invalid!r}"
            )

    def position(self) -> Position | None:
        """Return the last committed position, or None before the first commit."""
        last_commit = self.ledger.last(self.job_id)
        return last_commit and last_commit.position

    def launch(self) -> LaunchReport:
        """Deliver the next chunk. Errors propagate and leave the position unchanged."""
        return self.prepare().commit()

    def drain(self, read_once: bool = False) -> list[LaunchReport]:
        """Launch until no rows are pending and return all reports, including the final empty one.

        If no rows arrive during the drain, use `read_once` to avoid rescanning the source on each
        launch. The backlog is then staged once, shared by all launches and deleted at the end.
        """
        if read_once:
            with Draft(self.sink.root) as scratch:
                return replace(self, source=self._copied(scratch)).drain()
        reports = [self.launch()]
        while reports[-1].status == "committed":
            reports.append(self.launch())
        return reports

    def prepare(self) -> PreparedLaunch:
        """Look up the position, then select, transform and write the next chunk without committing."""
        with Draft(self.sink.root) as scratch:
            return self._prepare(scratch)

    def _prepare(self, scratch: Location) -> PreparedLaunch:
        last_commit = self.ledger.last(self.job_id)
        start = last_commit and last_commit.position
        log.info("job %s starts from %s", self.job_id, start)
        snapshot = self._open(start, scratch)
        report = LaunchReport(
            self.job_id, "empty", start, start, rows_invalid=snapshot.rows_invalid
        )
        chunk = self._cut(snapshot, start, scratch)
        if chunk is None:
            log.info("job %s has no pending rows", self.job_id)
            return PreparedLaunch(report)
        if chunk.rows_skipped:
            log.warning(
                "job %s skips %d tied rows for good", self.job_id, chunk.rows_skipped
            )

        delivery = Delivery(self.job_id, self.ledger, self.sink, last_commit, chunk.end)
        draft = self.sink.draft(delivery.folder)
        try:
            rows_out = self.sink.write(
                self.transform(chunk.rows), draft.location, delivery.run_seq
            )
            if self._stores_chunk_as_is and chunk.rows_in is not None:
                self._check_count(rows_out, chunk.rows_in)
        except BaseException:
            draft.discard()
            raise
        report = replace(
            report,
            status="committed",
            position=chunk.end,
            run_seq=delivery.run_seq,
            folder=delivery.folder,
            rows_in=rows_out if chunk.rows_in is None else chunk.rows_in,
            rows_out=rows_out,
            rows_skipped=chunk.rows_skipped,
        )
        return PreparedLaunch(report, delivery, draft)

    def move_to(self, position: Position) -> Commit:
        """Commit a position manually, without output. Move back to replay rows or forward to skip them."""
        last_commit = self.ledger.last(self.job_id)
        if (
            last_commit
            and position.offset <= last_commit.peak
            and not self.sink.allows_replay
        ):
            raise SettingsError(
                f"a {type(self.sink).__name__} would count replayed rows twice"
            )
        for name in self.sink.leftovers_of(next_run_seq(last_commit)):
            self.sink.root.set_aside(name)
        return self.ledger.commit(self.job_id, last_commit, position)

    def delivered(self) -> DataFrame:
        """Return the committed output, excluding files left by failed or rejected launches."""
        committed_df = self.sink.read_committed(self.ledger, self.job_id)
        if committed_df is not None:
            return committed_df
        return self.sink.layout(self.transform(self.typed_source().limit(0)))

    def typed_source(self) -> DataFrame:
        """Return the full source, casting a string cursor to a number (null if invalid)."""
        return with_typed_cursor(self.source(), self.order.cursor)

    def read(self, start: Position | None) -> SourceSnapshot:
        """Read the source for a launch from `start` and apply the `on_invalid` policy."""
        source_df = self.source()
        df = with_typed_cursor(source_df, self.order.cursor)
        histogram = None
        self.order.check(df.schema)
        if df is not source_df and not self.is_live:
            # Parsing strings is expensive, so validate and count the cursors in a single pass.
            histogram = profile_cursors(df, self.order, start)
            invalid_count = histogram.rows_invalid
        elif self.on_invalid == "skip":
            invalid_count = None
        else:
            invalid_count = df.where(column(self.order.cursor).isNull()).count()
        self._allow(invalid_count)
        return SourceSnapshot(df, histogram, invalid_count)

    def _copied(self, folder: Location) -> StagedSource:
        start = self.position()
        df, histogram, invalid_count, _ = self.read(start)
        histogram = histogram or profile_cursors(df, self.order, start)
        cursor_ranges = split_cursor_ranges(
            df, self.order, histogram, self.chunk_size, MAX_RANGES
        )
        staged_df = stage_by_range(
            df, self.order, start, cursor_ranges, partial(self._staged, folder)
        )
        return StagedSource(self.source, staged_df, cursor_ranges, invalid_count)

    def _open(self, start: Position | None, scratch: Location) -> SourceSnapshot:
        """Read the source, pruned to the range of the next chunk where possible."""
        if isinstance(self.source, StagedSource):
            pruned_df, histogram = self.source.near(self.order, start, self.chunk_size)
            return SourceSnapshot(
                pruned_df, histogram, self.source.rows_invalid, is_copy=True
            )
        if (
            not isinstance(self.source, ZoneMapSource)
            or self.source.cursor != self.order.cursor
        ):
            return self.read(start)
        pruned_df, invalid_count = self.source.near(self.order, start, self.chunk_size)
        self._allow(invalid_count)
        offset_stats = Observation()
        offset = self.order.offset_of(pruned_df.schema)
        observed_df = pruned_df.observe(
            offset_stats, F.min(offset).alias("low"), F.max(offset).alias("high")
        )
        row_count = PARQUET.write(observed_df, scratch / "near")
        histogram = CursorHistogram.of_range(**offset_stats.get, rows=row_count)
        return SourceSnapshot(
            PARQUET.read([scratch / "near"], pruned_df.schema),
            histogram,
            invalid_count,
            is_copy=True,
        )

    def _allow(self, invalid_count: int | None) -> None:
        if invalid_count and self.on_invalid == "fail":
            raise InvalidCursorError(
                f"{invalid_count} rows have no valid {self.order.cursor!r}"
            )
        if invalid_count and self.on_invalid == "report":
            log.warning(
                "job %s leaves out %d rows without a cursor", self.job_id, invalid_count
            )

    @property
    def _stores_chunk_as_is(self) -> bool:
        """Whether the output row count can be validated against the input row count."""
        return self.transform is unchanged and self.sink.stores_each_row

    def _cut(
        self, snapshot: SourceSnapshot, start: Position | None, scratch: Location
    ) -> Chunk | None:
        df, histogram, _, is_copy = snapshot
        if is_copy:
            return cut_chunk(df, self.order, start, self.chunk_size, surveyed=histogram)
        upper_bound = self.reach and self.reach(
            self.order.cursor, start, self.chunk_size
        )
        if upper_bound is not None:
            df = df.where(self.order.is_before(df.schema, upper_bound, or_at=True))
            histogram = None
        if self.is_live:
            index_df = checkpoint(
                self._order_columns(pending_rows(df, self.order, start))
            )
            chunk = cut_chunk(df, self.order, start, self.chunk_size, index_df)
            materialized = chunk and materialize(chunk.rows)
            return chunk and replace(
                chunk, rows=materialized.rows, rows_in=materialized.count
            )

        staging_dir = scratch / "near"
        stage = histogram and partial(self._staged, staging_dir)
        chunk = cut_chunk(
            df, self.order, start, self.chunk_size, surveyed=histogram, stage=stage
        )
        if chunk is None or self._stores_chunk_as_is or staging_dir.exists():
            return chunk
        return replace(
            chunk, rows=self._staged(scratch / "chunk", chunk.rows, chunk.rows_in)
        )

    def _staged(
        self,
        folder: Location,
        df: DataFrame,
        expected_count: int,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Stage `df` as Parquet until delivery, partitioned by `by`, so it is evaluated only once."""
        self._check_count(
            PARQUET.write(df, folder, by, **_STAGING_WRITE_OPTIONS), expected_count
        )
        return PARQUET.read([folder], df.schema)

    def _check_count(self, actual: int, expected: int) -> None:
        if actual != expected:
            raise SourceChangedError(
                f"job {self.job_id} counted {expected} rows, but then read {actual}"
            )

    def _order_columns(self, df: DataFrame) -> DataFrame:
        return df.select([column(name) for name in self.order.columns])
