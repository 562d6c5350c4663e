"""Select the next chunk from a source: the oldest rows after a position.

A chunk may be far too large for `orderBy().limit()`, which ends in a single task, so the source is
never sorted. Instead, the chunk's end position is found from progressively finer histograms of the
cursor column. The chunk is then a plain range filter that is pushed down to the scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tidemark import tuning
from tidemark.errors import SettingsError
from tidemark.functions.columns import column, count_rows
from tidemark.functions.cursors import log_bin
from tidemark.functions.positions import Order, Position, to_offset
from tidemark.operators.ordering import OrderedGroups, number_rows, running_sum

# A chunk size larger than any source.
UNLIMITED = 2**63 - 1

_BINS_PER_E_FOLD = 256

# Staging extra rows, up to this fraction of a chunk, is cheaper than another pass over the source.
_STAGED_EXCESS = 1 / 8


@dataclass(frozen=True)
class Chunk:
    """The rows for one launch and the position to save once they are processed.

    `rows_in` is None when counting would need an extra pass and can be done during the write instead.
    `rows_skipped` is the number of tied rows skipped under a strict order.
    """

    rows: DataFrame
    end: Position
    rows_in: int | None
    rows_skipped: int = 0


@dataclass(frozen=True)
class _Bin:
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class CursorHistogram:
    """An initial histogram of pending cursor values, plus the count of rows with a null cursor."""

    bins: list[_Bin]
    rows_invalid: int

    @classmethod
    def of_range(cls, low: int | None, high: int | None, rows: int) -> CursorHistogram:
        """Build a histogram from only the count of pending rows and their min and max offsets."""
        return cls([_Bin(low, high, rows)] if rows else [], 0)

    @property
    def rows(self) -> int:
        return sum(bin_.rows for bin_ in self.bins)


def check_chunk_size(size: object) -> None:
    """Require a positive integer size, since a size below 1 would make the job appear caught up."""
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise SettingsError(f"the chunk size must be a positive integer, not {size!r}")


def pending_rows(rows: DataFrame, order: Order, position: Position | None) -> DataFrame:
    """Return the rows strictly after `position`, or all rows with a non-null cursor if it is None."""
    order.check(rows.schema)
    return rows.where(order.is_after(rows.schema, position))


def high_water(rows: DataFrame, order: Order) -> Position | None:
    """Return the position just past the maximum cursor, or None if no row has a cursor."""
    order.check(rows.schema)
    max_offset = to_offset(
        F.max(column(order.cursor)), rows.schema[order.cursor].dataType
    )
    [(offset,)] = rows.agg(max_offset).collect()
    return None if offset is None else Position(offset)


def preview(
    rows: DataFrame, order: Order, position: Position | None, size: int
) -> DataFrame:
    """Return the first `size` pending rows in order, as a single lazy top-k plan. Intended for small sizes."""
    check_chunk_size(size)
    return (
        pending_rows(rows, order, position)
        .orderBy(*map(column, order.columns))
        .limit(size)
    )


def profile_cursors(
    rows: DataFrame, order: Order, position: Position | None
) -> CursorHistogram:
    """Build the initial histogram for `cut_chunk` and count null cursors in the same pass."""
    origin = (
        position.offset
        if position
        else _sample_offset(pending_rows(rows, order, None), order)
    )
    pending_or_null = rows.where(
        column(order.cursor).isNull() | order.is_after(rows.schema, position)
    )
    return _build_histogram(pending_or_null, order, origin or 0)


def cut_chunk(
    rows: DataFrame,
    order: Order,
    position: Position | None,
    size: int,
    index: DataFrame | None = None,
    surveyed: CursorHistogram | None = None,
    stage: Callable[[DataFrame, int], DataFrame] | None = None,
) -> Chunk | None:
    """Return the next chunk, or None if no rows are pending.

    The search scans the order columns several times. If they may change between scans, pass a materialized
    snapshot of them as `index`. If reads are expensive, pass a `stage` callback that takes rows and their count:
    the search then stages the chunk plus a few extra rows as soon as they are known, and continues on that copy.
    """
    check_chunk_size(size)
    pending = pending_rows(rows, order, position)
    search_rows = pending if index is None else pending_rows(index, order, position)
    if surveyed is None:
        origin = position.offset if position else _sample_offset(search_rows, order)
        surveyed = (
            CursorHistogram([], 0)
            if origin is None
            else _build_histogram(search_rows, order, origin)
        )
    rows_per_task = tuning.task_rows(rows.sparkSession)
    max_bin_rows = (
        rows_per_task
        if stage is None
        else max(rows_per_task, int(size * _STAGED_EXCESS))
    )
    bin_match = _find_bin_by_rank(search_rows, order, size, surveyed.bins, max_bin_rows)
    if bin_match is None:
        return None

    last_bin, num_before_bin = bin_match
    if stage is not None and last_bin.rows <= max(size, rows_per_task):
        rows_through_bin = pending.where(
            order.is_before(rows.schema, Position(last_bin.high), or_at=True)
        )
        pending = search_rows = stage(rows_through_bin, num_before_bin + last_bin.rows)
        last_bin, num_within_bin = _find_bin_by_rank(
            search_rows, order, size - num_before_bin, [last_bin], rows_per_task
        )
        num_before_bin += num_within_bin
    if not order.key and (
        last_bin.low == last_bin.high or num_before_bin + last_bin.rows <= size
    ):
        end = Position(last_bin.high)
        num_earlier = num_before_bin
        num_tied = last_bin.rows
    else:
        end, num_within_bin, num_tied = _find_position_by_rank(
            search_rows, order, last_bin, min(size - num_before_bin, last_bin.rows)
        )
        num_earlier = num_before_bin + num_within_bin
    rows_through_end = pending.where(order.is_before(rows.schema, end, or_at=True))
    if not order.strict:
        return Chunk(rows_through_end, end, num_earlier + num_tied)

    num_taken = min(num_tied, size - num_earlier)
    next_position = Position(end.offset)
    remaining_ties = search_rows.where(
        order.is_at(rows.schema, next_position) & order.is_after(rows.schema, end)
    )
    num_skipped = num_tied - num_taken + (remaining_ties.count() if order.key else 0)
    chunk_rows = (
        rows_through_end
        if num_taken == num_tied
        else _take_with_partial_tie(pending, order, end, num_taken)
    )
    return Chunk(chunk_rows, next_position, num_earlier + num_taken, num_skipped)


def build_range_filter(rows: DataFrame, order: Order, most: int = 16) -> Column:
    """Build a filter of up to `most` ranges that covers every cursor in `rows` and excludes the widest gaps.

    With a single range, one outlier at each end would make the filter ineffective.
    """
    origin = _sample_offset(pending_rows(rows, order, None), order)
    bins = [] if origin is None else _build_histogram(rows, order, origin).bins
    widest_gaps = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].high - bins[i].low
    )[: most - 1]
    edges = [0, *sorted(widest_gaps), len(bins)] if bins else []
    ranges = (
        _Bin(bins[start].low, bins[stop - 1].high, 0) for start, stop in pairwise(edges)
    )
    return reduce(
        or_,
        (_is_in_bin(rows.schema, order, cursor_range) for cursor_range in ranges),
        lit(False),
    )


def split_cursor_ranges(
    rows: DataFrame, order: Order, surveyed: CursorHistogram, size: int, most: int
) -> list[CursorHistogram]:
    """Split a histogram into up to `most` cursor ranges with roughly equal row counts.

    Rows are rescanned only for bins larger than both the target rows per range and the chunk `size`.
    """
    total_rows = surveyed.rows

    def refine_bins(bins: list[_Bin]) -> Iterator[_Bin]:
        for bin_ in bins:
            if bin_.low < bin_.high and bin_.rows > max(size, total_rows // most):
                yield from refine_bins(
                    _build_histogram(
                        _filter_to_bin(rows, order, bin_), order, bin_.low
                    ).bins
                )
            else:
                yield bin_

    bins_by_range = defaultdict(list)
    num_before_bin = 0
    for bin_ in refine_bins(surveyed.bins):
        bins_by_range[num_before_bin * most // total_rows].append(bin_)
        num_before_bin += bin_.rows
    return [CursorHistogram(bins, 0) for bins in bins_by_range.values()]


def _take_with_partial_tie(
    pending: DataFrame, order: Order, end: Position, num_taken: int
) -> DataFrame:
    """Return the rows before `end`, plus `num_taken` of the rows at `end`, which tie on all order columns."""
    tied_rows = number_rows(
        pending.where(order.is_at(pending.schema, end)), order.columns, "_copy"
    )
    earlier_rows = pending.where(order.is_before(pending.schema, end))
    return earlier_rows.unionByName(
        tied_rows.where(col("_copy") <= num_taken).drop("_copy")
    )


def _sample_offset(pending: DataFrame, order: Order) -> int | None:
    """Pick an existing offset as the histogram origin. This gives much finer bins than 0 and saves a pass."""
    row = pending.select(order.offset_of(pending.schema)).first()
    return None if row is None else row[0]


def _find_bin_by_rank(
    pending: DataFrame, order: Order, rank: int, bins: list[_Bin], max_bin_rows: int
) -> tuple[_Bin, int] | None:
    """Return a narrow bin with the `rank`-th row (or else the last row) and the row count before that bin.

    Each pass shrinks the range at least 100x. The search stops as soon as the bin has at most
    `max_bin_rows` rows, holds a single cursor value, or ends with the target row.
    """
    num_before_bin = 0
    while bins:
        target_bin = bins[-1]
        for candidate in bins[:-1]:
            if num_before_bin + candidate.rows >= rank:
                target_bin = candidate
                break
            num_before_bin += candidate.rows
        is_narrow = target_bin.low == target_bin.high or target_bin.rows <= max_bin_rows
        if is_narrow or (num_before_bin + target_bin.rows <= rank and not order.key):
            return target_bin, num_before_bin
        bins = _build_histogram(
            _filter_to_bin(pending, order, target_bin), order, target_bin.low
        ).bins
    return None


def _build_histogram(rows: DataFrame, order: Order, origin: int) -> CursorHistogram:
    """Count the rows into fewer than 23,000 log-scale bins, which are finest around `origin`."""
    cursor = column(order.cursor)
    cursor_type = rows.schema[order.cursor].dataType
    bin_no = log_bin(order.offset_of(rows.schema), lit(origin), _BINS_PER_E_FOLD)
    bins = rows.groupBy(bin_no, cursor.isNull()).agg(
        to_offset(F.min(cursor), cursor_type).alias("low"),
        to_offset(F.max(cursor), cursor_type).alias("high"),
        count_rows().alias("rows"),
    )
    bin_stats = bins.select("low", "high", "rows").collect()
    valid_bins = sorted(row for row in bin_stats if row.low is not None)
    return CursorHistogram(
        [_Bin(*row) for row in valid_bins],
        sum(row.rows for row in bin_stats if row.low is None),
    )


def _filter_to_bin(pending: DataFrame, order: Order, bin_: _Bin) -> DataFrame:
    return pending.where(_is_in_bin(pending.schema, order, bin_))


def _is_in_bin(schema: StructType, order: Order, bin_: _Bin) -> Column:
    meets_lower_bound = ~order.is_before(schema, Position(bin_.low))
    return meets_lower_bound & order.is_before(schema, Position(bin_.high), or_at=True)


def _find_position_by_rank(
    pending: DataFrame, order: Order, bin_: _Bin, rank: int
) -> tuple[Position, int, int]:
    """Return the position of the bin's `rank`-th row, and the bin's row counts before and at that position."""
    positions = _filter_to_bin(pending, order, bin_).select(
        [column(name) for name in order.columns]
    )
    fits_one_task = bin_.rows <= tuning.task_rows(pending.sparkSession)
    nth = (_nth_position_single_task if fits_one_task else _nth_position_distributed)(
        positions, rank
    )
    [(offset, key, num_earlier, num_tied)] = nth.select(
        order.offset_of(pending.schema),
        order.key_of(pending.schema),
        "_earlier",
        "_tied",
    ).collect()
    return Position(offset, tuple(key)), num_earlier, num_tied


def _nth_position_single_task(positions: DataFrame, rank: int) -> DataFrame:
    """Find the `rank`-th position in a bin whose row count is known to fit in one task."""
    sorted_positions = col("_in_order")
    nth = col("_in_order")[rank - 1]
    return positions.agg(
        sort_array(collect_list(struct("*"))).alias("_in_order")
    ).select(
        inline(array(nth)),
        (array_position(sorted_positions, nth) - 1).alias("_earlier"),
        (F.size(sorted_positions) - F.size(array_remove(sorted_positions, nth))).alias(
            "_tied"
        ),
    )


def _nth_position_distributed(positions: DataFrame, rank: int) -> DataFrame:
    """Find the `rank`-th position among any number of rows that share a cursor and are ordered only by key."""
    counts = positions.groupBy(*map(column, positions.columns)).agg(
        count_rows().alias("_tied")
    )
    num_earlier = col("_earlier")
    num_tied = col("_tied")
    ranked = OrderedGroups.of(counts, [], positions.columns).with_running(
        _earlier=running_sum(num_tied)
    )
    return ranked.rows.where((num_earlier < rank) & (num_earlier + num_tied >= rank))
