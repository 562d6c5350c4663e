"""Detect multiline CSV records in files that are split across tasks.

Record boundaries are defined by a sequential parse. A line that is well-formed up to an unclosed quoted
field *opens* a record. The record continues through the next line with an unescaped (non-doubled) quote.
If that line *closes* the field and the rest of it is well-formed, the record is complete. If it ends inside
another quoted field, the record continues. If it does neither, or there is no such line, only the opening
line is malformed, and the following lines are parsed as if it were absent.

Whether a line is inside quotes therefore depends on all preceding lines. However, each line is just a
state transition: it preserves the state, sets it, or toggles it if the line can both open and close. The
state at any line follows from the last value set and the number of toggles since, so a single prefix scan
over the lines containing quotes propagates it across all splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tidemark.functions.columns import trunc_div
from tidemark.functions.csv_fields import has_unclosed_quote, is_well_formed
from tidemark.operators.joins import with_join_hint
from tidemark.operators.ordering import (
    OrderedGroups,
    adjacent_value,
    running_max,
    running_sum,
)
from tidemark.sources.text_files import strip_carriage_return
from tidemark.storage.scratch import store

_BYTES_PER_BUCKET = 1024


def merge_multiline_records(
    lines_df: DataFrame,
    file_col: str,
    separator: str,
    max_bytes: int,
    keep_cols: Sequence[str] = (),
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Merge the lines of each multiline record into one row, preserving line breaks.

    `lines_df` has the column named by `file_col`, the byte offset `line_start`, and `line_text` without its
    line feed. A record whose last line starts more than `max_bytes` after its first is treated as unclosed,
    so two stray quotes cannot collapse a whole file into one row. Single-line records are unchanged.

    `keep_cols` must be constant within a file and are carried over to its records. If only some files can
    contain multiline records, pass their lines as `candidates_df`.
    """
    spans_df = _find_multiline_spans(
        lines_df if candidates_df is None else candidates_df,
        file_col,
        separator,
        max_bytes,
    )
    buckets = sequence(
        *(trunc_div(col(bound), _BYTES_PER_BUCKET) for bound in ("first", "last"))
    )
    span_buckets = store(
        spans_df.select(
            col(file_col).alias("_file"),
            "first",
            "last",
            explode(buckets).alias("bucket"),
        )
    )
    if not span_buckets.count:
        return lines_df

    line_start = col("line_start")
    join_cond = [
        col(file_col) == col("_file"),
        trunc_div(line_start, _BYTES_PER_BUCKET) == col("bucket"),
        line_start.between(col("first"), col("last")),
    ]
    sorted_lines = sort_array(collect_list(struct("line_start", "line_text")))
    grouped_lines = lines_df.join(with_join_hint(span_buckets), join_cond).groupBy(
        file_col, "first"
    )
    merged_df = grouped_lines.agg(
        array_join(sorted_lines["line_text"], "\n"), *map(first, keep_cols)
    )
    merged_df = merged_df.toDF(file_col, "line_start", "line_text", *keep_cols)
    return lines_df.join(
        with_join_hint(span_buckets), join_cond, "left_anti"
    ).unionByName(merged_df, allowMissingColumns=True)


def _find_multiline_spans(
    lines_df: DataFrame, file_col: str, separator: str, max_bytes: int
) -> DataFrame:
    """Return each multiline record's file and the start offsets of its `first` and `last` lines."""
    text, line_start, opens, closes = strip_carriage_return(col("line_text")), *map(
        col, ("line_start", "opens", "closes")
    )
    quote_prefixed = concat(lit('"'), text)
    changes_state = when(
        col("line_text").contains('"'), ~has_unclosed_quote(quote_prefixed, separator)
    )
    events = store(
        lines_df.where(changes_state).select(
            file_col,
            line_start,
            has_unclosed_quote(text, separator).alias("opens"),
            is_well_formed(quote_prefixed, separator).alias("closes"),
        ),
        openings=count_if("opens"),
    )
    if not events.measures["openings"]:
        return events.rows.limit(0).select(
            file_col, line_start.alias("first"), line_start.alias("last")
        )

    # The next event always terminates an open record, so a record starts at the event before its last line.
    ends_record = closes & coalesce(line_start - col("first") <= max_bytes, lit(False))
    state_assignment = when(~(opens & ends_record), struct("number", "opens"))
    prefix_scan = (
        OrderedGroups.of(events.rows, [file_col], ["line_start"], at_most=events.count)
        .with_running(first=adjacent_value(line_start), number=running_sum(lit(1)))
        .with_running(last_set=running_max(state_assignment))
    )
    is_toggled = (col("number") - col("last_set.number")) % 2 == 0
    in_quotes = col("last_set.opens") != is_toggled
    return prefix_scan.rows.where(in_quotes & ends_record).select(
        file_col, "first", line_start.alias("last")
    )
