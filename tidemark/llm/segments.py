"""Generate segment index keys and substring probe keys for an edit-distance join on lines.

A line that allows t edits is split evenly into t + 1 segments, so any match contains at least one of them
unchanged. For up to three edits, a key includes the line length and segment index, and a line probes only
with the substrings that could match such a segment. See Li, Deng, Wang and Feng, "Pass-Join".

That requires O(t^3) probes. For four or more edits, a key therefore includes a length band instead, and
each segment is indexed starting at its first *anchor*: a space, a position a whole number of strides before
the next space, or any position with no space within range. A line containing the segment has an anchor at
the corresponding position, so it probes only once per anchor and band.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    instr,
    least,
    lit,
    ln,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.columns import trunc_div

_SMALL_EDIT_THRESHOLD = 3


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: one edit per `chars_per_edit` characters of the shorter line, up to `max_edits` if set."""

    max_edits: int | None = None
    chars_per_edit: int = 30

    def __post_init__(self):
        if (
            self.max_edits is not None and self.max_edits < 1
        ) or self.chars_per_edit < 2:
            raise ValueError("an edit must be allowed, and take two characters or more")

    def edits(self, length: Column) -> Column:
        # This class is serialized to executors, so it cannot depend on the rest of the library.
        edits = call_function("div", length, lit(self.chars_per_edit)).cast("int")
        return edits if self.max_edits is None else least(edits, lit(self.max_edits))


def with_segment_keys(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Add the distinct segment `keys` of each `line`. Requires a `length` column."""
    length = col("length")
    edits = tolerance.edits(col("length"))
    positional_keys = transform(
        sequence(lit(0), edits),
        lambda segment_index: _positional_key(length, edits, segment_index, 0),
    )

    def build_anchored_key(segment: Column) -> Column:
        anchor = _first_anchor_offset(segment, tolerance) + 1
        return xxhash64(
            "band", _ngram_at(substr(segment, anchor).cast("binary"), lit(1))
        )

    segment_pattern = concat(
        lit("(?s).{"), trunc_div(length, edits + 1).cast("string"), lit("}")
    )
    anchored_keys = transform(
        F.slice(regexp_extract_all("line", segment_pattern, 0), 1, edits + 1),
        build_anchored_key,
    )
    keys = when(edits > _SMALL_EDIT_THRESHOLD, anchored_keys).otherwise(positional_keys)
    with_bands = _explode_bands(lines, array(_edit_band(edits)), tolerance)
    return with_bands.select(*lines.columns, array_distinct(keys).alias("keys"))


def probes(lines: DataFrame, tolerance: EditTolerance) -> list[DataFrame]:
    """Return the positional and anchored probes: `lines` with a `key` per substring that could match a segment."""
    return [_positional_probes(lines, tolerance), _anchored_probes(lines, tolerance)]


def length_bucket_key(bucket_offset: int, tolerance: EditTolerance) -> Column:
    """Return the `key` for the length bucket `bucket_offset` above the line's own.

    Matching lines are at most one bucket apart. Only the low bits change, so a membership filter finds
    all such keys of a segment in the same word.
    """
    length_bucket = floor(ln("length") * tolerance.chars_per_edit) + bucket_offset
    return col("key").bitwiseXOR(shiftrightunsigned(xxhash64(length_bucket), 40))


def _positional_key(
    length: Column, edits: Column, segment_index: Column, shift: Column | int
) -> Column:
    start, end = (
        trunc_div(length.cast("long") * i, edits + 1).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    return xxhash64(
        length, segment_index, substr("line", start + shift + 1, end - start)
    )


def _positional_probes(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Generate a probe key for each feasible match length, segment index and shift.

    A shift requires edits before the segment and compensating edits after it. At least one unchanged
    segment has no more edits on either side than there are segments on that side, which bounds the shift.
    """
    length = col("length")
    length_diff = col("shorter")
    segment_index = col("number")
    edits = tolerance.edits(length - length_diff)
    short_lines = lines.where(
        tolerance.edits(length - _SMALL_EDIT_THRESHOLD) <= _SMALL_EDIT_THRESHOLD
    )
    with_length_diffs = short_lines.withColumn(
        "shorter",
        explode(sequence(lit(-_SMALL_EDIT_THRESHOLD), lit(_SMALL_EDIT_THRESHOLD))),
    )
    with_length_diffs = with_length_diffs.where(
        edits.between(1, _SMALL_EDIT_THRESHOLD) & (F.abs(length_diff) <= edits)
    )
    shifts = sequence(
        greatest(-segment_index, length_diff - edits + segment_index),
        least(segment_index, length_diff + edits - segment_index),
    )
    with_segments = with_length_diffs.withColumn(
        "number", explode(sequence(lit(0), edits))
    )
    key = _positional_key(length - length_diff, edits, segment_index, col("shift"))
    return with_segments.withColumn("shift", explode(shifts)).select(
        *lines.columns, key.alias("key")
    )


def _max_anchor_stride(tolerance: EditTolerance) -> int:
    """Return the maximum anchor spacing in characters. A smaller stride means more probes but longer keys."""
    return max(1, tolerance.chars_per_edit // 6)


def _first_anchor_offset(text: Column, tolerance: EditTolerance) -> Column:
    """Return the zero-based character offset of the first anchor in `text`."""
    return (greatest(instr(text, " "), lit(1)) - 1) % _max_anchor_stride(tolerance)


def _edit_band(edits: Column) -> Column:
    """Return the band for an edit threshold. Band b covers thresholds in [2 ** b, 2 ** (b + 1))."""
    return F.length(F.bin(greatest(edits, lit(_SMALL_EDIT_THRESHOLD + 1)))) - 1


def _explode_bands(
    lines: DataFrame, bands: Column, tolerance: EditTolerance
) -> DataFrame:
    """Return one row per line and `band`, with `width`, the band's minimum bytes from anchor to segment end."""

    def build_band_struct(band: Column) -> Column:
        min_edits = call_function("shiftleft", lit(1).cast("long"), band)
        width = (
            trunc_div(min_edits * tolerance.chars_per_edit, min_edits + 1)
            - _max_anchor_stride(tolerance)
            + 1
        )
        return struct(band.alias("band"), width.cast("int").alias("width"))

    return lines.select("*", inline(transform(bands, build_band_struct)))


def _ngram_at(content: Column, position: Column) -> Column:
    return substring(content, position, col("width"))


def _anchored_probes(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    length = col("length")
    content = col("content")
    position = col("place")
    min_edits, max_edits = (
        tolerance.edits(length + sign * tolerance.edits(length)) for sign in (-1, 1)
    )
    with_bands = _explode_bands(
        lines.where(max_edits > _SMALL_EDIT_THRESHOLD),
        sequence(_edit_band(min_edits), _edit_band(max_edits)),
        tolerance,
    )
    positions = sequence(lit(1), F.length(content) - col("width") + 1)
    with_positions = with_bands.withColumn(
        "content", col("line").cast("binary")
    ).withColumn("place", explode(positions))
    anchors = with_positions.where(
        _first_anchor_offset(_ngram_at(content, position).cast("string"), tolerance)
        == 0
    )
    return anchors.select(
        *lines.columns, xxhash64("band", _ngram_at(content, position)).alias("key")
    )
