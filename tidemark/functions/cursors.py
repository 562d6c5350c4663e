"""Parse string cursors as 64-bit integers, accepting only an optional sign followed by ASCII digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log1p, signum, try_subtract, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_cursor(text: Column) -> Column:
    """Parse a cursor as a long, or return null if invalid. Unlike a plain cast, this rejects whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def cursor_parse_status(text: Column, parsed: Column) -> Column:
    """Return 'ok', or the reason `parsed` is null: 'missing', 'not_integer' or 'out_of_range'."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(_INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )


def is_past_offset(cursor: Column, offset: Column) -> Column:
    """Check whether `cursor` is strictly greater than `offset`. Always true if the offset is null."""
    return offset.isNull() | (cursor > offset)


def log_bin(offset: Column, origin: Column, bins_per_log_unit: Column | int) -> Column:
    """Return a log-scale histogram bin for offsets of unknown range. Bins widen away from `origin`.

    Each bin is a contiguous range, and at most `89 * bins_per_log_unit` bins cover all 64-bit integers.
    A distance that overflows yields null, which acts as the outermost bin.
    """
    distance = try_subtract(offset, origin).cast("double")
    return floor(signum(distance) * log1p(F.abs(distance)) * bins_per_log_unit)
