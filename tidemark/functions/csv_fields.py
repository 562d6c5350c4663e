"""Parse a single CSV line with strict RFC 4180 quoting.

Spark's CSV reader silently tolerates malformed quotes and has no way to report them. These
expressions detect them, and a malformed line never affects the next one.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

# Matches a quoted field up to, but excluding, its closing quote. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'


def split_line(line: Column, separator: str = ",") -> Column:
    """Split a line into fields, preserving quotes. Return null if its quoting is malformed."""
    field_pattern, sep_pattern = _build_patterns(separator)
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern}){sep_pattern}"), 1
    )
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        is_well_formed(line, separator), quoted_fields
    )


def is_well_formed(line: Column, separator: str = ",") -> Column:
    """Check whether the line is a complete, valid CSV record."""
    field_pattern, sep_pattern = _build_patterns(separator)
    return line.rlike(rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z")


def has_unclosed_quote(line: Column, separator: str = ",") -> Column:
    """Check whether an otherwise valid line ends inside a quoted field."""
    field_pattern, sep_pattern = _build_patterns(separator)
    return line.rlike(rf"\A(?:{field_pattern}{sep_pattern})*+{_OPEN_FIELD_PATTERN}\z")


def unquote(raw: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null; whitespace is preserved."""
    unescaped = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unescaped)
        .otherwise(raw)
    )


def field(fields: Column, position: Column | int) -> Column:
    """Return the unquoted value at the 1-based `position`, or null if there is no such field."""
    return unquote(get(fields, lit(position) - 1))


def header_names(line: Column) -> Column:
    """Parse a header into ASCII-lowercased names, stripping any BOM. Return null if empty or malformed."""
    text = nullif(regexp_replace(line, "\\A\ufeff", ""), lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return transform(split_line(lowercased), unquote)


def header_position(names: Column, name: str) -> Column:
    """Return the first 1-based position of `name` in the result of `header_names`, or null if absent."""
    lowercased = name.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return nullif(array_position(names, lowercased), lit(0)).cast("int")


def _build_patterns(separator: str) -> tuple[str, str]:
    """Return the regex patterns for a field (quoted or unquoted) and for the separator."""
    sep_pattern = separator if separator.isalnum() else f"\\{separator}"
    return f'(?:{_OPEN_FIELD_PATTERN}"|[^"{sep_pattern}]*+)', sep_pattern
