"""Source ordering, positions within a source, and predicates that compare rows with a position.

The predicates cast the saved position to the column's type, never the other way around, so
they can be pushed down to Parquet files and databases.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.errors import SettingsError
from tidemark.functions.columns import column
from tidemark.functions.times import EPOCH, epoch_micros, timestamp_ntz_lit

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Position:
    """A job's read position in its source.

    `offset` is the cursor as an integer: the value itself, epoch days for a date, or epoch
    microseconds for a timestamp. `key` holds the key column values as strings; if it is empty,
    the position comes after every row with that cursor value.
    """

    offset: int
    key: tuple[str | None, ...] = ()


@dataclass(frozen=True)
class Order:
    """A source's sort order and its policy for ties at a chunk boundary.

    - With only a `cursor`, the chunk is extended to include all tied rows.
    - With a `key`, the key breaks ties (nulls first) and is saved with the offset. If the
      key is unique, no chunk exceeds its size.
    - With `strict`, a chunk never exceeds its size and only the cursor is saved, so the remaining
      tied rows are skipped permanently. This is the only mode that can lose rows.
    """

    cursor: str
    key: tuple[str, ...] = ()
    strict: bool = False

    @property
    def columns(self) -> list[str]:
        return [self.cursor, *self.key]

    def check(self, schema: StructType) -> None:
        missing = [name for name in self.columns if name not in schema.names]
        if missing:
            raise SettingsError(
                f"the source has no column {missing[0]!r}, only {schema.names}"
            )
        cursor_type = schema[self.cursor].dataType
        if not isinstance(cursor_type, (IntegralType, *_TEMPORAL_TYPES)):
            raise SettingsError(
                f"cursor {self.cursor!r} is {cursor_type.simpleString()}; "
                "it must be an integer, a date or a timestamp"
            )

    def beginning(self, schema: StructType) -> Position:
        """Return a position before all rows, for a commit that needs one but has processed nothing."""
        cursor_type = schema[self.cursor].dataType
        min_delta = datetime.min - EPOCH
        if isinstance(cursor_type, IntegralType):
            return Position(-(2**63))
        return Position(
            min_delta
            // timedelta(
                **{"days" if isinstance(cursor_type, DateType) else "microseconds": 1}
            )
        )

    def offset_of(self, schema: StructType) -> Column:
        """Return each row's cursor as an integer offset."""
        return to_offset(column(self.cursor), schema[self.cursor].dataType)

    def key_of(self, schema: StructType) -> Column:
        """Return each row's key as an array of strings, in the format of `Position.key`."""
        return array(
            *(_to_text(column(name), schema[name].dataType) for name in self.key)
        )

    def is_after(self, schema: StructType, position: Position | None) -> Column:
        """Match rows strictly after `position`, or all rows with a non-null cursor if it is None."""
        cursor = column(self.cursor)
        if position is None:
            return cursor.isNotNull()
        offset = from_offset(position.offset, schema[self.cursor].dataType)
        if not position.key:
            return cursor > offset
        key_is_after = lit(False)
        for key, value in reversed(self._key_values(schema, position)):
            if value is None:
                key_is_after = key.isNotNull() | key_is_after
            else:
                key_is_after = (key > value) | ((key == value) & key_is_after)
        return (cursor >= offset) & ((cursor > offset) | key_is_after)

    def is_before(
        self, schema: StructType, position: Position, or_at: bool = False
    ) -> Column:
        """Match rows before `position`. The bound is inclusive if `or_at` is set."""
        cursor = column(self.cursor)
        offset = from_offset(position.offset, schema[self.cursor].dataType)
        key_is_before = lit(or_at)
        for key, value in reversed(self._key_values(schema, position)):
            if value is None:
                key_is_before = key.isNull() & key_is_before
            else:
                key_is_before = (
                    key.isNull() | (key < value) | ((key == value) & key_is_before)
                )
        return (cursor <= offset) & ((cursor < offset) | key_is_before)

    def is_at(self, schema: StructType, position: Position) -> Column:
        predicate = column(self.cursor) == from_offset(
            position.offset, schema[self.cursor].dataType
        )
        for key, value in self._key_values(schema, position):
            predicate &= key.isNull() if value is None else key == value
        return predicate

    def _key_values(self, schema: StructType, position: Position) -> list[tuple]:
        if position.key and len(position.key) != len(self.key):
            raise SettingsError(
                f"the saved key {position.key} does not fit columns {self.key}"
            )
        return [
            (
                column(name),
                None if text is None else _from_text(text, schema[name].dataType),
            )
            for name, text in zip(self.key, position.key)
        ]


def to_offset(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(value)
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    return (unix_date(value) if isinstance(data_type, DateType) else value).cast("long")


def from_offset(offset: int, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return timestamp_ntz_lit(EPOCH) + lit(timedelta(microseconds=offset))
    if isinstance(data_type, TimestampType):
        return timestamp_micros(lit(offset))
    if isinstance(data_type, DateType):
        return date_from_unix_date(lit(offset))
    return lit(offset)


def _to_text(value: Column, data_type: DataType) -> Column:
    is_temporal = isinstance(data_type, _TEMPORAL_TYPES)
    return (to_offset(value, data_type) if is_temporal else value).cast("string")


def _from_text(text: str, data_type: DataType) -> Column:
    is_temporal = isinstance(data_type, _TEMPORAL_TYPES)
    return (
        from_offset(int(text), data_type) if is_temporal else lit(text).cast(data_type)
    )
