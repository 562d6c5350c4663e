"""Read database tables over JDBC. Filters on the cursor and key are pushed down to the database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.errors import SettingsError
from tidemark.functions.positions import Order, Position
from tidemark.functions.times import EPOCH

# Earliest timestamp an uncommitted or future change can have, assuming writers timestamp rows with NOW(6).
# The margin covers a statement that has read the clock but is not yet listed as a transaction.
MYSQL_HORIZON = (
    "SELECT COALESCE(MIN(trx_started), NOW(6)) - INTERVAL 5 SECOND AS horizon "
    "FROM information_schema.innodb_trx"
)

_BINS_PER_PASS = 4096
_MAX_SQL_OFFSET = 2**31 - 1

# Functions that format an offset as a SQL literal, keyed by cursor type.
_LITERAL_FORMATTERS = {
    IntegerType(): str,
    LongType(): str,
    DateType(): lambda days: f"'{(EPOCH + timedelta(days=days)).date()}'",
    TimestampNTZType(): lambda micros: f"'{EPOCH + timedelta(microseconds=micros)}'",
}


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table read over `connections` parallel connections, range-partitioned on `split_by`.

    `split_by` is an indexed integer column. Partitions are balanced by the number of rows matching the
    SQL predicate `balanced_over`. `properties` are passed unchanged to Spark's JDBC reader.

    If the JVM runs in UTC, timestamps are read as stored, without a time zone. In other zones,
    Spark would shift those values but not the offset it pushes down to the database, dropping rows
    at chunk boundaries. In that case, timestamps are read as instants in the JVM's time zone instead.
    """

    spark: SparkSession
    url: str
    table: str
    split_by: str | None = None
    connections: int = 1
    properties: Mapping[str, str] = field(default_factory=dict)
    balanced_over: str = "1 = 1"

    def __post_init__(self) -> None:
        if self.connections > 1 and self.split_by is None:
            raise SettingsError(
                "reading over several connections needs a column to split by"
            )

    def read(self) -> DataFrame:
        """Read the table lazily. The result reflects its contents at evaluation time."""
        return self._jdbc(self.table, self.ranges)

    def read_settled(self, cursor: str, horizon_query: str) -> DataFrame:
        """Read the rows whose cursor value precedes every open transaction.

        Rows are timestamped on write but only become visible on commit. If the offset has already
        advanced past that timestamp, they are skipped permanently. `horizon_query` must return the
        earliest timestamp that an open or future transaction may use; see `MYSQL_HORIZON`.
        """
        horizon = self._position(horizon_query)
        if horizon is None:
            raise SettingsError(
                "the horizon query must give a value even when nothing is open"
            )
        df = self.read()
        return df.where(Order(cursor).is_before(df.schema, horizon))

    def default_horizon(self, cursor: str) -> str | None:
        """Return the default horizon query for this database and cursor, if there is one."""
        has_default = self._is_mysql and isinstance(
            self._schema[cursor].dataType, (TimestampNTZType, TimestampType)
        )
        return MYSQL_HORIZON if has_default else None

    def name_of(self, column: str, aliases: Sequence[str] | None) -> str:
        """Resolve a column to its name in the table, given positional `aliases` for the leading columns."""
        source_names = dict(
            zip(self._schema.names if aliases is None else aliases, self._schema.names)
        )
        if column not in source_names:
            raise SettingsError(
                f"the source has no column {column!r}, only {list(source_names)}"
            )
        return source_names[column]

    def balanced_after(self, cursor: str, start: Position | None) -> DatabaseTable:
        """Return the table with its partitions balanced over only the rows from `start` onward."""
        to_literal = start and _LITERAL_FORMATTERS.get(self._schema[cursor].dataType)
        if not to_literal:
            return self
        return replace(
            self, balanced_over=f"{self._quoted(cursor)} >= {to_literal(start.offset)}"
        )

    def reach(
        self, cursor: str, start: Position | None, chunk_size: int
    ) -> Position | None:
        """Look up the cursor position `chunk_size` rows past the start offset, using the database's index.

        Return None if fewer rows remain or if the cursor's type has no portable SQL literal.
        """
        cursor_sql = self._quoted(cursor)
        to_literal = _LITERAL_FORMATTERS.get(self._schema[cursor].dataType)
        if to_literal is None or chunk_size > _MAX_SQL_OFFSET:
            return None
        predicate = (
            f"{cursor_sql} IS NOT NULL"
            if start is None
            else f"{cursor_sql} > {to_literal(start.offset)}"
        )
        offset_clause = (
            "LIMIT 1 OFFSET {}"
            if self._is_mysql
            else "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY"
        )
        ordered_query = f"SELECT {cursor_sql} FROM {self.table} WHERE {predicate} ORDER BY {cursor_sql}"
        return self._position(f"{ordered_query} {offset_clause.format(chunk_size - 1)}")

    def query(self, sql: str) -> DataFrame:
        """Push a small query down to the database and return its result."""
        return self._jdbc(f"({sql}) answer", None)

    @cached_property
    def ranges(self) -> list[str] | None:
        """One partition predicate per connection, covering all keys, including nulls and future values."""
        bounds = self._cuts() if self.connections > 1 else []
        if not bounds:
            return None
        key = self._quoted(self.split_by)
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    @cached_property
    def _schema(self) -> StructType:
        return self._jdbc(self.table, None).schema

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def _position(self, sql: str) -> Position | None:
        """Return the result of a scalar query as a position, or None if it has no value."""
        result_df = self.query(sql).toDF("value")
        offsets = (
            result_df.dropna()
            .select(Order("value").offset_of(result_df.schema))
            .collect()
        )
        return Position(offsets[0][0]) if offsets else None

    def _cuts(self) -> list[int]:
        """Compute partition boundaries that balance row counts, regardless of gaps in the key.

        The database builds a histogram of the keys, and oversized bins are subdivided repeatedly.
        """
        key = self._quoted(self.split_by)
        [root_bin] = self._bins(
            f"(SELECT {key} AS k FROM {self.table} WHERE {self.balanced_over}) key_values"
        )
        rows_per_partition = root_bin[2] / self.connections
        pending_bins = [root_bin] if root_bin[2] else []
        final_bins = []
        while pending_bins:
            low, high, row_count = pending_bins.pop()
            if low == high or row_count <= rows_per_partition / 2:
                final_bins.append((low, row_count))
                continue
            bin_width = (high - low) // _BINS_PER_PASS + 1
            pending_bins += self._bins(
                f"(SELECT {key} AS k, {key} - MOD({key}, {bin_width}) AS bin_start FROM {self.table} "
                f"WHERE {self.balanced_over} AND {key} BETWEEN {low} AND {high}) key_values "
                "GROUP BY bin_start"
            )
        bounds, cumulative_rows = [], 0
        for low, row_count in sorted(final_bins):
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(low)
            cumulative_rows += row_count
        return bounds

    def _bins(self, from_clause: str) -> list[tuple]:
        bins_df = self.query(
            f"SELECT MIN(k) AS low_key, MAX(k) AS high_key, COUNT(k) AS n FROM {from_clause}"
        )
        long_cols = [col(name).cast("long") for name in bins_df.columns]
        return [tuple(row) for row in bins_df.select(long_cols).collect()]

    def _quoted(self, name: str) -> str:
        quote = "`" if self._is_mysql else '"'
        return quote + name.replace(quote, quote * 2) + quote

    def _jdbc(self, table: str, predicates: list[str] | None) -> DataFrame:
        jvm_timezone = (
            getattr(self.spark._jvm, "java.time.ZoneId")
            .systemDefault()
            .normalized()
            .getId()
        )
        properties = {
            "preferTimestampNTZ": str(jvm_timezone == "Z").lower(),
            "fetchsize": "10000",
        }
        if self._is_mysql:
            # Without this, the MySQL driver ignores the fetch size and buffers the whole result in memory.
            properties["useCursorFetch"] = "true"
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties=properties | dict(self.properties),
        )
