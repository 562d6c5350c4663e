"""Table sinks that merge each chunk or streaming micro-batch into a stored table.

Every merge adds a numbered batch to the table's directory and reads only lower-numbered batches.
This makes merges idempotent: a chunk interrupted just before its commit can safely be retried.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidemark.functions.columns import column, count_rows
from tidemark.functions.positions import Order
from tidemark.functions.times import is_plausible_epoch_seconds, utc_date
from tidemark.operators.joins import null_safe_anti_join
from tidemark.operators.merges import compute_scd2_changes, get_latest_records
from tidemark.sinks.base import Sink
from tidemark.storage.batches import BatchStore, MergedTable
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger, next_run_seq
from tidemark.storage.locations import Location
from tidemark.storage.scratch import materialize


def has_key(key: Sequence[str]) -> Column:
    """Return a predicate that all key columns are non-null. Keyed tables exclude null keys."""
    return reduce(and_, (column(name).isNotNull() for name in key))


@dataclass(frozen=True)
class TableSink(Sink):
    """Base class for sinks backed by a single `MergedTable`."""

    @abstractmethod
    def merge(self, rows: DataFrame) -> DataFrame:
        """Reduce stored rows and changes to one row per key."""

    @property
    def table(self) -> MergedTable:
        return MergedTable(BatchStore(self.root), "table", self.merge)

    def read_committed(self, ledger: Ledger, job_id: str) -> DataFrame | None:
        return self.table.read(before=next_run_seq(ledger.last(job_id)))


@dataclass(frozen=True)
class LatestRecordsSink(TableSink):
    """Keeps the latest record per key, ordered by `newest_by`, regardless of arrival order.

    If `count_as` is set, a column of that name holds the total number of rows received per key.
    """

    key: Sequence[str]
    newest_by: Sequence[str]
    count_as: str | None = None

    @property
    def allows_replay(self) -> bool:
        return self.count_as is None

    def merge(self, rows: DataFrame) -> DataFrame:
        aggregations = (
            {} if self.count_as is None else {self.count_as: F.sum(self.count_as)}
        )
        return get_latest_records(rows, self.key, self.newest_by, **aggregations)

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        return self.table.write(
            self._counted(rows.where(has_key(self.key))), staging_dir, run_seq
        )

    def layout(self, empty_df: DataFrame) -> DataFrame:
        return self._counted(empty_df)

    def _counted(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self.count_as is None else rows.withColumn(self.count_as, _long(1))
        )


@dataclass(frozen=True)
class HistorySink(TableSink):
    """Keeps SCD Type 2 history of `values` per key, with `version_no`, `valid_from` and `valid_to`.

    Chunks must arrive in cursor order, and rows with equal cursor values must be in the same chunk.
    Each chunk writes only the versions that it opens or closes.
    """

    key: Sequence[str]
    values: Sequence[str]
    cursor: str
    tie_break: Sequence[str]

    @property
    def allows_replay(self) -> bool:
        return False

    def accepts(self, order: Order) -> bool:
        return order == Order(self.cursor)

    def merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, [*self.key, "version_no"], ["valid_to"])

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        changes_df = compute_scd2_changes(
            self.table.unmerged(run_seq),
            rows.where(has_key(self.key)),
            self.key,
            self.values,
            self.cursor,
            self.tie_break,
        )
        return self.table.write(changes_df, staging_dir, run_seq, is_merged=True)

    def layout(self, empty_df: DataFrame) -> DataFrame:
        validity_cols = [
            column(self.cursor).alias(name) for name in ("valid_from", "valid_to")
        ]
        return empty_df.select(
            *self.key, _long(1).alias("version_no"), *self.values, *validity_cols
        )


@dataclass(frozen=True)
class DailyTotalsSink(TableSink):
    """Aggregates `row_count`, distinct `people`, `first_ts` and `last_ts` per group and day.

    `cursor_day` is derived from the cursor as epoch seconds; implausible timestamps are bucketed
    under 'other'. To deduplicate people across chunks, each day's distinct people are stored
    alongside the totals. A chunk is checked only against those from its earliest day onward.
    """

    by: Sequence[str]
    person: str
    cursor: str

    @property
    def allows_replay(self) -> bool:
        return False

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.by, "cursor_day").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("people").alias("people"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        cursor = column(self.cursor)
        day = when(
            is_plausible_epoch_seconds(cursor), utc_date(cursor).cast("string")
        ).otherwise("other")
        person_day_key = [*self.by, "cursor_day", self.person]
        person_totals = materialize(
            rows.withColumn("cursor_day", day)
            .groupBy(*person_day_key)
            .agg(
                count_rows().alias("row_count"),
                F.min(cursor).alias("first_ts"),
                F.max(cursor).alias("last_ts"),
            ),
            first_day=F.min("cursor_day"),
        )
        people_df = person_totals.rows.where(column(self.person).isNotNull()).select(
            *person_day_key
        )
        existing_df = BatchStore(self.root).read("people", before=run_seq)
        if existing_df is not None:
            recent_df = existing_df.where(
                col("cursor_day") >= person_totals.measures["first_day"]
            )
            people_df = null_safe_anti_join(people_df, recent_df, person_day_key)
        PARQUET.write(
            people_df.sortWithinPartitions("cursor_day"), staging_dir / "people"
        )

        new_people_df = PARQUET.read([staging_dir / "people"]).withColumn(
            "people", _long(1)
        )
        counts_df = person_totals.rows.withColumn("people", _long(0))
        changes_df = counts_df.unionByName(
            new_people_df, allowMissingColumns=True
        ).drop(self.person)
        return self.table.write(changes_df, staging_dir, run_seq)

    def layout(self, empty_df: DataFrame) -> DataFrame:
        metric_cols = [
            _long(0).alias(name)
            for name in ("row_count", "people", "first_ts", "last_ts")
        ]
        return empty_df.select(*self.by, lit("other").alias("cursor_day"), *metric_cols)


@dataclass(frozen=True)
class UpsertSink(TableSink):
    """Upserts by key. An incoming row fully replaces the stored row, including with null values.

    `added_in` and `changed_in` hold the `run_seq` of the first and last merge containing the key.
    """

    key: Sequence[str]

    def merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(
            rows, self.key, ["changed_in"], added_in=F.min("added_in")
        )

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        return self.table.write(self._stamped(rows, run_seq), staging_dir, run_seq)

    def layout(self, empty_df: DataFrame) -> DataFrame:
        return self._stamped(empty_df, 0)

    def _stamped(self, rows: DataFrame, run_seq: int) -> DataFrame:
        return rows.withColumns(
            {"added_in": _long(run_seq), "changed_in": _long(run_seq)}
        )


@dataclass(frozen=True)
class ChangeLogSink(TableSink):
    """Replicates a keyed table by applying its change data capture (CDC) log, including deletes.

    Each change record has the key, the new values and `is_delete`, and is ordered by `log_order`.
    Deletes are stored as tombstones and filtered out on read. `changed_in` holds the `run_seq` of
    the last merge that wrote the row.
    """

    key: Sequence[str]
    log_order: Sequence[str]

    @property
    def allows_replay(self) -> bool:
        return False

    def merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.key, ["changed_in", *self.log_order])

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        return self.table.write(
            rows.withColumn("changed_in", _long(run_seq)), staging_dir, run_seq
        )

    def read_committed(self, ledger: Ledger, job_id: str) -> DataFrame | None:
        committed_df = super().read_committed(ledger, job_id)
        return (
            None
            if committed_df is None
            else committed_df.where(~col("is_delete")).drop("is_delete")
        )

    def layout(self, empty_df: DataFrame) -> DataFrame:
        return empty_df.withColumn("changed_in", _long(0)).drop("is_delete")


def _long(value: int) -> Column:
    return lit(value).cast("long")
