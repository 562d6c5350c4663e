"""Streams that keep a table up to date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.columns import count_rows
from tidemark.operators.merges import get_latest_records
from tidemark.sinks.tables import LatestRecordsSink
from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Location
from tidemark.streaming.base import BatchedStream


@dataclass(frozen=True)
class StreamUpsert(BatchedStream):
    """Upserts each batch into a `LatestRecordsSink`. An older row never replaces a newer one."""

    key: Sequence[str]
    newest_by: Sequence[str]
    count_as: str | None = None

    @property
    def sink(self) -> LatestRecordsSink:
        return LatestRecordsSink(
            self.batches.root, self.key, self.newest_by, self.count_as
        )

    def read(self) -> DataFrame | None:
        return self.sink.table.read()

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        self.sink.write(batch, staging_dir, number)


@dataclass(frozen=True)
class FeedHighWaterMarks(BatchedStream):
    """Tracks running `rows_seen`, `invalid_rows`, `high_water` and `last_arrived_at` for each feed.

    Spark's state store holds one row per feed, with partial aggregation before the shuffle. There is
    no event-time watermark, so late rows are never dropped and idle feeds are never evicted. The input
    has `feed_id`, `arrived_at` and `ts`, which is null where the cursor is invalid.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = stream_df.groupBy("feed_id").agg(
            count_rows().alias("rows_seen"),
            count_if(col("ts").isNull()).alias("invalid_rows"),
            F.max("ts").alias("high_water"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        return super().writer(totals_df).outputMode("update")

    def changed_in(self, number: int) -> DataFrame:
        """Return the feeds updated by a batch, with their state as of that batch."""
        return PARQUET.read([self.batches.root / number / "changed"])

    def read(self) -> DataFrame | None:
        """Return the latest published state for each feed."""
        updates_df = self.batches.read("changed")
        return (
            None
            if updates_df is None
            else get_latest_records(updates_df, ["feed_id"], ["rows_seen"])
        )

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        PARQUET.write(batch, staging_dir / "changed")
