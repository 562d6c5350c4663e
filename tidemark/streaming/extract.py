"""Append-only streaming extraction and deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemark.functions.columns import column
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import pending_rows
from tidemark.operators.transforms import Transform, unchanged
from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Location
from tidemark.streaming.base import BatchedStream

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamExtract:
    """Appends every row after a fixed `start` position to a Parquet directory.

    Progress is tracked by file rather than by cursor, so late-arriving rows are also delivered.
    """

    root: Location
    order: Order
    start: Position | None = None
    transform: Transform = unchanged

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.transform(pending_rows(stream_df, self.order, self.start))
        return output_df.writeStream.format("parquet").options(
            path=(self.root / "output").path,
            checkpointLocation=(self.root / "progress").path,
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read committed batches. The file sink's metadata log excludes uncommitted output."""
        return self.root.spark.read.schema(schema).parquet((self.root / "output").path)


@dataclass(frozen=True)
class StreamDeduplicator(BatchedStream):
    """Appends each distinct row once, no matter how late its duplicates arrive.

    A watermark cannot guarantee this, so delivered rows remain keys in Spark's state store indefinitely. The
    state is hash-partitioned and kept in RocksDB on executor disks, and each batch checkpoints only its new
    keys. A batch therefore looks up only its own rows and never scans earlier output.

    The number of shuffle partitions is fixed on the first run, so choose it for the eventual state size.
    """

    cursor: str

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(
            stream_df.where(column(self.cursor).isNotNull()).dropDuplicates()
        )

    def read(self) -> DataFrame | None:
        return self.batches.read("records")

    @property
    def _settings(self) -> Mapping[str, str]:
        return _ROCKSDB_STATE_CONF

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        PARQUET.write(
            batch.sortWithinPartitions(column(self.cursor)), staging_dir / "records"
        )
