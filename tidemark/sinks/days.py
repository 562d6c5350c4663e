"""Sink for a day-partitioned table, where multiple chunks can write to the same partition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.sinks.base import Sink
from tidemark.storage.formats import PARQUET, SCHEMA_FILE, load_schema
from tidemark.storage.ledger import Ledger, next_run_seq
from tidemark.storage.locations import Location

_LOADS = "_loads"


@dataclass(frozen=True)
class DayPartitions(Sink):
    """Stores rows under `root/<day>=2024-01-31/run_seq=7`, where `day` is the partition column.

    A load writes only to its own `run_seq` subpartition of each day, so it never removes another
    chunk's data and a retry replaces the first attempt. Each load lists its partitions in a manifest
    before moving them, so a retry can find partially published output without listing the table.
    """

    day: str

    def write(self, rows: DataFrame, staging_dir: Location, run_seq: int) -> int:
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        return PARQUET.write(
            rows.hint("rebalance", self.day), staging_dir, partition_by=[self.day]
        )

    def numbered(self, run_seq: int) -> str:
        return f"run_seq={run_seq}"

    def leftovers(self, folder: str) -> list[str]:
        manifest_dir = self.root / _LOADS / folder
        if not manifest_dir.exists():
            return []
        paths = [
            f"{partition}/{folder}"
            for partition in (manifest_dir / "days").read_text().splitlines()
        ]
        return [
            *(path for path in paths if (self.root / path).exists()),
            f"{_LOADS}/{folder}",
        ]

    def publish(self, staging_dir: Location, folder: str) -> None:
        partitions = staging_dir.names()
        (staging_dir / _LOADS / "days").write_text("\n".join(partitions))
        (staging_dir / SCHEMA_FILE).move_to(staging_dir / _LOADS / SCHEMA_FILE)
        (staging_dir / _LOADS).move_to(self.root / _LOADS / folder)
        for partition in partitions:
            (staging_dir / partition).move_to(self.root / partition / folder)

    def read_committed(self, ledger: Ledger, job_id: str) -> DataFrame | None:
        loads = (self.root / _LOADS).names()
        if not loads:
            return None
        schema = load_schema(self.root / _LOADS / loads[0]).add("run_seq", "long")
        df = self.root.spark.read.schema(schema).parquet(self.root.path)
        return df.where(col("run_seq") < next_run_seq(ledger.last(job_id)))

    def layout(self, empty_df: DataFrame) -> DataFrame:
        return empty_df.withColumn("run_seq", lit(None).cast("long"))
