"""Serve all jobs from a single stream, resuming each from the offset of its last scheduled run."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tidemark.errors import SettingsError, StaleOffsetError
from tidemark.fleet.offsets import get_latest_commits, preview_job_ids, with_offsets
from tidemark.functions.columns import count_rows, fill_null_counts
from tidemark.functions.cursors import is_past_offset
from tidemark.operators.joins import lookup_join
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import collect_stats, store
from tidemark.streaming.base import BatchedStream


@dataclass(frozen=True)
class Takeover(BatchedStream):
    """Fans out each feed's records to its jobs, delivering only those past each job's start offset.

    Ledger offsets advance after each batch, so scheduled runs can resume later. The start offsets
    are saved once and remain the lower bound; reloading them from the ledger on restart would
    skip out-of-order rows.
    """

    ledger: Ledger

    def take_over(self, jobs_df: DataFrame) -> None:
        """Snapshot the start offsets of the given jobs. Does nothing if a snapshot already exists.

        Jobs with an offset key are rejected, since the stream would skip remaining rows tied at that offset.
        """
        if not (self.root / "start").exists():
            offsets_df = with_offsets(
                jobs_df.select("job_id", "feed_id"), self.ledger.recent()
            )
            if keyed_job_ids := preview_job_ids(
                offsets_df.where(col("offset_key").isNotNull())
            ):
                raise SettingsError(
                    f"these jobs save a key with their offset: {keyed_job_ids}"
                )
            start_offsets_df = offsets_df.select(
                "job_id", "feed_id", col("offset_value").alias("start_offset")
            )
            with Draft(self.root) as staging_dir:
                PARQUET.write(start_offsets_df, staging_dir)
                staging_dir.move_to(self.root / "start")

    def store(self, batch: DataFrame, number: int) -> None:
        super().store(batch, number)
        self._advance_offsets(number)

    def read(self) -> DataFrame | None:
        return self.batches.read("records")

    def summary(self) -> DataFrame:
        """Return each job's `start_offset`, `rows_delivered` and current ledger offset as `final_offset`."""
        start_offsets_df = self._starts().drop("feed_id")
        delivered_df = self.read()
        records_df = start_offsets_df.limit(0) if delivered_df is None else delivered_df
        counts_df = records_df.groupBy("job_id").agg(
            count_rows().alias("rows_delivered")
        )
        final_offsets_df = get_latest_commits(self.ledger.recent()).select(
            "job_id", col("offset_value").alias("final_offset")
        )
        summary_df = fill_null_counts(
            start_offsets_df.join(counts_df, "job_id", "left"), "rows_delivered"
        )
        return summary_df.join(final_offsets_df, "job_id", "left")

    def _starts(self) -> DataFrame:
        return PARQUET.read([self.root / "start"])

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        is_past_start = is_past_offset(col("ts"), col("start_offset"))
        records_df = lookup_join(
            batch, collect_stats(self._starts()), ["feed_id"], where=is_past_start
        )
        PARQUET.write(records_df.drop("start_offset"), staging_dir / "records")

    def _advance_offsets(self, number: int) -> None:
        """Commit only offsets that have advanced, so retrying after a crash is idempotent.

        Current offsets are snapshotted by ledger batch number, so the ledger's history is only read
        on the first batch or after another writer has appended to it.
        """
        ledger_batch = self.ledger.next_batch()
        snapshots = BatchStore(self.root / "offsets")
        batch_offsets_df = (
            PARQUET.read([self.batches.root / number / "records"])
            .groupBy("job_id")
            .agg(F.max("ts").alias("reached"))
        )

        def commit_offsets(offsets_df: DataFrame) -> None:
            has_advanced = col("reached").isNotNull() & is_past_offset(
                col("reached"), col("offset_value")
            )
            updated_df = store(
                offsets_df.join(batch_offsets_df, "job_id", "full").select(
                    "job_id",
                    (coalesce("run_seq", lit(0)) + has_advanced.cast("long")).alias(
                        "run_seq"
                    ),
                    greatest("reached", "offset_value").alias("offset_value"),
                    has_advanced.alias("has_risen"),
                )
            ).rows
            self.ledger.append(updated_df.where("has_risen"), ledger_batch)
            with snapshots.writing(ledger_batch) as staging_dir:
                PARQUET.write(updated_df, staging_dir)

        if (snapshots.root / (ledger_batch - 1)).exists():
            with suppress(StaleOffsetError):
                return commit_offsets(
                    PARQUET.read([snapshots.root / (ledger_batch - 1)])
                )
        commit_offsets(get_latest_commits(self.ledger.recent()))
