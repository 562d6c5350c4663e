"""Ingest CSV files as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemark.functions.columns import create_local_df
from tidemark.sources.csv_files import (
    RECORD_FIELDS,
    parse_by_position,
    prepare_quarantine_split,
)
from tidemark.sources.text_files import filter_data_lines, with_file_metadata
from tidemark.storage.locations import Location
from tidemark.storage.splits import ACCEPTED, QUARANTINE, write_parts
from tidemark.streaming.base import BatchedStream, watch_folder


def watch_csv(
    folder: Location, header: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from files arriving in `folder`. Streams from several folders can be unioned."""
    text_df = watch_folder(folder, "value string", "text", files_per_batch)
    return with_file_metadata(text_df).withColumn("header", lit(header))


@dataclass(frozen=True)
class CsvIngest(BatchedStream):
    """Parses a `watch_csv` stream, appending valid records to one table and quarantining the rest.

    Both outputs include `file_path`, and each batch is committed to both atomically.
    """

    names: Sequence[str] = RECORD_FIELDS

    def accepted(self) -> DataFrame:
        return self._read(ACCEPTED).drop("line_text", "reason")

    def quarantined(self) -> DataFrame:
        return self._read(QUARANTINE).drop(*self.names)

    def totals(self, file_expr: Column) -> DataFrame:
        """Return `accepted_rows`, `rejected_rows` and `max_ts` per `file_expr`, an expression on `file_path`."""
        lines_df = self.accepted().unionByName(
            self.quarantined(), allowMissingColumns=True
        )
        cursor_col = self.names[-1]
        return lines_df.groupBy(file_expr).agg(
            count(cursor_col).alias("accepted_rows"),
            count("reason").alias("rejected_rows"),
            F.max(cursor_col).alias("max_ts"),
        )

    def _read(self, partition_name: str) -> DataFrame:
        df = self.batches.read(partition_name)
        if df is None:
            empty_df = create_local_df(
                self.root.spark, [], "file_path string, line_text string"
            )
            return parse_by_position(empty_df, self.names)
        return df

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        lines_df = filter_data_lines(batch.where("header"), True).unionByName(
            filter_data_lines(batch.where(~col("header")), False)
        )
        records_df, partition_expr = prepare_quarantine_split(
            parse_by_position(lines_df, self.names)
        )
        write_parts(records_df, partition_expr, [ACCEPTED, QUARANTINE], staging_dir)
