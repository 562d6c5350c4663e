"""Input tables for the queries, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.fleet.offsets import with_offsets
from tidemark.functions.times import datetime_to_seconds
from tidemark.operators.validation import with_cursor

# The tables cover Q1 2024, so any later cursor is treated as a future timestamp.
NOW = datetime_to_seconds(datetime(2024, 4, 1))

# Columns that identify a record within its feed.
RECORD_COLUMNS = ("id", "first_name", "last_name", "ts")

# Explicit schemas avoid an extra Spark job for schema inference.
SCHEMAS = {
    "feed_rows": "feed_id bigint, id string, first_name string, last_name string, "
    "ts_text string, arrived_at timestamp_ntz",
    "extract_jobs": "job_id string, feed_id bigint, source_type string, source_path string, "
    "header_option string, cursor_column string, chunk_size int",
    "offset_commits": "job_id string, run_seq bigint, offset_value bigint, rows_in bigint, "
    "output_path string, committed_at timestamp_ntz",
    "chunk_outputs": "output_path string, id string, first_name string, last_name string, ts bigint",
    "job_launches": "launch_id bigint, job_id string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, outcome string, rows_read bigint, error_text string",
    "csv_files": "file_id bigint, file_name string, header_option string, landed_at timestamp_ntz",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "db_people": "person_id bigint, first_name string, last_name string, updated_at timestamp_ntz, "
    "created_on date, balance decimal(12,2), is_active boolean, note string",
    "db_transactions": "txn_id bigint, began_at timestamp_ntz, ended_at timestamp_ntz, outcome string",
    "db_changes": "change_id bigint, txn_id bigint, person_id bigint, operation string, "
    "first_name string, last_name string, updated_at timestamp_ntz",
    "people_mirror": "person_id bigint, first_name string, last_name string, updated_at timestamp_ntz",
}


@dataclass(frozen=True)
class Tables:
    """Reads tables by name, e.g. `tables["feed_rows"]`. Reads are not cached."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def records(self, *columns: str) -> DataFrame:
        """Return the feed rows with a valid cursor, selecting only `columns` if given."""
        records_df = parse_feed_records(self["feed_rows"])
        return records_df.select(*columns) if columns else records_df

    def jobs_with_offsets(self) -> DataFrame:
        jobs_df = self["extract_jobs"].select("job_id", "feed_id", "chunk_size")
        return with_offsets(jobs_df, self["offset_commits"])


def with_ts(feed_df: DataFrame) -> DataFrame:
    """Add the parsed cursor column `ts`, which is null where `ts_text` is not a valid integer."""
    return with_cursor(feed_df, "ts_text", "ts")


def parse_feed_records(feed_df: DataFrame) -> DataFrame:
    return with_ts(feed_df).where(col("ts").isNotNull()).drop("ts_text")
