"""Queries that parse raw text into typed records and round-trip typed records through CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.positions import Order
from tidemark.operators.chunking import UNLIMITED
from tidemark.operators.validation import validate_cursors
from tidemark.plans.full_load import full_load
from tidemark.plans.job import Job
from tidemark.queries import shared_sql as sql
from tidemark.queries.setups import JOB_ID, csv_folders
from tidemark.queries.tables import RECORD_COLUMNS, Tables
from tidemark.sources import csv_files
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import Ledger
from tidemark.storage.scratch import checkpoint, create_workspace

log = logging.getLogger(__name__)

# Maps each output column to its name in the CSV header.
_HEADER_NAMES = {
    "id": "id",
    "first_name": "first_name",
    "last_name": "last_name",
    "ts": "timestamp",
    "channel": "channel",
}


def csv_bind_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV lines into records by column position and quarantine malformed lines."""
    tables = Tables(spark, folder)
    workspace = create_workspace(spark, "records")
    parsed_df = csv_files.parse_and_quarantine(
        tables["csv_lines"], tables["csv_files"], workspace
    )
    return parsed_df.select("file_id", "line_no", "reason", *RECORD_COLUMNS)


LINES_PARSED_BY_POSITION_SQL = f"""
WITH {sql.SPLIT_LINES}
SELECT file_id, line_no,
       CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN ts IS NULL THEN 'bad_cursor' END AS reason,
       if(ts IS NULL, NULL, fields[1]) AS id, if(ts IS NULL, NULL, fields[2]) AS first_name,
       if(ts IS NULL, NULL, fields[3]) AS last_name, ts
FROM bound_lines
"""


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag files whose `timestamp` column is missing or not fourth, to avoid committing a wrong offset."""
    tables = Tables(spark, folder)
    return csv_files.check_headers(
        tables["csv_lines"], tables["csv_files"], "timestamp", 4
    )


_HEADERS = f"""
header_lines AS (
    SELECT file_id, translate(nullif(regexp_replace(line_text, '^\\x{{FEFF}}', ''), ''),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM csv_lines JOIN csv_files USING (file_id) WHERE line_no = 1 AND header_option = 'true'
),
headers AS (SELECT file_id, {sql.split_csv_line("folded")} AS names FROM header_lines)"""

HEADER_VALIDATION_SQL = f"""
WITH {sql.DATA_LINES}, {_HEADERS}
SELECT file_id, len(names)::INT AS column_count,
       list_position(names, 'timestamp')::INT AS cursor_position,
       CASE WHEN names IS NULL THEN 'no_header' WHEN cursor_position IS NULL THEN 'cursor_missing'
            WHEN cursor_position <> 4 THEN 'cursor_moved' ELSE 'ok' END AS verdict,
       (SELECT count(*) FROM data_lines d WHERE d.file_id = f.file_id) AS data_lines
FROM csv_files f LEFT JOIN headers USING (file_id)
"""


def csv_bind_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files with schema drift into a common schema, mapping columns by each file's header.

    Rejected files and lines are written to a report with the rejection reason. The report path is logged.
    """
    tables = Tables(spark, folder)
    lines_df = tables["csv_lines"]
    files_df = tables["csv_files"]
    parsed_df = checkpoint(
        csv_files.parse_by_header(lines_df, files_df, _HEADER_NAMES, "ts")
    )
    report_dir = create_workspace(spark, "left-out")
    rejected_count = PARQUET.write(
        csv_files.left_out(parsed_df, lines_df, files_df), report_dir
    )
    log.info(
        "the %d files and lines that were left out are listed in %s",
        rejected_count,
        report_dir.path,
    )
    return parsed_df.where(col("reason").isNull()).drop("reason")


LINES_PARSED_BY_HEADER_SQL = f"""
WITH {sql.SPLIT_LINES}, {_HEADERS}
SELECT * FROM (
    SELECT file_id, line_no, fields[list_position(names, 'id')] AS id,
           fields[list_position(names, 'first_name')] AS first_name,
           fields[list_position(names, 'last_name')] AS last_name,
           {sql.parse_integer("fields[list_position(names, 'timestamp')]")} AS ts,
           fields[list_position(names, 'channel')] AS channel
    FROM split_lines JOIN headers USING (file_id)
)
WHERE ts IS NOT NULL
"""


def cursor_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Parse string cursors as integers and quarantine invalid rows with the failure reason."""
    feed_df = Tables(spark, folder)["feed_rows"]
    validated_df = validate_cursors(
        feed_df, "ts_text", "ts", create_workspace(spark, "validated")
    )
    return validated_df.select("feed_id", "id", "ts_text", "verdict", "ts")


CURSOR_VALIDATION_SQL = f"""
WITH {sql.RECORDS}
SELECT feed_id, id, ts_text,
       CASE WHEN coalesce(ts_text, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(ts_text, '[+-]?[0-9]+') THEN 'not_integer'
            WHEN ts IS NULL THEN 'out_of_range' ELSE 'ok' END AS verdict,
       ts
FROM parsed
"""


def csv_sink_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write `db_people` as a single CSV chunk and read it back. The round trip is lossless."""
    workspace = create_workspace(spark, "job")
    job = Job(
        JOB_ID,
        lambda: Tables(spark, folder)["db_people"],
        Order("updated_at"),
        UNLIMITED,
        csv_folders(workspace / "output"),
        Ledger(workspace / "ledger"),
    )
    return full_load(job).rows


ALL_PEOPLE_SQL = "SELECT * FROM db_people"
