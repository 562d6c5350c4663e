"""Ingest files incrementally by landing time, so each launch reads only new files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from tidemark.functions.columns import create_local_df
from tidemark.functions.positions import Order
from tidemark.operators.joins import with_join_hint
from tidemark.plans.job import Job
from tidemark.sinks.base import Sink
from tidemark.sources.csv_files import has_header
from tidemark.sources.text_files import read_lines
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Location


def landed_files_job(
    job_id: str,
    catalog: Callable[[], DataFrame],
    landing: Location,
    files_per_launch: int,
    sink: Sink,
    ledger: Ledger,
) -> Job:
    """Create a job that ingests the data lines of new files as `file_id`, `line_no`, `line_text`.

    `catalog` lists the files in `landing`: `file_id`, `file_name`, `landed_at`, `header_option`.
    Chunking is applied to the catalog, so a file is never split across launches.
    """
    order = Order("landed_at", ("file_id",))
    return Job(
        job_id,
        catalog,
        order,
        files_per_launch,
        sink,
        ledger,
        partial(_read_data_lines, landing),
    )


def _read_data_lines(landing: Location, files: DataFrame) -> DataFrame:
    # The reader needs a list of paths on the driver. The chunk size bounds this collect.
    paths = [
        (landing / name).path
        for (name,) in files.select("file_name").distinct().collect()
    ]
    if not paths:
        return create_local_df(
            landing.spark, [], "file_id bigint, line_no bigint, line_text string"
        )
    encoded_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    lines_df = read_lines(landing.spark, paths).withColumn(
        "file_name", url_decode(encoded_name)
    )
    joined_df = lines_df.join(
        with_join_hint(files.select("file_id", "file_name", "header_option")),
        "file_name",
    )
    is_header = has_header() & (col("line_no") == 1)
    return joined_df.where(~is_header & (col("line_text") != "")).select(
        "file_id", "line_no", "line_text"
    )
