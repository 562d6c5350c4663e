"""Read, audit and compact job output folders using the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tidemark.functions.columns import count_rows, fill_null_counts
from tidemark.operators.joins import lookup_join
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Location


def get_committed_folders(commits: DataFrame) -> DataFrame:
    """Return one row per job and output folder, with the earliest `run_seq` and `committed_at`."""
    return (
        commits.where(col("output_path").isNotNull())
        .groupBy("job_id", "output_path")
        .agg(
            F.min("run_seq").alias("run_seq"),
            F.min("committed_at").alias("committed_at"),
        )
    )


def get_committed_rows(commits: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the output rows in folders referenced by a commit, with `job_id` and `run_seq`."""
    return lookup_join(
        outputs, get_committed_folders(commits).drop("committed_at"), ["output_path"]
    )


def audit_folders(commits: DataFrame, outputs: DataFrame) -> DataFrame:
    """Reconcile each output folder with the commits that reference it.

    `verdict` is the first match among 'orphan', 'missing', 'count_differs', 'offset_differs'
    and 'ok'.
    """
    expected = (
        commits.where(col("output_path").isNotNull())
        .groupBy("output_path")
        .agg(
            F.max("rows_in").alias("rows_expected"),
            F.max("offset_value").alias("offset_value"),
        )
    )
    actual = outputs.groupBy("output_path").agg(
        count_rows().alias("rows_found"), F.max("ts").alias("max_ts")
    )
    verdict = (
        when(col("offset_value").isNull(), "orphan")
        .when(col("rows_found") == 0, "missing")
        .when(col("rows_expected") != col("rows_found"), "count_differs")
        .when(col("max_ts") != col("offset_value"), "offset_differs")
        .otherwise("ok")
    )
    comparison = fill_null_counts(
        expected.join(actual, "output_path", "full"), "rows_found"
    )
    return comparison.withColumn("verdict", verdict)


def compact_outputs(
    commits: DataFrame,
    outputs: DataFrame,
    record_columns: Sequence[str],
    target: Location,
) -> DataFrame:
    """Deduplicate each job's records, write them as the next version in `target`, and return that version.

    Each record includes the `first_run_seq` and `last_run_seq` that delivered it, the number of
    `folders` containing it and its total number of `copies`. File sizes are determined by Spark's
    adaptive query execution, and each file is sorted by job and cursor.
    """
    deduplicated = (
        get_committed_rows(commits, outputs)
        .groupBy("job_id", *record_columns)
        .agg(
            F.min("run_seq").alias("first_run_seq"),
            F.max("run_seq").alias("last_run_seq"),
            count_distinct("output_path").alias("folders"),
            count_rows().alias("copies"),
        )
    )
    versions = BatchStore(target)
    version = versions.next_number()
    with versions.writing(version) as staging:
        PARQUET.write(deduplicated.sortWithinPartitions("job_id", "ts"), staging)
    return PARQUET.read([target / version])
