"""Test helpers for building DataFrames and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidemark import tuning
from tidemark.functions.columns import create_local_df

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Force small test inputs to use the plans intended for skewed keys and large join inputs.
FORCE_DISTRIBUTED_CONF = {
    tuning.BROADCAST_BYTES: "0",
    tuning.TASK_ROWS: "5",
    tuning.FAN_OUT: "2",
    tuning.LISTED_PATHS: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark, rows, schema) -> DataFrame:
    return create_local_df(spark, rows, schema)


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df, *columns))


def nulls_first(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_read_and_shuffled_rows(spark, job_group: str) -> int:
    """Sum the input records and shuffle write records across all stages of a job group.

    Long-running sessions quickly evict skipped stages from the status store. Every stage that
    actually ran must still be available.
    """
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    tracker, store, stages = spark.sparkContext.statusTracker(), sc.statusStore(), {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        retained_ids = [
            stage_id
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        ]
        stages |= {
            stage_id: store.lastStageAttempt(stage_id) for stage_id in retained_ids
        }
        num_completed = sum(
            stages[stage_id].status().name() == "COMPLETE" for stage_id in retained_ids
        )
        assert num_completed >= store.job(job_id).numCompletedStages()
    return sum(
        stage.inputRecords() + stage.shuffleWriteRecords() for stage in stages.values()
    )


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB query result in column names, column order and row multiset."""
    connection = open_tables(data_dir)
    query_result = connection.execute(query)
    assert df.columns == [column[0] for column in query_result.description]
    expected = Counter(map(_normalize_value, query_result.fetchall()))
    actual = Counter(
        map(_normalize_value, connection.from_arrow(df.toArrow()).fetchall())
    )
    assert actual == expected


def _normalize_value(value):
    """Convert lists to tuples and format floats to 10 significant digits for cross-engine comparison."""
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.10g}"
    return value
