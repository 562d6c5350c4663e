"""Tests for JDBC sources, using the embedded in-memory Derby database bundled with Spark."""

import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, explode, lit, spark_partition_id
from pyspark.sql.types import DataType

from tests.support import collect_multiset, create_df, get_executed_plan, collect_tuples
from tidemark import (
    ChunkFolders,
    Job,
    Ledger,
    Order,
    Parquet,
    Position,
    Source,
    extraction,
)
from tidemark.functions.positions import from_offset
from tidemark.operators.chunking import pending_rows
from tidemark.sources.database import DatabaseTable

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 1)


@pytest.fixture
def stored(spark):
    """Provide a function that writes a DataFrame to `people` in a new database and returns the JDBC URL."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)

    def create_database(df):
        url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
        df.write.jdbc(url, "people")
        return url

    return create_database


def test_jdbc_job_preserves_values_and_respects_chunk_size(spark, stored, tmp_path):
    rows = [
        (key, DST_GAP_TIME, Decimal("-0.10"), note)
        for key, note in enumerate([None, "", " a\r\n"])
    ]
    people_df = create_df(
        spark, rows, "id bigint, at timestamp_ntz, balance decimal(12,2), note string"
    )
    options = {
        "url": stored(people_df),
        "table": "people",
        "split_by": "id",
        "connections": 2,
    }
    paths = {"output": str(tmp_path / "out"), "ledger": str(tmp_path / "ledger")}
    source = Source("mysql", options)
    job = extraction(
        spark, source, "job", "at", 2, key=["id"], output_format=Parquet(), **paths
    )
    assert [report.rows_in for report in job.drain()] == [2, 1, 0]
    assert collect_multiset(job.delivered(), *people_df.columns) == collect_multiset(
        people_df
    )


@pytest.fixture
def machine_in_another_zone(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_chunk_boundaries_are_independent_of_jvm_timezone(
    spark, machine_in_another_zone, stored, place
):
    rows = [(key, DST_GAP_TIME + timedelta(hours=key // 2)) for key in range(12)]
    table = DatabaseTable(
        spark, stored(create_df(spark, rows, "id bigint, at timestamp_ntz")), "people"
    )
    sink = ChunkFolders(place / "out")
    ledger = Ledger(place / "ledger")
    job = Job(
        "job",
        table.read,
        Order("at", ("id",)),
        5,
        sink,
        ledger,
        is_live=True,
        reach=table.reach,
    )
    job.drain()
    assert collect_multiset(job.delivered(), "id", "run_seq") == {
        (key, key // 5 + 1): 1 for key in range(12)
    }


def test_position_filter_is_fully_pushed_down(spark, stored):
    people_df = create_df(spark, [(1, DST_GAP_TIME)], "id bigint, at timestamp_ntz")
    table = DatabaseTable(spark, stored(people_df), "people")
    plan = get_executed_plan(
        pending_rows(table.read(), Order("at", ("id",)), Position(0, ("5",)))
    )
    assert "*GreaterThanOrEqual(at" in plan
    assert "Filter (" not in plan


@pytest.mark.parametrize("data_type", ["bigint", "date", "timestamp_ntz"])
def test_database_computes_chunk_upper_bound(spark, stored, data_type):
    cursor_type = DataType.fromDDL(data_type)
    cursors = array(
        *(from_offset(offset, cursor_type) for offset in (9, -1, 5, 5, 7)), lit(None)
    )
    table = DatabaseTable(
        spark, stored(spark.range(1).select(explode(cursors).alias("at"))), "people"
    )
    upper_bounds = [
        table.reach("at", start, 3) for start in (None, Position(-1), Position(5))
    ]
    assert upper_bounds == [Position(5), Position(7), None]


def test_jdbc_partitions_are_balanced_despite_key_gaps(spark, stored):
    keys = [None, -(10**15), *range(-200, 200), *range(10**9, 10**9 + 400), 10**18]
    url = stored(create_df(spark, [(key,) for key in keys], "id bigint"))
    table = DatabaseTable(spark, url, "people", split_by="id", connections=4)
    assert collect_multiset(table.read()) == {(key,): 1 for key in keys}
    partition_sizes = [
        size
        for _, size in collect_tuples(
            table.read().groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1.5 * len(keys) / 4


def test_offset_does_not_advance_past_open_transaction(spark, stored, place):
    url = stored(create_df(spark, [(1, 10)], "id bigint, stamp bigint"))
    execute_sql = (
        spark._jvm.java.sql.DriverManager.getConnection(url).createStatement().execute
    )
    table = DatabaseTable(spark, url, "people")
    sink = ChunkFolders(place / "out")
    ledger = Ledger(place / "ledger")
    unbounded_job = Job(
        "careless", table.read, Order("stamp"), 9, sink, ledger, is_live=True
    )
    horizon_query = "SELECT MIN(stamp) AS horizon FROM stamps"
    bounded_job = replace(
        unbounded_job,
        job_id="careful",
        source=lambda: table.read_settled("stamp", horizon_query),
    )

    # Simulate t=40: a transaction has been open since t=20, and one from t=30 has already committed.
    execute_sql("CREATE TABLE stamps (stamp BIGINT)")
    execute_sql("INSERT INTO stamps VALUES 20, 40")
    execute_sql("INSERT INTO people VALUES (3, 30)")
    for job in (unbounded_job, bounded_job):
        job.launch()
    execute_sql("INSERT INTO people VALUES (2, 20)")
    execute_sql("DELETE FROM stamps WHERE stamp = 20")
    for job in (unbounded_job, bounded_job):
        job.launch()
    assert sorted(collect_tuples(unbounded_job.delivered(), "id")) == [(1,), (3,)]
    assert sorted(collect_tuples(bounded_job.delivered(), "id")) == [(1,), (2,), (3,)]


def test_source_defers_rows_beyond_transaction_horizon(spark, stored, tmp_path):
    url = stored(
        create_df(
            spark, [(key, key * 10) for key in range(1, 9)], "id bigint, stamp bigint"
        )
    )
    options = {"url": url, "table": "people", "split_by": "id", "connections": 2}
    source = Source(
        "jdbc",
        {**options, "horizon": 'SELECT MAX("stamp") - 25 AS horizon FROM people'},
    )
    job = extraction(
        spark,
        source,
        "job",
        "stamp",
        3,
        output=str(tmp_path / "out"),
        ledger=str(tmp_path / "ledger"),
    )
    assert [report.new_offset for report in job.drain()] == [30, 50, 50]
    assert (
        source.table(spark)
        .balanced_after("stamp", Position(50))
        .ranges[0]
        .startswith('"id" < 7')
    )
