"""Tests for atomic moves, file formats, the ledger and merged tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import Csv, Ledger, Location, Position, SettingsError, StaleOffsetError
from tidemark.storage.batches import BatchStore, MergedTable
from tidemark.storage.locations import Draft
from tidemark.storage.scratch import materialize, shared_folder, create_workspace


def test_move_rejects_existing_destination(place):
    for name in ("first", "second"):
        (place / name / "file").write_text(name)
    with pytest.raises(FileExistsError):
        (place / "second").move_to(place / "first")
    with pytest.raises(FileExistsError):
        (place / "second" / "file").move_to(place / "first" / "file")
    assert (place / "first").names() == ["file"]
    assert (place / "first" / "file").read_text() == "first"


def test_ledger_rejects_conflicting_writes_on_viewfs(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.tests.link./shared"
    spark.conf.set(mount_key, tmp_path.as_uri())
    try:
        ledger = Ledger(Location(spark, "viewfs://tests/shared/ledger"))
        first_commit = ledger.commit("job", None, Position(1))
        with pytest.raises(StaleOffsetError):
            ledger.commit("job", None, Position(2))
        assert ledger.last("job") == first_commit
        other_job_commits = ledger.commits().replace("job", "other")
        ledger.append(other_job_commits, 1)
        with pytest.raises(StaleOffsetError, match="already has batch"):
            ledger.append(other_job_commits, 1)
        assert ledger.commits().count() == 2
    finally:
        spark.conf.unset(mount_key)


def test_uncommitted_draft_is_removed_on_error(place):
    with pytest.raises(KeyError), Draft(place) as draft:
        (draft / "file").write_text("half")
        raise KeyError
    assert not draft.exists()


def test_workspace_is_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir") in create_workspace(spark, "test").path
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_estimates_size_from_string_length(spark):
    materialized = materialize(
        create_df(spark, [("x" * 1000, [1]), (None, None)], "a string, b array<int>")
    )
    assert materialized.count == 2
    assert 1000 < materialized.size < 1200


def test_csv_round_trips_edge_case_strings(spark, place):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('",\\ \r\n\0#N\ufeff', repeat=length)
    ]
    texts += [None, "NULL", "x" * 50_000, "É 🌱"]
    df = create_df(spark, [(text, text) for text in texts], "first string, last string")
    assert Csv().write(df, place / "out") == len(texts)
    assert collect_multiset(Csv().read([place / "out"])) == collect_multiset(df)


def test_csv_round_trips_typed_values(spark, place):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    values = (
        timestamp,
        timestamp.replace(tzinfo=UTC),
        date(1, 1, 1),
        Decimal("-0.10"),
        1e-300,
        True,
    )
    schema = (
        "a timestamp_ntz, b timestamp, c date, d decimal(12,2), e double, f boolean"
    )
    df = create_df(spark, [values, (None,) * 6], schema)
    Csv().write(df, place / "out")
    assert collect_multiset(Csv().read([place / "out"])) == collect_multiset(df)


def test_csv_rejects_single_column_null_row(spark, place):
    with pytest.raises(SparkRuntimeException, match="lone null"):
        Csv().write(create_df(spark, [("a",), (None,)], "only string"), place / "out")


def test_csv_writes_single_sorted_file_with_header(spark, place):
    df = spark.range(2, -1, -1, numPartitions=3).withColumn("name", lit(""))
    Csv(single_file=True, sort_by=["dropped", "id"]).write(df, place / "out")
    [file_name] = (place / "out").names()
    assert (place / "out" / file_name).read_text() == 'id,name\n0,""\n1,""\n2,""\n'


def test_ledger_returns_latest_commit_even_if_offset_decreases(place):
    ledger, last_commit = Ledger(place), None
    assert ledger.last("job") is None
    assert ledger.commits().isEmpty()
    for offset in [*range(12), 30, -5]:
        last_commit = ledger.commit("job", last_commit, Position(offset, ("key", None)))
        assert Ledger(place).last("job") == last_commit
    assert (last_commit.run_seq, last_commit.position, last_commit.peak) == (
        14,
        Position(-5, ("key", None)),
        30,
    )
    assert ledger.last("Job") is None
    assert ledger.commits().where("committed_at IS NOT NULL").count() == 14


def test_exactly_one_concurrent_commit_succeeds(place):
    def try_commit(offset):
        try:
            return Ledger(place).commit("job", None, Position(offset))
        except StaleOffsetError:
            return None

    with ThreadPoolExecutor(8) as pool:
        [successful_commit] = filter(None, pool.map(try_commit, range(8)))
    assert Ledger(place).last("job") == successful_commit


def test_single_commits_and_batch_appends_can_interleave(spark, place):
    ledger = Ledger(place)
    schema = "job_id string, run_seq bigint, offset_value bigint"
    ledger.commit("a", None, Position(10))
    ledger.append(
        create_df(spark, [("a", 2, 20), ("b", 7, 70)], schema), ledger.next_batch()
    )
    assert ledger.last("a").position == Position(20)
    ledger.commit("b", ledger.last("b"), Position(80))
    assert (ledger.last("b").run_seq, ledger.last("b").position) == (8, Position(80))
    with pytest.raises(StaleOffsetError):
        ledger.append(create_df(spark, [("a", 3, 0)], schema), 1)
    assert sorted(collect_tuples(ledger.commits(), "offset_value")) == [
        (10,),
        (20,),
        (70,),
        (80,),
    ]


@pytest.mark.parametrize("job_id", ["", "../up", "a/b", "_hidden", "a*", None])
def test_ledger_rejects_unsafe_job_ids(place, job_id):
    with pytest.raises(SettingsError, match="job id"):
        Ledger(place).commit(job_id, None, Position(1))


def test_merged_table_writes_deltas_between_snapshots(spark, place):
    batch_store = BatchStore(place)
    table = MergedTable(
        batch_store, "sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 2
    )
    for batch_id, num_keys in enumerate([5000, 1, 2, 3]):
        with batch_store.writing(batch_id) as draft:
            table.write(
                spark.range(num_keys).withColumn("n", lit(1).cast("long")),
                draft,
                batch_id,
            )
    batch_contents = [(place / batch_id / "sums").names() for batch_id in range(4)]
    assert batch_contents == [["snapshot"], ["changes"], ["changes"], ["snapshot"]]
    assert collect_multiset(table.read(before=3).where("n > 1")) == {
        (0, 3): 1,
        (1, 2): 1,
    }
    assert collect_multiset(table.read().where("n > 1")) == {
        (0, 4): 1,
        (1, 3): 1,
        (2, 2): 1,
    }
