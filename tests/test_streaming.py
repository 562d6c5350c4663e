"""Tests for streams that restart after every micro-batch and replay an already stored batch."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import Ledger, Location, Order, Position
from tidemark.operators.chunking import build_range_filter
from tidemark.streaming.base import run_available_now, watch_folder
from tidemark.streaming.csv_ingest import CsvIngest, watch_csv
from tidemark.streaming.extract import StreamDeduplicator, StreamExtract
from tidemark.streaming.late import LateRouter
from tidemark.streaming.tables import FeedHighWaterMarks, StreamUpsert
from tidemark.streaming.takeover import Takeover

SCHEMA = "feed_id bigint, id string, ts bigint, arrived_at timestamp_ntz"
ARRIVED_AT = datetime(1970, 1, 1, 0, 1)


def crash_before_last_commit(root: Path) -> None:
    """Simulate a crash between storing the last batch and committing it to the checkpoint."""
    commits_dir = root / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def play(spark, place, tmp_path):
    def run_with_replay(stream, *batches):
        for batch in batches:
            df = create_df(spark, [(*row, ARRIVED_AT) for row in batch], SCHEMA)
            df.coalesce(1).write.mode("append").parquet((place / "landing").path)
            run_available_now(stream.writer(watch_folder(place / "landing", SCHEMA)))
        crash_before_last_commit(tmp_path)
        run_available_now(stream.writer(watch_folder(place / "landing", SCHEMA)))
        return stream

    return run_with_replay


def test_extract_is_idempotent_and_keeps_source_duplicates_and_late_rows(place, play):
    extract = StreamExtract(place, Order("ts"), Position(5))
    play(
        extract, [(1, "a", 9), (1, "a", 9), (1, "b", 5)], [(1, "c", 6), (1, "d", None)]
    )
    assert collect_multiset(extract.read(SCHEMA), "id") == {("a",): 2, ("c",): 1}


def test_deduplicator_drops_duplicates_regardless_of_lateness(place, play):
    batches = [(1, None, 1), (1, None, 1), (1, "a", 50)], [
        (1, "", 1),
        (1, None, 1),
        (2, "a", 50),
    ]
    delivered = play(StreamDeduplicator(place, "ts"), *batches).read()
    assert collect_multiset(delivered.drop("arrived_at")) == dict.fromkeys(
        {*batches[0], *batches[1]}, 1
    )


def test_deduplicator_does_not_read_previous_batch_output(spark, place, tmp_path):
    class OutputCorruptingDeduplicator(StreamDeduplicator):
        def store(self, batch_df, batch_id):
            """Store the batch and record its output, then corrupt its files so later reads fail."""
            super().store(batch_df, batch_id)
            for path in (tmp_path / "output" / str(batch_id)).rglob("*.parquet"):
                delivered_counts.update(pq.read_table(path)["ts"].to_pylist())
                path.write_bytes(b"spoiled for the test")

    delivered_counts = Counter()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    (tmp_path / "landing").mkdir()
    for cursors in (range(12), range(12, 24)):
        for ts in cursors:
            pq.write_table(
                pa.table({"ts": [ts, ts // 2, 0]}),
                tmp_path / "landing" / f"{ts}.parquet",
            )
        stream = watch_folder(
            Location(session, tmp_path / "landing"), "ts bigint", files_per_batch=1
        )
        run_available_now(OutputCorruptingDeduplicator(place, "ts").writer(stream))
    assert (
        delivered_counts == Counter(range(24)) and len((place / "output").names()) == 24
    )
    assert list((tmp_path / "progress" / "state").rglob("*.changelog"))
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_upsert_does_not_overwrite_newer_row_with_older(place, play):
    upsert = StreamUpsert(place, ["id"], ["ts"], count_as="seen")
    play(upsert, [(1, "a", 9), (1, None, 9)], [(2, "a", 3), (3, "b", 1)])
    assert set(collect_tuples(upsert.read().drop("arrived_at"))) == {
        (1, "a", 9, 2),
        (3, "b", 1, 1),
    }


def test_high_watermarks_survive_restarts_and_publish_only_changed_feeds(place, play):
    watermarks = play(
        FeedHighWaterMarks(place), [(1, "a", 9), (2, "b", None)], [(1, "c", 3)]
    )
    assert set(collect_tuples(watermarks.read())) == {
        (1, 2, 0, 9, ARRIVED_AT),
        (2, 1, 1, None, ARRIVED_AT),
    }
    assert collect_tuples(watermarks.changed_in(1), "feed_id") == [(1,)]


def test_late_router_uses_per_feed_watermark_from_previous_batches(place, play):
    first_batch = [(1, "a", 30), (1, "b", 10), (1, "future", 61)]
    router = play(
        LateRouter(place), first_batch, [(1, "c", 30), (1, "d", 31), (2, "e", 1)]
    )
    assert set(
        collect_tuples(router.read().where("route = 'late'"), "id", "high_water")
    ) == {("c", 30)}
    assert router.read().count() == 6


def test_takeover_preserves_start_offsets_as_ledger_advances(spark, place, play):
    ledger = Ledger(place / "ledger")
    ledger.commit("old", None, Position(10))
    jobs = create_df(
        spark, [("old", 1), ("new", 1), ("idle", None)], "job_id string, feed_id bigint"
    )
    takeover = Takeover(place, ledger)
    takeover.take_over(jobs)
    play(takeover, [(1, "a", 10), (1, "b", 50)], [(1, "c", 20), (1, "d", 60)])
    takeover.take_over(jobs)
    summary = set(collect_tuples(takeover.summary()))
    assert summary == {
        ("old", 10, 3, 60),
        ("new", None, 4, 60),
        ("idle", None, 0, None),
    }
    assert ledger.last("old").run_seq == 3


def test_csv_ingest_processes_each_file_exactly_once(place, tmp_path):
    ingest = CsvIngest(place)
    for file_name, content in [
        ("one", "id,a,b,ts\n1,a,b,5\nshort\n"),
        ("two", "id,a,b,ts\n\n2,a,b,7\n"),
    ]:
        (place / "landing" / file_name).write_text(content)
        run_available_now(ingest.writer(watch_csv(place / "landing", header=True)))
    crash_before_last_commit(tmp_path)
    run_available_now(ingest.writer(watch_csv(place / "landing", header=True)))
    assert collect_multiset(ingest.accepted(), "id", "ts") == {("1", 5): 1, ("2", 7): 1}
    assert collect_tuples(ingest.quarantined(), "line_text", "reason") == [
        ("short", "too_few_fields")
    ]


def test_range_filter_stays_selective_with_outlier_cursors(spark):
    batch_df = create_df(
        spark,
        [(0,), (1_700_000_000,), (1_700_000_500,), (253_402_300_799,)],
        "ts bigint",
    )
    history_df = spark.range(1_600_000_000, 1_700_001_000, 500).withColumnRenamed(
        "id", "ts"
    )
    in_range = build_range_filter(batch_df, Order("ts"), most=3)
    assert (batch_df.where(in_range).count(), history_df.where(in_range).count()) == (
        4,
        2,
    )


def test_takeover_reloads_ledger_only_after_external_commit(
    spark, place, play, monkeypatch
):
    takeover = Takeover(place, Ledger(place / "ledger"))
    takeover.take_over(create_df(spark, [("job", 1)], "job_id string, feed_id bigint"))
    play(takeover, [(1, "a", 10)])
    with monkeypatch.context() as patch:
        patch.delattr(Ledger, "commits")
        play(takeover, [(1, "b", 20)])
    takeover.ledger.commit("job", takeover.ledger.last("job"), Position(25))
    play(takeover, [(1, "c", 30)])
    assert sorted(
        collect_tuples(takeover.ledger.commits(), "run_seq", "offset_value")
    ) == [(1, 10), (2, 20), (3, 25), (4, 30)]
