"""Tests that zone maps prune input files without changing a launch's output."""

import os
import random
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import HIGHEST, LOWEST, collect_multiset, collect_tuples
from tidemark import SettingsError, Source, extraction
from tidemark.sources.dispatch import FILE_PATH_COLUMN


def write(tmp_path, file_name, cursors):
    (tmp_path / "in").mkdir(exist_ok=True)
    ids = [f"{file_name}{index:03}" for index in range(len(cursors))]
    if file_name.endswith(".parquet"):
        pq.write_table(
            pa.table({"id": ids, "ts": pa.array(cursors, pa.int64())}),
            tmp_path / "in" / file_name,
        )
    else:
        (tmp_path / "in" / file_name).write_text(
            "id,ts\n" + "".join(f"{row_id},{ts}\n" for row_id, ts in zip(ids, cursors))
        )
    return list(zip(cursors, ids))


def make_job(spark, tmp_path, file_format="csv", size=50, **settings):
    source = Source(file_format, {"path": str(tmp_path / "in"), "header": True})
    paths = {"output": str(tmp_path / "out"), "ledger": str(tmp_path / "ledger")}
    return extraction(
        spark, source, "a", "ts", size, on_invalid="report", **paths, **settings
    )


@pytest.fixture
def opened(monkeypatch):
    """Track the names of the files that `Source.load_files` reads rows from."""
    file_names = set()
    original_load_files = Source.load_files

    def load_files_spy(*args):
        df = original_load_files(*args)
        file_names.update(
            unquote(urlparse(path).path).rpartition("/")[2]
            for (path,) in collect_tuples(df.select(FILE_PATH_COLUMN).distinct())
        )
        return df

    monkeypatch.setattr(Source, "load_files", load_files_spy)
    return file_names


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_later_launch_reads_only_chunk_files_and_new_files(
    spark, tmp_path, opened, kind
):
    for day in range(12):
        # An outlier cursor in the year 9999 would make each file's min/max range overlap every later chunk.
        write(
            tmp_path,
            f"day {day}.{kind}",
            [
                *(1_700_000_000 + 86_400 * day + index for index in range(50)),
                253_402_300_799,
            ],
        )
    job = make_job(spark, tmp_path, kind)
    assert [job.launch().rows_in for _ in range(9)] == [50] * 9 and len(opened) == 12
    write(tmp_path, f"new.{kind}", [1_800_000_000])
    opened.clear()
    assert job.launch().new_offset == 1_700_000_000 + 86_400 * 9 + 49
    assert opened == {f"day 9.{kind}", f"new.{kind}"}


def test_pruned_file_is_not_opened(spark, tmp_path):
    for index in range(3):
        write(tmp_path, f"{index}.parquet", [index])
    job = make_job(spark, tmp_path, "parquet", size=2)
    processed_file = tmp_path / "in" / "1.parquet"
    job.launch()
    original_stat = processed_file.stat()
    # Corrupt the file but preserve its size and modification time so it appears unchanged.
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert [report.rows_in for report in job.drain()] == [1, 0]


@pytest.mark.parametrize("key", [(), ("id",)], ids=["with ties", "with a key"])
def test_chunks_match_full_sort(spark, tmp_path, any_plan, key):
    rng, rows = random.Random(1), []
    for index in range(7):
        cursors = [
            rng.choice([7, 7, LOWEST, HIGHEST, rng.randrange(-99, 99), 10**12 + index])
            for _ in range(30)
        ]
        rows += write(tmp_path, f"{index}.csv", [*cursors, "junk"])[:-1]
    job = make_job(spark, tmp_path, size=60, key=key)
    assert {report.rows_invalid for report in job.drain()} == {7}
    expected, run_seq, rows = Counter(), 0, sorted(rows)
    while rows:
        boundary = rows[:60][-1]
        size, run_seq = (
            sum(row <= boundary if key else row[0] <= boundary[0] for row in rows),
            run_seq + 1,
        )
        expected.update((run_seq, *row) for row in rows[:size])
        rows = rows[size:]
    assert collect_multiset(job.delivered(), "run_seq", "ts", "id") == expected


def test_detects_modified_and_deleted_files_and_rejects_header_mismatch(
    spark, tmp_path
):
    write(tmp_path, "grows.csv", [1])
    write(tmp_path, "goes.csv", [2, "junk"])
    write(tmp_path, "empty.csv", [])
    job = make_job(spark, tmp_path, size=1)
    assert job.launch().rows_invalid == 1
    write(tmp_path, "grows.csv", [1, 30])
    (tmp_path / "in" / "goes.csv").unlink()
    assert [
        (report.new_offset, report.rows_in, report.rows_invalid)
        for report in job.drain()
    ] == [(30, 1, 0), (30, 0, 0)]
    (tmp_path / "in" / "other.csv").write_text("name,ts\nx,40\n")
    with pytest.raises(SettingsError, match="header differs"):
        job.launch()
