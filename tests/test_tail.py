"""Tests for tailing growing files. All test data is synthetic."""

from dataclasses import replace

import pytest

from tests.support import create_df, collect_tuples
from tidemark import Ledger, StaleOffsetError, TailJob


@pytest.fixture
def job(spark, place, tmp_path):
    (tmp_path / "in").mkdir()
    catalog_rows = [
        (1, "one.csv", "true"),
        (2, "two.csv", None),
        (3, "absent.csv", None),
    ]
    catalog = create_df(
        spark, catalog_rows, "file_id long, file_name string, header_option string"
    )
    return TailJob(
        "logs", lambda: catalog, place / "in", place / "out", Ledger(place / "ledger")
    )


def collect_delivered_lines(job):
    return sorted(
        collect_tuples(job.delivered(), "run_seq", "file_id", "end_offset", "line_text")
    )


def test_defers_partial_lines_and_resumes_from_byte_offset(job, tmp_path):
    assert collect_delivered_lines(job) == []
    (tmp_path / "in" / "one.csv").write_bytes(b"hea")
    (tmp_path / "in" / "two.csv").write_bytes("\ufeffa\n\né".encode()[:-1])
    assert dict(collect_tuples(job.launch(), "file_id", "new_offset")) == {
        1: 0,
        2: 6,
        3: 0,
    }
    (tmp_path / "in" / "one.csv").write_bytes(b"head\nhead\r\n")
    (tmp_path / "in" / "two.csv").write_bytes("x\ny\nz,é\né\n".encode())
    job.launch()
    assert collect_delivered_lines(job) == [
        (1, 2, 5, "\ufeffa"),
        (2, 1, 11, "head\r"),
        (2, 2, 9, "é"),
        (2, 2, 12, "é"),
    ]


def test_rejects_truncated_file_without_blocking_other_files(job, tmp_path):
    (tmp_path / "in" / "two.csv").write_text("long\n")
    job.launch()
    (tmp_path / "in" / "two.csv").write_text("s\n")
    (tmp_path / "in" / "one.csv").write_text("h\na\n")
    assert set(collect_tuples(job.launch(), "file_id", "status", "new_offset")) == {
        (1, "committed", 4),
        (2, "refused", 5),
        (3, "empty", 0),
    }
    assert collect_delivered_lines(job) == [(1, 2, 5, "long"), (2, 1, 4, "a")]


def test_only_one_concurrent_launch_commits(job, tmp_path):
    (tmp_path / "in" / "two.csv").write_text("a\n")

    def load_catalog_after_competing_launch():
        job.launch()
        return job.catalog()

    with pytest.raises(StaleOffsetError):
        replace(job, catalog=load_catalog_after_competing_launch).launch()
    assert collect_delivered_lines(job) == [(1, 2, 2, "a")]
