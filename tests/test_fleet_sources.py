"""Test launches with per-job sources, some deliberately corrupted. All data is synthetic."""

import gzip
import uuid

import pytest

from tests.support import create_df, count_read_and_shuffled_rows, collect_tuples
from tidemark import ChunkFolders, Ledger, Position, Source
from tidemark.fleet import sources
from tidemark.queries.tables import SCHEMAS


def write(tmp_path, **contents):
    for name, content in contents.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)


def make_csv_job_row(job_id, path=None, header="true", cursor="at", size=5):
    return job_id, None, "csv", path or job_id, header, cursor, size


@pytest.fixture
def launch(spark, place):
    def launch_jobs(*job_rows, tables=None, **options):
        sources_by_type = {
            "csv": Source("csv", {"path": (place / "landing").path, **options})
        }
        sources_by_type |= {"mysql": tables} if tables else {}
        jobs = create_df(spark, job_rows, SCHEMAS["extract_jobs"])
        return sources.launch_from_settings(
            jobs, sources_by_type, ["id"], Ledger(place / "ledger"), place / "out"
        )

    return launch_jobs


def delivered(place):
    output_df = ChunkFolders(place / "out").read(
        Ledger(place / "ledger").commits(), with_job=True
    )
    return sorted(collect_tuples(output_df, "job_id", "id", "ts"))


def test_resolves_sources_per_job_and_headers_per_file(spark, place, tmp_path, launch):
    wide_csv = (
        b"at"
        + b",x" * 38
        + b",id\r\n"
        + b'999,"never closed\r\n300'
        + b"," * 39
        + b"3\r\n"
    )
    write(
        tmp_path,
        **{
            "a b+%/1.csv": b"\xef\xbb\xbfid,at\n1,100\n",
            "a b+%/2.csv": wide_csv,
            "a b+%/3.csv": b"",
        },
    )
    create_df(spark, [("x", 42), ("y", None)], "id string, at int").write.parquet(
        (place / "tables" / "feed_7").path
    )
    report = launch(
        make_csv_job_row("by_time", "a b+%"),
        make_csv_job_row("by_id", "a b+%", cursor="id", size=1),
        make_csv_job_row("nameless", "a b+%", header=None),
        make_csv_job_row("lost", "elsewhere"),
        make_csv_job_row("climbing", "../landing/a b+%"),
        ("table", 7, "mysql", None, None, "at", 5),
        tables=Source("parquet", {"path": (place / "tables").path}),
    )
    assert set(
        collect_tuples(
            report.jobs, "job_id", "status", "rows_in", "new_offset", "rows_invalid"
        )
    ) == {
        ("by_time", "committed", 2, 300, 1),
        ("by_id", "committed", 1, 1, 1),
        ("table", "committed", 1, 42, 1),
        ("nameless", "no_cursor_column", 0, None, 0),
        ("lost", "no_source", 0, None, 0),
        ("climbing", "no_source", 0, None, 0),
    }
    assert delivered(place) == [
        ("by_id", "1", 1),
        ("by_time", "1", 100),
        ("by_time", "3", 300),
        ("table", "x", 42),
    ]
    assert set(collect_tuples(report.left_out, "source", "line_text", "reason")) == {
        ("a b+%", '999,"never closed', "bad_quoting"),
        ("feed_7", '["y",null]', "bad_cursor"),
    }


@pytest.mark.parametrize("multi_line", [False, True])
def test_corrupt_file_fails_only_affected_jobs_without_data_loss(
    place, tmp_path, launch, multi_line
):
    # Large enough that the first lines are read before the truncation is detected.
    compressed = gzip.compress(
        b"id,at,more\nearly,1,\n" + (b"late,9," + b"x" * 1000 + b"\n") * 3000
    )
    write(
        tmp_path,
        **{
            f"{name}/sound.csv": b"id,at\nsound,2\n" for name in ("cut", "junk", "fine")
        },
    )
    write(
        tmp_path,
        **{
            "cut/a.csv.gz": compressed[:-30],
            "junk/a.csv.gz": b"junk",
            "unnamed/a.csv.gz": b"junk",
        },
    )
    jobs = [make_csv_job_row(name, size=2) for name in ("cut", "junk", "fine")]
    outcomes = {
        row.job_id: row for row in launch(*jobs, multi_line=multi_line).jobs.collect()
    }
    for name in ("cut", "junk"):
        assert outcomes[name].status == "unreadable" and outcomes[
            name
        ].error.startswith("OSError")
        assert outcomes[name].file_path.endswith(f"{name}/a.csv.gz")
    assert delivered(place) == [("fine", "sound", 2)]

    write(tmp_path, **{"cut/a.csv.gz": compressed})
    launch(*jobs, multi_line=multi_line)
    assert delivered(place) == [
        ("cut", "early", 1),
        ("cut", "sound", 2),
        ("fine", "sound", 2),
    ]


def test_delivered_records_are_not_copied(place, tmp_path, launch, monkeypatch):
    write(
        tmp_path,
        **{"a/1.csv": b"id,at\n" + b"".join(b"x,%d\n" % ts for ts in range(100))},
    )
    Ledger(place / "ledger").commit("a", None, Position(96))
    copied_counts = []
    original_launch_all = sources.launch_all

    def launch_all_spy(jobs, records, *args):
        copied_counts.append(records.count())
        return original_launch_all(jobs, records, *args)

    monkeypatch.setattr(sources, "launch_all", launch_all_spy)
    assert collect_tuples(launch(make_csv_job_row("a")).jobs, "rows_in") == [
        (3,)
    ] and copied_counts == [3]


def test_jdbc_read_failures_are_isolated_per_table(spark, place, launch):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:feeds{uuid.uuid4().hex}"
    create_df(spark, [(1, 10), (0, 20)], "id int, at int").write.jdbc(
        f"{url};create=true", "feed_1"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        'CREATE VIEW feed_2 AS SELECT 1 / "id" AS "id", "at" FROM feed_1'
    )
    connection.close()
    jobs = [
        (f"job{feed_id}", feed_id, "mysql", None, None, "at", 5)
        for feed_id in (1, 2, 3)
    ]
    report = launch(*jobs, tables=Source("jdbc", {"url": url, "table": "{}"}))
    assert dict(collect_tuples(report.jobs, "job_id", "status")) == {
        "job1": "committed",
        "job2": "unreadable",
        "job3": "no_source",
    }
    assert delivered(place) == [("job1", "0", 20), ("job1", "1", 10)]


def test_processed_records_are_filtered_before_shuffle(
    spark, place, tmp_path, launch, split_plans
):
    write(
        tmp_path,
        **{"long/1.csv": b"id,at\n" + b"".join(b"x,%d\n" % ts for ts in range(20_002))},
    )
    Ledger(place / "ledger").commit("long", None, Position(19_999))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "sifted")
    try:
        report = launch(make_csv_job_row("long"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_read_and_shuffled_rows(spark, "sifted") < 2000
    assert collect_tuples(report.jobs, "status", "rows_in", "new_offset") == [
        ("committed", 2, 20_001)
    ]


def test_multiline_records_are_delivered_to_all_jobs_sharing_a_file(
    place, tmp_path, launch
):
    write(
        tmp_path,
        **{"a/1.csv": b'id,at,seen\n"x\ny",1,7\n', "a/2.csv": b'id,at,seen\n"z",2,8\n'},
    )
    launch(
        make_csv_job_row("by_at", "a"),
        make_csv_job_row("by_seen", "a", cursor="seen"),
        multi_line=True,
    )
    expected = [
        ("by_at", "x\ny", 1),
        ("by_at", "z", 2),
        ("by_seen", "x\ny", 7),
        ("by_seen", "z", 8),
    ]
    assert delivered(place) == expected
