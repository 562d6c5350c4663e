"""Real files through the readers, the front door and the command line. All people are made up."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import (
    ChunkFolders,
    InvalidCursorError,
    Ledger,
    SettingsError,
    Source,
    cli,
    extract,
)
from tidemark.operators.validation import validate_cursors
from tidemark.plans.landed import landed_files_job
from tidemark.sources import csv_files
from tidemark.sources.text_files import read_lines
from tidemark.storage.formats import PARQUET

LINES_SCHEMA = "file_id int, line_no int, line_text string"
PEOPLE_CSV = 'id,first_name,last_name,timestamp\n3,Cy,"O\'Neil, Jr",30\n1,Ann,,10\n2,Bea, Lee ,20\n'


def test_lines_are_numbered_across_the_splits_of_a_file(spark, tmp_path, any_plan):
    for name, size in [("large", 3000), ("small", 2)]:
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, size + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = collect_tuples(read_lines(spark, str(tmp_path)), "line_no", "line_text")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3002
    assert all(str(line_no) == text for line_no, text in lines)


def test_a_scan_guesses_nothing_and_a_broken_line_harms_no_other(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'a,b\n007,"x ""y"""\n"open,1\n\n \na,b\nNULL,"",extra\n'
    )
    (tmp_path / "two.csv").write_text("\n#,\\\n")
    data = {
        ("007", 'x "y"'): 1,
        (" ", None): 1,
        ("a", "b"): 1,
        ("NULL", None): 1,
        ("#", "\\"): 1,
    }
    assert (
        collect_multiset(
            csv_files.scan_csv(spark, str(tmp_path), header=True), "a", "b"
        )
        == data
    )
    assert collect_multiset(csv_files.scan_csv(spark, str(tmp_path)), "_c0", "_c1") == {
        **data,
        ("a", "b"): 2,
    }


def test_rejected_lines_keep_their_text_and_reason(spark, place):
    texts = ["id,a,b,ts", "1,a,b,5", '1,"a', "1,a", "1,a,b,x"]
    lines = create_df(spark, [(1, *line) for line in enumerate(texts, 1)], LINES_SCHEMA)
    files = create_df(spark, [(1, "true")], "file_id int, header_option string")
    csv_files.parse_and_quarantine(lines, files, place / "out")
    assert collect_tuples(PARQUET.read([place / "out" / "accepted"]), "id", "ts") == [
        ("1", 5)
    ]
    assert set(
        collect_tuples(
            PARQUET.read([place / "out" / "quarantine"]), "line_text", "reason"
        )
    ) == {
        ('1,"a', "bad_quoting"),
        ("1,a", "too_few_fields"),
        ("1,a,b,x", "bad_cursor"),
    }


def test_binding_by_header_reports_what_it_leaves_out(spark):
    texts = {1: ["TS,id", "5,a", "x,b", '"'], 2: ['"ts', "5"], 3: ["5"]}
    lines = create_df(
        spark,
        [(file, *line) for file, own in texts.items() for line in enumerate(own, 1)],
        LINES_SCHEMA,
    )
    files = create_df(
        spark,
        [(1, "true"), (2, "true"), (3, None), (4, "true")],
        "file_id int, header_option string",
    )
    bound = csv_files.parse_by_header(
        lines, files, {"id": "id", "cursor": "ts"}, "cursor"
    )
    assert collect_tuples(bound.where("reason IS NULL"), "id", "cursor") == [("a", 5)]
    assert set(collect_tuples(csv_files.left_out(bound, lines, files))) == {
        (1, 3, "bad_cursor"),
        (1, 4, "bad_quoting"),
        (2, 2, "no_header"),
        (3, 1, "no_header"),
        *((file, None, "no_header") for file in (2, 3, 4)),
    }


def test_strict_validation_publishes_nothing(spark, place):
    rows = create_df(spark, [("1",), (" 2",)], "text string")
    with pytest.raises(InvalidCursorError):
        validate_cursors(rows, "text", "ts", place / "out", strict=True)
    assert place.names() == []
    validate_cursors(rows, "text", "ts", place / "out")
    assert collect_tuples(PARQUET.read([place / "out" / "quarantine"])) == [
        (" 2", None, "not_integer")
    ]


@pytest.mark.parametrize(
    ("source_type", "options", "message"),
    [
        ("CSV", {"path": "somewhere"}, "'CSV' is not supported"),
        ("xml", {"path": "somewhere"}, "'xml' is not supported"),
        ("csv", {}, "needs the option 'path'"),
        ("parquet", {"path": ""}, "needs the option 'path'"),
        (
            "mysql",
            {"url": "jdbc:mysql://example.invalid/db"},
            "needs the option 'table'",
        ),
    ],
)
def test_unusable_sources_are_refused_by_name(source_type, options, message):
    with pytest.raises(SettingsError, match=message):
        Source(source_type, options)


def test_extract_binds_by_position_and_writes_csv_with_a_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text(PEOPLE_CSV + '4,"broken,x,40\n')
    names = ["id", "firstName", "lastName", "timestamp"]
    source = Source(
        "csv", {"path": str(tmp_path / "in.csv"), "header": True}, columns=names
    )
    settings = {
        "output": str(tmp_path / "out"),
        "ledger": str(tmp_path / "ledger"),
        "on_invalid": "report",
    }
    with pytest.raises(SettingsError, match="chunk size"):
        extract(spark, source, "job123", "timestamp", **settings)
    report = extract(spark, source, "job123", "timestamp", 2, **settings)
    assert (report.rows_in, report.rows_invalid, report.folder) == (2, 1, "job123_20")
    [written] = (tmp_path / "out" / "job123_20").glob("*.csv")
    assert (
        written.read_text()
        == "id,firstName,lastName,timestamp\n1,Ann,,10\n2,Bea, Lee ,20\n"
    )


def only_ids(rows):
    return rows.select("id")


def test_the_command_line_launches_moves_and_drains(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(PEOPLE_CSV)
    (tmp_path / "job.toml").write_text(f"""
        job_id = "people"
        cursor = "timestamp"
        output = "{tmp_path}/out"
        ledger = "{tmp_path}/ledger"
        output_format = "parquet"
        transform = "{__name__}:only_ids"
        source = {{ type = "csv", options = {{ path = "{tmp_path}/in.csv", header = true }} }}
    """)

    def run(*arguments):
        assert cli.main([str(tmp_path / "job.toml"), *arguments]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    for bad in (
        ["launch"],
        ["launch", "--chunk-size", "x"],
        ["launch", "--chunk-size", "0"],
    ):
        with pytest.raises(SystemExit, match="2"):
            run(*bad)
    assert run("position") == [None]
    assert run("launch", "--chunk-size", "2")[0]["folder"] == "people_20"
    assert run("move", "10") == [{"offset": 10, "key": []}]
    assert [line["folder"] for line in run("drain", "--chunk-size", "5")] == [
        "people_30",
        None,
    ]
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/out/people_30")) == {
        ("2",): 1,
        ("3",): 1,
    }


def test_a_launch_opens_only_its_own_landed_files(spark, place):
    (place / "landing" / "a b+%.csv").write_text("id\n\nfirst\n")
    (place / "landing" / "empty.csv").write_text("")
    listed = [
        (7, "a b+%.csv", "true", 1),
        (8, "empty.csv", None, 1),
        (5, "later.csv", None, 2),
    ]
    catalog = create_df(
        spark, listed, "file_id bigint, file_name string, header_option string, day int"
    )
    catalog = catalog.withColumn(
        "landed_at", lit(datetime(2024, 1, 1).date()) + col("day")
    )
    job = landed_files_job(
        "files",
        lambda: catalog,
        place / "landing",
        2,
        ChunkFolders(place / "out"),
        Ledger(place / "ledger"),
    )
    job.launch()
    (place / "landing" / "later.csv").write_text("second\n")
    job.drain()
    assert set(collect_tuples(job.delivered().drop("folder"))) == {
        (1, 7, 3, "first"),
        (2, 5, 1, "second"),
    }
