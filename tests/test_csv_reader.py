"""Tests for reading synthetic CSV files across many splits, checked against a line-by-line Python parser."""

import gzip
import random
import re
from collections import Counter

import pytest

from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import InvalidCursorError, SettingsError, Source, extraction
from tidemark.sources.csv_reader import CsvReader
from tidemark.storage.locations import FileSet

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",]*)'
SOUND = re.compile(rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*")
OPEN = re.compile(rf'(?:{FIELD_PATTERN},)*"(?:[^"]|"")*+')

# Well-formed lines, lines that open, continue, close, or close and reopen a quoted field, and lines
# that are malformed whether or not they start inside quotes.
LINES = [
    "a,é",
    '"a""b",c',
    "",
    '""',
    'a,"b',
    'b","c',
    'b",c',
    '"',
    '",',
    'a,"',
    'a"b',
    '"a"b"',
]


def reference_read_records(content, max_record_bytes):
    """Yield each record's text and whether it is well-formed."""
    lines, start = content.split("\n"), 0
    while start < len(lines):
        end = start
        while OPEN.fullmatch(
            record := "\n".join(lines[start : end + 1]).removesuffix("\r")
        ):
            end += 1
            if (
                end == len(lines)
                or len("\n".join(lines[start:end]).encode()) + 1 > max_record_bytes
            ):
                break
        if not SOUND.fullmatch(record):
            end = start
            record = lines[start].removesuffix("\r")
        if record:
            yield record, bool(SOUND.fullmatch(record))
        start = end + 1


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "211")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("longest", [12, 10**6])
def test_both_read_methods_match_reference_record_boundaries(
    spark, place, tmp_path, small_splits, any_plan, longest
):
    rng = random.Random(longest)
    reader = CsvReader(multi_line=True, longest_record=longest)
    contents = {
        "lf.csv": "\n".join(rng.choices(LINES, k=300)),
        "crlf.csv": "\r\n".join(rng.choices(LINES, k=150)) + "\r\n",
        "flips.csv": '"\n' * 301,
        "long.csv": 'a,"' + "no quote in any of these splits\n" * 40 + '",z\n',
        "packed.csv.gz": "\n".join(rng.choices(LINES, k=100)),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(
            (gzip.compress if name.endswith(".gz") else bytes)(content.encode())
        )
    expected = Counter(
        record
        for content in contents.values()
        for record in reference_read_records(content, longest)
    )
    file_listing = [
        (i, (place / name).path, (tmp_path / name).stat().st_size)
        for i, name in enumerate(contents)
    ]
    for records_df in (
        reader.records(FileSet(spark, place.path)),
        reader.listed_records(
            create_df(
                spark, file_listing, "file_id long, file_path string, length long"
            )
        ),
    ):
        assert (
            collect_multiset(records_df.selectExpr("line_text", "fields IS NOT NULL"))
            == expected
        )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("typed", [False, True])
def test_unclosed_quote_in_wide_crlf_file_drops_no_valid_rows(
    spark, tmp_path, multi_line, typed
):
    columns = ["timestamp", *(f"c{i}" for i in range(38)), "id"]
    lines = [f"{i}{',' * 39}person {i}" for i in range(100)]
    lines.insert(3, '500,"never closed')
    (tmp_path / "in.csv").write_bytes(
        "\r\n".join(["\ufeff" + ",".join(columns), *lines, ""]).encode()
    )
    schema = ", ".join(
        f"{name} {'long' if name == 'timestamp' else 'string'}" for name in columns
    )
    options = {
        "path": str(tmp_path / "in.csv"),
        "header": True,
        "multi_line": multi_line,
    }
    source = Source("csv", options, schema if typed else None)
    paths = {"output": str(tmp_path / "out"), "ledger": str(tmp_path / "ledger")}
    with pytest.raises(InvalidCursorError):
        extraction(spark, source, "a", "timestamp", 1000, **paths).launch()

    job = extraction(
        spark, source, "a", "timestamp", 1000, on_invalid="report", **paths
    )
    report = job.launch()
    assert (report.rows_in, report.rows_invalid, report.new_offset) == (100, 1, 99)
    assert set(collect_tuples(job.delivered(), "timestamp", "id")) == {
        (i, f"person {i}") for i in range(100)
    }
    assert collect_tuples(source.broken_records(spark), "line_text", "reason") == [
        (lines[3], "bad_quoting")
    ]


def test_typed_read_preserves_line_breaks_and_reports_schema_mismatches(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_bytes(b'1|"a|\r\nb"\r\n2|""\n3|\nx|y\n4\n5|a,b')
    source = Source(
        "csv",
        {"path": str(tmp_path), "multi_line": True, "sep": "|"},
        "id int, name string",
    )
    assert collect_multiset(source.load(spark).dropna(subset="id")) == Counter(
        [(1, "a|\r\nb"), (2, ""), (3, None), (5, "a,b")]
    )
    assert set(collect_tuples(source.broken_records(spark), "line_text", "reason")) == {
        ("x|y", "bad_value"),
        ("4", "bad_value"),
    }


@pytest.mark.parametrize(
    "options", [{"sep": '"'}, {"sep": ";;"}, {"header": "yes"}, {"multiLine": True}]
)
def test_rejects_options_that_would_silently_change_record_parsing(options):
    with pytest.raises(SettingsError):
        Source("csv", {"path": "somewhere", **options}, "id int")
