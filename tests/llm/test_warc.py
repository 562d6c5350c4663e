"""Test WARC archives by round trip and by parsing raw bytes without the library. All pages are synthetic."""

import hashlib
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import Location
from tidemark.llm import warc

CAPTURED_AT = datetime(2024, 1, 2, tzinfo=UTC)


def round_trip_archive(spark, rows, output_dir, **config_kwargs):
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    warc.write_archives(
        pages_df.coalesce(2),
        output_dir,
        CAPTURED_AT,
        warc.ArchiveConfig(**config_kwargs),
    )
    return warc.read_archives(output_dir)


def generate_pages(count):
    rng = random.Random(7)
    boilerplate = generate_text(rng, 150)
    return [
        (
            page_id,
            f"http://example.com/{page_id}",
            f"<html>{boilerplate}{generate_text(rng, 30)}",
        )
        for page_id in range(count)
    ]


def test_payloads_round_trip_and_duplicates_become_revisit_records(
    spark, any_plan, place
):
    edge_cases = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\0" * 9,
        "long" * 500_000,
    ]
    rows = [
        (-i, [None, "http://é x\r\n/"][i % 2], html)
        for i, html in enumerate(edge_cases, 1)
    ]
    rows += [
        *generate_pages(40),
        *((100 + i, "http://example.com/", "hot " * 30) for i in range(30)),
    ]
    rows += [rows[4], rows[5], (None, None, "é" * 50)]
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "").encode() == payload and other_id is not None
        )
        refers_to = (
            canonical_id
            if len(payload) >= 100 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        ] += 1
    assert (
        collect_multiset(
            warc.list_payloads(
                round_trip_archive(spark, rows, place / "pages", archive_bytes=4000)
            )
        )
        == expected
    )
    assert len((place / "pages").names()) > 2


def test_record_is_readable_with_only_its_offset_and_the_header_dictionary(
    spark, place, tmp_path
):
    rows = generate_pages(300)
    records = collect_tuples(
        round_trip_archive(spark, rows, place / "pages"), "page_id", "archive", "offset"
    )
    for page_id, path, offset in records[::25]:
        content = (tmp_path / "pages" / path.rpartition("/")[2]).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        assert path.endswith(".warc.zst") and magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        record = decompressor.decompress(content[offset:])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{rows[page_id][2]}\r\n\r\n".encode()
        )
        assert (
            len(content) - offset - len(decompressor.unused_data)
            < len(zstandard.compress(record)) / 2
        )


@pytest.mark.parametrize("count", [0, 1])
def test_skips_dictionary_when_there_are_too_few_records(spark, place, caplog, count):
    assert (
        warc.list_payloads(
            round_trip_archive(spark, generate_pages(count), place / "pages")
        ).count()
        == count
    )
    assert "no dictionary" in caplog.text


def test_large_pages_use_a_dictionary_and_driver_moves_only_the_directory(
    spark, place, tmp_path, monkeypatch
):
    move_calls = []
    original_move_to = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda self, target: move_calls.append(original_move_to(self, target)),
    )
    rng = random.Random(8)
    rows = [
        (page_id, url, html + generate_text(rng, 12_000))
        for page_id, url, html in generate_pages(60)
    ]
    assert (
        round_trip_archive(spark, rows, place / "pages", archive_bytes=200_000).count()
        == 60
    )
    magic_bytes = [
        path.read_bytes()[:4] for path in (tmp_path / "pages").glob("*.warc.zst")
    ]
    assert (
        len(magic_bytes) > 4
        and set(magic_bytes) == {struct.pack("<I", 0x184D2A5D)}
        and len(move_calls) == 1
    )


def test_raises_on_existing_output_directory_and_truncated_archive(
    spark, place, tmp_path
):
    round_trip_archive(spark, generate_pages(1), place / "pages")
    with pytest.raises(FileExistsError):
        round_trip_archive(spark, generate_pages(1), place / "pages")
    [archive_path] = (tmp_path / "pages").glob("*.zst")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / archive_path.name).write_bytes(archive_path.read_bytes()[:-40])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(place / "cut").collect()
