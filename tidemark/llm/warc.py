"""Read and write `.warc.zst` web archives: WARC 1.1 records, with one Zstandard frame per record.

An archive starts with a skippable frame containing the compression dictionary. Any record can be read
using only its offset and that frame, with a compression ratio close to that of a single stream.
"""

from __future__ import annotations

import logging
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.tasks import map_rows, map_stream
from tidemark.operators.joins import lookup_join
from tidemark.storage.locations import Draft, Location
from tidemark.storage.manifests import flat_map_rows, tasks_can_open
from tidemark.storage.scratch import store
from tidemark.storage.task_files import get_file_info, resolve

log = logging.getLogger(__name__)

SUFFIX = ".warc.zst"

# Defined by the WARC and Zstandard specifications.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_ZSTANDARD_MAGIC = b"\x28\xb5\x2f\xfd"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "stated_digest string, payload binary, archive string, offset long"
)
_READ_CHUNK_BYTES = 16 * 1024
_SAMPLE_CHUNK_BYTES = 16 * 1024

# File extension added by Spark's text writer.
_SPARK_OUTPUT_SUFFIX = ".txt"


@dataclass(frozen=True)
class ArchiveConfig:
    """Writer settings. Each task buffers an archive in memory and rolls over once it reaches `archive_bytes`.

    The dictionary is trained on at most `sample_records` records of any size. Large payloads are
    sampled as three 16 KiB chunks: the start, the end and one from in between.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 32 * 1024 * 1024
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 1000
    level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: Location,
    captured_at: datetime,
    config: ArchiveConfig = ArchiveConfig(),
) -> bytes | None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to archives in a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest page id is written as a `response`
    and the others as `revisit` records. Rows with a null id, and duplicates of a response's row, are written
    as responses. Null html becomes an empty payload, a null url becomes `about:blank`, and invalid URI
    characters are percent-encoded. Empty input writes no archives, page size is unlimited, and other
    columns are ignored.

    Returns the compression dictionary. With too few records to train one, logs a warning, writes the
    archives without it and returns None. The directory is committed atomically. If tasks cannot rename
    files, the archives keep the `.txt` extension.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    digests = store(
        payloads.select("page_id", "digest", octet_length("payload").alias("bytes"))
    )
    dedup_candidates = digests.rows.where(col("bytes") >= config.min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    duplicate_digests = store(
        digest_groups.where(col("first") != col("last")).drop("last")
    )
    with_first_id = lookup_join(payloads, duplicate_digests, ["digest"], "left")
    original_page_id = when(col("page_id") != col("first"), col("first"))
    records = with_first_id.select(
        "page_id",
        "url",
        "digest",
        original_page_id,
        when(original_page_id.isNull(), col("payload")),
    )
    dictionary = _train_dictionary(payloads, digests.count, warc_date, config)

    def archive_partition(rows):
        for archive in _build_archives(
            (_serialise_record(*row, warc_date) for row in rows), dictionary, config
        ):
            yield (archive,)

    archives = map_stream(
        records, archive_partition, "archive binary", rows_per_batch=1
    )
    # Spark's text writer passes bytes through unchanged, supports any file system and is retry-safe. It
    # always appends a line separator, so use an empty skippable frame as the separator.
    line_sep = struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, 0).decode("ascii")
    with Draft(output_dir.parent) as staging_dir:
        writer = archives.select(col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(staging_dir.path, compression="none", lineSep=line_sep)
        if tasks_can_open(staging_dir):
            archive_paths = _load_archive_files(staging_dir).select("path")
            flat_map_rows(
                archive_paths, [], _rename_archive, "path string"
            ).write.format("noop").mode("overwrite").save()
        staging_dir.move_to(output_dir)
    return dictionary


def read_archives(archive_dir: Location) -> DataFrame:
    """Read the response and revisit records in `archive_dir`, including each one's `archive` and `offset`.

    A revisit has a null `payload`, and its `refers_to_record` is the `record_id` of the original response.
    A corrupt archive fails the read. Each task holds one archive in memory at a time.
    """
    return map_rows(
        _load_archive_files(archive_dir).select("path", "content"),
        _read_archive,
        _RECORD_SCHEMA,
    )


def list_payloads(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each record.

    Size and SHA-256 are computed from the payload as read. A revisit inherits both from its response,
    whose page id is given in `refers_to`.
    """
    payload_columns = [
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    metadata = store(
        records.select(
            "page_id", "record_type", "record_id", "refers_to_record", *payload_columns
        )
    ).rows
    responses = metadata.where(col("record_type") == "response")
    revisits = metadata.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to_record"
    )
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    referenced_targets = targets.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved_revisits = lookup_join(
        revisits, store(referenced_targets.distinct()), ["refers_to_record"], "left"
    )
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _load_archive_files(archive_dir: Location) -> DataFrame:
    return archive_dir.spark.read.load(
        archive_dir.path,
        "binaryFile",
        pathGlobFilter=f"{{*{SUFFIX},part-*{_SPARK_OUTPUT_SUFFIX}}}",
    )


def _rename_archive(path: str) -> list:
    """Change an archive's extension to `.warc.zst`, unless an earlier task attempt already did."""
    if get_file_info(path).is_file:
        fs, fs_path = resolve(path)
        fs.move(fs_path, fs_path.removesuffix(_SPARK_OUTPUT_SUFFIX) + SUFFIX)
    return []


def _train_dictionary(
    payloads: DataFrame, row_count: int, warc_date: str, config: ArchiveConfig
) -> bytes | None:
    row_hash = xxhash64("page_id", "digest")
    excess_bytes = octet_length("payload") - 3 * _SAMPLE_CHUNK_BYTES
    chunk_starts = (
        lit(1),
        (_SAMPLE_CHUNK_BYTES + 1 + pmod(row_hash, excess_bytes)).cast("int"),
        lit(-_SAMPLE_CHUNK_BYTES),
    )
    chunks = concat(
        *(
            substring("payload", start, lit(_SAMPLE_CHUNK_BYTES))
            for start in chunk_starts
        )
    )
    # Fall back to the digest, since null ids would all hash to the same value.
    sampling_key = coalesce(col("page_id"), xxhash64("digest"))
    sample_df = payloads.where(
        pmod(xxhash64(sampling_key), lit(max(1, row_count // config.sample_records)))
        == 0
    )
    sample_df = sample_df.withColumn(
        "payload", when(excess_bytes > 0, chunks).otherwise(col("payload"))
    )
    samples = [
        _serialise_record(page_id, url, digest, None, payload, warc_date)
        for page_id, url, payload, digest in sample_df.orderBy(row_hash)
        .limit(config.sample_records)
        .collect()
    ]
    try:
        return zstandard.train_dictionary(
            config.dictionary_bytes, samples, k=256, d=8, level=config.level
        ).as_bytes()
    except zstandard.ZstdError as error:
        log.warning(
            "the archives get no dictionary, as %d records gave none: %s",
            len(samples),
            error,
        )
        return None


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _serialise_record(
    page_id: int | None,
    url: str | None,
    digest: bytes,
    original_page_id: int | None,
    payload: bytes | None,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if original_page_id is None:
        block += b"\r\nContent-Length: %d" % len(payload) + _BLANK_LINE + payload
    else:
        block += _BLANK_LINE
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_page_id, digest),
        }
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _build_archives(
    records: Iterator[bytes], dictionary: bytes | None, config: ArchiveConfig
) -> Iterator[bytes]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=config.level, dict_data=compression_dict, write_checksum=True
    )
    dict_frame = b""
    if dictionary:
        dict_bytes = zstandard.ZstdCompressor(
            level=config.level, write_checksum=True
        ).compress(dictionary)
        dict_frame = (
            struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes
        )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= config.archive_bytes:
            yield dict_frame + frames
            frames = bytearray()
    if frames:
        yield dict_frame + frames


def _read_archive(path: str, content: bytes) -> Iterator[tuple]:
    for offset, record in _iter_frames(memoryview(content)):
        header, _, body = record.partition(_BLANK_LINE)
        parsed_lines = (
            line.partition(":") for line in header.decode().split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in parsed_lines}
        record_type = fields["warc-type"]
        digest = fields.get("warc-payload-digest")
        if record_type not in ("response", "revisit"):
            continue
        payload = (
            body[: int(fields["content-length"])].partition(_BLANK_LINE)[2]
            if record_type == "response"
            else None
        )
        page_id = int(fields["page-id"]) if "page-id" in fields else None
        record_ids = fields["warc-record-id"], fields.get("warc-refers-to")
        yield page_id, fields.get(
            "warc-target-uri"
        ), record_type, *record_ids, digest, payload, path, offset


def _iter_frames(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(content):
        magic, length = struct.unpack_from(_FRAME_HEADER, content, position)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            position += struct.calcsize(_FRAME_HEADER) + length
            if magic == _DICTIONARY_MAGIC:
                dict_bytes = bytes(content[position - length : position])
                dict_bytes = (
                    zstandard.decompress(dict_bytes)
                    if dict_bytes.startswith(_ZSTANDARD_MAGIC)
                    else dict_bytes
                )
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(dict_bytes)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        chunks = []
        frame_offset = position
        while not frame_decoder.eof:
            if not (
                compressed_chunk := content[position : position + _READ_CHUNK_BYTES]
            ):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame_decoder.decompress(compressed_chunk))
            position += len(compressed_chunk)
        position -= len(frame_decoder.unused_data)
        yield frame_offset, b"".join(chunks)
