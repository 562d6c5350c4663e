"""Test fill-in-the-middle against a line-slicing reference, plus the underlying chunking and chunk cache."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import collect_multiset, collect_tuples
from tidemark.llm import content_chunks
from tidemark.llm.content_chunks import (
    ChunkedText,
    ChunkingConfig,
    hash_chunk,
    build_chunk_cache,
)
from tidemark.llm.infilling import InfillingConfig, fill_in_middle, restore_text

TINY_CHUNKING = ChunkingConfig(shortest=2, spacing=8, longest=24)
RESULT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def split_lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def reference_infill(doc_id, text, config):
    text = text or ""
    doc_key = "" if doc_id is None else doc_id
    lines = split_lines(text)
    digest = hashlib.sha256(f"{config.seed}:{doc_key}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= config.percent:
        return doc_id, len(lines), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (lines[:middle_start], lines[middle_start:middle_end], lines[middle_end:]),
    )
    if draws[3] % 100 < config.spm_percent:
        return (
            doc_id,
            len(lines),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(lines),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.text("ab\n\ré🌱", max_size=200))
def test_chunk_summaries_produce_correct_line_offsets(text):
    assert b"".join(TINY_CHUNKING.chunks(text.encode())) == text.encode()
    assert all(
        0 < len(chunk) <= TINY_CHUNKING.longest
        for chunk in TINY_CHUNKING.chunks(text.encode())
    )
    chunked = ChunkedText(text.encode(), TINY_CHUNKING, {})
    lines = split_lines(text)
    assert chunked.lines == len(lines)
    for num_lines in range(len(lines) + 1):
        assert chunked.offset_after(num_lines) == len(
            "".join(lines[:num_lines]).encode()
        )


def test_chunk_boundaries_are_shift_resistant(monkeypatch):
    passage = generate_text(random.Random(1), 4000).encode()
    chunks = list(ChunkingConfig().chunks(passage))
    shifted_chunks = list(ChunkingConfig().chunks(b"a few more bytes " + passage))
    assert len(chunks) > 40 and chunks[3:] == shifted_chunks[-len(chunks) + 3 :]
    monkeypatch.setattr(content_chunks, "_BYTES_PER_STEP", 100)
    assert list(ChunkingConfig().chunks(passage)) == chunks


def test_cache_hit_requires_matching_content():
    text = b"a\nb\nc"
    single_chunk_config = ChunkingConfig(shortest=99, longest=99)
    hash_collision = ChunkedText(
        text, single_chunk_config, {hash_chunk(text): (b"other", [5])}
    )
    assert (hash_collision.lines, hash_collision.memo_hits) == (3, 0)
    # The cached summary is deliberately wrong, to prove that it is used rather than recomputed.
    cache_hit = ChunkedText(text, single_chunk_config, {hash_chunk(text): (text, [5])})
    assert (cache_hit.lines, cache_hit.memo_hits) == (1, 1)


@pytest.mark.parametrize("memo_bytes", [0, 240, 10**6])
def test_output_matches_reference_and_round_trips(spark, memo_bytes):
    rng = random.Random(2)
    config = InfillingConfig(seed=7, percent=80)
    fragments = [generate_text(rng, 12) + "\n" for _ in range(8)] + [
        "\n",
        "\r\n",
        "é🌱",
        "<",
        "P>",
        "<M",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(-20, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "a<S>b\n"),
        (None, "a\nb\n"),
        (4, "long line\n" * 150_000),
        *rows[:5],
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit("extra") for name in ("form", "cuts", "prefix")}
    )
    result_df = fill_in_middle(docs_df, config, ChunkingConfig(2, 8, 24, memo_bytes))
    result_df = result_df.withColumn(
        "restored", restore_text(col("output"), col("form"))
    ).cache()
    assert collect_multiset(result_df, *RESULT_COLUMNS) == Counter(
        reference_infill(*row, config) for row in rows
    )
    assert all(
        restored == (text or "")
        for text, restored in collect_tuples(result_df, "text", "restored")
    )
    assert set(collect_tuples(result_df, "row", "cuts", "prefix")) == {("extra",) * 3}
    assert (result_df.agg(F.sum("memo_hits")).first()[0] > 0) == (memo_bytes > 0)


def test_cache_respects_size_limit_and_stores_only_repeated_chunks(spark):
    rng = random.Random(3)
    shared_text = generate_text(rng, 300)
    docs_df = create_documents_df(
        spark,
        [
            (1, shared_text),
            (2, shared_text),
            (3, " ".join(f"only{i}" for i in range(300))),
        ],
    )
    cache = build_chunk_cache(docs_df, ChunkingConfig(16, 16, 64, memo_bytes=640))
    assert len(cache) == 10 and all(
        content in shared_text.encode() for content, _ in cache.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("mark", ["<S>", "", "<<S>>", "aba", "x<"])
def test_config_rejects_ambiguous_sentinel_tokens(mark):
    with pytest.raises(ValueError, match="marks"):
        InfillingConfig(prefix_mark=mark)
