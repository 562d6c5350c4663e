"""Count and locate lines using content-defined chunking, reusing line offsets across identical chunks.

A rolling hash over the last few bytes selects the chunk boundaries, so a passage is split the same
way wherever it appears. Line offsets for the most frequent chunks in the corpus are computed once
and kept in a size-bounded cache. A cache entry is used only if its content matches the chunk exactly.

See Xia et al., "FastCDC: a fast and efficient content-defined chunking approach".
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidemark.functions.columns import count_rows
from tidemark.llm.tasks import map_rows, map_stream

# The 16-bit hash shifts by one bit per byte, so it depends on the last 16 bytes.
_HASH_WINDOW = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_BYTES_PER_STEP = 1024 * 1024
_DIGESTS_PER_BATCH = 16_384

# Maps a chunk's digest to its content and the offset just after each newline.
ChunkCache = Mapping[int, tuple[bytes, list[int]]]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk and cache size settings. They affect only performance, not line counts or offsets.

    Chunks are `shortest` to `longest` bytes long, with a candidate boundary every `spacing` bytes on
    average. The cache holds at most `memo_bytes` of content.
    """

    shortest: int = 64
    spacing: int = 256
    longest: int = 1024
    memo_bytes: int = 32 * 1024 * 1024

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.spacing <= 2**_HASH_WINDOW
        ):
            raise ValueError(
                "a chunk has a byte at least, and cuts are 1 to 65,536 bytes apart"
            )

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Yield the chunks of `text` in order."""
        start = 0
        for boundary in (*self._offers(text), len(text)):
            while boundary - start > self.longest:
                yield text[start : start + self.longest]
                start += self.longest
            if boundary - start >= self.shortest or start < boundary == len(text):
                yield text[start:boundary]
                start = boundary

    def _offers(self, text: bytes) -> Iterator[int]:
        """Yield candidate boundaries: the offsets where the rolling hash is below the threshold.

        The hash is vectorized as four shift-and-add passes over the array.
        """
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(text), _BYTES_PER_STEP):
            overlap = min(start, _HASH_WINDOW)
            hashes = _GEAR_TABLE.take(data[start - overlap : start + _BYTES_PER_STEP])
            for shift in (1, 2, 4, 8):
                hashes[shift:] += hashes[:-shift] << shift
            yield from (
                np.flatnonzero(hashes[overlap:] < 2**_HASH_WINDOW // self.spacing)
                + start
                + 1
            ).tolist()


class ChunkedText:
    """A line index built from a text's chunks. A line ends after a newline or at the end of the text."""

    def __init__(self, text: bytes, config: ChunkingConfig, cache: ChunkCache):
        self.memo_hits = 0
        self._ends = []
        self._starts = [0]
        for chunk in config.chunks(text):
            cached_content, cached_ends = cache.get(hash_chunk(chunk), (None, None))
            is_cache_hit = cached_content == chunk
            self.memo_hits += is_cache_hit
            self._ends.append(cached_ends if is_cache_hit else find_line_ends(chunk))
            self._starts.append(self._starts[-1] + len(chunk))
        self._lines_before = [0, *accumulate(map(len, self._ends))]
        newline_count = self._lines_before[-1]
        self.chunks = len(self._ends)
        self.lines = newline_count + (self.offset_after(newline_count) < len(text))

    def offset_after(self, num_lines: int) -> int:
        """Return the byte offset just after the first `num_lines` lines."""
        if num_lines > self._lines_before[-1]:
            return self._starts[-1]
        index = bisect_left(self._lines_before, num_lines) - 1
        return (
            num_lines
            and self._starts[index]
            + self._ends[index][num_lines - self._lines_before[index] - 1]
        )


def hash_chunk(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> 1


def find_line_ends(chunk: bytes) -> list[int]:
    """Return the offset just after each newline in `chunk`.

    The newline byte never occurs inside another UTF-8 character, so a chunk may start at any byte.
    """
    return list(accumulate(len(line) + 1 for line in chunk.split(b"\n")[:-1]))


def build_chunk_cache(docs: DataFrame, config: ChunkingConfig) -> ChunkCache:
    """Build a cache of repeated chunks in the `text` column, preferring those that save the most bytes.

    The first pass counts all chunks by digest. The second fetches each selected chunk, once per task.
    """
    texts = docs.select(col("text").cast("binary")).dropna()

    def emit_digests_and_sizes(rows):
        return (
            (hash_chunk(chunk), len(chunk))
            for (text,) in rows
            for chunk in config.chunks(text)
        )

    digests = map_stream(
        texts, emit_digests_and_sizes, "digest long, size int", _DIGESTS_PER_BATCH
    )
    savings = digests.groupBy("digest").agg(
        ((count_rows() - 1) * F.max("size")).alias("saved")
    )
    ranked_digests = (
        savings.where(col("saved") > 0)
        .orderBy(desc("saved"), "digest")
        .select("digest")
    )
    selected_digests = {
        digest for (digest,) in ranked_digests.take(config.memo_bytes // config.longest)
    }
    if not selected_digests:
        return {}

    def emit_selected_chunks(rows):
        remaining = set(selected_digests)
        for (text,) in rows:
            for chunk in config.chunks(text):
                if (digest := hash_chunk(chunk)) in remaining:
                    remaining.remove(digest)
                    yield digest, chunk

    cache_entries = map_rows(
        map_stream(texts, emit_selected_chunks, "digest long, content binary")
        .groupBy("digest")
        .agg(F.min("content")),
        lambda digest, content: [(digest, content, find_line_ends(content))],
        "digest long, content binary, ends array<int>",
    )
    return {
        digest: (bytes(content), line_ends)
        for digest, content, line_ends in cache_entries.collect()
    }
