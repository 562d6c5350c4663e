"""Character-level kernels of the edit join, vectorised over Arrow batches.

Spark interprets per-character loops, which makes them many times slower than the same work on arrays.
All grouping and joining remains in `edit_join`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8

from tidemark.llm.edit_arrays import PackedLines, match_earlier
from tidemark.llm.edit_join import (
    LINE_METADATA_COLUMNS,
    PARITY_WORDS,
    Kernels,
    union_with_roles,
)
from tidemark.llm.packs import unpack_column
from tidemark.llm.segments import EditTolerance
from tidemark.llm.sieve import might_contain, sieve_in_tasks
from tidemark.llm.tasks import slice_batches
from tidemark.llm.word_grams import ngram_keys
from tidemark.storage.scratch import Materialized, ScratchScope

# Small enough for the arrays derived from a batch to fit in the CPU cache.
_MAX_BATCH_BYTES = 128 * 1024


def _find_shared_keys(
    lines: Materialized, tolerance: EditTolerance, steps: ScratchScope
) -> DataFrame:
    metadata_ddl = lines.rows.select(*LINE_METADATA_COLUMNS).schema.toDDL()

    def length_bucket_keys(
        batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray, offset: int
    ) -> np.ndarray:
        buckets = np.floor(
            np.log(batch["length"].to_numpy()) * tolerance.chars_per_edit
        ).astype(np.int64)
        return ngram_keys(buckets[rows] + offset, keys)

    def build_key_batch(
        batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray
    ) -> pa.RecordBatch:
        # Deduplicate per line: a highly repetitive line has only a few distinct keys.
        is_first = ~pd.Index(ngram_keys(rows, keys)).duplicated()
        return (
            batch.select(LINE_METADATA_COLUMNS)
            .take(rows[is_first])
            .append_column("key", pa.array(keys[is_first]))
        )

    def pack_segment_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, keys = PackedLines(batch["line"]).segments(tolerance)
        offsets = (rows.searchsorted(np.arange(len(batch) + 1)) * keys.itemsize).astype(
            np.int32
        )
        packed_keys = pa.Array.from_buffers(
            pa.binary(), len(batch), [None, *map(pa.py_buffer, (offsets, keys))]
        )
        yield batch.select(LINE_METADATA_COLUMNS).append_column("keys", packed_keys)

    def filter_probe_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, keys, is_own in PackedLines(batch["line"]).probes(tolerance):
            hits = might_contain(segment_filter.value, keys)
            # A line's own segments always pass the Bloom filter. Keep them only if another line also owns them.
            hits[is_own] = might_contain(
                segment_filter.value, keys[is_own], marked=True
            )
            yield build_key_batch(
                batch, rows[hits], length_bucket_keys(batch, rows[hits], keys[hits], 0)
            )

    def filter_segment_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        segment_keys = unpack_column(batch, "keys")
        rows = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["keys"]).to_numpy() // segment_keys.itemsize,
        )
        for offset in (-1, 0, 1):
            keys = length_bucket_keys(batch, rows, segment_keys, offset)
            hits = might_contain(probe_filter.value, keys)
            yield build_key_batch(batch, rows[hits], keys[hits])

    with ScratchScope(lines.rows.sparkSession) as temp_scope:
        indexed = _map_in_batches(
            lines.rows, "line", pack_segment_keys, f"{metadata_ddl}, keys binary"
        )
        indexed = temp_scope.store(
            indexed, keys=F.sum(tolerance.edits(col("length")) + 1)
        )
        with sieve_in_tasks(
            indexed.rows.select("keys"), indexed.measures["keys"] or 0, temp_scope
        ) as segment_filter:
            holders = steps.store(
                _map_in_batches(
                    lines.rows, "line", filter_probe_keys, f"{metadata_ddl}, key long"
                )
            )
        with sieve_in_tasks(
            holders.rows.select("key"), holders.count, temp_scope
        ) as probe_filter:
            owners = steps.store(
                _map_in_batches(
                    indexed.rows,
                    "keys",
                    filter_segment_keys,
                    f"{metadata_ddl}, key long",
                )
            )
    return union_with_roles(owners.rows, holders.rows)


def _match_tiles(tiles: DataFrame, tolerance: EditTolerance) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(slice_batches(batches)):
            tile_ids = batch["tile"].to_numpy()
            is_owner = batch["owns"].to_numpy(zero_copy_only=False)
            has_match = match_earlier(
                batch["line"], tile_ids, is_owner, tolerance, PARITY_WORDS
            )
            yield batch.select(LINE_METADATA_COLUMNS).filter(has_match)

    # Owners sort first on ties, since a holder at the same position is not an earlier line.
    sorted_tiles = tiles.sortWithinPartitions("tile", "doc_id", "line_no", desc("owns"))
    return sorted_tiles.mapInArrow(
        match_partition, tiles.select(*LINE_METADATA_COLUMNS).schema.toDDL()
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by `tile`."""
    pending = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        if last_tile_start := tile_ids.searchsorted(tile_ids[-1]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        elif pending and pending[-1]["tile"][0] != batch["tile"][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _map_in_batches(
    df: DataFrame,
    size_column: str,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to `df` in small Arrow batches, sized by the number of bytes in `size_column`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunk_ids = (
                np.cumsum(pc.binary_length(batch[size_column]).to_numpy())
                // _MAX_BATCH_BYTES
            )
            bounds = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
            yield pa.concat_batches(
                [
                    out
                    for start, end in zip(bounds, bounds[1:])
                    for out in func(batch[start:end])
                ]
            )

    return df.mapInArrow(map_partition, schema)


def _store_lines(
    lines: DataFrame, _tolerance: EditTolerance, steps: ScratchScope
) -> Materialized:
    return steps.store(lines.withColumn("line", make_valid_utf8("line")))


NUMPY_KERNELS = Kernels(
    _store_lines, _find_shared_keys, lambda texts: texts, _match_tiles
)
