"""A size-bounded Bloom filter over 64-bit hashes, used to drop unmatched rows before a shuffle.

All bits for a key are in one word, so a lookup reads a single integer. There are no false negatives.
The false positive rate rises beyond about 25 million keys, which slows the exact matching step that
follows but never changes its result. `BloomFilter` builds and filters with built-in Spark functions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
)

from tidemark import tuning
from tidemark.llm.packs import pack_records, unpack_column
from tidemark.storage.scratch import ScratchScope

# Cap each filter at 2 ** 22 words (32 MiB).
_MAX_ADDRESS_BITS = 22
_KEYS_PER_WORD = 3
_WORDS_PER_PAGE = 16
_KEYS_PER_TASK_ROW = 40

# Offsets of the 6-bit fields in a key that select its membership bits and its additional mark bits.
_MEMBER_BIT_OFFSETS = (0, 6, 12, 18)
_MARK_BIT_OFFSETS = (24, 30, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as `pages` of 64-bit words, indexed by the leading `address_bits` of a key."""

    pages: DataFrame
    address_bits: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        at_most: int,
        steps: ScratchScope,
        marked: Column | None = None,
    ) -> BloomFilter:
        """Build a filter over the `key` column, sized for `at_most` keys.

        `marked` is a boolean aggregate over each key's rows that determines whether the key is marked.
        """
        address_bits = _address_bits(at_most)
        page, slot = _word_address(address_bits)
        spark = df.sparkSession
        num_partitions = min(
            tuning.partitions(spark), at_most // tuning.task_rows(spark) + 1
        )
        keys = df.repartition(num_partitions, page).withColumn("page", page)
        bitmask = _bitmask_column(_MEMBER_BIT_OFFSETS)
        if marked is not None:
            keys = keys.groupBy("page", "key").agg(marked.alias("is_marked"))
            bitmask = bitmask.bitwiseOR(
                when(col("is_marked"), _bitmask_column(_MARK_BIT_OFFSETS)).otherwise(0)
            )
        words = [
            bit_or(when(col("slot") == slot_index, col("bits")).otherwise(0))
            for slot_index in range(_WORDS_PER_PAGE)
        ]
        bitmasks_df = keys.select("page", slot.alias("slot"), bitmask.alias("bits"))
        pages = steps.store_summary(
            bitmasks_df.groupBy("page").agg(array(words).alias("words"))
        )
        return cls(pages.rows, address_bits)

    def sift(self, df: DataFrame, needs_mark: Column | None = None) -> DataFrame:
        """Keep rows whose `key` might be in the filter and, where `needs_mark` is true, might be marked."""
        page, slot = _word_address(self.address_bits)

        def has_bits_set(bitmask: Column) -> Column:
            return col("_words")[slot].bitwiseAND(bitmask) == bitmask

        might_match = has_bits_set(_bitmask_column(_MEMBER_BIT_OFFSETS))
        if needs_mark is not None:
            might_match = when(
                might_match,
                has_bits_set(_bitmask_column(_MARK_BIT_OFFSETS)) | ~needs_mark,
            ).otherwise(False)
        pages = broadcast(self.pages.toDF("_page", "_words"))
        return df.join(pages, (page == col("_page")) & might_match, "left_semi")

    def words(self) -> np.ndarray:
        """Collect the filter into one array, to broadcast to Python tasks that call `might_contain`."""
        pages = self.pages.toArrow()
        words = np.zeros(
            (2**self.address_bits // _WORDS_PER_PAGE, _WORDS_PER_PAGE), np.int64
        )
        page_words = pages["words"].combine_chunks().flatten().to_numpy()
        words[pages["page"].to_numpy()] = page_words.reshape(-1, _WORDS_PER_PAGE)
        return words.ravel().view(np.uint64)


@contextmanager
def sieve_in_tasks(
    keys: DataFrame, at_most: int, steps: ScratchScope
) -> Iterator[Broadcast]:
    """Yield a broadcast Bloom filter array for `might_contain`, with duplicate keys marked.

    `keys` has one column of integers or their packed bytes. Keys are packed and shuffled to the task that
    builds their range of words, and each batch emits a key at most twice. The broadcast is destroyed on exit.
    """
    spark = keys.sparkSession
    address_bits = _address_bits(at_most)
    bucket_bits = min(
        (at_most // (_KEYS_PER_TASK_ROW * tuning.task_rows(spark))).bit_length(),
        address_bits,
    )
    words_per_bucket = 2 ** (address_bits - bucket_bits)

    def get_word_indices(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) >> 64 - address_bits).view(np.int64)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_packed = not pa.types.is_integer(batch["keys"].type)
            values = np.sort(
                unpack_column(batch, "keys") if is_packed else batch["keys"].to_numpy()
            )
            values = np.append(values[:2], values[2:][values[2:] != values[:-2]])
            word_indices = get_word_indices(values)
            yield from pack_records(
                word_indices // words_per_bucket, word_indices, keys=values
            ).to_batches()

    def build_bucket_words(packed_keys: pa.Table) -> pa.Table:
        values = np.sort(unpack_column(packed_keys, "keys"))
        words = np.zeros(words_per_bucket, np.uint64)
        bitmasks = _key_bitmasks(values, _MEMBER_BIT_OFFSETS)
        is_duplicate = np.append(False, values[1:] == values[:-1])
        bitmasks[is_duplicate] |= _key_bitmasks(values[is_duplicate], _MARK_BIT_OFFSETS)
        word_indices = get_word_indices(values) % words_per_bucket
        run_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        words[word_indices[run_starts]] = np.bitwise_or.reduceat(bitmasks, run_starts)
        return pa.table(
            {"bucket": packed_keys["bucket"][:1], "words": [words.tobytes()]}
        )

    bucketed_keys = keys.toDF("keys").mapInArrow(
        partition_keys, "bucket long, records long, keys binary"
    )
    bucket_words = steps.store_summary(
        bucketed_keys.groupBy("bucket").applyInArrow(
            build_bucket_words, "bucket long, words binary"
        )
    )
    filter_words = np.zeros((2**bucket_bits, words_per_bucket), np.uint64)
    # Fetch one partition at a time so the driver holds only one copy of the filter.
    for bucket, words in bucket_words.rows.toLocalIterator():
        filter_words[bucket] = np.frombuffer(words, np.uint64)
    broadcast_filter = spark.sparkContext.broadcast(filter_words.ravel())
    del filter_words
    try:
        yield broadcast_filter
    finally:
        broadcast_filter.destroy()


def might_contain(
    words: np.ndarray, keys: np.ndarray, marked: bool = False
) -> np.ndarray:
    """Return whether each key might be in the filter `words`. If `marked`, also require its mark bits."""
    keys, bitmasks = keys.view(np.uint64), _key_bitmasks(
        keys, _MEMBER_BIT_OFFSETS + _MARK_BIT_OFFSETS if marked else _MEMBER_BIT_OFFSETS
    )
    address_bits = len(words).bit_length() - 1
    return words[(keys >> 64 - address_bits).view(np.int64)] & bitmasks == bitmasks


def _key_bitmasks(keys: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    keys, bitmasks = keys.view(np.uint64), np.zeros(len(keys), np.uint64)
    for offset in offsets:
        bitmasks |= np.uint64(1) << (keys >> offset & 63)
    return bitmasks


def _address_bits(keys: int) -> int:
    return min(
        (keys // _KEYS_PER_WORD + _WORDS_PER_PAGE).bit_length(), _MAX_ADDRESS_BITS
    )


def _word_address(address_bits: int) -> tuple[Column, Column]:
    """Return the page containing a key's word and the word's index within that page."""
    page = shiftrightunsigned(
        "key", 64 - address_bits + _WORDS_PER_PAGE.bit_length() - 1
    )
    return page, shiftrightunsigned("key", 64 - address_bits).bitwiseAND(
        _WORDS_PER_PAGE - 1
    ).cast("int")


def _bitmask_column(offsets: tuple[int, ...]) -> Column:
    one = lit(1).cast("long")
    bit_positions = (
        shiftright("key", offset).bitwiseAND(63).cast("int") for offset in offsets
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
