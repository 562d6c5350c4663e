"""Exact similarity self-join that finds lines within a small edit distance of an earlier line.

1. Each line is an *owner* of its segment keys and a *holder* of its probe keys. Bloom filters drop nearly
   all keys that no other line shares before any shuffle.
2. The holders of a key form a candidate group (`family`). A passage shared by many lines produces many
   keys but only one group.
3. An owner is compared with a sample of each of its groups first, and only then with the rest. It stops at
   its first match, so the work is linear in the number of near duplicates. Only unmatched owners are
   compared with their entire groups.
4. Overlapping groups are pooled, and their lines are compared in tiles of bounded size. Text is shuffled per
   tile, never per pair, and pairs are never materialized. Only pairs that pass a trigram bound are verified.

A Bloom filter of bounded size passes everything once it is saturated. Only lines of similar length can
match, so a large corpus is processed one length range at a time, freeing scratch storage after each.

The character-level steps are provided by `Kernels`. `NATIVE_KERNELS` runs without Python workers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import compute_once, count_rows, ceil_div
from tidemark.llm.edit_distance import is_within_distance
from tidemark.llm.segments import (
    EditTolerance,
    length_bucket_key,
    probes,
    with_segment_keys,
)
from tidemark.llm.sieve import BloomFilter
from tidemark.operators.joins import lookup_join, salted_join, with_join_hint
from tidemark.storage.scratch import Materialized, ScratchScope

_POSITION_COLUMNS = ("doc_id", "line_no")
LINE_METADATA_COLUMNS = (*_POSITION_COLUMNS, "id", "length")

_NGRAM_SIZE = 3
PARITY_WORDS = 16
_LOTS = 2**40

# Pairs per tile, as a multiple of a task's row budget. Tiles with unusually long lines get fewer.
_PAIRS_PER_TASK_ROW = 20
_TYPICAL_LINE_LENGTH = 1024

# Histogram bins per unit of ln(length), which gives fewer than 3,000 bins for any input.
_LENGTH_BINS = 128


class Kernels(NamedTuple):
    """Pluggable functions for storing lines, finding their shared keys and verifying matches.

    `shared_keys` returns the distinct owners and holders of every key that one line owns and another holds,
    plus a few false positives. `matched` takes rows partitioned by `tile` and returns the owners that match
    an earlier holder in their tile. `prepared` adds any columns that `matched` needs to each `id` and `line`.
    """

    stored: Callable[[DataFrame, EditTolerance, ScratchScope], Materialized]
    shared_keys: Callable[
        [Materialized, EditTolerance, ScratchScope], tuple[DataFrame, DataFrame]
    ]
    prepared: Callable[[DataFrame], DataFrame]
    matched: Callable[[DataFrame, EditTolerance], DataFrame]


def find_near_duplicate_lines(
    lines: DataFrame, tolerance: EditTolerance, steps: ScratchScope, kernels: Kernels
) -> DataFrame:
    """Return the `doc_id` and `line_no` of each `line` that matches an earlier one, ordered by those columns.

    Exact duplicates should already have been removed. The result reads from data stored in `steps`.
    """
    with_length = compute_once(lines, "length", F.length("line"))
    eligible = with_length.where(tolerance.edits(col("length")) > 0)
    # Sorting by length lets each pass skip the data pages outside its length range.
    sorted_lines = eligible.sortWithinPartitions("length").withColumn(
        "id", monotonically_increasing_id()
    )
    stored = kernels.stored(sorted_lines, tolerance, steps)
    results = [stored.rows.limit(0).select(*_POSITION_COLUMNS)]
    for part in _partition_by_length(stored, tolerance):
        with ScratchScope(lines.sparkSession) as temp_scope:
            results.append(
                steps.store_summary(
                    _find_duplicates_in_range(part, tolerance, temp_scope, kernels)
                ).rows
            )
    return reduce(DataFrame.union, results).distinct()


def _partition_by_length(
    lines: Materialized, tolerance: EditTolerance
) -> Iterator[Materialized]:
    """Split `lines` into length ranges, each with about as many `keys` as fit in one Bloom filter.

    Ranges overlap so that any two lines that could match share a range. A range is never narrower than its
    overlap, so lines of nearly equal length stay together regardless of how many there are.
    """
    length = col("length")
    max_keys = tuning.bloom_filter_keys(lines.rows.sparkSession)
    histogram = lines.rows.groupBy(floor(log(length) * _LENGTH_BINS)).agg(
        F.min(length).alias("shortest"),
        F.max(length.cast("long") + tolerance.edits(length)).alias("reach"),
        F.sum(tolerance.edits(length) + 1).alias("segments"),
    )
    bins, start, key_count = sorted(histogram.collect()), 0, 0
    for end, last_bin in enumerate(bins, 1):
        key_count += last_bin.segments
        if end == len(bins) or (
            key_count + bins[end].segments > max_keys
            and bins[end].shortest > bins[start].reach
        ):
            total_keys = sum(
                b.segments for b in bins[start:] if b.shortest <= last_bin.reach
            )
            range_df = lines.rows.where(
                length.between(bins[start].shortest, last_bin.reach)
            )
            yield replace(lines, rows=range_df, measures={"keys": total_keys})
            start, key_count = end, 0


def _find_duplicates_in_range(
    stored: Materialized,
    tolerance: EditTolerance,
    steps: ScratchScope,
    kernels: Kernels,
) -> DataFrame:
    """Return the position of each line in `stored` that matches an earlier line in the same range."""
    members = _build_candidate_groups(
        kernels.shared_keys(stored, tolerance, steps), steps
    )
    texts = _filter_by_ids(
        stored.rows.select("id", "line"), members.select("own.id"), steps
    )
    texts = steps.store_summary(kernels.prepared(texts)).rows
    line = col("own")
    first = col("first")
    sample_size = tuning.fan_out(texts.sparkSession)
    owners = members.where(col("owns") & (_line_position(first) < _line_position(line)))
    holders = members.where("NOT owns")
    # Sample by a hash of the line id, so that overlapping groups select mostly the same lines.
    is_sampled = (line == first) | (
        pmod(xxhash64("own.id"), lit(_LOTS)) / _LOTS * col("size") < sample_size
    )

    def find_matches(owners_df: DataFrame, holders_df: DataFrame) -> Materialized:
        pooled = _assign_pools(owners_df, holders_df, steps)
        if not pooled.count:
            return pooled.select(*LINE_METADATA_COLUMNS)
        matches = kernels.matched(
            _partition_into_tiles(pooled, texts, steps), tolerance
        )
        return steps.store_summary(matches.distinct())

    sample_matches = find_matches(owners, holders.where(is_sampled))
    large_groups = owners.where(col("size") > sample_size)
    unmatched = large_groups.join(
        with_join_hint(sample_matches.select("id")),
        line["id"] == col("id"),
        "left_anti",
    )
    return sample_matches.rows.union(
        find_matches(unmatched, holders.where(~is_sampled)).rows
    ).select(*_POSITION_COLUMNS)


def union_with_roles(owners: DataFrame, holders: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an `owns` flag that is true for owners and false for holders."""
    return owners.withColumn("owns", lit(True)).unionByName(
        holders.withColumn("owns", lit(False))
    )


def gram_parities(texts: DataFrame) -> DataFrame:
    """Return a 1,024-bit `parity` signature per `id`, in which each trigram of its `line` flips one bit."""
    chars = texts.select("id", split("line", "").alias("letters"))
    exploded = chars.withColumn(
        "place", explode(sequence(lit(1 - _NGRAM_SIZE), size("letters") - 1))
    )
    gram_hash = xxhash64(
        *(get("letters", col("place") + offset) for offset in range(_NGRAM_SIZE))
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), gram_hash.bitwiseAND(63).cast("int")
    )
    flips = exploded.select(
        "id",
        pmod(shiftright(gram_hash, 6), PARITY_WORDS).alias("word"),
        bit.alias("bit"),
    )
    words = [
        bit_xor(when(col("word") == i, col("bit")).otherwise(0))
        for i in range(PARITY_WORDS)
    ]
    return flips.groupBy("id").agg(array(words).alias("parity"))


def edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound from two parity signatures: an edit removes and adds at most three trigrams each."""
    hamming_distance = reduce(
        add, (bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS))
    )
    return ceil_div(hamming_distance, 2 * _NGRAM_SIZE)


def _store_with_keys(
    lines: DataFrame, tolerance: EditTolerance, steps: ScratchScope
) -> Materialized:
    return steps.store(with_segment_keys(lines, tolerance), keys=F.sum(size("keys")))


def _find_shared_keys(
    lines: Materialized, tolerance: EditTolerance, steps: ScratchScope
) -> DataFrame:
    index = lines.rows.select(*LINE_METADATA_COLUMNS, explode("keys").alias("key"))
    segment_filter = BloomFilter.of(
        index.select("key"), lines.measures["keys"] or 0, steps, marked=count_rows() > 1
    )
    # A line's own segments always pass the Bloom filter. Keep them only if another line also owns them.
    is_own = array_contains("keys", col("key"))
    hits = (
        segment_filter.sift(part, is_own).select(index.columns)
        for part in probes(lines.rows, tolerance)
    )
    holders = steps.store(
        reduce(DataFrame.unionByName, hits).withColumn(
            "key", length_bucket_key(0, tolerance)
        )
    )
    # Few probes remain, so their keys can now include a fine-grained length bucket.
    bucket_keys = array(
        *(length_bucket_key(offset, tolerance) for offset in (-1, 0, 1))
    )
    probe_filter = BloomFilter.of(holders.rows.select("key"), holders.count, steps)
    owners = steps.store(
        probe_filter.sift(index.withColumn("key", explode(bucket_keys)))
    )
    filtered_holders = steps.store(
        BloomFilter.of(owners.rows.select("key"), owners.count, steps).sift(
            holders.rows
        )
    )
    return steps.store_summary(
        union_with_roles(owners.rows, filtered_holders.rows).distinct()
    ).rows


def _build_candidate_groups(roles: DataFrame, steps: ScratchScope) -> DataFrame:
    """Return the lines, `size` and `first` holder of each group (`family`) in which an owner follows a holder."""
    is_owner = col("owns")
    keys = roles.groupBy("key").agg(
        bit_xor(when(~is_owner, xxhash64("id"))).alias("family"),
        (F.max(is_owner) & (F.min("id") < F.max("id"))).alias("is_shared"),
    )
    groups = steps.store_summary(keys.where("is_shared").drop("is_shared").dropna())
    members = steps.store_summary(
        lookup_join(roles, groups, ["key"]).drop("key").distinct()
    ).rows
    line = struct(*LINE_METADATA_COLUMNS)
    group_stats = members.groupBy("family").agg(
        count_if(~is_owner).alias("size"),
        F.min(when(~is_owner, line)).alias("first"),
        F.max(when(is_owner, line)).alias("last"),
    )
    candidate_groups = group_stats.where(
        _line_position(col("first")) < _line_position(col("last"))
    ).drop("last")
    member_lines = members.select("family", "owns", line.alias("own"))
    return steps.store_summary(
        lookup_join(member_lines, steps.store_summary(candidate_groups), ["family"])
    ).rows


def _line_position(line: Column) -> Column:
    return struct(*(line[name].alias(name) for name in _POSITION_COLUMNS))


def _allowed_edits(tolerance: EditTolerance) -> Column:
    return tolerance.edits(least("x.length", "y.length"))


def _is_candidate_pair(tolerance: EditTolerance) -> Column:
    x, y = col("x"), col("y")
    return (F.abs(x["length"] - y["length"]) <= _allowed_edits(tolerance)) & (
        _line_position(y) < _line_position(x)
    )


def _filter_by_ids(texts: DataFrame, ids: DataFrame, steps: ScratchScope) -> DataFrame:
    return texts.join(
        with_join_hint(steps.store_summary(ids.distinct())), "id", "left_semi"
    )


def _assign_pools(
    owners: DataFrame, holders: DataFrame, steps: ScratchScope
) -> Materialized:
    """Return the distinct lines of each `pool`, which co-locates an owner with all `holders` of some of its groups.

    Two similar lines share many groups but should be compared once, so an owner's groups are assigned to the
    pool of their earliest line. Groups of very different sizes are pooled separately, so that the group of
    a common phrase is not merged with the others.
    """
    fan_out = max(tuning.fan_out(owners.sparkSession), 2)
    size_bucket = floor(log(float(fan_out), greatest(col("size") - 1, lit(1))))
    earliest = F.min("first").over(Window.partitionBy("own.id", size_bucket))
    pool_owners = steps.store_summary(
        owners.select(xxhash64(earliest, size_bucket).alias("pool"), "family", "own")
    )
    if not pool_owners.count:
        return pool_owners.reduced(pool_owners.rows.select("own.*"))
    pool_groups = pool_owners.rows.select("pool", "family").distinct()
    pool_holders = salted_join(holders.select("family", "own"), pool_groups, ["family"])
    return steps.store_summary(
        union_with_roles(pool_owners.rows, pool_holders)
        .select("pool", "owns", "own.*")
        .distinct()
    )


def _partition_into_tiles(
    pooled: Materialized, texts: DataFrame, steps: ScratchScope
) -> DataFrame:
    """Join lines to their text and repartition by `tile`: one owner block and one holder block of a pool."""
    spark = texts.sparkSession
    is_owner = col("owns")
    block_size = (
        math.isqrt(_PAIRS_PER_TASK_ROW * tuning.task_rows(spark)) * _TYPICAL_LINE_LENGTH
    )
    weight = least(greatest("length", lit(_TYPICAL_LINE_LENGTH)), lit(block_size))
    sides = {"owner_blocks": is_owner, "holder_blocks": ~is_owner}
    block_counts = pooled.rows.groupBy("pool").agg(
        *(
            ceil_div(F.sum(when(side, weight)), block_size).alias(name)
            for name, side in sides.items()
        )
    )
    large_pools = steps.store_summary(block_counts.where(greatest(*sides) > 1))
    joined = salted_join(
        lookup_join(pooled.rows, large_pools, ["pool"], "left"),
        texts,
        ["id"],
        at_most=pooled.count,
    )
    for name, side in sides.items():
        num_blocks = coalesce(name, lit(1))
        own_block = array(pmod(xxhash64("id"), num_blocks))
        all_blocks = sequence(lit(0), num_blocks - 1)
        joined = joined.withColumn(
            name, explode(when(side, own_block).otherwise(all_blocks))
        )
    tiled = joined.withColumn("tile", xxhash64("pool", *sides)).drop("pool", *sides)
    # An explicit partition count stops AQE from coalescing partitions that are small but CPU-heavy.
    return tiled.repartition(min(tuning.partitions(spark), pooled.count), "tile")


def _with_parities(texts: DataFrame) -> DataFrame:
    return texts.join(gram_parities(texts).hint("merge"), "id")


def _match_tiles(tiles: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the owners that match an earlier holder in their tile. The semi-join stops at the first match."""
    owners, holders = (
        tiles.where(side).select(
            col("tile").alias(f"{name}_tile"), struct("*").alias(name)
        )
        for name, side in (("x", "owns"), ("y", "NOT owns"))
    )
    max_edits = _allowed_edits(tolerance)
    is_match = (
        when(~_is_candidate_pair(tolerance), False)
        .when(
            edit_distance_lower_bound(col("x.parity"), col("y.parity")) > max_edits,
            False,
        )
        .otherwise(is_within_distance(col("x.line"), col("y.line"), max_edits))
    )
    matched_owners = owners.join(
        holders.hint("merge"), [col("x_tile") == col("y_tile"), is_match], "left_semi"
    )
    return matched_owners.select("x.*").select(*LINE_METADATA_COLUMNS)


NATIVE_KERNELS = Kernels(
    _store_with_keys, _find_shared_keys, _with_parities, _match_tiles
)
