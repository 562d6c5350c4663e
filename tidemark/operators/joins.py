"""Skew-resistant joins that keep tasks balanced when one join key has a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DatetimeType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tidemark import tuning
from tidemark.functions.columns import column, count_rows, trunc_div, ceil_div
from tidemark.operators.ordering import OrderedGroups, running_max
from tidemark.storage.scratch import (
    Materialized,
    checkpoint,
    materialize,
    estimate_row_bytes,
)

# Salted splits are hash-partitioned, so several small splits per task balance better than one large one.
_SPLITS_PER_TASK = 4

# Comparing a pair of rows is about this many times cheaper than shuffling a row.
_PAIRS_PER_TASK_ROW = 100

_EXACT_TYPES = (IntegralType, DecimalType, DatetimeType, StringType, BinaryType)

_ROWS_PER_BUCKET = 128
_BUCKETS_PER_RANGE = 4096
_BUCKET_NUMBER_BYTES = 16


def fits_broadcast(side: Materialized) -> bool:
    return side.size <= tuning.broadcast_bytes(side.rows.sparkSession)


def with_join_hint(side: DataFrame | Materialized) -> DataFrame:
    """Measure a join side, and hint a broadcast join if it is small enough or a sort-merge join otherwise.

    Spark's own size estimate is not trusted in either direction; after an explode it can be far too low.
    """
    side = _ensure_pinned(side)
    return side.rows.hint("broadcast" if fits_broadcast(side) else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Materialized,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a smaller `lookup` table. Null keys never match.

    `lookup` is measured first. If it is small, it is broadcast and `rows` is not shuffled at all.
    Otherwise each hot key is salted across tasks in proportion to its share of the rows. Detecting
    hot keys takes an extra pass, so checkpoint `rows` first if it is expensive to compute.
    `how` is "inner", "left", "left_semi" or "left_anti"; `where` is an additional join condition.
    """
    lookup = _ensure_pinned(lookup)
    if fits_broadcast(lookup):
        return _join(rows, with_join_hint(lookup), on, how, where)
    return salted_join(rows, lookup.rows, on, how, where)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but always shuffle, which spreads expensive downstream work across all tasks.

    `at_most` is an upper bound on the `rows` per key, if known. If it is small, hot key detection is skipped.
    """
    fits_one_task = at_most is not None and at_most <= tuning.task_rows(
        rows.sparkSession
    )
    hot_keys = None if fits_one_task else _find_hot_keys(rows, on)
    if hot_keys is None:
        return _join(rows, lookup.hint("merge"), on, how, where)

    def with_salt_count(df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most as many hot keys as shuffle partitions.
        joined = df.join(broadcast(hot_keys), _null_safe_key(on) == col("_key"), "left")
        return joined.withColumn("_ways", coalesce("_ways", lit(1))).drop("_key")

    # Unlike a random salt, a row's input partition ID and values are stable across task retries.
    # The partition ID spreads duplicate rows, and the values spread a key that sits in one partition.
    with_partition_id = rows.withColumn("_salt", spark_partition_id())
    salt_count = col("_ways")
    salt = pmod(
        F.hash("_salt", *_deterministic_columns(rows.schema, column)), salt_count
    )
    salted = with_salt_count(with_partition_id).withColumn(
        "_salt", when(salt_count > 1, salt).otherwise(0)
    )
    all_salts = explode(sequence(lit(0), col("_ways") - 1))
    replicated = with_salt_count(lookup).withColumn("_salt", all_salts).hint("merge")
    joined = _join(
        salted.drop("_ways"), replicated.drop("_ways"), [*on, "_salt"], how, where
    )
    return joined.drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], where: Column
) -> DataFrame:
    """Inner join on keys with many distinct rows on both sides, when few of the pairs satisfy `where`.

    Such a key is skewed by pair count long before it is by row count. Each side is split into blocks, and each
    pair of blocks is a tile of bounded work. Both sides are read twice, so materialize them if they are expensive.
    """
    spark = left.sparkSession
    block_size = math.isqrt(_PAIRS_PER_TASK_ROW * tuning.task_rows(spark))
    counts_per_side = (
        side.groupBy(*on).agg(
            ceil_div(count_rows(), block_size).alias(f"{name}_blocks")
        )
        for name, side in (("_left", left), ("_right", right))
    )
    block_counts = materialize(DataFrame.join(*counts_per_side, list(on)))
    tile_keys = [*on, "_left", "_right"]

    def assign_tiles(rows: DataFrame, block_col: str, other_col: str) -> DataFrame:
        block = pmod(xxhash64(*map(column, rows.columns)), col(f"{block_col}_blocks"))
        with_block = lookup_join(rows, block_counts, on).withColumn(block_col, block)
        replicated = with_block.withColumn(
            other_col, explode(sequence(lit(0), col(f"{other_col}_blocks") - 1))
        )
        # Pass an explicit partition count so AQE does not coalesce partitions that are small but compute-heavy.
        return replicated.drop("_left_blocks", "_right_blocks").repartition(
            tuning.partitions(spark), *tile_keys
        )

    right_tiles = assign_tiles(right, "_right", "_left").hint("merge")
    return _join(
        assign_tiles(left, "_left", "_right"), right_tiles, tile_keys, "inner", where
    ).drop("_left", "_right")


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `existing`, treating nulls as equal. Both inputs must be unique by `on`."""
    keyed = rows.withColumn("_record", _null_safe_key(on))
    return keyed.join(
        existing.select(_null_safe_key(on).alias("_record")), "_record", "left_anti"
    ).drop("_record")


def prefilter_by_keys(rows: DataFrame, keys: Materialized) -> DataFrame:
    """Drop rows that match none of `keys` using a broadcast semi join, so they need not be shuffled later.

    If `keys` is too large to broadcast, the filter would itself need a shuffle, so all rows are returned.
    """
    if not fits_broadcast(keys):
        return rows
    return rows.join(broadcast(keys.rows), keys.rows.columns, "left_semi")


def split_hot_keys(
    side: DataFrame | Materialized, by: Sequence[str]
) -> tuple[Materialized, Materialized | None]:
    """Split a join side into rows with cold keys and rows with hot keys (None if there are no hot keys).

    Joining on a hot key would produce a large Cartesian product, so callers sort those rows instead.
    """
    side = _ensure_pinned(side)
    key_counts = side.rows.groupBy(*by).agg(count_rows().alias("_partners"))
    hot_keys = materialize(
        key_counts.where(
            col("_partners") > tuning.fan_out(key_counts.sparkSession)
        ).select(*by)
    )
    if hot_keys.count == 0:
        return side, None
    cold_rows = lookup_join(side.rows, hot_keys, by, "left_anti")
    return materialize(cold_rows), materialize(
        lookup_join(side.rows, hot_keys, by, "left_semi")
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame | Materialized,
    by: Sequence[str],
    at: str,
    since: str,
) -> DataFrame:
    """Join each row to the latest version for its key whose `since` is strictly before the row's `at`.

    `versions` must be unique on `by` and `since`, which is numeric or temporal. Unmatched rows are dropped.
    """
    cold_versions, hot_versions = split_hot_keys(versions, by)
    if not fits_broadcast(cold_versions):
        # Hot key detection scans the rows again, and they are often the result of another join.
        rows = checkpoint(rows)
    valid_until = lead(since).over(Window.partitionBy(*by).orderBy(since))
    is_effective = (col(at) > col(since)) & coalesce(
        col(at) <= col("_until"), lit(True)
    )
    joined = lookup_join(
        rows, cold_versions.with_columns(_until=valid_until), by, where=is_effective
    ).drop("_until")
    if hot_versions is None:
        return joined

    value_cols = [
        since,
        *(name for name in cold_versions.rows.columns if name not in (*by, since)),
    ]
    hot_rows = checkpoint(
        lookup_join(
            rows,
            hot_versions.reduced(hot_versions.rows.select(*by).distinct()),
            by,
            "left_semi",
        )
    )
    timeline = hot_rows.withColumn("_is_mark", lit(False)).unionByName(
        hot_versions.rows.select(
            *by,
            col(since).alias(at),
            lit(True).alias("_is_mark"),
            struct(*value_cols).alias("_mark"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = (
        OrderedGroups.of(timeline, by, [at, "_is_mark"])
        .with_running(_last=running_max(col("_mark")))
        .rows.where(~col("_is_mark") & col("_last").isNotNull())
    )
    return joined.unionByName(forward_filled.select(*rows.columns, "_last.*"))


def range_join(numbered_rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each range (`first_row`, `last_row`) to the rows whose `row_no` falls within it.

    Both sides are joined on small buckets of row numbers, so the cost scales with the output size.
    Long ranges are split into subranges and repartitioned before being exploded into buckets.
    """
    first_bucket = trunc_div(col("first_row"), _ROWS_PER_BUCKET)
    last_bucket = trunc_div(col("last_row"), _ROWS_PER_BUCKET)
    # Compute bucket statistics along with the ranges, so the buckets need not be materialized separately.
    num_buckets = last_bucket - first_bucket + 1
    materialized = materialize(
        ranges,
        stretched=count_if(num_buckets > _BUCKETS_PER_RANGE),
        buckets=F.sum(num_buckets),
        bucket_bytes=F.sum(
            num_buckets * (estimate_row_bytes(ranges) + _BUCKET_NUMBER_BYTES)
        ),
    )
    subrange_starts = explode(
        sequence(first_bucket, last_bucket, lit(_BUCKETS_PER_RANGE))
    )
    subranges = materialized.rows.withColumn("_stretch", subrange_starts)
    if materialized.measures["stretched"]:
        subranges = subranges.repartition(
            tuning.partitions(ranges.sparkSession), "first_row", "_stretch"
        )
    subrange_end = least(col("_stretch") + _BUCKETS_PER_RANGE - 1, last_bucket)
    buckets = subranges.withColumn(
        "_bucket", explode(sequence("_stretch", subrange_end))
    ).drop("_stretch")
    bucketed_rows = numbered_rows.withColumn(
        "_bucket", trunc_div(col("row_no"), _ROWS_PER_BUCKET)
    )
    in_range = col("row_no").between(col("first_row"), col("last_row"))
    sized_buckets = Materialized(
        buckets,
        materialized.measures["buckets"] or 0,
        materialized.measures["bucket_bytes"] or 0,
        {},
    )
    return (
        bucketed_rows.join(with_join_hint(sized_buckets), "_bucket")
        .where(in_range)
        .drop("_bucket")
    )


def _ensure_pinned(side: DataFrame | Materialized) -> Materialized:
    return side if isinstance(side, Materialized) else materialize(side)


def _null_safe_key(key_cols: Sequence[str]) -> Column:
    """Pack columns into a struct so that nulls compare as equal."""
    return struct(*map(column, key_cols))


def _deterministic_columns(
    schema: StructType, get_column: Callable[[str], Column]
) -> Iterator[Column]:
    """Yield leaf columns of exact types. Floats and collections may be aggregates that depend on row order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _deterministic_columns(
                field.dataType, get_column(field.name).getField
            )
        elif isinstance(field.dataType, _EXACT_TYPES):
            yield get_column(field.name)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {name: f"_side_key_{i}" for i, name in enumerate(on)}
    key_conditions = [column(name) == col(alias) for name, alias in key_aliases.items()]
    condition = key_conditions if where is None else [*key_conditions, where]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task, each with its salt count (`_ways`), or None if there are none."""
    spark = rows.sparkSession
    key = col("_key")
    row_count = col("_rows")
    # The rollup adds a grand total row with a null key, which saves a second pass.
    key_counts = (
        rows.select(_null_safe_key(on).alias("_key"))
        .rollup("_key")
        .agg(count_rows().alias("_rows"))
    )
    candidates = materialize(
        key_counts.where(row_count > tuning.task_rows(spark)),
        total=coalesce(F.max(row_count), lit(0)),
        largest=coalesce(F.max(when(key.isNotNull(), row_count)), lit(0)),
    )
    rows_per_task = max(
        tuning.task_rows(spark),
        candidates.measures["total"] // tuning.partitions(spark) + 1,
    )
    if candidates.measures["largest"] <= rows_per_task:
        return None
    hot_keys = candidates.rows.where(key.isNotNull() & (row_count > rows_per_task))
    return hot_keys.select(
        key,
        ceil_div(row_count * _SPLITS_PER_TASK, rows_per_task)
        .cast("int")
        .alias("_ways"),
    )
