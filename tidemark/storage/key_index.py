"""An append-only, hash-bucketed index for looking up a few keys without a full scan."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import IntegralType, StructType

from tidemark import tuning
from tidemark.functions.columns import column, create_local_df
from tidemark.storage.formats import PARQUET
from tidemark.storage.locations import Location
from tidemark.storage.scratch import Materialized

_BUCKET = "tidemark_bucket"
_LAYOUT = "_layout.json"


class _Segment(NamedTuple):
    """Rows from consecutive batches, partitioned into a power-of-two number of hash buckets."""

    folder: Location
    rows: int
    buckets: int

    def folders(self, bucket_ids: set[int] | None = None) -> list[Location]:
        """Return the non-empty bucket directories. The `bucket_ids` filter may use a larger bucket count."""
        names = self.folder.names()
        if bucket_ids is not None:
            names = sorted(
                {
                    f"{_BUCKET}={bucket % self.buckets}" for bucket in bucket_ids
                }.intersection(names)
            )
        return [self.folder / name for name in names]


@dataclass(frozen=True)
class KeyIndex:
    """An append-only table stored in `root/1/name`, `root/2/name`, ..., bucketed by `key`.

    Compaction is tiered: every `fan_in`-th batch merges in the batches since the previous such batch, and
    likewise at each power of `fan_in`. A read therefore touches fewer than `fan_in` segments per tier, and
    a row is rewritten once per tier. Batch numbers must be consecutive. Batches are immutable, so a failed
    write leaves the index intact. Duplicate keys are allowed; null keys are dropped because they never match.
    """

    root: Location
    name: str
    key: str
    schema: StructType
    fan_in: int = 4

    def write(self, new_data: Materialized, staging_dir: Location, number: int) -> None:
        """Write the index segment for batch `number` to the batch's staging directory."""
        span = self._span(number)
        segments_to_merge = self._runs(after=number - span, before=number)
        row_count = new_data.count + sum(segment.rows for segment in segments_to_merge)
        df = new_data.rows.where(column(self.key).isNotNull())
        if segments_to_merge:
            df = df.unionByName(self._read(segments_to_merge))
        folder = staging_dir / self.name
        num_buckets = self._buckets_for(row_count)
        bucketed_df = df.withColumn(_BUCKET, _bucket_of(column(self.key), num_buckets))
        if segments_to_merge or num_buckets > 1:
            # Unlike a plain repartition, rebalancing splits a hot key's bucket across several tasks.
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET)
        bucketed_df.sortWithinPartitions(_BUCKET, column(self.key)).write.partitionBy(
            _BUCKET
        ).parquet(folder.path)
        (folder / _LAYOUT).write_text(
            json.dumps({"rows": row_count, "buckets": num_buckets})
        )

    def near(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read the buckets that may contain the keys in the single-column `keys_df`, from batches below `before`."""
        segments = self._runs(after=0, before=before)
        max_buckets = max((segment.buckets for segment in segments), default=1)
        lookup_field = keys_df.schema[0]
        key_type = self.schema[self.key].dataType
        both_integral = isinstance(lookup_field.dataType, IntegralType) and isinstance(
            key_type, IntegralType
        )
        # Pruning is unsafe for other type mismatches (e.g. string vs. numeric): equal values can hash differently.
        if max_buckets == 1 or not (both_integral or lookup_field.dataType == key_type):
            return self._read(segments)
        key = column(lookup_field.name).try_cast(key_type)
        buckets_df = (
            keys_df.where(key.isNotNull())
            .select(_bucket_of(key, max_buckets))
            .distinct()
        )
        return self._read(segments, {bucket for (bucket,) in buckets_df.collect()})

    def _span(self, number: int) -> int:
        """Return how many batches the segment of batch `number` covers, including that batch."""
        span = 1
        while number % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _runs(self, after: int, before: int) -> list[_Segment]:
        """Return segments covering each batch between the exclusive bounds once, without listing other batches."""
        segments, number = [], before - 1
        while number > after:
            folder = self.root / number / self.name
            segments.append(
                _Segment(folder, **json.loads((folder / _LAYOUT).read_text()))
            )
            number -= self._span(number)
        return segments

    def _buckets_for(self, row_count: int) -> int:
        """Return a power-of-two bucket count, roughly one per task, capped by the driver's path listing limit."""
        spark = self.root.spark
        max_buckets = max(
            1, min(row_count // tuning.task_rows(spark), tuning.listed_paths(spark))
        )
        return 1 << (max_buckets.bit_length() - 1)

    def _read(
        self, segments: list[_Segment], bucket_ids: set[int] | None = None
    ) -> DataFrame:
        folders = [
            folder for segment in segments for folder in segment.folders(bucket_ids)
        ]
        return (
            PARQUET.read(folders, self.schema)
            if folders
            else create_local_df(self.root.spark, [], self.schema)
        )


def _bucket_of(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))
