"""Zone maps for file pruning: track each file's cursor ranges so that a run opens only the files it needs.

A new or modified file is scanned once and summarized as a few *zones*: cursor ranges with exact row counts.
Zones are split at the file's widest gaps, so an outlier cursor value does not make it overlap every chunk,
and at row-count quantiles, so a chunk's upper bound can be found even when files overlap.

The zone map is only a cache. If it is missing, the next run rescans all files.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_first,
    inline,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidemark import tuning
from tidemark.errors import SettingsError
from tidemark.functions.columns import column, count_rows, trunc_div, create_local_df
from tidemark.functions.cursors import log_bin
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import pending_rows
from tidemark.operators.ordering import OrderedGroups, running_sum
from tidemark.operators.validation import with_typed_cursor
from tidemark.sources.dispatch import FILE_PATH_COLUMN, Source
from tidemark.storage.batches import BatchStore, MergedTable
from tidemark.storage.formats import save_schema, load_schema
from tidemark.storage.locations import Location, file_key
from tidemark.storage.scratch import Materialized, store

log = logging.getLogger(__name__)

_GAPS_PER_FILE = 8
_STEPS_PER_FILE = 32
_BINS_PER_E_FOLD = 2**16

_FILE = ["source_no", "file"]
_VERSION = [*_FILE, "length", "modified"]


@dataclass(frozen=True)
class ZoneMapSource:
    """A job source that unions file `sources` with the same columns and stores their zone map under `root`.

    A file is considered unchanged if its path, length and modification time are the same. Jobs that read
    the same sources with the same `cursor` share a zone map.
    """

    sources: Sequence[Source]
    cursor: str
    root: Location

    def __call__(self) -> DataFrame:
        """Load all rows from all sources."""
        return reduce(
            DataFrame.unionByName,
            (source.load(self.root.spark) for source in self.sources),
        )

    def near(
        self, order: Order, start: Position | None, chunk_size: int
    ) -> tuple[DataFrame, int]:
        """Return pending rows up to the next chunk's upper bound, and the invalid row count of all files."""
        files, schema = self._brought_up_to_date()
        zones_df = files.rows.select(*_FILE, inline("zones"))
        if start is not None:
            zones_df = zones_df.where(
                col("high") >= start.offset if start.key else col("high") > start.offset
            )
        upper_bound = _find_upper_bound(
            zones_df, start, chunk_size, at_most=files.measures["zones"] or 0
        )
        candidates_df = (
            zones_df
            if upper_bound is None
            else zones_df.where(col("low") <= upper_bound)
        )
        df = pending_rows(
            self._read(candidates_df, schema).drop(FILE_PATH_COLUMN, "_source_no"),
            order,
            start,
        )
        if upper_bound is not None:
            df = df.where(order.is_before(df.schema, Position(upper_bound), or_at=True))
        return df, files.measures["invalid"] or 0

    @property
    def _table(self) -> MergedTable:
        config_hash = hashlib.sha256(
            repr((list(self.sources), self.cursor)).encode()
        ).hexdigest()[:32]
        return MergedTable(
            BatchStore(self.root / config_hash),
            "files",
            _get_latest_versions,
            max_changes=16,
        )

    def _brought_up_to_date(self) -> tuple[Materialized, StructType | None]:
        """Refresh the zone map. Return current files with `zones` and `rows_invalid`, and the data schema."""
        table = self._table
        batch_id = self._table.batches.next_number()
        new_df = self._listing()
        indexed_df = table.read(before=batch_id)
        schema = None
        if indexed_df is not None:
            schema = load_schema(table.batches.root / (batch_id - 1))
            files = _store_with_stats(new_df.join(indexed_df, _VERSION, "left"))
            if not files.measures["new"]:
                return files, schema
            log.info(
                "%d of %d files are new or have changed",
                files.measures["new"],
                files.count,
            )
            new_df = files.rows.where(col("zones").isNull()).select(_VERSION)
            indexed_df = files.rows.dropna(subset="zones")

        df = self._read(None if indexed_df is None else new_df, schema)
        added_df = new_df.join(
            _compute_zones(df, Order(self.cursor)), _FILE, "left"
        ).fillna({"rows_invalid": 0})
        added_df = added_df.withColumns(
            {"zones": coalesce("zones", array()), "batch": lit(batch_id)}
        )
        files = _store_with_stats(
            added_df if indexed_df is None else added_df.unionByName(indexed_df)
        )
        # Ignore write conflicts: a concurrent job that committed first saved nearly the same entries.
        with suppress(FileExistsError), table.batches.writing(batch_id) as staging_dir:
            table.write(
                files.rows.where(col("batch") == batch_id),
                staging_dir,
                batch_id,
                is_merged=True,
            )
            save_schema(df.schema, staging_dir)
        return files, df.schema

    def _listing(self) -> DataFrame:
        listings = (
            source.list_files(self.root.spark).withColumn("source_no", lit(source_no))
            for source_no, source in enumerate(self.sources)
        )
        return (
            reduce(DataFrame.unionByName, listings)
            .withColumn("file", file_key("file_path"))
            .select(_VERSION)
        )

    def _read(self, files: DataFrame | None, schema: StructType | None) -> DataFrame:
        """Read the given files, or all files if `files` is None or too large to collect to the driver."""
        spark = self.root.spark
        max_files = tuning.task_rows(self.root.spark)
        dfs = []
        selected_files = (
            None
            if files is None
            else files.select(_FILE).distinct().limit(max_files + 1).collect()
        )
        for source_no, source in enumerate(self.sources):
            file_keys = (
                None
                if selected_files is None or len(selected_files) > max_files
                else [
                    key
                    for file_source_no, key in selected_files
                    if file_source_no == source_no
                ]
            )
            if file_keys != []:
                dfs.append(
                    source.load_files(spark, file_keys).withColumn(
                        "_source_no", lit(source_no)
                    )
                )
                if (
                    source.type == "csv"
                    and schema
                    and set(dfs[-1].columns) != set(schema.names)
                ):
                    raise SettingsError(
                        f"a header differs from that of the earlier files: {dfs[-1].columns[:-2]}"
                    )
        if not dfs:
            return create_local_df(spark, [], schema)
        df = with_typed_cursor(reduce(DataFrame.unionByName, dfs), self.cursor)
        has_same_columns = schema is not None and set(df.columns) == set(schema.names)
        return (
            df.select([column(name) for name in schema.names])
            if has_same_columns
            else df
        )


def _store_with_stats(files: DataFrame) -> Materialized:
    return store(
        files,
        new=count_if(col("zones").isNull()),
        zones=F.sum(array_size("zones")),
        invalid=F.sum("rows_invalid"),
    )


def _get_latest_versions(files: DataFrame) -> DataFrame:
    return (
        files.groupBy(_FILE)
        .agg(max_by(struct("*"), "batch").alias("last"))
        .select("last.*")
    )


def _compute_zones(df: DataFrame, order: Order) -> DataFrame:
    """Compute `zones` (`low`, `high`, `rows`) and `rows_invalid` per file. Only aggregates are shuffled."""
    order.check(df.schema)
    offset = order.offset_of(df.schema)
    low = col("low")
    high = col("high")
    row_count = col("rows")
    bins_df = df.groupBy(
        col("_source_no").alias("source_no"),
        file_key(FILE_PATH_COLUMN).alias("file"),
        log_bin(offset, lit(0), _BINS_PER_E_FOLD),
    ).agg(
        F.min(offset).alias("low"),
        F.max(offset).alias("high"),
        count_rows().alias("rows"),
    )

    file_window = Window.partitionBy(_FILE)
    cursor_window = file_window.orderBy("low")
    quantiles_df = bins_df.withColumns(
        {
            "gap": low.cast("double") - lag(high).over(cursor_window),
            "step": trunc_div(
                (F.sum(row_count).over(cursor_window) - row_count) * _STEPS_PER_FILE,
                F.sum(row_count).over(file_window),
            ),
        }
    )
    follows_wide_gap = (
        row_number().over(file_window.orderBy(desc_nulls_first("gap"), "low"))
        <= _GAPS_PER_FILE
    )
    segmented_df = quantiles_df.withColumn("wide", follows_wide_gap).withColumn(
        "stretch", count_if("wide").over(cursor_window)
    )
    zones_df = segmented_df.groupBy(*_FILE, "step", "stretch").agg(
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.sum(row_count).alias("rows"),
    )
    return zones_df.groupBy(_FILE).agg(
        collect_list(when(low.isNotNull(), struct(low, high, row_count))).alias(
            "zones"
        ),
        F.sum(when(low.isNull(), row_count)).alias("rows_invalid"),
    )


def _find_upper_bound(
    zones_df: DataFrame, start: Position | None, chunk_size: int, at_most: int
) -> int | None:
    """Return the lowest zone upper bound guaranteed to cover `chunk_size` pending rows, or None."""
    pending_df = (
        zones_df if start is None else zones_df.where(col("low") > start.offset)
    )
    ordered_zones = OrderedGroups.of(
        pending_df.select("high", "rows"), [], ["high"], at_most
    )
    cumulative_df = ordered_zones.with_running(before=running_sum(col("rows"))).rows
    return (
        cumulative_df.where(col("before") + col("rows") >= chunk_size)
        .agg(F.min("high"))
        .first()[0]
    )
