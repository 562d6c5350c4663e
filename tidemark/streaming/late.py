"""Capture late-arriving rows that a cursor-based run would skip."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidemark.functions.times import epoch_seconds
from tidemark.operators.joins import lookup_join
from tidemark.storage.batches import MergedTable
from tidemark.storage.locations import Location
from tidemark.storage.splits import read_parts, write_parts
from tidemark.streaming.base import BatchedStream

ROUTES = ("on_time", "late")


@dataclass(frozen=True)
class LateRouter(BatchedStream):
    """Routes rows at or below their feed's `high_water` to `late`, and the rest to `on_time`.

    The high watermark is the feed's maximum cursor `ts` in earlier batches. A cursor later than its
    own `arrived_at` does not advance it; otherwise one bad value would make all subsequent rows late.
    Watermarks are stored with the rows in the batch directory, and are joined rather than held as
    keyed state so that a large feed is not processed by a single task.
    """

    def read(self) -> DataFrame | None:
        """Return the union of both outputs with a `route` column."""
        if not self.batches.numbers():
            return None
        route_dfs = [
            self.batches.read(route).withColumn("route", lit(route)) for route in ROUTES
        ]
        return reduce(DataFrame.unionByName, route_dfs)

    @property
    def marks(self) -> MergedTable:
        return MergedTable(self.batches, "marks", _max_high_water_marks)

    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None:
        watermarks_df = self.marks.read(before=number)
        if watermarks_df is None:
            enriched_df = batch.withColumn("high_water", lit(None).cast("long"))
        else:
            enriched_df = lookup_join(batch, watermarks_df, ["feed_id"], "left")
        route = when(col("ts") <= col("high_water"), "late").otherwise("on_time")
        write_parts(enriched_df, route, ROUTES, staging_dir)
        valid_df = read_parts(staging_dir, ["on_time"]).where(
            col("ts") <= epoch_seconds(col("arrived_at"))
        )
        self.marks.write(
            valid_df.select("feed_id", col("ts").alias("high_water")),
            staging_dir,
            number,
        )


def _max_high_water_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("feed_id").agg(F.max("high_water").alias("high_water"))
