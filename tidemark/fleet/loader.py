"""Incrementally load committed chunks into a target table, replacing rewound rows with replayed ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct

from tidemark.functions.cursors import is_past_offset
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import OrderedGroups, adjacent_value, running_min
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.ledger import COMMIT_ORDER
from tidemark.storage.locations import Location
from tidemark.storage.scratch import materialize

_LOAD_ORDER = (*COMMIT_ORDER, "output_path")


@dataclass(frozen=True)
class ChunkLoader:
    """Applies ledger commits to an append-only target table.

    Each commit retracts its job's loaded rows above its offset, and loads the rows in its folder from the
    previous offset (exclusive) to its own (inclusive). A job's commits must reach the ledger in order.

    A run appends a numbered load and then saves the loader's position per job. Stored rows are never
    rewritten: to retract rows, a load records a cutoff cursor above which rows of earlier loads are ignored.
    """

    root: Location

    def run(self, commits: DataFrame, outputs: DataFrame) -> None:
        """Load the unprocessed commits from `outputs`, which holds the output rows with their `output_path`."""
        self.save_position(self.load(commits, outputs))

    def load(self, commits: DataFrame, outputs: DataFrame) -> DataFrame:
        """Write the next load and return the new positions. The rows become visible once those are saved."""
        load_number = self._positions.next_number()
        commit = struct(*_LOAD_ORDER)
        distinct_commits = commits.select("job_id", *_LOAD_ORDER).distinct()
        if load_number > 1:
            saved_positions = PARQUET.read([self._positions.root / (load_number - 1)])
        else:
            saved_positions = distinct_commits.limit(0).select(
                "job_id", commit.alias("position")
            )
        new_commits = materialize(
            lookup_join(distinct_commits, saved_positions, ["job_id"], "left").where(
                is_past_offset(commit, col("position"))
            )
        )
        offset = col("offset_value")
        ordered_commits = OrderedGroups.of(
            new_commits.rows, ["job_id"], _LOAD_ORDER, at_most=new_commits.count
        ).with_running(
            before=adjacent_value(offset), lowest_later=running_min(offset, after=True)
        )
        offset_ranges = ordered_commits.rows.select(
            "job_id",
            "run_seq",
            "output_path",
            coalesce("before", "position.offset_value").alias("_above"),
            least(offset, "lowest_later").alias("_through"),
        )
        in_range = is_past_offset(col("ts"), col("_above")) & (
            col("ts") <= col("_through")
        )
        rows = lookup_join(
            outputs, offset_ranges, ["output_path"], where=in_range
        ).drop("output_path", "_above", "_through")
        rewinds = new_commits.rows.where(offset < col("position.offset_value")).groupBy(
            "job_id"
        )

        if (self._loads.root / load_number).exists():
            self._loads.root.set_aside(str(load_number))
        with self._loads.writing(load_number) as staging:
            PARQUET.write(rows.withColumn("_load", lit(load_number)), staging / "rows")
            PARQUET.write(
                rewinds.agg(
                    F.min(offset).alias("_cut"), lit(load_number).alias("_cut_in")
                ),
                staging / "cuts",
            )
        all_positions = saved_positions.unionByName(
            new_commits.rows.select("job_id", commit.alias("position"))
        )
        return all_positions.groupBy("job_id").agg(F.max("position").alias("position"))

    def save_position(self, positions: DataFrame) -> None:
        with self._positions.writing(self._positions.next_number()) as staging:
            PARQUET.write(positions, staging)

    def read(self) -> DataFrame | None:
        """Return the target table's rows with `job_id` and `run_seq`, or None before the first run."""
        next_load_number = self._positions.next_number()
        rows = self._loads.read("rows", before=next_load_number)
        if rows is None:
            return None
        is_retracted = (col("_cut_in") > col("_load")) & (col("ts") > col("_cut"))
        return lookup_join(
            rows,
            self._loads.read("cuts", before=next_load_number),
            ["job_id"],
            "left_anti",
            is_retracted,
        ).drop("_load")

    @property
    def _loads(self) -> BatchStore:
        return BatchStore(self.root / "loads")

    @property
    def _positions(self) -> BatchStore:
        return BatchStore(self.root / "positions")
