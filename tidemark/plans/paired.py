"""Incrementally join two sources with independent offsets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.functions.columns import column
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import cut_chunk
from tidemark.operators.joins import lookup_join
from tidemark.plans.delivery import Delivery
from tidemark.sinks.base import Target
from tidemark.storage.batches import BatchStore
from tidemark.storage.formats import PARQUET
from tidemark.storage.key_index import KeyIndex
from tidemark.storage.ledger import Commit, Ledger, next_run_seq
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import Materialized, materialize, store

_PARTNER = "_partner"
_IS_NEW = "_is_new"


@dataclass(frozen=True)
class JoinSource:
    """One side of the join. Rows with the same cursor value stay in the same chunk."""

    source: Callable[[], DataFrame]
    cursor: str
    join_on: str
    chunk_size: int


@dataclass(frozen=True)
class PairedJob:
    """An incremental join that emits each parent-child pair once, as soon as both rows have been read.

    Parents are unique on `join_on` and may have any number of children. Besides writing matched pairs,
    each launch adds its parents to one index and its unmatched children to another. Later launches
    read only the index buckets for their join keys. Both offsets are saved in a single commit.
    """

    job_id: str
    parents: JoinSource
    children: JoinSource
    root: Location
    ledger: Ledger

    def launch(self) -> Commit | None:
        """Process one chunk from each source. Return None without committing if both are empty."""
        last_commit = self.ledger.last(self.job_id)
        parents_df, parent_end, parent_count = self._cut(self.parents, last_commit, 0)
        children_df, child_end, child_count = self._cut(self.children, last_commit, 1)
        if parent_count + child_count == 0:
            return None
        end_offsets = (parent_end, child_end)
        combined_position = Position(
            max(end for end in end_offsets if end is not None),
            tuple(None if end is None else str(end) for end in end_offsets),
        )
        delivery = Delivery(
            self.job_id, self.ledger, Target(self.root), last_commit, combined_position
        )
        with Draft(self.root) as draft:
            self._write(store(parents_df), store(children_df), draft, delivery.run_seq)
            return delivery.commit(draft, parent_count + child_count)

    def drain(self) -> None:
        while self.launch() is not None:
            continue

    def delivered(self) -> DataFrame:
        """Return all committed pairs, with the `run_seq` of the launch that matched them."""
        next_seq = next_run_seq(self.ledger.last(self.job_id))
        pairs_df = BatchStore(self.root).read("pairs", next_seq)
        if pairs_df is not None:
            return pairs_df
        empty_parents_df = (
            self.parents.source()
            .limit(0)
            .withColumn(_PARTNER, column(self.parents.join_on))
        )
        return self._pairs(empty_parents_df, self.children.source().limit(0), 0)

    def _cut(
        self, side: JoinSource, last_commit: Commit | None, side_index: int
    ) -> tuple[DataFrame, int | None, int]:
        saved_offset = last_commit and last_commit.position.key[side_index]
        start = None if saved_offset is None else Position(int(saved_offset))
        df = side.source()
        chunk = cut_chunk(df, Order(side.cursor), start, side.chunk_size)
        if chunk is None:
            return df.limit(0), start and start.offset, 0
        return chunk.rows, chunk.end.offset, chunk.rows_in

    def _write(
        self,
        parents: Materialized,
        children: Materialized,
        draft: Location,
        run_seq: int,
    ) -> None:
        """Join new children to all parents, and previously unmatched children to new parents.

        Matched children can stay in the index: parent keys are unique, so they will not match again.
        """
        parent_key = self.parents.join_on
        child_key = self.children.join_on
        parent_index = KeyIndex(self.root, "parents", parent_key, parents.rows.schema)
        waiting_index = KeyIndex(self.root, "waiting", child_key, children.rows.schema)
        candidates_df = parents.rows.withColumn(_IS_NEW, lit(True))
        if run_seq > 1:
            join_keys = materialize(
                children.rows.select(column(child_key).alias(parent_key)).distinct()
            )
            indexed_df = lookup_join(
                parent_index.near(join_keys.rows, run_seq),
                join_keys,
                [parent_key],
                "left_semi",
            )
            candidates_df = candidates_df.unionByName(
                indexed_df.withColumn(_IS_NEW, lit(False))
            )
        lookup = store(candidates_df.withColumn(_PARTNER, column(parent_key)))
        all_parents, new_parents = (
            lookup.reduced(df.drop(_IS_NEW))
            for df in (lookup.rows, lookup.rows.where(_IS_NEW))
        )
        pairs_df = self._pairs(all_parents, children.rows, run_seq)
        if run_seq > 1:
            waiting_df = waiting_index.near(
                parents.rows.select(column(parent_key)), run_seq
            )
            pairs_df = pairs_df.unionByName(
                self._pairs(new_parents, waiting_df, run_seq)
            )
        PARQUET.write(pairs_df, draft / "pairs")

        keyed_df = children.rows.withColumn(_PARTNER, column(child_key))
        unmatched_df = lookup_join(
            keyed_df, lookup.select(_PARTNER), [_PARTNER], "left_anti"
        ).drop(_PARTNER)
        parent_index.write(parents, draft, run_seq)
        waiting_index.write(children.reduced(unmatched_df), draft, run_seq)

    def _pairs(
        self, parents: DataFrame | Materialized, children: DataFrame, run_seq: int
    ) -> DataFrame:
        joined_df = lookup_join(
            children.withColumn(_PARTNER, column(self.children.join_on)),
            parents,
            [_PARTNER],
        )
        return joined_df.drop(_PARTNER).withColumn("run_seq", lit(run_seq).cast("long"))
