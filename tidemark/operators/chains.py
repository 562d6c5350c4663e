"""Plan all chunks of a backlog at once, without splitting rows that tie on the cursor.

Each chunk boundary depends on the previous one, so a naive implementation would loop over the
whole backlog. This module computes the boundaries in parallel instead:

1. Number the rows and partition the row numbers into fixed-size blocks.
2. A chain of chunks can enter a block at only a few points. Each block independently maps every
   entry point to its exit point. One such mapping is a *hop*.
3. Repeatedly self-join the hops (pointer doubling) to find each job's entry point into every block.
4. Walk each block from those entry points and emit the jobs' chunks.

Jobs on the same source share its blocks and hops, and a Python worker holds at most one block at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import trunc_div, ceil_div
from tidemark.operators.joins import with_join_hint
from tidemark.storage.scratch import Materialized, checkpoint, materialize

_STEP_COLUMNS = ("step", "chunk_first", "chunk_last", "cursor_before", "cursor")


def plan_chunks(tie_groups: DataFrame, backlogs: DataFrame) -> DataFrame:
    """Compute chunk boundaries, with one row per job and chunk.

    `tie_groups` has one row (`cursor`, `first_row`, `last_row`) per run of tied rows, and covers the row
    numbers without gaps. `backlogs` has one row (`job_id`, `offset_value`, `chunk_size`,
    `first_row`, `last_row`) per job, whose range must start and end on tie group boundaries.

    Returns `job_id`, `chunk_no`, `previous_offset`, `new_offset`, `first_row` and `last_row`.
    """
    block_size = 4 * tuning.task_rows(tie_groups.sparkSession)
    block_ids = sequence(
        trunc_div(col("first_row"), block_size), trunc_div(col("last_row"), block_size)
    )
    blocks = tie_groups.select(
        explode(block_ids).alias("block"), "cursor", "first_row", "last_row"
    )
    initial_states = backlogs.select(
        "job_id",
        col("chunk_size").cast("long"),
        "first_row",
        col("last_row").alias("end_row"),
        lit(0).cast("long").alias("chunks"),
        col("offset_value").alias("offset"),
    )
    blocks_ahead = _end_block(block_size) - _boundary_block(block_size)
    chunks_ahead = trunc_div(col("end_row") - col("first_row"), col("chunk_size"))
    materialized = materialize(
        initial_states,
        hops=F.max(least(blocks_ahead, chunks_ahead)),
        end=F.max("end_row"),
    )
    entry_states = materialized.rows
    if materialized.measures["hops"]:
        blocks = checkpoint(blocks)
        multi_block_jobs = entry_states.where(blocks_ahead > 0)
        hops = _build_hops(
            blocks, multi_block_jobs, block_size, materialized.measures["end"]
        )
        reachable = _find_reachable_states(
            multi_block_jobs, hops, materialized.measures["hops"], block_size
        )
        entry_states = entry_states.where(blocks_ahead == 0).unionByName(reachable)

    is_first_step = col("step") == 1
    return _walk_blocks(blocks, entry_states, block_size, last_step_only=False).select(
        "job_id",
        (col("chunks") + col("step")).alias("chunk_no"),
        when(is_first_step, col("offset"))
        .otherwise(col("cursor_before"))
        .alias("previous_offset"),
        col("cursor").alias("new_offset"),
        col("chunk_first").alias("first_row"),
        col("chunk_last").alias("last_row"),
    )


def _boundary_block(block_size: int) -> Column:
    """Return the block holding the N-th row of the chunk at `first_row`, which determines where the chunk ends."""
    return trunc_div(
        least(col("first_row") + col("chunk_size") - 1, "end_row"), block_size
    )


def _end_block(block_size: int) -> Column:
    return trunc_div(col("end_row"), block_size)


def _build_hops(
    blocks: DataFrame, multi_block_jobs: DataFrame, block_size: int, end_row: int
) -> DataFrame:
    """For every block that a job crosses, map each entry point to the first row of the chunk that exits it."""
    chunk_size = col("chunk_size")
    crossed_blocks = (
        multi_block_jobs.groupBy("chunk_size", "end_row")
        .agg(F.min(_boundary_block(block_size)).alias("first_block"))
        .select(
            chunk_size,
            explode(sequence("first_block", _end_block(block_size) - 1)).alias("block"),
        )
        .distinct()
    )
    # A chunk starts right after a tie group. Only those after a block's last few groups end in another block.
    exits_block = trunc_div(col("last_row") + chunk_size, block_size) > col("block")
    entry_states = (
        blocks.join(with_join_hint(crossed_blocks), "block")
        .where(exits_block & (col("last_row") < end_row))
        .select(chunk_size, (col("last_row") + 1).alias("first_row"))
        .unionByName(multi_block_jobs.select(chunk_size, "first_row"))
        .distinct()
        .withColumn("end_row", lit(end_row).cast("long"))
    )
    return _walk_blocks(blocks, entry_states, block_size, last_step_only=True).select(
        chunk_size,
        col("first_row").alias("start"),
        (col("chunk_last") + 1).alias("first_row"),
        col("step").alias("chunks"),
        col("cursor").alias("offset"),
        col("block").alias("left_block"),
    )


def _find_reachable_states(
    initial_states: DataFrame, hops: DataFrame, max_hops: int, block_size: int
) -> DataFrame:
    """Find every state the jobs can reach by pointer doubling: each iteration doubles the hop length."""
    is_unfinished = (col("first_row") <= col("end_row")) & (
        col("left_block") < _end_block(block_size)
    )
    reachable = initial_states
    current_hops = materialize(hops)
    for iteration in range(max_hops.bit_length()):
        if iteration:
            current_hops = materialize(_apply_hops(current_hops.rows, current_hops))
        next_states = (
            _apply_hops(reachable, current_hops).where(is_unfinished).drop("left_block")
        )
        reachable = checkpoint(reachable.unionByName(next_states))
    return reachable


def _apply_hops(states: DataFrame, hops: Materialized) -> DataFrame:
    hop = struct("first_row", "chunks", "offset", "left_block").alias("hop")
    hop_lookup = with_join_hint(hops).select(
        "chunk_size", col("start").alias("first_row"), hop
    )
    updates = {
        "first_row": col("hop.first_row"),
        "chunks": col("chunks") + col("hop.chunks"),
        "offset": col("hop.offset"),
        "left_block": col("hop.left_block"),
    }
    return (
        states.join(hop_lookup, ["chunk_size", "first_row"])
        .withColumns(updates)
        .drop("hop")
    )


def _walk_blocks(
    blocks: DataFrame, states: DataFrame, block_size: int, last_step_only: bool
) -> DataFrame:
    """Advance each state, one chunk at a time, to the end of its block.

    A state is a chain of chunks of `chunk_size` that resumes at `first_row` and ends at `end_row`.
    A block with many states is replicated across several salt values (`lane`) to bound each task's output.
    """
    materialized = materialize(states.withColumn("block", _boundary_block(block_size)))
    states = materialized.rows
    rows_ahead = least(col("end_row") - col("first_row"), lit(block_size))
    max_steps = trunc_div(rows_ahead, col("chunk_size")) + 1
    salts_per_block = states.groupBy("block").agg(
        ceil_div(F.sum(max_steps), 2 * block_size).alias("lanes")
    )
    salt_counts = with_join_hint(materialized.reduced(salts_per_block))
    tie_groups = blocks.join(salt_counts, "block").select(
        "block",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        "cursor",
        "last_row",
    )
    salt = pmod(xxhash64(*states.columns), col("lanes"))
    salted_states = states.join(salt_counts, "block").select(
        *states.columns, salt.alias("lane")
    )
    schema = ", ".join(
        [salted_states.schema.toDDL(), *(f"{name} bigint" for name in _STEP_COLUMNS)]
    )
    cogrouped = salted_states.groupBy("block", "lane").cogroup(
        tie_groups.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(
        _make_block_walker(block_size, last_step_only), schema
    )


def _make_block_walker(block_size: int, last_step_only: bool):
    """Build the UDF that walks one block. It is a closure, so executors do not need this package installed."""
    step_cols = _STEP_COLUMNS

    def walk_block(states: pa.Table, tie_groups: pa.Table) -> pa.Table:
        tie_groups = tie_groups.sort_by("last_row")
        tie_ends = tie_groups["last_row"].to_numpy()
        cursors = tie_groups["cursor"].to_numpy()
        chunk_size, first_row, end_row, block = (
            states[name].to_numpy()
            for name in ("chunk_size", "first_row", "end_row", "block")
        )
        active = np.arange(states.num_rows)
        outputs, step = [np.empty((4, 0), np.int64)], 0
        while active.size:
            step += 1
            tie_idx = np.searchsorted(
                tie_ends, np.minimum(first_row + chunk_size - 1, end_row)
            )
            next_row = tie_ends[tie_idx] + 1
            in_block = (next_row <= end_row) & (
                np.minimum(next_row + chunk_size - 1, end_row) // block_size == block
            )
            emit_mask = ~in_block if last_step_only else slice(None)
            outputs.append(
                np.stack([active, np.full_like(active, step), first_row, tie_idx])[
                    :, emit_mask
                ]
            )
            active, first_row, chunk_size, end_row, block = (
                values[in_block]
                for values in (active, next_row, chunk_size, end_row, block)
            )
        state_idx, step_no, chunk_first, tie_idx = np.concatenate(outputs, axis=1)
        cursor_before = cursors[np.searchsorted(tie_ends, chunk_first - 1)]
        result = states.take(state_idx)
        for name, values in zip(
            step_cols,
            (step_no, chunk_first, tie_ends[tie_idx], cursor_before, cursors[tie_idx]),
        ):
            result = result.append_column(name, pa.array(values, pa.int64()))
        return result

    return walk_block
