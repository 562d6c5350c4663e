"""Assign documents to evenly sized shards with balanced label propagation, co-locating linked documents.

Linked documents are initially spread across shards. In each round, they propose a move to the shard with
most of their neighbours, and the moves with the highest gain per byte are granted within quotas that keep
every shard near the mean size. Unlinked documents are assigned last to even out the shard sizes.

Single-document moves cannot make room for a whole *group* (a connected component). Large groups are
therefore assigned first, and small groups left split by the quotas are reassigned as a unit.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs".
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.columns import count_rows, create_local_df
from tidemark.llm.components import symmetrize_edges, connected_components
from tidemark.llm.ordering import with_exclusive_prefix_sum
from tidemark.llm.tasks import limit_partitions
from tidemark.operators.joins import lookup_join, with_join_hint
from tidemark.storage.scratch import Materialized, store

# Groups above this fraction of the mean shard size would cause noticeable skew if assigned last.
_LARGE_GROUP_FRACTION = 0.05


@dataclass(frozen=True)
class ShardingConfig:
    """The number of `shards`, and the relative deviation (`slack`) from the mean size that moves may cause.

    Propagation stops when no move is granted, or after `rounds` rounds if set. It always converges
    because every move reduces the edge cut.
    """

    shards: int
    slack: float = 0.02
    rounds: int | None = None

    def __post_init__(self):
        if self.shards < 1 or self.slack < 0:
            raise ValueError(
                "there must be a shard, and the slack must not be negative"
            )


def build_equality_edges(df: DataFrame, col_name: str) -> DataFrame:
    """Build edges (`a`, `b`) from each `doc_id` to the smallest one with the same non-null `col_name`."""
    non_null_df = df.select("doc_id", col(col_name).alias("value")).dropna()
    groups = non_null_df.groupBy("value").agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    representatives = store(groups.where(col("b") != col("last")).drop("last"))
    return lookup_join(non_null_df, representatives, ["value"]).select(
        col("doc_id").alias("a"), "b"
    )


def assign_shards(
    df: DataFrame, links: DataFrame, config: ShardingConfig, order: Sequence[str] = ()
) -> DataFrame:
    """Add or replace `shard` and a contiguous, zero-based `slot` in `df`, which needs `doc_id` and `size`.

    Slots are ordered by the `order` columns, then by a hash of the id. `links` holds id pairs (`a`, `b`).
    Links are deduplicated; self-links and links to null or unknown ids are ignored. A group is split only
    if no shard has capacity for it after larger groups are assigned. Rows with the same id, including
    null, share a shard and each get their own slot. Null or negative sizes count as 0. The result is
    deterministic, and empty input produces empty output.

    The driver holds one number per shard pair and up to twenty groups per shard. Keep `df` narrow, since
    its rows are sorted to assign slots.
    """
    sizes = df.select(
        _hash_id("doc_id"), greatest(col("size").cast("long"), lit(0)).alias("size")
    )
    nodes = store(
        sizes.groupBy("id").agg(F.sum("size").alias("size")), total=F.sum("size")
    )
    mean_load = (nodes.measures["total"] or 0) / config.shards
    edges = _edges(links, nodes)
    components = connected_components(edges.rows.where(col("a") < col("b"))).renamed(
        "id", "group"
    )
    members = store(
        nodes.rows.join(with_join_hint(components), "id", "left").withColumn(
            "group", coalesce("group", "id")
        )
    )
    groups = store(
        members.rows.groupBy("group").agg(
            F.sum("size").alias("size"), count_rows().alias("members")
        )
    )

    large_groups = _assign_large_groups(groups, config, mean_load)
    preassigned = members.rows.join(broadcast(large_groups.dropna()), "group").select(
        "id", "size", "shard"
    )
    unassigned = members.rows.join(with_join_hint(components.select("id")), "id").join(
        broadcast(large_groups.dropna()), "group", "left_anti"
    )
    assignments = _distribute_groups(
        store(limit_partitions(preassigned, nodes.count)),
        unassigned.withColumn("group", col("id")),
        config,
    )
    assignments = _propagate_labels(assignments, edges, config, mean_load)

    small_group_nodes = assignments.rows.join(with_join_hint(components), "id").join(
        broadcast(large_groups), "group", "left_anti"
    )
    split_groups = store(
        small_group_nodes.groupBy("group")
        .agg((F.min("shard") < F.max("shard")).alias("is_split"))
        .where("is_split")
    )
    if split_groups.count:
        split_nodes = store(
            lookup_join(members.rows, split_groups, ["group"], "left_semi")
        )
        assignments = _distribute_groups(
            store(
                assignments.rows.join(with_join_hint(split_nodes), "id", "left_anti")
            ),
            split_nodes.rows,
            config,
        )
    singletons = groups.rows.where(col("members") == 1).join(
        broadcast(large_groups), "group", "left_anti"
    )
    assignments = _distribute_groups(
        assignments,
        singletons.select(col("group").alias("id"), "size", "group"),
        config,
    )

    keyed = df.drop("shard", "slot").select(
        _hash_id("doc_id"),
        struct(*order, _hash_id("doc_id")).alias("turn"),
        struct("*").alias("row"),
    )
    sharded = store(keyed.join(assignments.rows.drop("size"), "id"))
    with_slots = with_exclusive_prefix_sum(
        sharded.rows, ["shard"], ["turn", "row"], lit(1), "slot", sharded.count
    )
    return with_slots.select("row.*", "shard", "slot")


def _hash_id(id_col: str, alias: str = "id") -> Column:
    """Hash an id column, treating null as a regular value. Colliding ids just end up in the same shard."""
    return xxhash64(col(id_col).cast("string")).alias(alias)


def _edges(links: DataFrame, nodes: Materialized) -> Materialized:
    """Return the distinct edges between known nodes, in both directions."""
    valid_edges = store(
        links.where(col("a") != col("b")).select(_hash_id("a", "a"), _hash_id("b", "b"))
    ).rows
    for endpoint in ("a", "b"):
        valid_edges = lookup_join(
            valid_edges, nodes.select("id").renamed(endpoint), [endpoint], "left_semi"
        )
    return store(symmetrize_edges(valid_edges).distinct())


def _assign_large_groups(
    groups: Materialized, config: ShardingConfig, mean_load: float
) -> DataFrame:
    """Assign each large `group`, largest first, to the least-loaded `shard`, or null if it does not fit."""
    large_groups = (
        groups.rows.where(col("size") > _LARGE_GROUP_FRACTION * mean_load)
        .select("size", "group", "members")
        .collect()
    )
    load_heap = [(0, shard) for shard in range(config.shards)]
    assignments = []
    for size, group, num_members in sorted(large_groups, reverse=True):
        load, shard = load_heap[0]
        fits = num_members == 1 or load + size <= (1 + config.slack) * mean_load
        if fits:
            heapq.heapreplace(load_heap, (load + size, shard))
        assignments.append((group, shard if fits else None))
    return create_local_df(
        groups.rows.sparkSession, assignments, "group long, shard int"
    )


def _loads(assignments: Materialized, num_shards: int) -> list[int]:
    load_by_shard = dict(
        limit_partitions(
            assignments.rows.groupBy("shard").sum("size"), assignments.count
        ).collect()
    )
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _propagate_labels(
    assignments: Materialized,
    edges: Materialized,
    config: ShardingConfig,
    mean_load: float,
) -> Materialized:
    """Move linked nodes between shards until no move is granted or the round limit is reached."""
    max_load = (1 + config.slack) * mean_load
    for round_no in islice(count(), config.rounds):
        proposals = _propose_moves(assignments, edges, round_no)
        if not proposals.count:
            break
        # The minimum load mirrors `max_load` around the current average; unassigned nodes can fill the gap later.
        loads = _loads(assignments, config.shards)
        moves = _grant_moves(
            proposals, loads, 2 * sum(loads) / config.shards - max_load, max_load
        )
        if not moves.count:
            break
        with_moves = assignments.rows.join(with_join_hint(moves), "id", "left")
        assignments = store(
            with_moves.select("id", "size", coalesce("to", "shard").alias("shard"))
        )
    return assignments


def _distribute_groups(
    assignments: Materialized, nodes: DataFrame, config: ShardingConfig
) -> Materialized:
    """Assign `nodes` to the least-loaded shards by water-filling, taking whole groups in hash order."""
    groups = store(
        nodes.groupBy("group").agg(F.sum("size").alias("size")), total=F.sum("size")
    )
    if not groups.count:
        return assignments
    total_size = groups.measures["total"]
    loads = _loads(assignments, config.shards)
    target_load = min(
        (total_size + load_sum) / num_shards
        for num_shards, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    hashed = groups.rows.withColumn("draw", xxhash64("group"))
    with_offsets = with_exclusive_prefix_sum(
        hashed, [], ["draw", "group"], col("size"), "before", groups.count
    )
    group_shards = store(
        with_offsets.select(
            "group",
            _bisect_right(col("before") + col("size") / 2, boundaries).alias("shard"),
        )
    )
    new_assignments = lookup_join(nodes, group_shards, ["group"]).select(
        "id", "size", "shard"
    )
    return store(
        limit_partitions(
            assignments.rows.unionByName(new_assignments),
            assignments.count + groups.count,
        )
    )


def _bisect_right(value: Column, boundaries: list[float], offset: int = 0) -> Column:
    """Build a binary search expression that counts the `boundaries` less than or equal to `value`."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    left = _bisect_right(value, boundaries[:mid], offset)
    right = _bisect_right(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value < boundaries[mid], left).otherwise(right)


def _propose_moves(
    assignments: Materialized, edges: Materialized, round_no: int
) -> Materialized:
    """Return nodes whose move to shard `to` would reduce the edge cut. No two of them are neighbours."""
    neighbour_shards = lookup_join(
        edges.rows, assignments.select("id", "shard").renamed("b", "to"), ["b"]
    )
    votes = neighbour_shards.groupBy(col("a").alias("id"), "to").agg(
        count_rows().alias("votes")
    )
    current_shard_votes = F.sum(
        when(col("to") == col("shard"), col("votes")).otherwise(0)
    )
    best = F.max(struct("votes", xxhash64("id", "to", lit(round_no)), "to"))
    votes_by_node = (
        limit_partitions(votes, edges.count)
        .join(with_join_hint(assignments), "id")
        .groupBy("id", "size", "shard")
    )
    gains = votes_by_node.agg(
        best["to"].alias("to"), (best["votes"] - current_shard_votes).alias("gain")
    )
    candidates = store(limit_partitions(gains.where(col("gain") > 0), edges.count))
    if not candidates.count:
        return candidates

    # Neighbours that move in the same round could just swap shards, so only the higher hash may move.
    candidate_edges = lookup_join(
        edges.rows, candidates.select("id").renamed("b"), ["b"], "left_semi"
    )
    lower_priority = candidate_edges.where(
        xxhash64("a", lit(round_no)) < xxhash64("b", lit(round_no))
    )
    deferred_ids = store(
        limit_partitions(
            lower_priority.select(col("a").alias("id")).distinct(), edges.count
        )
    )
    return store(candidates.rows.join(with_join_hint(deferred_ids), "id", "left_anti"))


def _grant_moves(
    proposals: Materialized, loads: list[int], min_load: float, max_load: float
) -> Materialized:
    """Return the proposed moves (`id`, `to`) that fit within the quotas."""
    pair_sizes = limit_partitions(
        proposals.rows.groupBy("shard", "to").sum("size"), proposals.count
    ).collect()
    demand = {(source, target): size for source, target, size in pair_sizes}
    quotas = _compute_move_quotas(demand, loads, min_load, max_load)
    if quotas == demand:
        return proposals.select("id", "to")
    quota_rows = [
        (source, target, float(quota)) for (source, target), quota in quotas.items()
    ]
    scored = proposals.rows.withColumn("bytes_per_gain", col("size") / col("gain"))
    with_offsets = with_exclusive_prefix_sum(
        scored,
        ["shard", "to"],
        ["bytes_per_gain", "id"],
        col("size"),
        "before",
        proposals.count,
    )
    # Small enough to broadcast: at most one row per shard pair.
    quotas_df = broadcast(
        create_local_df(
            with_offsets.sparkSession, quota_rows, "shard int, to int, quota double"
        )
    )
    granted = with_offsets.join(quotas_df, ["shard", "to"]).where(
        col("before") + col("size") <= col("quota")
    )
    return store(limit_partitions(granted.select("id", "to"), proposals.count))


def _compute_move_quotas(
    demand: dict[tuple[int, int], int],
    loads: list[int],
    min_load: float,
    max_load: float,
) -> dict:
    """Compute each shard pair's byte quota: what can be swapped evenly, plus a share of the spare capacity."""
    swapped = {
        (source, target): min(size, demand.get((target, source), 0))
        for (source, target), size in demand.items()
    }
    outflow, inflow = Counter(), Counter()
    for (source, target), size in demand.items():
        outflow[source] += size - swapped[source, target]
        inflow[target] += size - swapped[source, target]

    def allowed_fraction(capacity: float, requested: int) -> float:
        return 1 if requested <= max(capacity, 0) else max(capacity, 0) / requested

    return {
        (source, target): swapped[source, target]
        + (size - swapped[source, target])
        * min(
            allowed_fraction(loads[source] - min_load, outflow[source]),
            allowed_fraction(max_load - loads[target], inflow[target]),
        )
        for (source, target), size in demand.items()
    }
