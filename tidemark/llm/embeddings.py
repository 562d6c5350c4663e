"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a cover tree.

Spark builds the tree's upper levels, halving the radius at each, until every leaf is a block that fits in a
task and has its own local tree. Node pairs are pruned by their centres and radii, or accepted as fully
linked, so a large cluster of near duplicates needs no internal comparisons. The remaining candidate block
pairs are grouped into square tiles, so that a block is shuffled once per tile rather than once per pair.

Pruning is ineffective for vectors spread uniformly over many dimensions. All block pairs are then
compared and the work is quadratic in the row count, although the size of each task stays fixed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import count_rows, trunc_div
from tidemark.llm.components import connected_components, local_connected_components
from tidemark.llm.cover_levels import (
    MAX_PIVOTS,
    TreeLevels,
    build_levels,
    find_node_pairs,
    ancestor_paths,
)
from tidemark.llm.cover_tree import CoverTree, chord, stack_vectors, unit_vector
from tidemark.llm.ordering import with_exclusive_prefix_sum
from tidemark.llm.tasks import map_rows, map_stream
from tidemark.operators.joins import lookup_join, with_join_hint
from tidemark.storage.scratch import Materialized, ScratchScope, store

# Identical vectors are detected by a 128-bit digest: two hashes, each seeded with its column name.
_DIGEST_COLUMNS = ("digest_high", "digest_low")


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    The other settings affect only the execution plan. A node is split around at most `max_pivots` centres.
    A task holds about twice `tile_blocks` blocks of `block_rows` vectors at a time.
    """

    threshold: float = 0.9
    block_rows: int = 2000
    max_pivots: int = 64
    tile_blocks: int = 8

    def __post_init__(self):
        if (
            not 2 <= self.max_pivots <= MAX_PIVOTS
            or min(self.block_rows, self.tile_blocks) < 1
        ):
            raise ValueError(
                f"a split needs 2 to {MAX_PIVOTS} pivots, a block a row, and a tile a block"
            )

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance between linked unit vectors."""
        return float(chord(self.threshold))


def find_near_duplicate_groups(
    vectors: DataFrame, config: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors` (`vec_id`, `embedding`).

    `n_links` counts the other rows directly linked to this one. `component_id` is the smallest id in the
    connected component, and the row with that id is marked `kept`. Cosine similarity is computed in double
    precision, with shorter vectors zero-padded. A vector has no links if it is null, empty or all zeros,
    contains a null or non-finite element, or has no id. Duplicate rows are linked to each other. Other
    columns are ignored, and empty input produces empty output.
    """
    members, points = _deduplicate_vectors(vectors)
    with ScratchScope(vectors.sparkSession) as steps:
        levels = _build_tree_levels(points, config, steps)
        pairs = find_node_pairs(levels, config.reach)
        summaries = _compare_block_pairs(
            levels,
            pairs,
            config,
            steps,
            _summarise_links,
            "point long, links long, partner long",
        )
        if pairs.measures["whole"]:
            summaries = summaries.unionByName(_summarise_fully_linked(levels, pairs))
        summaries = store(summaries).rows
    point_edges = summaries.where(col("point") != col("partner")).select(
        col("point").alias("a"), col("partner").alias("b")
    )
    point_info = points.rows.select("point", "first", "weight")
    edges = lookup_join(
        point_edges,
        store(point_info.select(col("point").alias("a"), col("first").alias("from"))),
        ["a"],
    )
    edges = lookup_join(
        edges,
        store(point_info.select(col("point").alias("b"), col("first").alias("to"))),
        ["b"],
    )
    components = connected_components(
        edges.select(col("from").alias("a"), col("to").alias("b")).distinct()
    )
    link_counts = point_info.join(
        summaries.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    results = link_counts.join(
        with_join_hint(components.renamed("first", "component")), "first", "left"
    ).select(
        "point",
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce("component", "first").alias("component"),
    )
    component_id = coalesce("component", "vec_id")
    return lookup_join(members, store(results), ["point"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def find_near_duplicate_pairs(
    vectors: DataFrame, config: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Return all linked pairs (`a` <= `b`) of distinct vectors, using the smallest id among exact duplicates."""
    points = _deduplicate_vectors(vectors)[1]
    with ScratchScope(vectors.sparkSession) as steps:
        levels = _build_tree_levels(points, config, steps)
        block_pairs = find_node_pairs(levels, config.reach, accept_whole=False)
        pairs = store(
            _compare_block_pairs(
                levels, block_pairs, config, steps, _list_pairs, "one long, other long"
            )
        ).rows
    min_ids = store(points.rows.select("point", "first"))
    edges = lookup_join(
        lookup_join(pairs, min_ids.renamed("one", "x"), ["one"]),
        min_ids.renamed("other", "y"),
        ["other"],
    )
    return edges.select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, Materialized]:
    """Return each row's `point`, and the distinct points with their smallest id (`first`), row count and vector."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    # Spark hashes -0.0 and 0.0 identically, so the zeros are also hashed as a string.
    zeros = F.filter(vector, lambda x: x == 0).cast("string")
    flagged = vectors.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        is_valid.alias("usable"),
        zeros.alias("zeros"),
    )
    hashed = flagged.withColumns(
        {
            name: when(col("usable"), xxhash64(lit(name), "vector", "zeros"))
            for name in _DIGEST_COLUMNS
        }
    )
    deduplicated = (
        hashed.where("usable")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("vec_id").alias("first"),
            count_rows().alias("weight"),
            first("vector").alias("vector"),
        )
    )
    # Input ids may not be unique, so assign surrogate keys and materialize them to keep them stable.
    points = store(
        deduplicated.withColumn("point", monotonically_increasing_id()),
        dimensions=F.max(size("vector")),
    )
    point_ids = store(points.rows.select(*_DIGEST_COLUMNS, "point"))
    members = lookup_join(
        hashed.select("vec_id", *_DIGEST_COLUMNS), point_ids, _DIGEST_COLUMNS, "left"
    )
    return members.drop(*_DIGEST_COLUMNS), points


def _build_tree_levels(
    points: Materialized, config: CosineSimilarityConfig, steps: ScratchScope
) -> TreeLevels:
    dimensions = points.measures["dimensions"]
    unit_vectors = map_rows(
        points.rows.select("point", "weight", "vector"),
        lambda point, weight, vector: [
            (point, weight, unit_vector(vector, dimensions).tobytes())
        ],
        "point long, weight long, unit binary",
    )
    return build_levels(
        unit_vectors, config.reach, config.block_rows, config.max_pivots, steps
    )


def _compare_block_pairs(
    levels: TreeLevels,
    pairs: Materialized,
    config: CosineSimilarityConfig,
    steps: ScratchScope,
    emit_rows: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Compare the block `pairs` not resolved by the radius bounds, applying `emit_rows` to each pair's links."""
    threshold = config.threshold

    def build_block_tree(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["point"].to_numpy()
        weights = block["weight"].to_numpy()
        tree = CoverTree.build(ids, weights, stack_vectors(block["unit"]), threshold)
        return pd.DataFrame([(block["node"].iloc[0], tree.to_bytes())])

    def process_tiles(rows):
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            trees = {}
            for *_, block, other_block, tree_bytes in tile:
                if other_block is None:
                    trees[block] = CoverTree.from_bytes(tree_bytes)
                    continue
                left, right = trees[block], trees[other_block]
                left_idx, right_idx, linked = left.links(right, threshold)
                if block == other_block:
                    linked &= left_idx[:, None] < right_idx
                yield from emit_rows(
                    left.ids[left_idx],
                    left.weights[left_idx],
                    right.ids[right_idx],
                    right.weights[right_idx],
                    linked,
                )

    trees_df = steps.store(
        levels.points.groupBy("node").applyInPandas(
            build_block_tree, "one string, tree binary"
        )
    ).rows
    tile_pairs = _assign_tiles(levels, pairs, config.tile_blocks * config.block_rows)
    tile_blocks = tile_pairs.select(
        "down", "across", explode(array("one", "other")).alias("one")
    ).distinct()
    tiled = tile_pairs.unionByName(
        trees_df.join(with_join_hint(store(tile_blocks)), "one"),
        allowMissingColumns=True,
    )
    # Tiles are few and large, so round-robin assignment causes less skew than hash partitioning.
    num_partitions = tuning.partitions(trees_df.sparkSession)
    tile_col = col("across")
    partition_id = pmod(
        trunc_div(tile_col * (tile_col + 1), 2) + col("down"), lit(num_partitions)
    ).cast("int")
    # Tree rows have a null `other`, so they sort before the pairs of their tile.
    partitioned = tiled.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("down", "across", "other")
    return map_stream(
        partitioned.select("down", "across", "one", "other", "tree"),
        process_tiles,
        schema,
    )


def _assign_tiles(
    levels: TreeLevels, pairs: Materialized, rows_per_side: int
) -> DataFrame:
    """Assign each candidate block pair (`one`, `other`) to a tile, indexed by leaf ranges `down` and `across`."""
    leaves = levels.nodes.where("is_leaf").select("node", "rows")
    leaf_offsets = with_exclusive_prefix_sum(
        leaves, [], ["node"], col("rows"), "before", levels.leaves
    )
    leaf_ranges = store(
        leaf_offsets.select(
            "node", trunc_div(col("before"), rows_per_side).alias("stretch")
        )
    )
    block_pairs = pairs.rows.where(~col("whole")).selectExpr(
        "x.node AS one", "y.node AS other"
    )
    with_tile_row = lookup_join(
        block_pairs, leaf_ranges.renamed("one", "down"), ["one"]
    )
    return lookup_join(with_tile_row, leaf_ranges.renamed("other", "across"), ["other"])


def _summarise_fully_linked(levels: TreeLevels, pairs: Materialized) -> DataFrame:
    """Summarise fully linked node pairs in the format of `_summarise_links`, using only their weights."""
    fully_linked = pairs.rows.where("whole")
    reversed_pairs = fully_linked.where(col("x.node") != col("y.node")).select("y", "x")
    node_totals = (
        fully_linked.select("x", "y")
        .union(reversed_pairs)
        .groupBy(col("x.node").alias("node"))
        .agg(
            F.sum("y.weight").alias("gain"),
            count_if(col("x.node") == col("y.node")).alias("itself"),
            F.min("y.first").alias("partner"),
        )
    )
    node_points = levels.points.select(
        "point", "weight", explode(ancestor_paths("node")).alias("node")
    )
    links = col("gain") - col("itself") * col("weight")
    per_point = lookup_join(node_points, store(node_totals), ["node"]).select(
        "point", links.alias("links"), "partner"
    )
    # A shared partner connects all of a node's points; edges between `first` points connect its other linked nodes.
    return per_point.union(fully_linked.select("x.first", lit(0), "y.first"))


def _summarise_links(
    ids, weights, other_ids, other_weights, linked
) -> Iterator[tuple[int, int, int]]:
    """Return each linked point with its link count and local component representative, instead of every pair."""
    points, inverse = np.unique(np.append(ids, other_ids), return_inverse=True)
    rows, columns = np.nonzero(linked)
    src = inverse[rows]
    dst = inverse[len(ids) + columns]
    link_counts = np.bincount(src, other_weights[columns], len(points)) + np.bincount(
        dst, weights[rows], len(points)
    )
    roots = points[local_connected_components(len(points), src, dst)]
    has_links = link_counts > 0
    return zip(
        points[has_links].tolist(),
        link_counts[has_links].astype(np.int64).tolist(),
        roots[has_links].tolist(),
    )


def _list_pairs(
    ids, _weights, other_ids, _other_weights, linked
) -> Iterator[tuple[int, int]]:
    rows, columns = np.nonzero(linked)
    return zip(ids[rows].tolist(), other_ids[columns].tolist())
