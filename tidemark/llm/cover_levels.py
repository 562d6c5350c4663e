"""Build and traverse the upper levels of a cover tree as DataFrames, since their nodes don't fit in one task.

A node's ID is its path from the root, so IDs sort in tree order and an ancestor's ID is a prefix.
Neither nodes nor samples are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count_if,
    explode,
    first,
    left,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemark import tuning
from tidemark.functions.columns import count_rows, ceil_div
from tidemark.llm.cover_tree import EPSILON, NodeSplit, stack_vectors
from tidemark.llm.tasks import limit_partitions
from tidemark.operators.joins import lookup_join
from tidemark.storage.scratch import Materialized, ScratchScope, store

_ROOT_PATH = "/"
# Number of hex digits that each level appends to a node's path.
_PATH_SEGMENT_DIGITS = 4
# A path segment must be able to index all of a node's children, of which there are at most three per pivot.
MAX_PIVOTS = 16**_PATH_SEGMENT_DIGITS // 3

_SAMPLE_ROWS = 512
# A node's points are assigned to its children in chunks of this many blocks.
_PIECE_BLOCKS = 4

_ASSIGNMENT_SCHEMA = "point long, weight long, unit binary, node string, centre array<double>, distance double, span double"


@dataclass(frozen=True)
class TreeLevels:
    """The tree's `nodes` and its `points` (`point`, `weight`, `unit`), with each point's leaf in `node`.

    Each node has a `centre`, a measured `radius`, `rows`, `weight`, its `first` point and `is_leaf`.
    `span` is the radius around the node's pivot; it is this radius that halves at each level.
    """

    nodes: DataFrame
    points: DataFrame
    leaves: int


def build_levels(
    points: DataFrame,
    max_distance: float,
    block_rows: int,
    max_pivots: int,
    scratch: ScratchScope,
) -> TreeLevels:
    """Split `points` level by level until every leaf has at most 1.5 * `block_rows` rows."""

    def aggregate_nodes(assignments: DataFrame) -> Materialized:
        nodes = assignments.groupBy("node").agg(
            first("centre", ignorenulls=True).alias("centre"),
            F.max("distance").alias("radius"),
            F.max("span").alias("span"),
            count_rows().alias("rows"),
            F.sum("weight").alias("weight"),
            F.min("point").alias("first"),
            (2 * count_rows() <= 3 * block_rows).alias("is_leaf"),
        )
        return store(nodes, leaves=count_if("is_leaf"))

    root_cols = {
        "node": lit(_ROOT_PATH),
        "centre": array(lit(0.0)),
        "distance": lit(1.0),
        "span": lit(2.0),
    }
    assignments, levels, leaf_point_dfs = (
        scratch.store(points.withColumns(root_cols)).rows,
        [],
        [],
    )
    while True:
        levels.append(nodes := aggregate_nodes(assignments))
        members = assignments.select("node", "point", "weight", "unit")
        if nodes.measures["leaves"] == nodes.count:
            return TreeLevels(
                reduce(DataFrame.unionByName, (level.rows for level in levels)),
                reduce(DataFrame.unionByName, leaf_point_dfs, members),
                sum(level.measures["leaves"] for level in levels),
            )
        oversized = nodes.reduced(
            nodes.rows.where(~col("is_leaf")).select("node", "span", "rows", "first")
        )
        if nodes.measures["leaves"]:
            leaf_point_dfs.append(
                lookup_join(members, oversized.select("node"), ["node"], "left_anti")
            )
        assignments = scratch.store(
            _split(
                lookup_join(members, oversized, ["node"]),
                max_distance,
                block_rows,
                max_pivots,
            )
        ).rows


def find_node_pairs(
    levels: TreeLevels, max_distance: float, accept_whole: bool = True
) -> Materialized:
    """Find candidate node pairs `x` <= `y` by dual-tree traversal.

    Any two points within `max_distance` are covered by exactly one pair. A pair is pruned if its centre
    distance minus both radii exceeds `max_distance`, and marked `whole` if even its farthest points are
    within it. All other pairs are expanded, down to pairs of leaves. The `whole` measure counts marked pairs.
    """
    spark = levels.nodes.sparkSession
    x = col("x")
    y = col("y")
    parent = left("node", F.length("node") - _PATH_SEGMENT_DIGITS)
    # Treat a leaf as its own child so that it carries over while the other node in the pair is expanded.
    parent_keys = explode(
        array_compact(array(parent, when(col("is_leaf"), col("node"))))
    )
    children = store(
        levels.nodes.select(parent_keys.alias("parent"), struct("*").alias("child"))
    )

    squared_diffs = zip_with(x["centre"], y["centre"], lambda a, b: (a - b) * (a - b))
    centre_distance = sqrt(
        aggregate(squared_diffs, lit(0.0), lambda acc, value: acc + value)
    )
    radius_sum = x["radius"] + y["radius"] + EPSILON
    all_match = (
        lit(accept_whole)
        & (radius_sum <= max_distance)
        & (centre_distance + radius_sum <= max_distance)
    )
    needs_expansion = ~col("whole") & ~(x["is_leaf"] & y["is_leaf"])

    frontier = levels.nodes.where(col("node") == _ROOT_PATH).selectExpr(
        "node AS one", "node AS other"
    )
    rounds, frontier_size = [], 1
    while frontier_size:
        x_expanded = lookup_join(frontier, children.renamed("one", "x"), ["one"])
        x_expanded = x_expanded.repartition(
            tuning.partitions(spark), x["node"], "other"
        )
        child_pairs = lookup_join(
            x_expanded,
            children.renamed("other", "y"),
            ["other"],
            where=x["node"] <= y["node"],
        )
        candidates = child_pairs.where(
            centre_distance - radius_sum <= max_distance
        ).select(
            x.dropFields("centre").alias("x"),
            y.dropFields("centre").alias("y"),
            all_match.alias("whole"),
        )
        candidates = limit_partitions(candidates, frontier_size * children.count**2)
        rounds.append(
            store(candidates, open=count_if(needs_expansion), whole=count_if("whole"))
        )
        frontier = (
            rounds[-1]
            .rows.where(needs_expansion)
            .selectExpr("x.node AS one", "y.node AS other")
        )
        frontier_size = rounds[-1].measures["open"]
    return Materialized(
        reduce(DataFrame.unionByName, (pairs.rows for pairs in rounds)).where(
            ~needs_expansion
        ),
        sum(pairs.count - pairs.measures["open"] for pairs in rounds),
        sum(pairs.size for pairs in rounds),
        {"whole": sum(pairs.measures["whole"] for pairs in rounds)},
    )


def ancestor_paths(node_col: str) -> Column:
    """Return the paths of a node and all its ancestors."""
    lengths = sequence(
        lit(len(_ROOT_PATH)), F.length(node_col), lit(_PATH_SEGMENT_DIGITS)
    )
    return transform(lengths, lambda length: left(node_col, length))


def _split(
    members: DataFrame, max_distance: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each point to a child of its node and compute its `distance` from that child's `centre`.

    `centre` is only populated on some rows. Children are chosen from a bounded sample of each node,
    which affects the shape of the tree but not the results.
    """

    def plan_split(sample: pd.DataFrame) -> pd.DataFrame:
        node, span, num_rows = sample[["node", "span", "rows"]].iloc[0]
        vectors = stack_vectors(sample.sort_values("point")["unit"])
        split = NodeSplit.choose(
            vectors, span, max_distance, -(-num_rows // block_rows), max_pivots
        )
        return pd.DataFrame([(node, num_rows, split.to_bytes())])

    def assign_to_children(chunk: pd.DataFrame, plans: pd.DataFrame) -> pd.DataFrame:
        if chunk.empty:
            return pd.DataFrame()
        split = NodeSplit.from_bytes(plans["split"].iloc[0])
        node = plans["node"].iloc[0]
        vectors = stack_vectors(chunk["unit"])
        children, centres, spans = split.deal(vectors, chunk["draw"].to_numpy())
        sparse_centres = np.full(len(chunk), None)
        for row in np.unique(children, return_index=True)[1]:
            sparse_centres[row] = centres[row]
        return chunk[["point", "weight", "unit"]].assign(
            node=[
                f"{node}{child:0{_PATH_SEGMENT_DIGITS}x}" for child in children.tolist()
            ],
            centre=sparse_centres,
            distance=np.linalg.norm(vectors - centres, axis=1),
            span=spans,
        )

    def salted_hash(salt: str) -> Column:
        return xxhash64("point", "node", lit(salt))

    is_sampled = (pmod(salted_hash("sample"), col("rows")) < _SAMPLE_ROWS) | (
        col("point") == col("first")
    )
    samples = members.where(is_sampled).groupBy("node")
    plans = store(
        samples.applyInPandas(plan_split, "node string, rows long, split binary")
    ).rows
    num_chunks = ceil_div(col("rows"), _PIECE_BLOCKS * block_rows)
    chunk_plans = plans.select(
        "node", "split", explode(sequence(lit(0), num_chunks - 1)).alias("piece")
    )
    chunked = members.withColumns(
        {"piece": pmod(salted_hash("piece"), num_chunks), "draw": salted_hash("child")}
    )
    grouped = chunked.drop("span", "rows", "first").groupBy("node", "piece")
    return grouped.cogroup(chunk_plans.groupBy("node", "piece")).applyInPandas(
        assign_to_children, _ASSIGNMENT_SCHEMA
    )
