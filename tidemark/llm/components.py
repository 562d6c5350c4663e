"""Connected components by randomised contraction.

Each round merges every node into the neighbour with the smallest hash, which shrinks any graph, even a
long chain, by a constant fraction. Once the remaining edges fit in one task, they are solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tidemark import tuning
from tidemark.llm.tasks import map_stream
from tidemark.operators.joins import lookup_join
from tidemark.storage.scratch import Materialized, store


def connected_components(links: DataFrame) -> Materialized:
    """Return each `node` in the edge list `links` (`a`, `b`) with its smallest reachable node as `component`."""
    edges = store(links.select("a", "b"))
    if _fits_one_task(edges):
        return _label_components(edges, 0)
    labels = _label_components(edges, 0).rows.withColumnRenamed("component", "label")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return store(
        lookup_join(labels, component_ids, ["label"]).select("node", "component")
    )


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge (`a`, `b`) in both directions."""
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return links.select(inline(array(struct("a", "b"), reverse_edge)))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute components in memory, returning each node's smallest reachable node. Node IDs are 0-based."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _fits_one_task(links: Materialized) -> bool:
    return links.count <= 4 * tuning.task_rows(links.rows.sparkSession)


def _label_components(links: Materialized, iteration: int) -> Materialized:
    """Label the nodes so that two share a label if and only if they are in the same component."""
    if _fits_one_task(links):
        return store(
            map_stream(
                links.rows.coalesce(1),
                _label_components_locally,
                "node long, component long",
                10_000,
            )
        )

    def hash_sort_key(name: str):
        return struct(
            xxhash64(name, lit(iteration)).alias("rank"), col(name).alias("node")
        )

    merge_targets = store(
        symmetrize_edges(links.rows)
        .groupBy(col("a").alias("node"))
        .agg(F.min(least(hash_sort_key("a"), hash_sort_key("b")))["node"].alias("into"))
    )
    edges = lookup_join(links.rows, merge_targets.renamed("a", "a_into"), ["a"])
    edges = lookup_join(edges, merge_targets.renamed("b", "b_into"), ["b"]).where(
        col("a_into") != col("b_into")
    )
    contracted = edges.select(
        least("a_into", "b_into").alias("a"), greatest("a_into", "b_into").alias("b")
    )
    labels = _label_components(store(contracted.distinct()), iteration + 1).renamed(
        "into", "label"
    )
    labelled = lookup_join(merge_targets.rows, labels, ["into"], "left")
    return store(labelled.select("node", coalesce("label", "into").alias("component")))


def _label_components_locally(
    links: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    nodes, endpoints = np.unique(
        np.array(list(links), np.int64).ravel(), return_inverse=True
    )
    roots = local_connected_components(len(nodes), endpoints[0::2], endpoints[1::2])
    return zip(nodes.tolist(), nodes[roots].tolist())
