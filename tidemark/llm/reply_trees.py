"""Extract root-to-leaf paths from reply trees by pointer doubling with iterative self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.ordering import with_exclusive_prefix_sum
from tidemark.operators.joins import salted_join
from tidemark.storage.scratch import Materialized, store

_MESSAGE_KEY = ["tree", "message_id"]


def thread_by_turn(turns: DataFrame) -> DataFrame:
    """Convert turns (`conv_id`, `turn`, `role`, `text`) into messages, each a reply to the previous one.

    Null turns sort last, ties are broken by role and text, and duplicate rows remain separate messages.
    """
    with_null_flag = turns.select(
        "conv_id", col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    numbered = with_exclusive_prefix_sum(
        with_null_flag,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text"],
        lit(1),
        "message_id",
    )
    parent_id = when(col("message_id") > 0, col("message_id") - 1).alias("parent_id")
    return store(
        numbered.select(
            "conv_id", "message_id", parent_id, "role", "text", lit(0.0).alias("score")
        )
    ).rows


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top `branches` root-to-leaf paths of each conversation by mean score.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. The result has
    `conv_id`, `branch` (1-based), `leaf_id`, `score` and `turns`, the path's roles and texts from the root.
    Ties go to the longer path, then to the smaller leaf id. A null score is treated as 0, and a null
    `conv_id` as a regular conversation. A message whose parent is null or missing is a root. Messages
    with a null id, and those in or descending from a cycle, are excluded. Rows are deduplicated by id,
    keeping the highest score. Other columns are ignored. Empty input returns an empty result.

    Each path must fit in one row, but a whole tree need not. Reply counts may be arbitrarily skewed.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    body_hash = xxhash64("role", "text").alias("body")
    valid_messages = messages.where(col("message_id").isNotNull()).withColumn(
        "tree", struct("conv_id")
    )
    best_record = F.max(struct(score, col("parent_id").alias("up"), body_hash)).alias(
        "chosen"
    )
    nodes = (
        valid_messages.groupBy(*_MESSAGE_KEY)
        .agg(best_record)
        .select(*_MESSAGE_KEY, "chosen.*")
    )
    levels = _build_ancestor_levels(
        nodes.withColumns({"depth": lit(0).cast("long"), "total": col("score")}).drop(
            "score"
        )
    )

    parents = levels[0].rows.select("tree", col("up").alias("message_id")).distinct()
    leaves = (
        levels[-1]
        .rows.where(col("up").isNull())
        .join(parents, _MESSAGE_KEY, "left_anti")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("depth"), "message_id"
    )
    ranked = leaves.withColumn("score", col("total") / (col("depth") + 1)).withColumn(
        "branch", row_number().over(rank_window)
    )
    path = struct("branch", col("message_id").alias("leaf_id"), "score").alias("path")
    path_nodes = _expand_paths(
        ranked.where(col("branch") <= branches).select(*_MESSAGE_KEY, "depth", path),
        levels[:-1],
    )

    bodies = valid_messages.select(
        *_MESSAGE_KEY, body_hash, "role", "text"
    ).dropDuplicates([*_MESSAGE_KEY, "body"])
    path_messages = path_nodes.join(
        levels[0].rows.select(*_MESSAGE_KEY, "body"), _MESSAGE_KEY
    ).join(bodies, [*_MESSAGE_KEY, "body"])
    sorted_turns = sort_array(
        collect_list(struct("depth", struct("role", "text").alias("turn")))
    )
    return (
        path_messages.groupBy("tree", "path")
        .agg(sorted_turns["turn"].alias("turns"))
        .select("tree.conv_id", "path.*", "turns")
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[Materialized]:
    """Build binary lifting tables of each message's ancestors.

    Level k holds the 2^k-th ancestor (`up`, null past the root) and the depth and score accumulated below it.
    """
    unresolved_count = count("up")
    levels = [store(nodes, climbing=unresolved_count)]
    max_width = _tree_width_bound(levels[0].rows)
    while levels[-1].measures["climbing"]:
        current_level = levels[-1].rows
        ancestors = current_level.select(
            "tree",
            col("message_id").alias("up"),
            struct("up", "depth", "total").alias("above"),
        )
        unresolved = current_level.where(col("up").isNotNull())
        updated = salted_join(
            unresolved, ancestors, ["tree", "up"], "left", at_most=max_width
        ).select(
            *_MESSAGE_KEY,
            "above.up",
            "body",
            (col("depth") + coalesce(col("above.depth") + 1, lit(0))).alias("depth"),
            (col("total") + coalesce("above.total", lit(0.0))).alias("total"),
        )
        levels.append(
            store(
                updated.unionByName(current_level.where(col("up").isNull())),
                climbing=unresolved_count,
            )
        )
        if levels[-1].measures["climbing"] == levels[-2].measures["climbing"]:
            # In a tree, at least one message reaches its root per iteration, so only cycles remain.
            break
    return levels


def _tree_width_bound(nodes: DataFrame) -> int:
    """Return an upper bound on a message's descendants at any one depth: each beyond the first needs a fork."""
    fork_counts = nodes.groupBy("tree").agg(
        (count("up") - count_distinct("up")).alias("forks")
    )
    return (fork_counts.agg(F.max("forks")).first()[0] or 0) + 1


def _expand_paths(leaves: DataFrame, levels: list[Materialized]) -> DataFrame:
    """Return all messages on the paths to `leaves` by adding each node's 2^k-th ancestor, for decreasing k."""
    path_nodes = leaves
    for k, level in reversed(list(enumerate(levels))):
        ancestor_depth = col("depth") - 2**k
        ancestor = when(
            ancestor_depth >= 0,
            struct(col("up").alias("message_id"), ancestor_depth.alias("depth")),
        )
        joined = path_nodes.join(
            level.rows.select(*_MESSAGE_KEY, "up").hint("merge"), _MESSAGE_KEY
        )
        node_and_ancestor = inline(array(struct("message_id", "depth"), ancestor))
        path_nodes = joined.select("tree", "path", node_and_ancestor).where(
            col("depth").isNotNull()
        )
    return path_nodes
