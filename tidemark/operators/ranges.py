"""Inequality joins whose cost scales with the output size, regardless of key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from tidemark.functions.columns import column
from tidemark.operators.joins import as_of_join, lookup_join, range_join
from tidemark.operators.ordering import OrderedGroups, number_rows, running_sum
from tidemark.storage.scratch import checkpoint, materialize


def threshold_join(
    df: DataFrame, limits_df: DataFrame, by: Sequence[str], value: Column, limit: Column
) -> DataFrame:
    """Join `df` to `limits_df` on the keys `by`, where `value` <= `limit`.

    Both sides are sorted together, so the matches for each limit form a contiguous range of row numbers
    and non-matching pairs are never evaluated. Nulls never match. The two sides must not share any
    column names other than the join keys.
    """
    key_cols = [column(name) for name in by]
    limit_cols = [column(name) for name in limits_df.columns if name not in by]
    values_df = df.select(
        *key_cols,
        value.alias("_at"),
        lit(False).alias("_is_limit"),
        struct("*").alias("_row"),
    )
    thresholds_df = limits_df.select(
        *key_cols,
        limit.alias("_at"),
        lit(True).alias("_is_limit"),
        struct(*limit_cols).alias("_limit"),
    )
    union_df = checkpoint(
        values_df.unionByName(thresholds_df, allowMissingColumns=True).dropna(
            subset=[*by, "_at"]
        )
    )
    ordered = OrderedGroups.sliced(union_df, [], [*by, "_at", "_is_limit"])
    counts_df = checkpoint(
        ordered.with_running(_before=running_sum((~col("_is_limit")).cast("long"))).rows
    )

    starts_df = counts_df.groupBy(*key_cols).agg(
        (F.min("_before") + 1).alias("first_row")
    )
    ends_df = counts_df.where("_is_limit").select(
        *key_cols, "_limit", col("_before").alias("last_row")
    )
    ranges_df = lookup_join(ends_df, starts_df, by).where(
        col("first_row") <= col("last_row")
    )
    numbered_df = counts_df.where(~col("_is_limit")).select(
        "_row", (col("_before") + 1).alias("row_no")
    )
    return range_join(
        numbered_df, ranges_df.select("_limit", "first_row", "last_row")
    ).select("_row.*", "_limit.*")


def box_range_join(
    df: DataFrame, boxes_df: DataFrame, by: Sequence[str], x: Column, y: Column
) -> DataFrame:
    """Join `df` to `boxes_df` on the keys `by`, where `after` < `x` <= `through` and `y` <= `top`.

    The box edges split the x axis into numbered slots, which form the leaves of a segment tree. A box is
    covered by at most two nodes per level, and a row falls under one. Each row is replicated only to
    ancestor nodes whose maximum `top` is at least `y`, which guarantees a match. Within a node, only `y`
    still needs to be compared.
    """
    boxes_df = checkpoint(
        boxes_df.where(col("after") < col("through")).dropna(subset=[*by, "top"])
    )
    edges_df = boxes_df.select(
        *by, explode(array("after", "through")).alias("_edge")
    ).distinct()
    slots = materialize(
        number_rows(edges_df, [*by, "_edge"], "_slot").select(*by, "_edge", "_slot")
    )
    levels = explode(sequence(lit(0), lit(slots.count.bit_length()))).alias("_level")
    for edge_col, slot_col in (("after", "_first"), ("through", "_end")):
        boxes_df = lookup_join(
            boxes_df, slots.renamed(*by, edge_col, slot_col), [*by, edge_col]
        )

    def get_node_index(slot: Column) -> Column:
        return call_function("shiftright", slot, col("_level"))

    def to_node_id(index: Column) -> Column:
        return shiftleft(index, 6) + col("_level")

    start = get_node_index(col("_first") - 1) + 1
    end = get_node_index(col("_end"))
    boundary_nodes = array(
        when(start % 2 == 1, to_node_id(start)), when(end % 2 == 1, to_node_id(end - 1))
    )
    box_nodes_df = (
        boxes_df.select("*", levels)
        .where(start < end)
        .withColumn("_node", explode(boundary_nodes))
    )
    box_nodes_df = checkpoint(
        box_nodes_df.dropna(subset="_node").drop(*by, "_first", "_end", "_level")
    )

    max_top_df = box_nodes_df.groupBy("_node").agg(F.max("top").alias("_top"))
    ancestors_df = slots.rows.select("*", levels).withColumn(
        "_node", to_node_id(get_node_index(col("_slot")))
    )
    non_empty_nodes = collect_list(
        when(col("_top").isNotNull(), struct("_node", "_top"))
    ).alias("_nodes")
    paths_df = (
        lookup_join(ancestors_df, max_top_df, ["_node"], "left")
        .groupBy(*by, "_edge")
        .agg(non_empty_nodes)
    )

    row_paths_df = as_of_join(
        df.withColumn("_x", x), paths_df, by, at="_x", since="_edge"
    )
    matching_nodes = F.filter("_nodes", lambda ancestor: y <= ancestor["_top"])["_node"]
    row_nodes_df = row_paths_df.select(
        *map(column, df.columns), explode(matching_nodes).alias("_node")
    )
    return threshold_join(row_nodes_df, box_nodes_df, ["_node"], y, col("top")).drop(
        "_node"
    )
