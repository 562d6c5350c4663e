"""Mix data sources using a curriculum of sampling weights that change over the course of training.

A source's *schedule* defines its weight at evenly spaced positions from the start (0) to the end (1) of
training, linearly interpolated. Its integral sets the source's share of the word budget, and the integral
up to a position sets how many of those words are consumed by then. Inverting this cumulative weight gives
each document its training position, and sorting by position gives the training order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tidemark.llm.identity import content_hash, join_source_rows
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import OrderedGroups, running_sum
from tidemark.storage.scratch import Materialized, store


@dataclass(frozen=True)
class WordBudget:
    """A budget of `share` times the corpus word count, with at most `max_repeats` epochs per source."""

    share: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "the share must not be negative, and a source must be allowed once"
            )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, budget: WordBudget = WordBudget()
) -> DataFrame:
    """Plan how often and at which training positions to sample each row of `docs` (`doc_id`, `source`, `text`).

    `schedules` has a `source` and its `weights` array; a single weight means a constant schedule. Returns
    one row per input row, with `doc_id`, `source`, `size` (in words), `source_size`, the source's word
    `target`, `taken` (words sampled), `positions` (one value from 0 to 1 per sampled copy) and `content`
    (the content hash).

    Targets are capped at `max_repeats` times the source size, and the excess is redistributed to the other
    sources by weight. Documents are sampled whole, in an order determined by the seed, so a source misses
    its target by at most half a document. A null source is treated as a regular source. Texts without words
    and sources without a schedule are never sampled. Null and negative weights are treated as 0, and if a
    source has several schedules, the maximum is used. Duplicate rows are counted separately. Other columns
    only break ties.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    doc_sizes = store(
        docs.select(
            "doc_id", content_hash(), source_key, word_count(col("text")).alias("size")
        )
    )
    source_sizes = doc_sizes.rows.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    weights = schedules.groupBy(source_key).agg(F.max("weights").alias("weights"))
    source_targets = _with_word_targets(
        _with_weight_integrals(source_sizes.join(weights, "origin", "left")), budget
    )

    with_sort_key = doc_sizes.rows.withColumn(
        "draw", xxhash64("doc_id", lit(budget.seed))
    )
    ordered_groups = OrderedGroups.sliced(
        with_sort_key, ["origin"], ["draw", "doc_id", "content"]
    )
    with_offsets = ordered_groups.with_running(before=running_sum(col("size"))).rows
    with_targets = lookup_join(with_offsets, source_targets, ["origin"])
    # Each copy is positioned by the word offset of its midpoint, and sampled only if that is below the target.
    midpoints = array(
        *(
            col("before") + col("size") / 2 + epoch * col("source_size")
            for epoch in range(budget.max_repeats)
        )
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled,
        lambda midpoint: _invert_weight_integral(
            midpoint / col("target") * col("area")
        ),
    )
    sampled_words = (size(sampled) * col("size")).alias("taken")
    return with_targets.withColumn("positions", positions).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        "content",
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs` once per position in `plan`, with its original columns, range-sorted by position.

    The plan must have been built from the same `docs`. Ties are broken by `doc_id`. Rows with duplicate or
    null ids each keep their own text and positions.
    """
    samples = plan.select("doc_id", "content", explode("positions").alias("position"))
    return (
        join_source_rows(samples, docs)
        .orderBy("position", "row.doc_id")
        .select("row.*")
    )


def _with_weight_integrals(sources: DataFrame) -> DataFrame:
    """Sanitize `weights`, and add their cumulative integral at each point (`areas`) and the total (`area`)."""
    clamped_weights = transform(
        "weights",
        lambda weight: greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)),
    )
    constant_weights = array_repeat(coalesce(get(clamped_weights, 0), lit(0.0)), 2)
    cleaned = sources.withColumn(
        "weights",
        when(size(clamped_weights) > 1, clamped_weights).otherwise(constant_weights),
    )
    weights = col("weights")
    num_intervals = size("weights") - 1

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2 / num_intervals
        )

    areas = aggregate(sequence(lit(1), num_intervals), array(lit(0.0)), add_trapezoid)
    return cleaned.withColumn("areas", areas).withColumn(
        "area", element_at("areas", -1)
    )


def _with_word_targets(sources: DataFrame, budget: WordBudget) -> Materialized:
    """Add each source's word `target` by water-filling: allocate the budget by weight, up to each source's cap."""
    materialized = store(sources, words=F.sum("source_size"))
    budget_words = budget.share * (materialized.measures["words"] or 0)
    word_cap = col("source_size").cast("double") * budget.max_repeats
    area = col("area")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (area > 0) & (area * words_per_weight >= word_cap)
        num_capped, capped_words, uncapped_area = materialized.rows.agg(
            count_if(is_capped),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, area)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_area:
            break
        words_per_weight = max(
            words_per_weight, (budget_words - (capped_words or 0)) / uncapped_area
        )
        prev_num_capped = num_capped
    if not math.isfinite(words_per_weight):
        raise ValueError("the weights are too small to share the budget by")
    return materialized.with_columns(target=least(word_cap, area * words_per_weight))


def _invert_weight_integral(target_area: Column) -> Column:
    """Return the position at which the integral of `weights` reaches `target_area`, which must be positive."""
    weights, areas = col("weights"), col("areas")
    num_intervals = size(weights) - 1
    interval = (
        least(size(F.filter(areas, lambda area: area < target_area)), num_intervals) - 1
    )
    intercept = weights[interval]
    slope = weights[interval + 1] - weights[interval]
    residual = (target_area - areas[interval]) * num_intervals
    # Solve intercept * x + slope * x^2 / 2 = residual, using the form that is also valid for a zero slope.
    fraction = try_divide(
        2 * residual,
        intercept
        + sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0))),
    )
    return (interval + least(fraction, lit(1.0))) / num_intervals
