"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantised to integers so that scores are exact and reproducible across machines. Anchors and
candidates are hash-partitioned into panels (blocks of rows), and each pair of panels is scored in one
task. Each task keeps a top-k heap per anchor and score window, and the heaps are then merged across
tasks. The first search finds the positives, whose scores define the windows for the second. Compute cost
is O(anchors * rows); memory use and shuffle volume depend on the panel size.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tidemark import tuning
from tidemark.llm.strassen import inner_products
from tidemark.storage.scratch import Materialized, store

# Exclusive upper bound on the absolute value of vector components and scores.
_MAX_ABS_SCORE = 2**62
_ANCHORS_PER_TILE = 128
_CANDIDATES_PER_TILE = 4096
_RESULT_COLUMNS = ("anchor_id", "window_no", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets its top `positives`. Each positive gets the top `negatives` that score between
    `low_percent` and `high_percent` of its score. A component x is quantised to floor(`scale` * x).
    A task holds about `panel_rows` anchors and as many candidates; this does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    panel_rows: int = 16_384

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.panel_rows) < 1:
            raise ValueError("counts and the scale must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "the window lies from 0 to 100 percent, the lower share first"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from `vectors` (`vec_id`, `label`, `embedding`) for the rows matching `is_anchor`.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. A score is the inner product with the anchor; ties go to the smaller id. A positive
    that scores below zero has an empty window, and an anchor whose label has no other rows yields nothing.

    Rows are skipped if they have a null id, label, vector or component, or a component that is not finite
    or scales to a magnitude of 2 ** 62 or more. Pairs whose absolute products sum to that limit are also
    skipped. Shorter and empty vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
    (label, vector). Other columns are ignored, and empty input gives an empty result.
    """
    quantised = store(
        _quantise_vectors(vectors, is_anchor, config.scale),
        anchors=count_if("is_anchor"),
    )
    anchors = quantised.rows.where("is_anchor")
    search = partial(
        _top_k_per_window, candidates=quantised, panel_rows=config.panel_rows
    )

    full_range = anchors.withColumns(
        {"lows": array(lit(-_MAX_ABS_SCORE)), "highs": array(lit(_MAX_ABS_SCORE))}
    )
    nearest = search(full_range, size=config.positives, same_label=True)
    positives = store(
        nearest.groupBy("anchor_id").agg(
            sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
                "positives"
            )
        )
    ).rows

    def score_bounds(percent: int, round_fn) -> Column:
        return transform(
            "positives.score",
            lambda score: round_fn(score.cast("decimal(19)") * percent / 100).cast(
                "long"
            ),
        )

    windows = {
        "lows": score_bounds(config.low_percent, ceil),
        "highs": score_bounds(config.high_percent, floor),
    }
    with_windows = anchors.join(
        positives.hint("merge"), col("vec_id") == col("anchor_id")
    )
    negatives = search(
        with_windows.withColumns(windows), size=config.negatives, same_label=False
    )
    positive = col("positives")[col("window_no")]
    return negatives.join(positives.hint("merge"), "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one row per valid `vec_id`, with its `label`, integer `vector` and `is_anchor`."""
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # Spark orders NaN above every number, so this check also rejects NaN.
    is_valid = forall(
        scaled, lambda value: coalesce(F.abs(value) < float(_MAX_ABS_SCORE), lit(False))
    )
    row = struct("label", transform(scaled, lambda value: floor(value)).alias("vector"))
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid
    )
    return (
        valid_vectors.select(
            col("vec_id").cast("long"), row.alias("row"), is_anchor.alias("is_anchor")
        )
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"), bool_or("is_anchor").alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )


def _top_k_per_window(
    anchors: DataFrame,
    candidates: Materialized,
    panel_rows: int,
    size: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `size` candidates, with their `rank`, per anchor and score window (`lows`, `highs`)."""
    anchor_panels = candidates.measures["anchors"] // panel_rows + 1
    min_parallelism = min(
        tuning.partitions(anchors.sparkSession),
        candidates.count // _CANDIDATES_PER_TILE + 1,
    )
    candidate_panels = max(candidates.count // panel_rows + 1, min_parallelism)

    def group_by_panel_pair(
        df: DataFrame,
        panel_col: str,
        num_panels: int,
        other_col: str,
        num_other_panels: int,
    ):
        """Assign each row to a panel and replicate it for every panel on the other side.

        Ids are unique, so hashing them avoids skew from repeated labels or vectors.
        """
        panel = pmod(xxhash64("vec_id"), lit(num_panels)).cast("int")
        other_panel = explode(sequence(lit(0), lit(num_other_panels - 1)))
        return (
            df.withColumn(panel_col, panel)
            .withColumn(other_col, other_panel)
            .groupBy("down", "across")
        )

    vector_cols = ("vec_id", "label", "vector")
    left = group_by_panel_pair(
        anchors.select(*vector_cols, "lows", "highs"),
        "down",
        anchor_panels,
        "across",
        candidate_panels,
    )
    right = group_by_panel_pair(
        candidates.rows.select([col(name).alias(name) for name in vector_cols]),
        "across",
        candidate_panels,
        "down",
        anchor_panels,
    )
    partial_top_k = left.cogroup(right).applyInArrow(
        lambda left_panel, right_panel: _search_panels(
            left_panel, right_panel, size, same_label
        ),
        ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
    )
    # Merge the heaps. Spark applies the per-window rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("anchor_id", "window_no").orderBy(
        desc("score"), "vec_id"
    )
    return partial_top_k.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= size
    )


class _WindowHeap:
    """Min-heap of the top `size` candidates seen so far with a score in [`low`, `high`]."""

    __slots__ = ("entries", "high", "low", "size")

    def __init__(self, low: int, high: int, size: int):
        self.low = low
        self.high = high
        self.size = size
        self.entries = []

    def merge(self, sorted_scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the heap. They must be sorted from worst to best."""
        end = sorted_scores.searchsorted(self.high, "right")
        start = max(sorted_scores.searchsorted(self.low), end - self.size)
        for score, vec_id in zip(
            sorted_scores[start:end].tolist(), ids[start:end].tolist()
        ):
            push = (
                heapq.heappush if len(self.entries) < self.size else heapq.heappushpop
            )
            push(self.entries, (score, -vec_id))


def _search_panels(
    anchors: pa.Table, candidates: pa.Table, size: int, same_label: bool
) -> pa.Table:
    """Multiply two panels tile by tile and return the top `size` candidates per anchor and score window."""
    anchors = anchors.sort_by("label")
    candidates = candidates.sort_by([("vec_id", "descending")])
    ids, labels, vectors = _panel_to_arrays(candidates)
    results = []
    for start in range(0, anchors.num_rows, _ANCHORS_PER_TILE):
        tile = anchors.slice(start, _ANCHORS_PER_TILE)
        anchor_ids, anchor_labels, anchor_vectors = _panel_to_arrays(tile)
        heaps = [
            [_WindowHeap(low, high, size) for low, high in zip(lows, highs)]
            for lows, highs in zip(tile["lows"].to_pylist(), tile["highs"].to_pylist())
        ]
        candidate_indices = (
            np.flatnonzero(np.isin(labels, anchor_labels))
            if same_label
            else np.arange(len(ids))
        )
        for offset in range(0, len(candidate_indices), _CANDIDATES_PER_TILE):
            indices = candidate_indices[offset : offset + _CANDIDATES_PER_TILE]
            eligible = ((anchor_labels[:, None] == labels[indices]) == same_label) & (
                anchor_ids[:, None] != ids[indices]
            )
            eligible &= _is_within_score_limit(anchor_vectors, vectors[indices])
            _merge_tile(
                heaps,
                inner_products(anchor_vectors, vectors[indices]),
                eligible,
                ids[indices],
            )
        results += [
            (anchor_id, window_no, -negated_id, score)
            for anchor_id, anchor_heaps in zip(anchor_ids.tolist(), heaps)
            for window_no, heap in enumerate(anchor_heaps)
            for score, negated_id in heap.entries
        ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
        _RESULT_COLUMNS,
    )


def _merge_tile(
    heaps: list[list[_WindowHeap]],
    scores: np.ndarray,
    eligible: np.ndarray,
    ids: np.ndarray,
):
    """Merge a tile's eligible scores into each anchor's heaps.

    `ids` must be descending, so that a stable sort by score breaks ties in favour of the smaller id.
    """
    for anchor_heaps, anchor_scores, mask in zip(heaps, scores, eligible):
        indices = np.flatnonzero(mask)
        indices = indices[anchor_scores[indices].argsort(kind="stable")]
        sorted_scores = anchor_scores[indices]
        sorted_ids = ids[indices]
        for heap in anchor_heaps:
            heap.merge(sorted_scores, sorted_ids)


def _panel_to_arrays(panel: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a panel's ids, labels and vectors as NumPy arrays, zero-padding the vectors to equal length."""
    list_array = panel["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max(initial=0)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return panel["vec_id"].to_numpy(), panel["label"].to_numpy(), vectors


def _is_within_score_limit(left: np.ndarray, right: np.ndarray) -> np.ndarray | bool:
    """Return whether each pair's absolute score is guaranteed to be below `_MAX_ABS_SCORE`."""
    width = min(left.shape[1], right.shape[1])
    left, right = (np.abs(tile[:, :width]).astype(float) for tile in (left, right))
    if left.max(initial=0) * right.max(initial=0) * width < _MAX_ABS_SCORE:
        return True
    return left @ right.T < _MAX_ABS_SCORE
