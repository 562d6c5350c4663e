"""Test the cover-tree similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_multiset, create_df, get_executed_plan, collect_tuples
from tidemark.llm.cover_levels import build_levels, find_node_pairs
from tidemark.llm.cover_tree import CoverTree, NodeSplit, chord
from tidemark.llm.embeddings import (
    CosineSimilarityConfig,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tidemark.storage.scratch import ScratchScope, store

MAX_DISTANCE = CosineSimilarityConfig().reach


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(dimensions, count=240):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 0.01, 0.2, 0.35, 3], (count, 1)
    )
    return centroids[rng.integers(0, 12, count)] + noise


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]


def build_tree(points, threshold=0.9):
    return CoverTree.build(
        np.arange(len(points)), np.ones(len(points)), points, threshold
    )


def get_linked_id_pairs(left_tree, right_tree, threshold=0.9):
    rows, columns, adjacency = left_tree.links(right_tree, threshold)
    return {
        (left_tree.ids[rows[row]], right_tree.ids[columns[column]])
        for row, column in np.argwhere(adjacency)
    }


def count_traversal_pairs(spark, vectors, block_rows):
    """Count the block pairs that need verification and the node pairs whose points all match."""
    rows = [
        (point_id, 1, vector.tobytes())
        for point_id, vector in enumerate(normalize_vectors(vectors))
    ]
    points_df = create_df(spark, rows, "point long, weight long, unit binary")
    with ScratchScope(spark) as scratch:
        pairs = find_node_pairs(
            build_levels(points_df, MAX_DISTANCE, block_rows, 64, scratch), MAX_DISTANCE
        )
    return pairs.count - pairs.measures["whole"], pairs.measures["whole"]


@pytest.mark.parametrize("dimensions", [3, 32])
def test_groups_match_brute_force(spark, any_plan, dimensions):
    vectors = generate_clustered_vectors(dimensions)
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(vectors.tolist())), CosineSimilarityConfig(block_rows=25)
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_groups(vectors)


def test_neighbour_counts_for_fully_matching_nodes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = generate_clustered_vectors(8, 60)
    near_duplicates = base_vectors[0] + 0.02 * rng.normal(size=(70, 8))
    scaled = base_vectors[1] * np.arange(2, 72)[:, None]
    vectors = np.vstack([base_vectors, near_duplicates, near_duplicates[:10], scaled])
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(vectors.tolist())), CosineSimilarityConfig(0.9, 20, 4, 2)
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_groups(vectors)


def test_candidate_block_pairs_grow_subquadratically_with_cluster_count(spark):
    def count_candidate_pairs(num_clusters):
        rng = np.random.default_rng(num_clusters)
        centroids = normalize_vectors(rng.normal(size=(num_clusters, 64))).repeat(
            120, axis=0
        )
        return count_traversal_pairs(
            spark, centroids + 0.035 * rng.normal(size=centroids.shape), 60
        )[0]

    assert 0 < count_candidate_pairs(32) <= 6 * count_candidate_pairs(8)


def test_near_duplicates_skip_pairwise_comparison(spark):
    vectors = 1 + 0.01 * np.random.default_rng(2).normal(size=(1000, 16))
    num_candidates, num_full_matches = count_traversal_pairs(spark, vectors, 100)
    assert num_candidates == 0 < num_full_matches


@pytest.mark.parametrize("noise", [[0.0], [0.0, 0.5, 1.0], [0.01, 5.0], [5.0]])
def test_node_split_halves_radius_or_reduces_point_count(noise):
    rng = np.random.default_rng(3)
    points = normalize_vectors(
        1 + rng.normal(size=(2000, 64)) * rng.choice(noise, (2000, 1))
    )
    radius = chord(points @ points[0]).max()
    split = NodeSplit.choose(points[:512], radius, MAX_DISTANCE, 10, 64)
    children, _, distances = split.deal(
        points, rng.integers(-(2**62), 2**62, len(points))
    )
    for child in np.unique(children):
        assert (
            distances[children == child].max() < radius / 2
            or (children == child).mean() < 0.6
        )


def test_config_rejects_too_few_pivots():
    with pytest.raises(ValueError):
        CosineSimilarityConfig(max_pivots=1)


@pytest.mark.parametrize("tile_blocks", [1, 3])
def test_returns_exactly_the_pairs_meeting_threshold(spark, tile_blocks):
    vectors = np.unique(generate_clustered_vectors(4), axis=0)
    expected = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.97, 1)
    ).tolist()
    config = CosineSimilarityConfig(0.97, block_rows=30, tile_blocks=tile_blocks)
    pairs_df = find_near_duplicate_pairs(
        table(spark, enumerate(vectors.tolist())), config
    )
    assert sorted(collect_tuples(pairs_df)) == sorted(map(tuple, expected))


def test_levels_are_nested_and_radius_bound_halves():
    points = normalize_vectors(generate_clustered_vectors(3))
    tree = CoverTree.build(np.arange(len(points)), np.ones(len(points)), points, 0.9)
    for level, ancestors in enumerate(tree.owner):
        assert (ancestors[ancestors] == ancestors).all() and tree.radius[
            level
        ].max() <= 2 * chord(0.9) / 2**level
        assert (
            np.linalg.norm(tree.points - tree.points[ancestors], axis=1)
            <= tree.radius[level, ancestors] + 1e-6
        ).all()
        if level:
            assert (tree.owner[level - 1, ancestors] == tree.owner[level - 1]).all()


def test_self_join_prunes_points_without_neighbours():
    distant_points = np.random.default_rng(4).normal(size=(300, 64))
    tree = build_tree(
        normalize_vectors(
            np.vstack([distant_points, distant_points[0] + 0.01, 2 * distant_points[1]])
        )
    )
    rows, columns, _ = tree.links(tree, 0.9)
    assert sorted(tree.ids[rows]) == sorted(tree.ids[columns]) == [0, 1, 300, 301]
    assert {(a, b) for a, b in get_linked_id_pairs(tree, tree) if a < b} == {
        (0, 300),
        (1, 301),
    }


def test_large_radius_node_does_not_prevent_pruning(monkeypatch):
    def build_tree_with_large_node(seed):
        points = normalize_vectors(np.random.default_rng(seed).normal(size=(500, 64)))
        return build_tree(normalize_vectors(np.vstack([points, points[0] + points[1]])))

    left_tree = build_tree_with_large_node(6)
    right_tree = build_tree_with_large_node(7)
    distance_counts = []
    assert min(left_tree.radius.max(), right_tree.radius.max()) > 1.5 * MAX_DISTANCE

    def chord_spy(cosines):
        distance_counts.append(np.size(cosines))
        return chord(cosines)

    monkeypatch.setattr("tidemark.llm.cover_tree.chord", chord_spy)
    assert not get_linked_id_pairs(left_tree, right_tree)
    assert sum(distance_counts) < 10 * len(left_tree.ids)


@pytest.mark.parametrize("threshold", [0.9, 0.999999])
def test_threshold_comparison_uses_double_precision(threshold):
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(400, 400)))[0]
    cosines = threshold + np.tile([1e-12, -1e-12], 100)[:, None]
    rotated = cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]
    actual = get_linked_id_pairs(
        build_tree(basis[:200], threshold), build_tree(rotated, threshold), threshold
    )
    assert actual == {(row, row) for row in range(0, 200, 2)}


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (21, [1e-300]),
        (None, [1.0, 0.0]),
    ]
    assert collect_multiset(find_near_duplicate_groups(table(spark, rows))) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in range(len(invalid_vectors))},
        (20, 2, 20, True): 1,
        (21, 2, 20, False): 2,
        (None, 0, None, True): 1,
    }


def test_finds_exact_duplicates_without_hashing_vectors_as_text(spark):
    vectors_df = store(
        table(spark, [(1, [0.1, 0.7]), (2, [0.1, 0.7]), (3, [0.7, 0.1])])
    ).rows
    groups_df = find_near_duplicate_groups(vectors_df)
    assert sorted(collect_tuples(groups_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert "md5(" not in get_executed_plan(groups_df)


def test_vectors_differing_by_one_bit_or_length_are_not_exact_duplicates(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1.0],
        [math.nextafter(1, 2), 0.0],
        [1.0, 0.0],
        [1.0, None],
        None,
    ]
    pairs_df = find_near_duplicate_pairs(table(spark, enumerate(vectors)))
    assert sorted(collect_tuples(pairs_df)) == [
        (a, b) for a in range(4) for b in range(a + 1, 4)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()
