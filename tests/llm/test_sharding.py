"""Test that shard assignment yields balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples
from tidemark.llm import queries
from tidemark.llm.sharding import ShardingConfig, assign_shards


def assign(spark, sizes, edges, config):
    sizes_df = with_conflicting_columns(
        create_df(spark, sizes, "doc_id long, size long")
    )
    sharded_df = assign_shards(
        sizes_df, create_df(spark, edges, "a long, b long"), config
    )
    assert sharded_df.columns == [*sizes_df.columns, "shard", "slot"]
    assignments = collect_tuples(sharded_df, "doc_id", "size", "shard", "slot")
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for _, size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        loads[shard] += max(size or 0, 0)
    assert Counter(row[:2] for row in assignments) == Counter(sizes)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {doc_id: shard for doc_id, _, shard, _ in assignments}, [
        loads[shard] for shard in range(config.shards)
    ]


def test_connected_components_are_colocated_and_shards_are_balanced(spark):
    rng = random.Random(12)
    sizes = [(doc_id, rng.randrange(1, 100)) for doc_id in range(1000)]
    edges = [(doc_id, doc_id - doc_id % 5) for doc_id in range(200)] + [
        (1, None),
        (2, 5000),
        (1, 0),
    ]
    shard_by_id, loads = assign(spark, sizes, edges, ShardingConfig(4))
    assert all(shard_by_id[a] == shard_by_id[b] for a, b in edges[:200])
    assert max(loads) - min(loads) <= 200
    assert assign(spark, sizes[::-1], edges, ShardingConfig(4))[0] == shard_by_id


def test_component_larger_than_a_shard_is_split(spark, split_plans):
    sizes = [(doc_id, 10) for doc_id in range(300)]
    shard_by_id, loads = assign(
        spark,
        sizes,
        [(doc_id, 0) for doc_id in range(100)],
        ShardingConfig(6, rounds=3),
    )
    assert max(loads) <= 510 and min(loads) >= 480
    assert max(Counter(shard_by_id[doc_id] for doc_id in range(100)).values()) >= 45


def test_shards_are_balanced_with_no_cut_edges_when_all_nodes_have_edges(spark):
    rng = random.Random(13)
    edges = [
        (node, node // 6 * 6 + rng.randrange(6))
        for node in range(600)
        for _ in range(2)
    ]
    shard_by_id, loads = assign(
        spark, [(node, 1) for node in range(600)], edges, ShardingConfig(3, slack=0.05)
    )
    assert all(shard_by_id[a] == shard_by_id[b] for a, b in edges)
    assert 188 <= min(loads) <= max(loads) <= 212


@pytest.mark.parametrize("percent_linked", [10, 51, 90])
def test_components_that_fit_in_a_shard_are_never_split(spark, percent_linked):
    sizes = [(doc_id, 100) for doc_id in range(300_000 // percent_linked)]
    edges = [(doc_id, doc_id - doc_id % 10) for doc_id in range(3000)]
    shard_by_id, loads = assign(spark, sizes, edges, ShardingConfig(24))
    assert all(shard_by_id[a] == shard_by_id[b] for a, b in edges)
    assert max(loads) <= 1.05 * min(loads)


def test_small_graph_achieves_minimum_balanced_edge_cut(spark):
    sizes = [4, 1, 1, 2, 3, 1, 1, 1, 3, 1]
    edges = [(0, 1), (1, 2), (3, 4), (5, 6), (6, 7), (7, 5)]

    def count_cut_edges(assignment):
        return sum(assignment[a] != assignment[b] for a, b in edges)

    def is_balanced(assignment):
        return all(
            sum(
                size for size, doc_shard in zip(sizes, assignment) if doc_shard == shard
            )
            == 6
            for shard in range(3)
        )

    shard_by_id, loads = assign(spark, list(enumerate(sizes)), edges, ShardingConfig(3))
    assert loads == [6, 6, 6] and count_cut_edges(shard_by_id) == min(
        map(count_cut_edges, filter(is_balanced, product(range(3), repeat=10)))
    )


def test_edge_case_rows_are_each_assigned_a_slot(spark):
    assign(
        spark,
        [(None, 5), (None, 5), (1, None), (2, -3), (3, 10**12), (4, 1), (4, 1)],
        [],
        ShardingConfig(3),
    )
    assert assign(spark, [], [], ShardingConfig(3)) == ({}, [0, 0, 0])


def test_text_size_is_measured_in_bytes(spark):
    sharded_df = queries.shards_by_text(
        create_documents_df(spark, [(1, None), (2, ""), (3, "é")])
    )
    assert set(collect_multiset(sharded_df, "doc_id", "size", "text_crc32")) == {
        (1, 8, 0),
        (2, 8, 0),
        (3, 10, zlib.crc32("é".encode())),
    }
