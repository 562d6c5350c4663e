"""Test the Jaccard similarity join and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    perturb_words,
    reference_connected_components,
)
from tests.support import collect_multiset, create_df, collect_tuples
from tidemark import tuning
from tidemark.llm import jaccard
from tidemark.llm.components import connected_components
from tidemark.llm.pair_tiles import build_tile_rows, verify_pairs
from tidemark.llm.set_signatures import (
    DELETION,
    FLAG_BITS,
    VISITING,
    WIDE,
    SizeBands,
    SimilarityConfig,
)
from tidemark.storage.scratch import store


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, config):
    shingle_sets = [(doc_id, shingles(text, config.words)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left
        and None not in (a, b)
        and 100 * len(left & right) >= config.percent * len(left | right)
    ]
    groups = reference_connected_components(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return sorted(
        (
            (doc_id, len(doc_shingles), groups.get(doc_id))
            for doc_id, doc_shingles in shingle_sets
        ),
        key=str,
    )


def generate_corpus(seed):
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "a " * 50,
        "a " * 9,
    ]
    for num_words in (5, 9, 14, 30, 60, 110, 400):
        base_text = generate_text(rng, num_words)
        texts += [
            perturb_words(rng, base_text, rng.randrange(2 + num_words // 20))
            for _ in range(14)
        ]
    for _ in range(12):
        texts.append(perturb_words(rng, texts[-1], 6))
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(2, 14))}" for _ in range(40)
    ] + [passage] * 60
    texts += [
        long_text := generate_text(rng, 30_000),
        perturb_words(rng, long_text, 300),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[20], (rows[30][0], texts[90]), (None, passage)]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(), SimilarityConfig(1, 50)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    rows = generate_corpus(similarity.percent)
    actual = collect_tuples(
        jaccard.similar_groups(create_documents_df(spark, rows), similarity)
    )
    assert sorted(actual, key=str) == brute_force_groups(rows, similarity)


def test_groups_match_brute_force_with_skewed_keys_and_distributed_plans(
    spark, split_plans
):
    spark.conf.set(tuning.TASK_ROWS, "15")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rng = random.Random(2)
    base_text = generate_text(rng, 12)
    rows = [
        (
            doc_id,
            f"{base_text} end{doc_id}" if doc_id % 3 == 0 else generate_text(rng, 3),
        )
        for doc_id in range(240)
    ]
    assert sorted(
        collect_tuples(jaccard.similar_groups(create_documents_df(spark, rows))),
        key=str,
    ) == brute_force_groups(rows, SimilarityConfig())


def test_any_allocation_of_required_probe_units_finds_similar_set():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    for size in [*range(1, 80), 300, 1000]:
        larger_set = np.sort(rng.integers(0, 2**64, size, np.uint64))
        smaller_set = np.sort(
            rng.choice(larger_set, -(-size * config.percent // 100), replace=False)
        )
        *_, (_, keys, tags) = SizeBands(config).signatures(smaller_set)
        assert not (tags & VISITING).any()
        subset_index, deletion_index = set(keys[tags & DELETION == 0]), set(
            keys[tags & DELETION != 0]
        )

        def count_missed_units(keys, tags):
            missed = 0
            for segment in np.unique(tags >> FLAG_BITS):
                (subset_key, *deletion_keys), is_wide = (
                    keys[tags >> FLAG_BITS == segment],
                    tags[segment] & WIDE,
                )
                deletion_match = (
                    subset_key in deletion_index
                    or subset_index.intersection(deletion_keys)
                )
                missed += (
                    0
                    if subset_key in subset_index
                    else 2 if is_wide and not deletion_match else 1
                )
            return missed

        def count_units(tags):
            return (tags & DELETION == 0).sum() + (
                tags & (DELETION | WIDE) == WIDE
            ).sum()

        probes = SizeBands(config).signatures(larger_set)
        assert any(
            count_missed_units(keys, tags) < count_units(tags) - spare_units
            for spare_units, keys, tags in probes
        )


def test_deduplication_keeps_smallest_id_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(2, "a b"), (1, "A  b"), (3, None), (4, None), (None, "a b")]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_tuples(deduplicated_df, "doc_id")) == {(1,), (3,), (4,), (None,)}


def test_empty_input_returns_no_groups(spark):
    assert jaccard.similar_groups(create_documents_df(spark, [])).isEmpty()


def test_connected_components_handles_chains_and_stars_too_large_for_one_task(
    spark, split_plans
):
    spark.conf.unset(tuning.BROADCAST_BYTES)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, -node) for node in range(1, 90)]
        + [(500, 500)]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_multiset(
        connected_components(create_df(spark, edges, "a long, b long")).rows
    ) == dict.fromkeys(expected.items(), 1)


def test_tiling_shuffles_each_text_once_per_tile_and_preserves_matches(spark):
    rng = random.Random(11)
    passage = generate_text(rng, 70)
    rows = [
        (
            doc_id,
            f"{passage} {generate_text(rng, 1 if doc_id % 50 == 0 else 30)}".encode(),
        )
        for doc_id in range(200)
    ]
    texts_df = create_df(spark, [*rows, rows[0], (1, None)], "id long, text binary")
    candidate_pairs = store(
        create_df(
            spark, [(a, b) for b in range(200) for a in range(b)], "a long, b long"
        )
    )
    assert build_tile_rows(candidate_pairs, texts_df, block_bytes=30_000).where(
        "b IS NULL"
    ).count() <= 5 * len(rows)
    matches_df = verify_pairs(
        candidate_pairs, texts_df, SimilarityConfig(), block_bytes=30_000
    )
    assert sorted(collect_tuples(matches_df)) == [
        (a, b) for a in range(0, 200, 50) for b in range(a + 50, 200, 50)
    ]
