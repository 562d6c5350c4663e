"""Test suffix tree scores against a pure Python reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import nulls_first, collect_tuples
from tidemark import tuning
from tidemark.llm import suffix_tree
from tidemark.llm.packs import unpack_column
from tidemark.llm.suffix_tree import (
    SuffixTreeConfig,
    train_suffix_tree,
    score_documents,
)

END_TOKEN = ""
SMALL_TREE_CONFIG = SuffixTreeConfig(depth=3, min_context=6, min_symbol=3)


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, config):
        self.growth = config
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        selected_contexts = [
            context
            for context in list(self.following)
            if context and self.passes(context)
        ]
        self.nodes = {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        } | {()}

    def steps(self, text):
        tokens = [END_TOKEN, *reference_tokenize(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.growth.depth) : i]), tokens[i]

    def named(self, context):
        return [
            token
            for token, count in self.following[context].items()
            if count >= self.growth.min_symbol
        ]

    def probability(self, context, token):
        counts = self.following[context]
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        if counts[token] >= self.growth.min_symbol:
            return (counts[token] - self.growth.discount) / counts.total()
        residual_mass, parent_residual_mass = (
            1
            - sum(
                self.probability(node, frequent_token)
                for frequent_token in self.named(context)
            )
            for node in (context, context[1:])
        )
        return (
            residual_mass / parent_residual_mass * self.probability(context[1:], token)
        )

    def distribution(self, context):
        return [
            self.probability(context, token)
            for token in [*self.following[()], "never seen"]
        ]

    def passes(self, context):
        context_count = self.following[context].total()
        frequent_tokens = self.named(context)
        if context_count < self.growth.min_context or not frequent_tokens:
            return False
        prob_pairs = zip(self.distribution(context), self.distribution(context[1:]))
        kl_divergence = sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in prob_pairs
        )
        return 2 * context_count * kl_divergence > self.growth.divergence * len(
            frequent_tokens
        ) * math.log(context_count)

    def scores(self, text):
        ngram_counts = Counter(self.steps(text))

        def log_likelihood(get_context):
            return sum(
                count * math.log10(self.probability(get_context(history), token))
                for (history, token), count in ngram_counts.items()
            )

        def find_longest_suffix(history):
            return next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.nodes
            )

        num_known = sum(
            self.following[()][token] > 0 for token in reference_tokenize(text)
        )
        return (
            ngram_counts.total(),
            num_known,
            log_likelihood(lambda _: ()),
            log_likelihood(find_longest_suffix),
        )


def generate_phrases(rng):
    """Generate synthetic text in which the token after 'b c' depends on the preceding word."""
    phrases = [
        "a b c x",
        "D b c y",
        "b\tc\nz",
        "É é",
        "e f",
        generate_text(rng, 2, 30),
        generate_text(rng, 1, 400),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(9)))


def test_scores_match_reference_implementation(spark, any_plan):
    rng = random.Random(1)
    training_texts = [generate_phrases(rng) for _ in range(150)] + [
        None,
        "",
        " \r\n",
        "Start here",
    ] * 8
    rows = [
        *enumerate(training_texts[::5]),
        (None, "a b c y"),
        (7, "unknown words"),
        (7, "a b c x " * 30_000),
    ]
    reference = ReferenceSuffixTree(training_texts, SMALL_TREE_CONFIG)
    assert {len(context) for context in reference.nodes} == {0, 1, 2, 3}
    assert all(
        sum(reference.distribution(context)) == pytest.approx(1)
        for context in reference.nodes
    )

    tree = train_suffix_tree(
        create_documents_df(spark, list(enumerate(training_texts))), SMALL_TREE_CONFIG
    )
    assert (tree.tokens, tree.vocabulary) == (
        reference.following[()].total(),
        len(reference.following[()]),
    )
    assert Counter(
        length for (length,) in collect_tuples(tree.nodes, "length")
    ) == Counter(map(len, reference.nodes - {()}))
    actual = sorted(
        collect_tuples(score_documents(create_documents_df(spark, rows), tree)),
        key=nulls_first,
    )
    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in rows), key=nulls_first
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_only_predictive_contexts_become_nodes_and_improve_held_out_scores(spark):
    rng = random.Random(2)

    def generate_document():
        return (
            f"{generate_text(rng, 40, 10)} salt and pepper {generate_text(rng, 40, 10)}"
        )

    tree = train_suffix_tree(
        create_documents_df(
            spark, [(doc_id, generate_document()) for doc_id in range(200)]
        ),
        SuffixTreeConfig(depth=2),
    )
    # Ten words in random order produce 100 frequent bigrams, none of which predicts the next token.
    assert (
        0
        < tree.nodes.where("length = 2").count()
        + tree.nodes.where("length = 1").count()
        < 20
    )
    scores_df = score_documents(
        create_documents_df(
            spark, [(1, generate_document()), (2, "pepper and salt salt")]
        ),
        tree,
    )
    assert dict(
        collect_tuples(scores_df.selectExpr("doc_id", "score > base_score"))
    ) == {1: True, 2: False}


def capture_shuffled_pairs(spark, monkeypatch, texts):
    """Return the `context` and `bucket` of every bigram that is shuffled for counting."""
    batches = []
    original_frequent_grams = suffix_tree._frequent_grams

    def spy_frequent_grams(packed_df, *args):
        arrow_table = packed_df.toArrow()
        buckets = np.repeat(
            [f"{len(batches)}/{bucket}" for bucket in arrow_table["bucket"]],
            arrow_table["records"].to_numpy(),
        )
        batches.append(
            pd.DataFrame(
                {"bucket": buckets, "context": unpack_column(arrow_table, "contexts")}
            )
        )
        return original_frequent_grams(packed_df, *args)

    monkeypatch.setattr(suffix_tree, "_frequent_grams", spy_frequent_grams)
    with tuning.applied(spark, {tuning.TASK_ROWS: "100"}):
        train_suffix_tree(
            create_documents_df(spark, list(enumerate(texts))),
            SuffixTreeConfig(depth=1, min_context=2, min_symbol=2),
        )
    return pd.concat(batches)


def test_only_skewed_contexts_are_split_across_buckets(spark, monkeypatch):
    rng = random.Random(3)
    # Synthetic text in which every third word is the same, creating a hot key.
    trigrams = [f"the {rng.randrange(600)} {rng.randrange(600)}" for _ in range(8000)]
    texts = [" ".join(trigrams[start::40]) for start in range(40)]
    pairs = capture_shuffled_pairs(spark, monkeypatch, [*texts, None, ""])
    *other_bucket_counts, hot_bucket_count = sorted(
        pairs.groupby("context")["bucket"].nunique()
    )
    assert set(other_bucket_counts) == {1} and hot_bucket_count > 4
    assert pairs["bucket"].value_counts().max() < len(pairs) / 6


def test_skewed_contexts_outside_top_k_are_still_split_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_LISTED_CONTEXTS", 2)
    partitioner = suffix_tree._NGramPartitioner.of(
        spark.range(1, 4).selectExpr("id AS key", "id * 10000000 AS count"), 8
    )
    assert set(partitioner.find(np.ones(1000, np.int64), np.arange(1000))) == set(
        range(8)
    )


def test_only_non_broadcast_entries_are_shuffled_and_none_are_replicated(
    spark, monkeypatch
):
    rare_words = " ".join(map(str, range(100)))
    docs = create_documents_df(
        spark, [(1, f"{rare_words} the the the")] * 100 + [(None, None), (2, "")] * 20
    )
    tree = train_suffix_tree(docs, SuffixTreeConfig(depth=1, min_context=1000))
    bucket_sizes = []
    entry_counts = []
    original_lookup = suffix_tree._look_up

    def spy_lookup(packed_df, ngrams_df, *args):
        bucket_sizes.extend(
            size for _, size in packed_df.groupBy("bucket").sum("records").collect()
        )
        entry_counts.append(ngrams_df.count())
        return original_lookup(packed_df, ngrams_df, *args)

    monkeypatch.setattr(suffix_tree, "_look_up", spy_lookup)
    with tuning.applied(
        spark, {tuning.TASK_ROWS: "100", tuning.BROADCAST_BYTES: "100"}
    ):
        actual = Counter(
            collect_tuples(score_documents(docs, tree), "doc_id", "n_tokens", "n_known")
        )
        assert (
            max(bucket_sizes) <= suffix_tree._ngram_batch_size(docs) < sum(bucket_sizes)
        )
    assert set(entry_counts) == {100}
    assert actual == {(1, 104, 104): 100, (None, 1, 1): 20, (2, 1, 1): 20}


def test_bloom_filter_false_positives_do_not_affect_scores(spark, monkeypatch):
    tree = train_suffix_tree(
        create_documents_df(spark, [(1, "salt")]), SuffixTreeConfig(depth=1)
    )
    monkeypatch.setattr(
        suffix_tree.BloomFilter, "words", lambda _: ~np.zeros(16, np.uint64)
    )
    scores_df = score_documents(
        create_documents_df(spark, [(1, "salt and pepper")]), tree
    )
    assert collect_tuples(scores_df, "n_tokens", "n_known", "score") == [
        (4, 2, pytest.approx(math.log10(4 / 5**4)))
    ]


def test_empty_tree_scores_zero_and_empty_input_returns_no_rows(spark):
    tree = train_suffix_tree(create_documents_df(spark, []), SuffixTreeConfig(depth=1))
    assert collect_tuples(
        score_documents(create_documents_df(spark, [(1, "two words")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(create_documents_df(spark, []), tree).isEmpty()
