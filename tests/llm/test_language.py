"""Test language identification by held-out accuracy on synthetic languages that share an alphabet."""

import math
import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import create_df, collect_tuples
from tidemark.llm import language
from tidemark.llm.language import (
    TrainingConfig,
    identify_language,
    filter_by_language_score,
    train_language_model,
)

SYLLABLES = {
    "aa": "ka ti ro me su".split(),
    "bb": "ak it or em us".split(),
    "cc": "kor tim res mau".split(),
}


def generate_language_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(8)
    rows = [
        (lang, generate_language_text(rng, lang, rng.randrange(3, 40)))
        for lang in ["aa"] * 300 + ["bb", "cc"] * 60
    ]
    return [
        *rows,
        ("bb", rows[0][1]),
        *[rows[1]] * 200,
        (None, "text"),
        ("dd", None),
        ("dd", "123"),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        create_labelled_df(spark, examples), TrainingConfig(rows_per_language=100)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    rng = random.Random(9)
    rows = [
        (lang, generate_language_text(rng, lang, rng.randrange(5, 40)))
        for lang in list(SYLLABLES) * 60
    ]
    predictions = collect_tuples(
        identify_language(create_labelled_df(spark, rows), model),
        "lang",
        "lang_pred",
        "score",
    )
    accuracy = np.mean([lang == predicted for lang, predicted, _ in predictions])
    assert model.languages == list(SYLLABLES) and accuracy >= 0.98
    assert abs(np.mean([score for _, _, score in predictions]) - accuracy) < 0.1


def test_training_is_independent_of_row_order_and_partitioning(spark, examples, model):
    retrained_model = train_language_model(
        create_labelled_df(spark, examples[::-1]).repartition(2),
        TrainingConfig(rows_per_language=100),
    )
    assert retrained_model.temperature == model.temperature and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_stronger_l1_penalty_selects_fewer_features(spark, examples, model):
    sparse_model = train_language_model(
        create_labelled_df(spark, examples),
        TrainingConfig(rows_per_language=100, epochs=1, l1=0.3),
    )
    assert 0 < len(sparse_model.features) < len(model.features)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(10)
    long_text = (
        generate_language_text(rng, "cc", 20)
        + " 1" * 50_000
        + " "
        + generate_language_text(rng, "bb", 30_000)
    )
    docs = create_documents_df(
        spark, [(1, None), (2, ""), (3, "12 ?!"), (None, long_text)]
    ).selectExpr("*", "'old' AS score")
    predictions = collect_tuples(identify_language(docs, model), "lang_pred", "score")
    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[3][0] == "bb"
    assert (
        filter_by_language_score(docs, model, min_score=0.34).collect()
        == docs.where("doc_id IS NULL").collect()
    )


def test_training_handles_empty_and_single_row_inputs(spark):
    docs = create_documents_df(spark, [(1, "text")])
    for rows, expected in [([], ("und", 0.0)), ([("aa", "ka")], ("aa", 1.0))]:
        assert collect_tuples(
            identify_language(
                docs, train_language_model(create_labelled_df(spark, rows))
            ),
            "lang_pred",
            "score",
        ) == [expected]


def test_ties_are_broken_by_language_sort_order(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    predictions_df = identify_language(
        create_documents_df(spark, [(1, "kor tim")]), zero_weight_model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [
        ("aa", pytest.approx(1 / 3))
    ]


def test_single_learner_matches_per_coordinate_ftrl_reference(spark):
    rng = random.Random(10)
    config = TrainingConfig(learners=1, epochs=1)
    rows = [(i % 2, i, rng.sample(range(6), 3), [0.5, 0.25, 0.75]) for i in range(40)]
    training_df = create_df(
        spark, rows, "label int, place int, present array<int>, values array<float>"
    )
    z = np.zeros((6, 2))
    squared_gradients = np.zeros((6, 2))

    def compute_weight(index):
        thresholded = math.copysign(max(abs(z[index]) - config.l1, 0), -z[index])
        return thresholded / (
            (config.smoothing + math.sqrt(squared_gradients[index])) / config.rate
            + config.l2
        )

    for label, _, feature_ids, values in collect_tuples(
        training_df.orderBy(xxhash64("label", "place", lit(0)))
    ):
        exp_logits = [
            math.exp(
                sum(x * compute_weight((i, lang)) for i, x in zip(feature_ids, values))
            )
            for lang in (0, 1)
        ]
        for (feature, value), lang in product(zip(feature_ids, values), (0, 1)):
            index, gradient = (feature, lang), value * (
                exp_logits[lang] / sum(exp_logits) - (lang == label)
            )
            sigma = (
                math.sqrt(squared_gradients[index] + gradient**2)
                - math.sqrt(squared_gradients[index])
            ) / config.rate
            z[index] += gradient - sigma * compute_weight(index)
            squared_gradients[index] += gradient**2
    features, weights = language._fit_weights(training_df, 2, config)
    assert features.tolist() == list(range(6))
    assert np.allclose(
        weights,
        [[compute_weight((i, lang)) for lang in (0, 1)] for i in range(6)],
        atol=1e-4,
    )
