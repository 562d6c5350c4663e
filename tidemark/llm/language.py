"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled rows. The weights are trained on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad click prediction").
In each epoch, several tasks train on separate shards and their states are averaged. Part of the sample
is held out for temperature scaling, which converts logits into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    pandas_udf,
    row_number,
    struct,
    xxhash64,
)

from tidemark.functions.columns import count_rows
from tidemark.llm.tasks import map_rows, map_stream
from tidemark.operators.joins import with_join_hint
from tidemark.storage.scratch import store

UNDETERMINED = "und"

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `rows_per_language` caps the sample size and `max_languages` the model size."""

    rows_per_language: int = 2500
    max_languages: int = 256
    epochs: int = 3
    learners: int = 4
    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the accumulated gradients and squared gradients."""
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights` has one row for each of the `features` retained by L1 regularisation, and one column per language.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train deterministically on the rows whose `lang` is not null and whose `text` contains a letter.

    The training sample is deduplicated. If no rows qualify, the model has no languages.
    """
    valid_docs = labelled_docs.select("lang", "text").where(
        col("lang").isNotNull() & has_letter()
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(count_rows().alias("rows"))
        .limit(config.max_languages + 1)
        .collect()
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"there are more than {config.max_languages} languages")
    languages = sorted(lang for lang, _ in lang_counts)
    if not languages:
        return LanguageModel(
            [], np.ones(_FEATURES), np.zeros(0, int), np.zeros((0, 0)), 1.0
        )
    idf = _compute_idf(valid_docs, sum(count for _, count in lang_counts))
    sample = _sample_training_data(valid_docs, languages, idf, config)
    is_holdout = col("place") % _CALIBRATE_EVERY == 0
    features, weights = _fit_weights(sample.where(~is_holdout), len(languages), config)
    temperature = _calibrate_temperature(sample.where(is_holdout), features, weights)
    return LanguageModel(languages, idf, features, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its probability `score`, using the full `text` and no other column.

    Text that is null or has no letters gets `und` with score 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. No shuffle is required.
    """
    languages = model.languages
    temperature = model.temperature
    # The broadcast size is bounded by the number of features times `TrainingConfig.max_languages`.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.features, model.weights)
    )

    @pandas_udf("lang string, score double")
    def predict_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        idf, features, sparse_weights = broadcast_model.value
        weights = _to_dense(features, sparse_weights)

        def predict(text: str | None) -> tuple[str, float]:
            if not (languages and isinstance(text, str) and _LETTER.search(text)):
                return UNDETERMINED, 0.0
            indices, values = _tf_idf(text, idf)
            probabilities = _softmax(values @ weights[indices] / temperature)
            return languages[probabilities.argmax()], float(probabilities.max())

        for texts in batches:
            yield pd.DataFrame(
                [predict(text) for text in texts], columns=["lang", "score"]
            )

    prediction = predict_udf("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`."""
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_confident).select("row.*")


def _count_char_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of `text` and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = [(code_points + np.uint32(1)) * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    return np.unique(
        np.concatenate(ngram_hashes) >> np.uint32(32 - _FEATURE_BITS),
        return_counts=True,
    )


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = _count_char_ngrams(text)
    values = (1 + np.log(counts)) * idf[indices]
    return indices, (values / np.sqrt(values @ values)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _to_dense(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros((_FEATURES, values.shape[1]), np.float32)
    dense[features] = values
    return dense


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(texts):
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for (text,) in texts:
            doc_freqs[_count_char_ngrams(text)[0]] += 1
        indices = np.flatnonzero(doc_freqs)
        yield indices, doc_freqs[indices]

    partial_counts = map_stream(
        docs.select("text"),
        count_doc_freqs,
        "feature array<long>, documents array<long>",
    )
    total_counts = (
        partial_counts.select(inline(arrays_zip("feature", "documents")))
        .groupBy("feature")
        .sum("documents")
    )
    features, counts = (column.to_numpy() for column in total_counts.toArrow().columns)
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[features] = counts
    return 1 + np.log((1 + num_docs) / (1 + doc_freqs))


def _sample_training_data(
    docs: DataFrame, languages: list[str], idf: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language and materialize their feature vectors."""
    hashed_docs = docs.withColumn("draw", xxhash64("text"))
    hashes = store(hashed_docs.select("lang", "draw").distinct()).rows
    # Downsample first so that a large language does not skew the window partitions.
    lang_counts = hashes.groupBy("lang").agg(count_rows().alias("rows"))
    fraction = lit(2.0 * config.rows_per_language) / col("rows")
    downsampled = hashes.join(broadcast(lang_counts), "lang").where(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    ranked = downsampled.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample_keys = ranked.where(col("place") <= config.rows_per_language).drop("rows")
    texts = hashed_docs.join(
        with_join_hint(sample_keys), ["lang", "draw"]
    ).dropDuplicates(["lang", "draw"])
    labels = {lang: label for label, lang in enumerate(languages)}
    vectors = map_rows(
        texts.select("lang", "place", "text"),
        lambda lang, rank, text: [(labels[lang], rank, *_tf_idf(text, idf))],
        "label int, place int, present array<int>, values array<float>",
    )
    return store(vectors).rows


def _fit_weights(
    sample: DataFrame, num_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL training and return the indices and weights of the features with a nonzero weight."""
    # Each feature's state holds its per-class gradient sums, followed by its per-class squared gradient sums.
    state = np.zeros((_FEATURES, 2 * num_classes), np.float32)
    for epoch in range(config.epochs):
        learner_states = _train_epoch(sample, state, epoch, config)
        if learner_states:
            state[:] = 0
        for features, values in learner_states:
            state[features] += values / len(learner_states)
    weights = config.weights(state[:, :num_classes], state[:, num_classes:])
    features = np.flatnonzero(weights.any(axis=1))
    return features, weights[features]


def _train_epoch(
    sample: DataFrame, state: np.ndarray, epoch: int, config: TrainingConfig
) -> list[tuple]:
    """Return each learner's feature indices and state after one pass over its shard of the sample."""
    num_classes = state.shape[1] // 2
    active_features = np.flatnonzero(state.any(axis=1))
    broadcast_state = sample.sparkSession.sparkContext.broadcast(
        (active_features, state[active_features])
    )

    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        local_state = _to_dense(*broadcast_state.value)
        shard = shard.sort_values(["turn", "label", "place"])
        for label, indices, values in zip(
            shard["label"], shard["present"], shard["values"]
        ):
            grad_sum, grad_sq_sum = np.hsplit(local_state[indices], 2)
            weights = config.weights(grad_sum, grad_sq_sum)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / config.rate
            local_state[indices] = np.hstack(
                [grad_sum + gradient - sigma * weights, new_grad_sq_sum]
            )
        local_features = np.flatnonzero(local_state.any(axis=1))
        return pd.DataFrame(
            [
                (
                    shard["learner"].iloc[0],
                    local_features.tobytes(),
                    local_state[local_features].tobytes(),
                )
            ]
        )

    # Round-robin sharding by per-language rank spreads every language across the learners, even in a small sample.
    shards = sample.withColumns(
        {
            "learner": col("place") % config.learners,
            "turn": xxhash64("label", "place", lit(epoch)),
        }
    )
    shards = shards.repartitionById(config.learners, "learner")
    states = shards.groupBy("learner").applyInPandas(
        train_shard, "learner int, features binary, state binary"
    )
    return [
        (
            np.frombuffer(features, np.int64),
            np.frombuffer(values, np.float32).reshape(-1, 2 * num_classes),
        )
        for _, features, values in sorted(states.collect())
    ]


def _calibrate_temperature(
    holdout: DataFrame, features: np.ndarray, sparse_weights: np.ndarray
) -> float:
    """Return the temperature that minimises log loss on the holdout set, or 1 if the set is empty.

    As in Platt scaling, labels are smoothed by 1 / (row count + 2). Otherwise a holdout set with no
    misclassifications would make the model overconfident on every text.
    """
    label_smoothing = 1 / (holdout.count() + 2)
    broadcast_weights = holdout.sparkSession.sparkContext.broadcast(
        (features, sparse_weights)
    )

    def compute_losses(rows):
        weights = _to_dense(*broadcast_weights.value)
        total_loss = np.zeros(len(_TEMPERATURES), np.int64)
        for label, indices, values in rows:
            neg_log_probs = -np.log(
                _softmax(np.array(values) @ weights[indices] / _TEMPERATURES[:, None])
                + 1e-300
            )
            # Accumulate in fixed point (integer millionths) so the sum does not depend on row order.
            total_loss += (
                1e6
                * (
                    (1 - label_smoothing) * neg_log_probs[:, label]
                    + label_smoothing * neg_log_probs.mean(axis=1)
                )
            ).astype(np.int64)
        yield from enumerate(total_loss.tolist())

    partial_losses = map_stream(
        holdout.select("label", "present", "values"),
        compute_losses,
        "step int, loss long",
    )
    total_losses = partial_losses.groupBy("step").sum("loss").collect()
    candidates = [
        (loss, abs(np.log(_TEMPERATURES[step])), _TEMPERATURES[step])
        for step, loss in total_losses
    ]
    return float(min(candidates)[2]) if candidates else 1.0
