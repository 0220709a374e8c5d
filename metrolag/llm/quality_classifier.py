"""A quality classifier: logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Shards are trained in parallel, and their states are averaged after each pass
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.examples import sample_examples
from metrolag.llm.hashed_ngrams import NUM_BUCKETS, ngram_buckets
from metrolag.llm.rows import text_or_empty
from metrolag.llm.words import TokenizedTexts, chunk_slices, make_text_udf
from metrolag.operators.joins import repartition_for_compute
from metrolag.workspace import Scratch

# Minimum passing score. It is low because dropping a good text costs more than keeping a poor one.
MIN_SCORE = 0.3

# The intercept is stored after the bucket weights.
_INTERCEPT_INDEX = NUM_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on a sample of at most ``max_examples`` labelled texts.

    ``alpha`` and ``beta`` control the per-coordinate learning rate schedule, and ``l1`` and ``l2`` the
    regularisation strength. Each shard runs ``epochs`` epochs in each of the ``passes``.
    """

    max_examples: int = 40_000
    shard_examples: int = 2_000
    passes: int = 2
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, linear_sums: np.ndarray, squared_sums: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss from the FTRL gradient accumulators."""
        thresholded = linear_sums - np.clip(linear_sums, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _sparse_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's bucket indices and counts normalised by word count, with the intercept feature appended."""
    for chunk in chunk_slices(texts):
        words = TokenizedTexts(texts[chunk])
        for ngrams in np.split(
            ngram_buckets(words), np.cumsum(words.counts)[:-1], axis=1
        ):
            buckets, counts = np.unique(ngrams, return_counts=True)
            yield np.append(buckets, _INTERCEPT_INDEX), np.append(
                counts / max(ngrams.shape[1], 1), 1
            )


def _train_on_shard(
    examples: pa.Table, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Apply per-example FTRL updates to a copy of the state and return the deltas."""
    examples = examples.sort_by("lot")
    vectors = list(_sparse_vectors(examples["text"].combine_chunks()))
    linear_sums, squared_sums = state.copy()
    for (buckets, values), label in (
        list(zip(vectors, examples["label"].to_pylist())) * config.epochs
    ):
        old_linear = linear_sums[buckets]
        old_squared = squared_sums[buckets]
        weights = config.weights(old_linear, old_squared)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        squared_sums[buckets] = new_squared = old_squared + gradient**2
        linear_sums[buckets] = (
            old_linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared)) / config.alpha * weights
        )
    updated = np.flatnonzero(squared_sums != state[1])
    return pa.table(
        {
            "bucket": updated,
            "pull": (linear_sums - state[0])[updated],
            "squares": (squared_sums - state[1])[updated],
        }
    )


def _aggregate_updates(
    sharded: DataFrame, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_shard(examples: pa.Table) -> pa.Table:
        return _train_on_shard(examples, broadcast_state.value, config)

    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "bucket bigint, pull double, squares double"
    )
    return (
        deltas.groupBy("bucket")
        .agg(F.sum("pull").alias("pull"), F.sum("squares").alias("squares"))
        .toArrow()
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per hash bucket, plus an intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on ``labels``, rows of ``doc_id`` and ``label`` (1 for good). With no labels, all texts score 0.5."""
        state = np.zeros((2, NUM_BUCKETS + 1))
        with Scratch() as scratch:
            examples = scratch.store(sample_examples(docs, labels, config.max_examples))
            num_shards = max(1, math.ceil(examples.count() / config.shard_examples))
            sharded = repartition_for_compute(
                examples.withColumn("shard", F.col("lot") % num_shards), "shard"
            )
            for _ in range(config.passes):
                buckets, *deltas = (
                    column.to_numpy()
                    for column in _aggregate_updates(sharded, state, config)
                )
                state[:, buckets] += np.stack(deltas) / num_shards
        return cls(config.weights(*state))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new directory."""
        nonzero_indices = np.flatnonzero(self.weights)
        table = pa.table(
            {"bucket": nonzero_indices, "weight": self.weights[nonzero_indices]}
        )
        spark.createDataFrame(table).write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        table = spark.read.parquet(f"{path}/weights").toArrow()
        weights = np.zeros(NUM_BUCKETS + 1)
        weights[table["bucket"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights)

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add ``score`` (the probability that a text is good) and ``predicted`` (1 if ``score >= min_score``).

        The score depends only on the full text, so duplicate rows score the same. A text that is null or has no
        words is scored on the intercept alone. All rows and other columns are preserved, existing columns with
        the output names are overwritten, and empty input returns no rows.
        """
        scored = docs.withColumn("score", self._score_column(docs))
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, without adding columns."""
        return docs.filter(self._score_column(docs) >= min_score)

    def _score_column(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> dict:
            words = TokenizedTexts(texts)
            weights = broadcast_weights.value
            return {
                "score": _sigmoid(
                    weights[_INTERCEPT_INDEX]
                    + words.mean(weights[ngram_buckets(words)].sum(axis=0))
                )
            }

        return make_text_udf(score_batch, "score double")(text_or_empty())["score"]
