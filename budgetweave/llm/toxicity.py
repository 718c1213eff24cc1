"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

It is trained with FTRL-proximal, as in McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013). Per-feature learning rates let it learn a rare insult from a few examples, and
L1 regularization leaves nearly all weights at exactly zero, which keeps the model small.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    explode,
    lit,
    sequence,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from budgetweave.llm import corpus
from budgetweave.llm.arrays import split_batches
from budgetweave.llm.expressions import text_or_empty
from budgetweave.operators.joins import union_by_name
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.sources.workspace import materialize

THRESHOLD = 0.3

_EXAMPLE_SCHEMA = "doc_id long, toxic boolean, slots binary"
_WORD_PATTERN = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Prior pseudo-counts, so that a model with few or no labels classifies most texts as clean.
_PRIOR_CLEAN, _PRIOR_TOXIC = 9, 1


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes a text's word n-grams and skip-grams into sparse features.

    Unigrams are always included. Each pattern in ``phrases`` is a tuple of word offsets: ``(0, 1)``
    is a bigram, and ``(0, 2)`` skips a word. Each pattern has its own ``2 ** bits`` hash slots.
    Unigrams have the value 1. Phrases are down-weighted to ``phrase_value`` to avoid overfitting
    to the many phrases that occur only once.
    """

    phrases: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2), (0, 3))
    phrase_value: float = 0.25
    bits: int = 20

    @property
    def count(self) -> int:
        """The number of hash slots. Slot 0 is the intercept and is active for every text."""
        return 1 + ((1 + len(self.phrases)) << self.bits)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash slots of the full text and their feature values."""
        tokens = map(str.encode, _WORD_PATTERN.findall(text.lower()))
        token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64)
        slot_arrays = [np.zeros(1, np.int32)]
        for pattern_idx, offsets in enumerate([(0,), *self.phrases]):
            hashes = np.zeros(max(len(token_hashes) - offsets[-1], 0), np.uint64)
            for offset in offsets:
                hashes = (
                    hashes + token_hashes[offset : offset + len(hashes)]
                ) * _HASH_MULTIPLIER
            slot_arrays.append(
                (hashes >> (64 - self.bits)).astype(np.int32)
                + 1
                + (pattern_idx << self.bits)
            )
        slots = np.sort(np.concatenate(slot_arrays))
        slots = slots[np.append(True, slots[1:] != slots[:-1])]
        return slots, self.values(slots)

    def values(self, slots: np.ndarray) -> np.ndarray:
        """Return the feature value for each active slot."""
        return np.where(
            slots > 1 << self.bits, np.float32(self.phrase_value), np.float32(1)
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for FTRL-proximal.

    At most ``examples_per_class`` documents are randomly sampled from each class. The algorithm
    is sequential, so the sample streams through a single task, in a new order on each pass, for
    about ``steps`` examples or at most ``max_passes`` passes.
    """

    examples_per_class: int = 10_000
    steps: int = 50_000
    max_passes: int = 20
    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 5.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: a bias and at most ``features.count`` nonzero weights with their slots."""

    features: FeatureHasher
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""
        features, bias = self.features, self.bias
        broadcast_weights = spark.sparkContext.broadcast((self.slots, self.weights))

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(features.count, np.float32)
            weights.put(*broadcast_weights.value)
            for texts in batches:
                sparse_vectors = (features.of(scalar.as_py()) for scalar in texts)
                margins = [
                    (weights.take(slots) * values).sum()
                    for slots, values in sparse_vectors
                ]
                yield pa.array(_sigmoid(bias + np.array(margins, float)))

        return toxicity(text_or_empty(text))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation."""
    return (crc32(col(doc_id).cast("string")) % 4).eqNullSafe(2)


def train(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureHasher = FeatureHasher(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Labels with a null in either column, or without a matching document, are ignored. A document
    with conflicting labels counts as toxic, and texts are deduplicated by id. With no training
    examples, every text scores 0.1.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    toxic_count, clean_count = valid_labels.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    bias = log((toxic_count + _PRIOR_TOXIC) / (clean_count + _PRIOR_CLEAN))

    limit = training.examples_per_class
    class_dfs = (valid_labels.filter(col("toxic") == label) for label in (True, False))
    sampled_labels = union_by_name(
        *(df.orderBy(xxhash64("doc_id")).limit(limit) for df in class_dfs)
    )
    examples = corpus.select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    examples = top_n_per_group(examples, ["doc_id"], [xxhash64("text")], 1, "copy")
    example_count = max(min(toxic_count, limit) + min(clean_count, limit), 1)
    passes = min(ceil(training.steps / example_count), training.max_passes)
    training_rows = (
        examples.mapInArrow(partial(_extract_features, features), _EXAMPLE_SCHEMA)
        .repartition(1)
        .withColumn("lap", explode(sequence(lit(1), lit(passes))))
        .sortWithinPartitions("lap", xxhash64("doc_id", "lap"))
    )
    # Sampling the classes at different rates shifts the sample's odds by the ratio of those rates.
    sample_bias = bias + log(max(clean_count, limit) / max(toxic_count, limit))
    fit = partial(_fit, features, training, sample_bias)
    fitted = training_rows.mapInArrow(fit, "slot long, weight float").toArrow()
    return ToxicityModel(
        features, bias, fitted["slot"].to_numpy(), fitted["weight"].to_numpy()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows whose toxicity score is below the threshold."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


class FtrlProximal:
    """Online logistic regression over sparse features, with a fixed ``bias`` offset."""

    def __init__(
        self, slot_count: int, training: TrainingConfig, bias: float = 0.0
    ) -> None:
        self._training, self._bias = training, bias
        self._pulls = np.zeros(slot_count, np.float32)
        self._squared_gradients = np.zeros(slot_count, np.float32)

    def weights(self) -> np.ndarray:
        """Return the dense weight vector, indexed by slot."""
        return self._weights_of(self._pulls, self._squared_gradients)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: bool) -> None:
        """Update the model with one sparse example. ``slots`` must be distinct."""
        linear_terms = self._pulls.take(slots)
        old_squared_gradients = self._squared_gradients.take(slots)
        weights = self._weights_of(linear_terms, old_squared_gradients)
        gradients = (_sigmoid(self._bias + (weights * values).sum()) - label) * values
        new_squared_gradients = old_squared_gradients + gradients**2
        sigma = (
            np.sqrt(new_squared_gradients) - np.sqrt(old_squared_gradients)
        ) / self._training.alpha
        self._pulls[slots] = linear_terms - gradients + sigma * weights
        self._squared_gradients[slots] = new_squared_gradients

    def _weights_of(
        self, linear_terms: np.ndarray, squared_gradients: np.ndarray
    ) -> np.ndarray:
        config = self._training
        denominator = (
            config.beta + np.sqrt(squared_gradients)
        ) / config.alpha + config.l2
        return (
            linear_terms - np.clip(linear_terms, -config.l1, config.l1)
        ) / denominator


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _extract_features(
    features: FeatureHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        slots = [features.of(text)[0].tobytes() for text in batch["text"].to_pylist()]
        yield batch.select(["doc_id", "toxic"]).append_column(
            "slots", pa.array(slots, pa.binary())
        )


def _fit(
    features: FeatureHasher,
    training: TrainingConfig,
    bias: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    learner = FtrlProximal(features.count, training, bias)
    for batch in batches:
        for packed_slots, label in zip(batch["slots"], batch["toxic"]):
            slots = np.frombuffer(packed_slots.as_buffer(), np.int32)
            learner.learn(slots, features.values(slots), label.as_py())
    weights = learner.weights()
    slots = np.flatnonzero(weights)
    yield pa.record_batch({"slot": slots, "weight": weights[slots]})
