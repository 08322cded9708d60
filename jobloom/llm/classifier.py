"""A text classifier on learned subword embeddings (Joulin et al., "Bag of tricks for efficient text classification").

A word's embedding is the mean of the embeddings of the hashed word and its hashed character n-grams. A text's embedding
is the mean of its word embeddings, and a softmax layer maps it to class probabilities.

One model per shard is trained in parallel with SGD from the same initial weights, and the models are then averaged
(Zinkevich et al., "Parallelized stochastic gradient descent", 2010). Scoring is a column expression.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from jobloom.llm.arrays import (
    code_points,
    hash_strings,
    mixed,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, map_batches, sanitize_text
from jobloom.llm.examples import sample_examples
from jobloom.workspace import temporary_folder

_EXAMPLES_PER_SHARD = 2500
_FEATURES_IN_MEMORY = 8_000_000


@dataclass(frozen=True)
class Subwords:
    """Hashes words and their n-grams of ``shortest`` (at least 2) to ``longest`` code points into ``buckets``.

    A word identical to the previous one is mapped to the empty word, so repetition gives the same features in any text.
    """

    buckets: int = 1 << 17
    shortest: int = 2
    longest: int = 4

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Featurize texts into word indices, per-text offsets, vocabulary feature ids and per-word offsets."""
        words, offsets = split_words(texts)
        word_indices, vocabulary = dictionary_encode(words)
        is_repeat = np.append(np.diff(word_indices, prepend=-1) == 0, False)
        is_repeat[offsets] = False
        word_indices = np.where(is_repeat[:-1], len(vocabulary), word_indices)
        return (
            word_indices,
            offsets,
            *self._features(
                pa.concat_arrays([vocabulary.cast(pa.string()), pa.array([""])])
            ),
        )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
        lengths = np.diff(offsets)
        ngram_sizes = range(self.shortest, self.longest + 1)
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(points))
        feature_ids = np.empty((len(points), len(ngram_sizes)), np.int32)
        hashes = points
        for size in range(2, self.longest + 1):
            hashes = mixed(hashes, np.roll(points, 1 - size))
            if size in ngram_sizes:
                feature_ids[:, size - self.shortest] = np.where(
                    remaining_chars >= size, self._bucket(hashes), -1
                )
        # No n-gram starts at a word's last code point, so use that slot for the whole-word feature.
        feature_ids[offsets[1:] - 1, 0] = self._bucket(hash_strings(words))
        return feature_ids[feature_ids >= 0], lengths_to_offsets(
            1 + sum(np.maximum(lengths - size + 1, 0) for size in ngram_sizes)
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, without truncation.

    Training runs for ``epochs`` epochs, or more if needed to reach ``min_steps``. The learning rate decays linearly
    to zero.
    """

    n_classes: int = 2
    max_examples: int = 20_000
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 4000
    learning_rate: float = 0.3
    seed: int = 1


class Weights(NamedTuple):
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Example(NamedTuple):
    label: int
    features: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordClassifier:
    subwords: Subwords
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        subwords: Subwords = Subwords(),
    ) -> "SubwordClassifier":
        """Train a classifier to predict ``label`` (0 to ``n_classes - 1``) from text alone.

        Null and out-of-range labels are ignored. With no training examples, all classes are equally likely.
        See :func:`sample_examples` for how duplicate rows are handled.
        """
        valid_labels = labels.filter(col("label").between(0, training.n_classes - 1))
        with temporary_folder(docs.sparkSession) as temp_dir:
            examples, n_examples = sample_examples(
                docs, valid_labels, training.max_examples, temp_dir
            )
            initial_weights = _initialize_weights(subwords, training)
            if not n_examples:
                return cls(subwords, initial_weights)
            n_shards = math.ceil(n_examples / _EXAMPLES_PER_SHARD)
            shards = examples.repartitionById(
                n_shards, F.hash("doc_id")
            ).sortWithinPartitions(xxhash64("doc_id"))
            train_fn = functools.partial(_train_shard, subwords, training)
            models = map_batches(
                shards, train_fn, "embeddings binary, output binary, bias binary"
            ).collect()
        averaged_weights = (
            np.mean(
                [np.frombuffer(model[name], np.float32) for model in models], axis=0
            ).reshape(initial.shape)
            for name, initial in initial_weights._asdict().items()
        )
        return cls(subwords, Weights(*averaged_weights))

    def probability(self, text: Column | str = "text", label: int = 1) -> Column:
        """Return the probability of ``label`` for each text, without truncation.

        Null text and text with no words are embedded as the zero vector.
        """
        # Averaging commutes with the linear output layer, so tasks only need the per-feature class logits.
        subwords = self.subwords
        feature_logits = self.weights.output.T @ self.weights.embeddings.T
        bias = self.weights.bias

        @arrow_udf("double")
        def classify(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            scores = [
                _predict_probabilities(subwords, feature_logits, bias, batch["text"])[
                    :, label
                ]
                for batch in slices
            ]
            return pa.array(np.concatenate([[], *scores]))

        return classify(sanitize_text(text))


def _predict_probabilities(
    subwords: Subwords, feature_logits: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> np.ndarray:
    word_indices, word_offsets, features, feature_offsets = subwords.read(texts)
    word_logits = (
        segment_sums(row[features], feature_offsets) / np.diff(feature_offsets)
        for row in feature_logits
    )
    logit_sums = np.column_stack(
        [segment_sums(row[word_indices], word_offsets) for row in word_logits]
    )
    return _softmax(logit_sums / np.maximum(np.diff(word_offsets), 1)[:, None] + bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _initialize_weights(subwords: Subwords, training: TrainingConfig) -> Weights:
    shape = training.dimensions, training.n_classes
    output = np.random.RandomState(training.seed).normal(
        scale=training.dimensions**-0.5, size=shape
    )
    embeddings = np.zeros((subwords.buckets, training.dimensions), np.float32)
    return Weights(
        embeddings, output.astype(np.float32), np.zeros(training.n_classes, np.float32)
    )


def _train_shard(
    subwords: Subwords, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one shard and yield the serialized weights. Shards that do not fit in memory are processed in chunks."""
    weights = _initialize_weights(subwords, training)
    buffer = []
    n_features = 0
    is_trained = False
    for example in _featurize_examples(subwords, batches):
        if n_features > _FEATURES_IN_MEMORY:
            _run_sgd(weights, buffer, training, training.min_steps)
            buffer, n_features, is_trained = [], 0, True
        buffer.append(example)
        n_features += len(example.features)
    if buffer:
        _run_sgd(weights, buffer, training, 0 if is_trained else training.min_steps)
        yield {name: [values.tobytes()] for name, values in weights._asdict().items()}


def _featurize_examples(
    subwords: Subwords, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Example]:
    """Yield one example per text, with its distinct features and their weights in the text embedding."""
    for batch in slice_text_batches(batches):
        word_indices, word_offsets, features, feature_offsets = subwords.read(
            batch["text"]
        )
        n_features = np.diff(feature_offsets)
        for label, (start, end) in zip(
            batch["label"].to_pylist(), itertools.pairwise(word_offsets), strict=True
        ):
            unique_words, counts = np.unique(
                word_indices[start:end], return_counts=True
            )
            feature_indices, unique_features = dictionary_encode(
                features[
                    concat_ranges(
                        feature_offsets[unique_words], n_features[unique_words]
                    )
                ]
            )
            feature_weights = np.repeat(
                counts / n_features[unique_words] / max(end - start, 1),
                n_features[unique_words],
            )
            yield _Example(
                label,
                unique_features.to_numpy(),
                np.bincount(feature_indices, feature_weights).astype(np.float32),
            )


def _run_sgd(
    weights: Weights, examples: list[_Example], training: TrainingConfig, min_steps: int
) -> None:
    embeddings, output, bias = weights
    rng = np.random.RandomState(training.seed)
    epochs = max(training.epochs, math.ceil(min_steps / len(examples)))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices.tolist()):
        label, features, feature_weights = examples[index]
        vectors = embeddings.take(features, axis=0)
        hidden = feature_weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(shuffled_indices))
        if len(features):
            # Divide by the squared norm so that the update to the mean embedding is independent of text length.
            embeddings[features] = vectors - np.outer(
                feature_weights / (feature_weights @ feature_weights), output @ error
            )
        output -= np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= error
