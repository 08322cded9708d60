import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobloom.llm.classifier import SubwordClassifier, Subwords, TrainingConfig
from jobloom.llm.examples import sample_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_local_df

LABEL_SCHEMA = "doc_id bigint, label int"


def example(rng: random.Random, label: int) -> str:
    """Generate text for a class: 1 is clean prose, 0 adds a symbol suffix to some words, and 2 repeats one word."""
    words = generate_words(rng, rng.randrange(20, 150), n_distinct=10**6)
    words_by_label = {
        0: [word + rng.choice(["", "#$"]) for word in words],
        1: words,
        2: words[:5] + [words[5]] * 30,
    }
    return " ".join(words_by_label[label])


def make_labelled_examples(
    seed: int, n_examples: int
) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    labels = [(doc_id, rng.choice([0, 1, 1, 1, 2])) for doc_id in range(n_examples)]
    return [(doc_id, example(rng, label)) for doc_id, label in labels], labels


@pytest.fixture(scope="module")
def classifier(spark):
    """Return a three-class classifier trained on two shards."""
    rows, labels = make_labelled_examples(1, 2600)
    edge_case_labels = [
        (None, 1),
        (3, None),
        (4, 9),
        (10**9, 0),
        (-1, 1),
        (-2, 1),
        labels[0],
    ]
    docs = documents(spark, [*rows, rows[0], (-1, None), (-2, " "), (None, "no id")])
    return SubwordClassifier.fit(
        docs,
        create_local_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
        TrainingConfig(n_classes=3),
    )


def test_classifies_held_out_texts(spark, classifier):
    rows, labels = make_labelled_examples(2, 300)
    scores = documents(spark, rows).select(
        "doc_id", *(classifier.probability("text", label) for label in range(3))
    )
    probabilities = np.array(sorted(scores.collect()))[:, 1:]
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (
        np.mean([probabilities[doc_id, label] >= 0.7 for doc_id, label in labels])
        >= 0.99
    )


def test_probability_matches_softmax_of_mean_embedding(spark, classifier):
    embeddings, output_weights, bias = classifier.weights

    def embed_word(word: str) -> np.ndarray:
        *_, features, offsets = classifier.subwords.read(pa.array([word]))
        return embeddings[features[: offsets[1]]].mean(axis=0)

    def reference_probability(text: str | None) -> float:
        words = split_on_whitespace(text)
        tokens = [
            "" if word == prev_word else word
            for prev_word, word in zip([None, *words], words)
        ]
        exp_logits = np.exp(
            sum(map(embed_word, tokens), np.zeros(len(output_weights)))
            / max(len(tokens), 1)
            @ output_weights
            + bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [*EDGE_CASE_TEXTS, "ta ta ta ne", "ne ri"]
    scores = dict(
        documents(spark, enumerate(texts), 1)
        .select("doc_id", classifier.probability())
        .collect()
    )
    assert [scores[doc_id] for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference_probability, texts)), abs=1e-4
    )


def test_edge_case_rows_get_valid_probabilities(spark, classifier):
    docs = (
        documents(spark, make_edge_case_rows())
        .select("text")
        .union(spark.sql("SELECT string(X'61FF20C3')"))
    )
    assert (
        docs.filter(classifier.probability().between(0, 1)).count()
        == len(make_edge_case_rows()) + 1
    )


def test_words_share_features_for_common_ngrams():
    *_, features, offsets = Subwords(buckets=1 << 30, shortest=3, longest=3).read(
        pa.array(["étéa étéo"])
    )
    first_features, second_features = (
        set(features[offsets[i] : offsets[i + 1]]) for i in (0, 1)
    )
    assert (len(first_features), len(first_features & second_features)) == (5, 2)


def test_empty_training_set_gives_uniform_probabilities(spark):
    untrained = SubwordClassifier.fit(
        documents(spark, []), create_local_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert_same_rows(
        documents(spark, [(1, "a b")]).select(untrained.probability()), [(0.5,)]
    )
    assert documents(spark, []).select(untrained.probability()).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark, tmp_path):
    (rows, labels), output_dir = make_labelled_examples(3, 200), str(tmp_path)
    samples = [
        sample_examples(
            documents(spark, rows[:100] * n, n),
            create_local_df(spark, labels[::step], LABEL_SCHEMA),
            30,
            output_dir,
        )
        for n, step in ((1, 1), (5, -1))
    ]
    assert [n for _, n in samples] == [30, 30] and samples[0][0].agg(
        F.max("doc_id")
    ).first()[0] < 100
    assert_same_rows(*(examples for examples, _ in samples))
