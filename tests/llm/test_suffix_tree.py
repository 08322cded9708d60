import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobloom import workspace
from jobloom.llm import ngrams
from jobloom.llm.ngrams import END
from jobloom.llm.suffix_tree import SuffixTreeModel, TreeSettings
from tests.llm.corpora import (
    documents,
    lower,
    generate_words,
    make_edge_case_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows

SETTINGS = TreeSettings(max_depth=3, min_count=3)


def generate_sentences(seed: int, n: int) -> list[str]:
    """Generate random words mixed with phrases whose last word is predictable only from the word three tokens back."""
    rng = random.Random(seed)
    phrases = ["Red of the apple", "blue of the sea", "x" * 100]
    sentence_parts = (
        [rng.choice(phrases + generate_words(rng, 4)) for _ in range(rng.randrange(20))]
        for _ in range(n)
    )
    return [" ".join(parts) for parts in sentence_parts]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None]):
        self.follows = defaultdict(Counter)
        for history, token in (pair for text in texts for pair in self.steps(text)):
            for start in range(len(history) + 1):
                self.follows[history[start:]][token] += 1
        self.counts, self.n_tokens = self.follows[()], self.follows[()].total()
        self.frequent = [
            c
            for c, next_counts in self.follows.items()
            if c and next_counts.total() >= SETTINGS.min_count
        ]
        self.retained = {
            c[start:]
            for c in self.frequent
            if self.diverges(c)
            for start in range(len(c) + 1)
        } | {()}

    @staticmethod
    def steps(text: str | None) -> list[tuple[tuple, str]]:
        tokens = [END, *split_on_whitespace(lower(text)), END]
        return [
            (tuple(tokens[max(0, i - SETTINGS.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    @functools.cache
    def own(self, context: tuple) -> tuple[dict[str, float], float]:
        next_counts = self.follows[context]
        frequent_counts = {
            token: n for token, n in next_counts.items() if n >= SETTINGS.min_count
        }
        probs = {
            token: (n - SETTINGS.discount) / next_counts.total()
            for token, n in frequent_counts.items()
        }
        return probs, (1 - sum(probs.values())) / (
            1 - sum(self.probability(context[1:], token) for token in probs)
        )

    def probability(self, context: tuple, token: str | None) -> float:
        if not context:
            return (self.counts[token] + 1) / (self.n_tokens + len(self.counts) + 1)
        probs, backoff = self.own(context)
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def diverges(self, context: tuple) -> bool:
        tokens = [*self.counts, None]
        pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in tokens
        ]
        assert sum(prob for prob, _ in pairs) == pytest.approx(1)
        kl_divergence = sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in pairs
        )
        cost = (
            SETTINGS.penalty
            * len(self.own(context)[0])
            * math.log(self.n_tokens + 1)
            / 2
        )
        return self.follows[context].total() * kl_divergence > cost

    def score(self, text: str | None) -> tuple:
        steps = self.steps(text)
        longest_matches = [
            (next(h[i:] for i in range(len(h) + 1) if h[i:] in self.retained), token)
            for h, token in steps
        ]
        base_score = math.fsum(
            math.log10(self.probability((), token)) for _, token in steps
        )
        score = math.fsum(
            math.log10(self.probability(*step)) for step in longest_matches
        )
        return (
            len(steps),
            sum(token in self.counts for _, token in steps),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def training_rows():
    return [*make_edge_case_rows(long_words=50), *enumerate(generate_sentences(1, 300))]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return SuffixTreeModel.fit(documents(spark, training_rows), SETTINGS)


@pytest.mark.parametrize(
    "options",
    [{}, {"hot_grams": 100}, {"hot_grams": 0}],
    ids=["held", "mixed", "joined"],
)
def test_scores_match_reference_tree(spark, as_if_large, model, training_rows, options):
    reference = ReferenceSuffixTree([text for _, text in training_rows])
    rows = [*make_edge_case_rows(), *enumerate(generate_sentences(2, 100))]
    assert ("red", "of", "the") in reference.retained and len(reference.retained) < len(
        reference.frequent
    )
    assert_same_rows(
        model.contexts.select("context"),
        [(" ".join(context),) for context in reference.retained - {()}],
    )
    scores_df = model.score(documents(spark, rows), **options)
    assert_same_rows(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_saturated_filter_does_not_change_scores(
    spark, as_if_large, training_rows, monkeypatch
):
    monkeypatch.setattr(ngrams, "_MAX_SLOTS", 1)
    reference = ReferenceSuffixTree([text for _, text in training_rows])
    docs_df = documents(spark, training_rows)
    scores_df = SuffixTreeModel.fit(docs_df, SETTINGS).score(docs_df)
    assert_same_rows(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in training_rows]
    )


def test_scoring_writes_aggregates_to_disk_instead_of_ngrams(
    spark, model, tmp_path, monkeypatch
):
    rng = random.Random(3)
    texts = [" ".join(rng.randbytes(4).hex() for _ in range(5000)) for _ in range(40)]
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    assert [
        row.n_tokens
        for row in model.score(documents(spark, enumerate(texts))).collect()
    ] == [5001] * 40
    bytes_on_disk = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert 0 < bytes_on_disk < sum(map(len, texts)) / 20


def test_hash_collisions_do_not_merge_distinct_ngrams(monkeypatch):
    monkeypatch.setattr(
        ngrams, "_word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    tokens = ngrams.Tokens(pa.array(["A b\ta  b a", "", "é"]))
    counts = Counter()
    _, run_offsets, lines = tokens.grouped(np.flatnonzero(tokens.has_gram(3)), 3)
    for line, n in zip(lines.to_pylist(), np.diff(run_offsets), strict=True):
        counts[line] += n
    assert counts == {" a b\n": 1, "a b a\n": 2, "b a b\n": 1, "b a \n": 1, " é \n": 1}


def test_learns_rare_phrases_in_large_corpus(spark):
    texts = [*["filler " * 100_000] * 30, *["red apple", "blue sea"] * 5]
    model = SuffixTreeModel.fit(documents(spark, enumerate(texts)))
    seen, unseen = (
        model.score(documents(spark, [(1, "red apple"), (2, "red sea")]))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > unseen.score + 3
    )


def test_long_contexts_distinguish_texts_with_equal_unigram_scores(spark, model):
    rows = [
        (1, "red of the apple blue of the sea"),
        (2, "red of the sea blue of the apple"),
    ]
    seen, unseen = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > max(seen.base_score, unseen.score) + 3
    )


def test_empty_training_set_gives_zero_log_likelihood(spark):
    untrained = SuffixTreeModel.fit(documents(spark, []))
    assert_same_rows(
        untrained.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert untrained.score(documents(spark, [])).collect() == []
