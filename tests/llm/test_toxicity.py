"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.fuzzy_lexicon import FuzzyLexicon
from jobloom.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_local_df

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["blockhead", "dunce", "zwerk"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.text("abé", max_size=6), st.integers(0, 2)),
    st.lists(st.text("abé😀", max_size=8)),
)
def test_automaton_matches_brute_force_search(max_edits_by_term, words):
    def find_nearest_term(word: str) -> tuple[int, int]:
        distances = (
            (edit_distance(word, term), index, max_edits)
            for index, (term, max_edits) in enumerate(max_edits_by_term.items())
        )
        return min(
            (
                (edits, index)
                for edits, index, max_edits in distances
                if edits <= max_edits
            ),
            default=(-1, -1),
        )

    term_indices, edits = FuzzyLexicon(
        list(max_edits_by_term), list(max_edits_by_term.values())
    ).match(pa.array(words, pa.string()))
    assert list(zip(edits, term_indices)) == list(map(find_nearest_term, words))


def score_texts(spark, lexicon: Lexicon, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in score_toxicity(
            documents(spark, enumerate(texts), 1), lexicon
        ).collect()
    ]


def test_flags_misspelled_terms_but_not_quoted_terms(spark):
    abusive = [
        *(
            "what a Dunce!",
            "you,dunce",
            "such a dunc3",
            "a d*nce indeed",
            "BLOKHEED",
            'a "fine" dunce, and "more"',
        ),
        *(
            'it opens "here, dunce',
            'dunce" is in another text',
            'he said "dunce", and he is a dunce',
            "don't, dunce, don't",
        ),
    ]
    harmless = [
        'she wrote "what a dunce!" there',
        "the word 'dunce'",
        "il a dit « dunce ».",
        "dunes and oats",
        "oar",
    ]
    scores = score_texts(
        spark, Lexicon.of(["Blockhead", "dunce", "oaf"]), abusive + harmless
    )
    assert [
        text for text, score in zip(abusive + harmless, scores) if score >= 0.3
    ] == abusive


def test_surrounding_context_changes_term_score(spark):
    texts = [
        "you dunce",
        "you are far from the nearest dunce",
        "they called him a dunce",
        '"you dunce"',
    ]
    addressed, baseline, reported, quoted = score_texts(
        spark, Lexicon.of(["dunce"]), texts
    )
    assert addressed > baseline > reported > quoted > 0


def test_learns_lexicon_from_labels(spark):
    rng = random.Random(1)

    def make_text(label: int) -> str:
        # "zwerg" is one edit away from an insult, but is a non-toxic word in this corpus.
        words = (
            generate_words(rng, 80)
            + ["zwerg"] * rng.randrange(2)
            + rng.choices(INSULTS, k=label)
        )
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(900)]
    rows = [(doc_id, make_text(label)) for doc_id, label in labels]
    duplicates = [(-n, "rarely seen dunce words") for n in range(1, 40)]
    training_labels = [
        *labels[:600],
        *((doc_id, 1) for doc_id, _ in duplicates),
        (None, 1),
        (1, None),
        (-99, 0),
        labels[0],
    ]
    lexicon = learn_lexicon(
        documents(spark, [*rows, *duplicates, (-99, None)]),
        create_local_df(spark, training_labels, LABEL_SCHEMA),
    )
    assert sorted(lexicon.terms) == INSULTS

    scores = score_texts(
        spark,
        lexicon,
        [*(text for _, text in rows[600:]), "a blockhed", "rarely seen words"],
    )
    assert [int(score >= 0.3) for score in scores] == [
        *(label for _, label in labels[600:]),
        1,
        0,
    ]


def test_short_learned_terms_match_misspellings_but_not_similar_harmless_words(spark):
    rng = random.Random(4)
    endings = [*["scum", "oaf", "twit"] * 40, *["twig"] * 60, *[""] * 300]
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {ending} w{doc_id}")
        for doc_id, ending in enumerate(endings)
    ]
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id < 120)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    # The obfuscated spellings are synthetic.
    abusive = ["such sc*m", "such scuum", "such an o*f", "such a twit"]
    harmless = ["such a twig", "such a day"]
    scores = score_texts(
        spark, learn_lexicon(documents(spark, rows), labels_df), abusive + harmless
    )
    assert [
        text for text, score in zip(abusive + harmless, scores) if score >= 0.3
    ] == abusive


def test_low_support_term_alone_does_not_flag_text(spark):
    rng = random.Random(3)
    endings = [*["dunce"] * 40, *["teapot"] * 2, *[""] * 300]
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {ending} w{doc_id}")
        for doc_id, ending in enumerate([*endings, "teapot"])
    ]
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id < 42)) for doc_id, _ in rows], LABEL_SCHEMA
    )

    def fit_and_predict(**options) -> list[bool]:
        lexicon = learn_lexicon(documents(spark, rows), labels_df, **options)
        return [
            score >= 0.3
            for score in score_texts(spark, lexicon, ["a dunce", "a teapot"])
        ]

    assert fit_and_predict(doubt=0) == [True, True] and fit_and_predict() == [
        True,
        False,
    ]


def test_handles_edge_case_rows_and_term_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(long_words=10),
        (99, generate_text(random.Random(2), 600_000) + " dunce dunse"),
    ]
    result = score_toxicity(documents(spark, rows), Lexicon.of(INSULTS)).selectExpr(
        "doc_id", "score > 0", "terms"
    )
    assert_same_rows(
        result,
        [(doc_id, doc_id == 99, ["dunce"] * (doc_id == 99)) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    lexicon = learn_lexicon(
        documents(spark, [(1, "a b"), (2, None)]),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    assert score_texts(spark, lexicon, ["a b", ""]) == [0, 0]
    assert score_toxicity(documents(spark, []), lexicon).collect() == []
