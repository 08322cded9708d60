"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

Each term matched in a text contributes its weight times its maximum context strength in that text. The score is
``1 - exp(-sum)``, a noisy-OR: the probability that at least one of the terms makes the text toxic.

The lexicon can be supplied or learned from labels. Each term has separate weights for exact and fuzzy matches, so the
model can learn to ignore misspellings that are ordinary words of the language.
"""

import dataclasses
import functools
import itertools
import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    log,
)

from jobloom.llm.arrays import (
    binary_array,
    hash_strings,
    mixed,
    dictionary_encode,
    offsets_to_segment_ids,
    get_string_buffers,
    split_words,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, map_batches, select_texts
from jobloom.llm.examples import sample_examples
from jobloom.llm.fuzzy_lexicon import FuzzyLexicon
from jobloom.workspace import materialize_counted, temporary_folder

# Cue words for direct address and for reported or mentioned speech, in English, German, French and Spanish.
ADDRESS_CUES = (
    *("you", "your", "you're", "yourself"),
    *("du", "dich", "dir", "dein"),
    *("tu", "toi", "vous"),
    *("tú", "eres", "usted"),
)
REPORT_CUES = (
    *("said", "says", "called", "wrote", "quote", "quoted", "word", "term"),
    *("sagte", "nannte", "schrieb", "wort"),
    *("dit", "écrit", "traité", "mot"),
    *("dijo", "llamó", "escribió", "palabra"),
)

_QUOTES = "\"'“”„‘’«»"
_OPENS = f"^([{_QUOTES}].|[«„‘]$)"
_CLOSES = f"(.[{_QUOTES}]|^[\"'“”’»])!*$"
# Symbols used to obfuscate letters are kept inside words. All other ASCII punctuation except quotes is a separator.
_INNER_PUNCTUATION = "*@$!"
_SEPARATORS = [
    ord(char) for char in string.punctuation if char not in _QUOTES + _INNER_PUNCTUATION
]
_SEPARATOR_TO_SPACE = np.where(
    np.isin(np.arange(256), _SEPARATORS), ord(" "), np.arange(256)
).astype(np.uint8)
_EDGE_PUNCTUATION = _QUOTES + _INNER_PUNCTUATION + "¡¿…–—"

_MAX_TERM_LENGTH = 40
_GIVEN_WEIGHT = 2.0
_MAX_WEIGHT = 3.0
_LEAST_WEIGHT = 0.1
_MISSPELLED_SHARE = 0.6
_FITTING_STEPS = 300


@dataclass(frozen=True)
class ContextWindow:
    """Settings for how context scales a match. Its strength is 2 raised to the sum of the applicable scores.

    A term is ``quoted`` if quotation marks open and close within ``quote_words`` words of it. Cues apply within
    ``cue_words`` words, but direct address is ignored inside a quotation.
    """

    cue_words: int = 4
    quote_words: int = 15
    quoted: float = -4.0
    reported: float = -1.0
    addressed: float = 1.0


@dataclass(frozen=True)
class Lexicon:
    """A weighted list of ``terms``. ``weights`` has one row per term: its exact-match and fuzzy-match weights.

    A term allows one edit for each length in ``edit_lengths`` that it reaches. ``base`` is a bias added for every text.
    """

    terms: Sequence[str]
    weights: np.ndarray
    base: float = 0.0
    window: ContextWindow = ContextWindow()
    edit_lengths: Sequence[int] = (5, 9)

    @classmethod
    def of(
        cls, terms: Sequence[str], window: ContextWindow = ContextWindow()
    ) -> "Lexicon":
        """Build a lexicon with default weights, without labels. Terms are single words and case-insensitive."""
        weights = np.tile(
            [_GIVEN_WEIGHT, _GIVEN_WEIGHT * _MISSPELLED_SHARE], (len(terms), 1)
        )
        return cls([term.lower() for term in terms], weights, window=window)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the contributing ``terms`` for each row.

    Texts with no matches, including null and empty texts, get the base score. Null and duplicate ids are allowed.
    """
    score_fn = functools.partial(_score_batches, lexicon)
    return map_batches(
        select_texts(docs), score_fn, "doc_id bigint, score double, terms array<string>"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 2000,
    doubt: int = 5,
    edit_lengths: Sequence[int] = (1, 9),
    window: ContextWindow = ContextWindow(),
) -> Lexicon:
    """Learn terms and weights from up to ``max_examples`` whole documents whose ``label`` is 1 (toxic) or 0.

    The candidates are the ``max_terms`` words most associated with toxic examples. A candidate is kept if its
    association is significant, or if it explains examples that the others do not. Terms are selected and weighted on
    the same examples, which overestimates rare terms, so the weight of a term found in n toxic examples is shrunk by a
    factor of ``n / (n + doubt)``.

    By default every term allows one edit, or two if it has at least nine letters (``edit_lengths``, see
    :class:`Lexicon`). Short terms match many ordinary words, and examples containing those lower the fuzzy weight.

    The lexicon is empty unless both classes are present. See :func:`sample_examples` for null and duplicate handling.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        examples, _ = sample_examples(
            docs, labels.where(col("label").isin(0, 1)), max_examples, temp_dir
        )
        examples = select_texts(examples, "label")
        priors = _select_candidate_terms(examples, max_terms, temp_dir)
        exact_lexicon = dataclasses.replace(
            Lexicon.of(list(priors), window), edit_lengths=()
        )
        selected_terms = list(
            itertools.compress(
                priors,
                _fit_weights(exact_lexicon, examples, priors).weights[:, 0]
                >= _LEAST_WEIGHT,
            )
        )
        fuzzy_lexicon = dataclasses.replace(
            Lexicon.of(selected_terms, window), edit_lengths=edit_lengths
        )
        return _fit_weights(fuzzy_lexicon, examples, priors, doubt)


def _score_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    terms = pa.array(lexicon.terms, pa.string())
    for batch, matches in _match_terms(lexicon, batches):
        contributions = (
            lexicon.weights.ravel()[matches["form"]] * matches["strength"].to_numpy()
        )
        strong_matches = matches.assign(term=matches["form"] // 2)[
            contributions >= _LEAST_WEIGHT
        ].drop_duplicates(["row", "term"])
        yield {
            "doc_id": batch["doc_id"],
            "score": 1
            - np.exp(
                -lexicon.base
                - np.bincount(matches["row"], contributions, batch.num_rows)
            ),
            "terms": _group_by_row(
                terms.take(strong_matches["term"].to_numpy()),
                strong_matches["row"],
                batch.num_rows,
            ),
        }


def _match_terms(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pd.DataFrame]]:
    """Yield each batch with its matches: the maximum ``strength`` per ``row`` and ``form``.

    ``form`` is twice the term's index, plus 1 for a fuzzy match.
    """
    max_edits = [
        sum(len(term) >= length for length in lexicon.edit_lengths)
        for term in lexicon.terms
    ]
    automaton = FuzzyLexicon(lexicon.terms, max_edits)
    for batch in slice_text_batches(batches):
        tokens = _Tokens(batch["text"])
        term_ids, edits = automaton.match(tokens.words)
        positions = np.flatnonzero((term_ids >= 0)[tokens.word])
        matches = {
            "row": tokens.row[positions],
            "form": (2 * term_ids + (edits > 0))[tokens.word[positions]],
            "strength": tokens.strengths(positions, lexicon.window),
        }
        yield batch, pd.DataFrame(matches).groupby(
            ["row", "form"], as_index=False
        ).max()


def _extract_features(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, matches in _match_terms(lexicon, batches):
        features = {
            name: _group_by_row(pa.array(matches[name]), matches["row"], batch.num_rows)
            for name in ("form", "strength")
        }
        yield {"doc_id": batch["doc_id"], "label": batch["label"], **features}


def _fit_weights(
    lexicon: Lexicon, examples: DataFrame, priors: Mapping[str, float], doubt: int = 0
) -> Lexicon:
    """Fit the weights by expectation maximisation.

    Each toxic example is attributed to its matched forms in proportion to their contributions.
    """
    schema = "doc_id bigint, label int, form array<int>, strength array<double>"
    features = (
        map_batches(examples, functools.partial(_extract_features, lexicon), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = features["label"].to_numpy()
    row = pc.list_parent_indices(features["form"].combine_chunks()).to_numpy()
    form, strength = (
        pc.list_flatten(features[name]).to_numpy() for name in ("form", "strength")
    )

    def sum_by_form(values: np.ndarray) -> np.ndarray:
        return np.bincount(form, values, lexicon.weights.size).reshape(-1, 2)

    prior_weights = np.array([priors.get(term, 0.0) for term in lexicon.terms])
    weights = lexicon.weights
    bias = 0.1
    exposure = sum_by_form(strength)
    for _ in range(_FITTING_STEPS):
        raw_scores = bias + np.bincount(
            row, weights.ravel()[form] * strength, len(is_toxic)
        )
        label_over_prob = is_toxic / np.maximum(-np.expm1(-raw_scores), 1e-12)
        expected_counts = weights * sum_by_form(strength * label_over_prob[row])
        # Smooth exact weights toward the prior (pseudocount 1), and fuzzy weights toward a fraction of the exact
        # weight (pseudocount 0.5).
        exact = (expected_counts[:, 0] + prior_weights) / (exposure[:, 0] + 1)
        fuzzy = (expected_counts[:, 1] + 0.5 * _MISSPELLED_SHARE * exact) / (
            exposure[:, 1] + 0.5
        )
        weights = np.minimum(np.column_stack([exact, fuzzy]), _MAX_WEIGHT)
        bias = bias * label_over_prob.sum() / (len(is_toxic) + 1)
    support = sum_by_form(is_toxic[row])[:, :1]
    return dataclasses.replace(
        lexicon,
        weights=weights * support / np.maximum(support + doubt, 1),
        base=float(bias),
    )


class _Tokens:
    """A tokenized batch of texts. Each token has a ``row`` and a ``word``, an index into the lowercased ``words``."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_string_buffers(texts)
        tokens, self.offsets = split_words(
            binary_array(_SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
        )
        self._spelling, self._spellings = dictionary_encode(tokens)
        word_ids, self.words = dictionary_encode(
            pc.utf8_lower(pc.utf8_trim(self._spellings, _EDGE_PUNCTUATION))
        )
        self.word, self.row = word_ids[self._spelling], offsets_to_segment_ids(
            self.offsets
        )

    def strengths(self, positions: np.ndarray, window: ContextWindow) -> np.ndarray:
        first = self.offsets[self.row[positions]]
        last = self.offsets[self.row[positions] + 1] - 1

        def has_cue(cues: Sequence[str]) -> np.ndarray:
            cue_positions = _find_positions(
                pc.is_in(self.words, pa.array(cues)), self.word
            )
            first_cue = cue_positions[
                np.searchsorted(
                    cue_positions, np.maximum(first, positions - window.cue_words)
                )
            ]
            return first_cue <= np.minimum(last, positions + window.cue_words)

        open_quotes, close_quotes = (
            _find_positions(
                pc.match_substring_regex(self._spellings, pattern), self._spelling
            )
            for pattern in (_OPENS, _CLOSES)
        )
        quote_start = open_quotes[np.searchsorted(open_quotes, positions, "right") - 1]
        quote_end = close_quotes[np.searchsorted(close_quotes, quote_start)]
        is_quoted = (
            quote_start >= np.maximum(first, positions - window.quote_words)
        ) & (quote_end >= positions)
        is_quoted &= quote_end <= np.minimum(last, positions + window.quote_words)
        context_score = np.where(
            is_quoted, window.quoted, window.addressed * has_cue(ADDRESS_CUES)
        )
        return np.exp2(context_score + window.reported * has_cue(REPORT_CUES))


def _find_positions(vocab_mask: pa.BooleanArray, ids: np.ndarray) -> np.ndarray:
    """Return the positions of the ids selected by ``vocab_mask``, with an out-of-range sentinel at each end."""
    return np.concatenate(
        [
            [-1],
            np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[ids]),
            [len(ids)],
        ]
    )


def _group_by_row(values: pa.Array, rows: pd.Series, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, temp_dir: str
) -> dict[str, float]:
    """Map words that occur mostly in toxic examples to a confidence score, corrected for multiple comparisons.

    A word counts once per distinct pair of neighbours, so duplicates of one toxic text do not inflate all its words.
    """
    occurrences = map_batches(
        examples,
        _extract_word_occurrences,
        "word string, neighbours bigint, toxic bigint, clean bigint",
    )
    counts = occurrences.groupBy("word").agg(
        least(count_distinct("neighbours"), F.sum("toxic")).alias("toxic"),
        F.sum("clean").alias("clean"),
    )
    aggregates = {
        "toxic": F.sum("toxic"),
        "clean": F.sum("clean"),
        "n_words": count("*"),
    }
    counts, totals = materialize_counted(counts, "words", temp_dir, **aggregates)
    if not (totals["toxic"] and totals["clean"]):
        return {}
    n_occurrences = col("toxic") + col("clean")
    n_total = totals["toxic"] + totals["clean"]
    log_likelihood_ratio = sum(
        col(label)
        * (
            log(greatest(label, lit(1)) / n_occurrences)
            - math.log(totals[label] / n_total)
        )
        for label in ("toxic", "clean")
    )
    candidates = counts.where(
        f"toxic >= 2 AND toxic >= 2 * clean AND length(word) BETWEEN 1 AND {_MAX_TERM_LENGTH}"
    )
    candidates = candidates.where(
        col("toxic") / n_occurrences > totals["toxic"] / n_total
    )
    confidence = 1 / (1 + totals["n_words"] * exp(-log_likelihood_ratio))
    return dict(
        candidates.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_terms)
        .select("word", confidence)
        .collect()
    )


def _extract_word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's document frequency in clean examples, and one row per occurrence in toxic examples.

    Only a word's first occurrence in each toxic example counts toward ``toxic``.
    """
    for batch in slice_text_batches(batches):
        tokens = _Tokens(batch["text"])
        is_first = ~pd.Index(
            tokens.row.astype(np.int64) << 32 | tokens.word
        ).duplicated()
        is_toxic = batch["label"].to_numpy()[tokens.row] == 1
        word_ids, n = np.unique(tokens.word[is_first & ~is_toxic], return_counts=True)
        yield {
            "word": tokens.words.take(word_ids),
            "neighbours": pa.nulls(len(n)),
            "toxic": np.zeros_like(n),
            "clean": n,
        }

        positions, hashes = (
            np.flatnonzero(is_toxic),
            hash_strings(tokens.words)[tokens.word],
        )
        rows = np.append(tokens.row, -1)
        neighbour_hashes = (
            hashes.take(positions + shift, mode="clip")
            * (rows[positions + shift] == rows[positions])
            for shift in (-1, 1)
        )
        yield {
            "word": tokens.words.take(tokens.word[positions]),
            "neighbours": functools.reduce(mixed, neighbour_hashes).view(np.int64),
            "toxic": is_first[positions].astype(np.int64),
            "clean": np.zeros_like(positions),
        }
