"""Naive pure-Python reference implementations of the operators."""

import base64
import hashlib
import itertools
from collections import Counter

from tests.llm.corpora import lower, split_on_whitespace
from tests.plain_python import connected_components

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_text_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_on_whitespace(lower(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in pairs
    )
    edges = [
        (a, b)
        for a, b, n_common, n_total in overlaps
        if 100 * n_common >= threshold_pct * (n_total - n_common)
    ]
    component_ids = {
        node: min_id
        for node, min_id, _ in connected_components(
            (endpoint, edge) for edge in edges for endpoint in edge
        )
    }
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
