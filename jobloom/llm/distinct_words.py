"""Tokenize each distinct word once per task and assemble each text's token ids from the cached results.

The standard byte-level split pattern always starts a new match at whitespace followed by a visible character, and at
punctuation preceded by a letter. A text can therefore be split into words there, and their token ids concatenated.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import (
    WHITESPACE,
    binary_array,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    slice_text_batches,
)

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(WHITESPACE.encode()))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

_MEMORY_BYTES = 128 << 20
_BYTES_PER_ENTRY = 110


class DictionaryEncodedTexts(NamedTuple):
    """A batch of texts encoded as word ids. ``new_words`` have consecutive ids starting at ``first_new``."""

    doc_ids: pa.Array
    first_new: int
    new_words: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray


def number_words(
    batches: Iterable[pa.RecordBatch], memory_bytes: int = _MEMORY_BYTES
) -> Iterator[DictionaryEncodedTexts]:
    """Dictionary-encode words. Once the vocabulary exceeds ``memory_bytes``, it is cleared and ids restart at 0."""
    vocabulary: dict[bytes, int] = {}
    used_bytes = 0
    for batch in slice_text_batches(batches):
        if used_bytes > memory_bytes:
            vocabulary, used_bytes = {}, 0
        words, offsets = _split_at_token_boundaries(batch["text"])
        indices, distinct_words = dictionary_encode(words)
        first_new_id = len(vocabulary)
        word_ids = np.int32(
            [
                vocabulary.setdefault(word, len(vocabulary))
                for word in distinct_words.to_numpy(zero_copy_only=False)
            ]
        )
        new_words = distinct_words.filter(word_ids >= first_new_id)
        used_bytes += new_words.nbytes + _BYTES_PER_ENTRY * len(new_words)
        yield DictionaryEncodedTexts(
            batch["doc_id"], first_new_id, new_words, word_ids[indices], offsets
        )


def starts_at_token_boundary(words: pa.BinaryArray) -> np.ndarray:
    """Flag words that can follow any word without changing its token ids. A text's first word usually cannot."""
    data, offsets = get_string_buffers(words)
    starts = offsets[:-1]
    last_positions = offsets[1:] - 1
    return (
        _IS_WHITESPACE[data[starts]]
        & _IS_VISIBLE[data[np.minimum(starts + 1, last_positions)]]
    )


class WordTokenIds:
    """A cache of token ids, indexed by word id."""

    def __init__(self) -> None:
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def learn(
        self, first_new_id: int, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        end = self._offsets[first_new_id]
        self._ids = np.concatenate([self._ids[:end], token_ids.astype("<u4")])
        self._offsets = np.concatenate(
            [self._offsets[:first_new_id], end + offsets - offsets[0]]
        )

    def spell(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        starts = self._offsets[word_ids]
        lengths = self._offsets[word_ids + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )


def _split_at_token_boundaries(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    candidates = 1 + np.flatnonzero(data[1:-1] < ord("A"))
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[candidates - 1]
    byte = data[candidates]
    next_byte = data[candidates + 1]
    is_boundary[candidates] = (_IS_WHITESPACE[byte] & _IS_VISIBLE[next_byte]) | (
        _IS_LETTER[prev_byte] & _IS_PUNCTUATION[byte]
    )
    # Do not split at the last byte of a text, because its lookahead byte belongs to the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
