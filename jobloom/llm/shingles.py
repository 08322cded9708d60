"""Word shingling, circulant MinHash signatures and exact Jaccard comparison for the texts within a single task."""

import functools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.arrays import (
    hash_strings,
    mixed,
    dictionary_encode,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    split_words,
)

_SHINGLE_BATCH_SIZE = 256


class Shingles:
    """The ``size``-word shingles of each text, after ASCII lowercasing.

    A text with fewer than ``size`` words yields one shingle, or none if it has no words.
    """

    def __init__(self, texts: pa.Array, size: int):
        self.words, self.word_offsets = split_words(pc.ascii_lower(texts))
        word_ids, self._vocabulary = dictionary_encode(self.words)
        n_words = np.diff(self.word_offsets)
        n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
        # Pad with an out-of-vocabulary id so that short texts fill a whole shingle.
        padded = np.insert(
            word_ids, np.repeat(self.word_offsets[1:], size - 1), len(self._vocabulary)
        )
        starts = concat_ranges(
            self.word_offsets[:-1] + (size - 1) * np.arange(len(n_words)), n_shingles
        )
        self._columns = [padded[starts + shift] for shift in range(size)]
        self.offsets = lengths_to_offsets(n_shingles)

    def hashes(self) -> np.ndarray:
        """Return a hash of each shingle that is consistent across tasks."""
        word_hashes = np.append(hash_strings(self._vocabulary), np.uint64(0))
        return functools.reduce(
            mixed, (word_hashes[column] for column in self._columns)
        )

    def numbers(self) -> np.ndarray:
        """Return dense, collision-free shingle ids, which are only comparable within these texts."""
        return dictionary_encode(self._keys(np.zeros(self.offsets[-1], np.int64), 1))[0]

    def is_first(self) -> np.ndarray:
        """Return a mask of the first occurrence of each distinct shingle in each text."""
        return ~pd.Index(
            self._keys(offsets_to_segment_ids(self.offsets), len(self.offsets))
        ).duplicated()

    def _keys(self, keys: np.ndarray, upper_bound: int) -> np.ndarray:
        """Pack the word ids into ``keys`` as digits, re-encoding the keys whenever the next would overflow int64."""
        base = len(self._vocabulary) + 1
        for column in self._columns:
            if upper_bound * base >= 1 << 63:
                keys, upper_bound = dictionary_encode(keys)[0], len(keys)
            keys = keys.astype(np.int64) * base + column
            upper_bound = upper_bound * base
        return keys


@dataclass(frozen=True)
class CirculantMinHash:
    """Two-permutation MinHash (Li and Li, "C-MinHash", 2022), with ``n_bands`` LSH bands of ``band_rows`` rows.

    Shingles are hashed into ``universe`` slots, which the first permutation shuffles. Coordinate k is then the minimum
    of the second permutation shifted by k, so a shingle's values for all coordinates are contiguous in memory.
    """

    n_bands: int
    band_rows: int
    universe: int = 1 << 20
    seed: int = 1

    @classmethod
    def for_threshold(
        cls, threshold: float, n_hashes: int = 256, miss_rate: float = 1e-5
    ) -> "CirculantMinHash":
        """Choose the largest band size whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        valid = (
            rows
            for rows in range(1, n_hashes + 1)
            if (1 - threshold**rows) ** (n_hashes // rows) <= miss_rate
        )
        rows = max(valid, default=1)
        return cls(n_hashes // rows, rows)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per segment of shingle hashes."""
        permutation, shifts = self._permutations
        slots = permutation[hashes % np.uint64(self.universe)]
        signatures = np.full(
            (len(offsets) - 1, shifts.shape[1]), self.universe, np.int32
        )
        for signature, start, end in zip(
            signatures, offsets[:-1], offsets[1:], strict=True
        ):
            for i in range(start, end, _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifts[slots[i : min(i + _SHINGLE_BATCH_SIZE, end)]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each signature and band: a hash of the band's index and coordinates."""
        coordinates = np.moveaxis(
            signatures.reshape(-1, self.n_bands, self.band_rows), 2, 0
        )
        return functools.reduce(mixed, coordinates, np.arange(self.n_bands)).view(
            np.int64
        )

    @functools.cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        n_hashes = self.n_bands * self.band_rows
        first, second = (
            rng.permutation(self.universe).astype(np.int32) for _ in range(2)
        )
        return first, np.lib.stride_tricks.sliding_window_view(
            np.concatenate([second[-n_hashes:], second]), n_hashes
        )


def cluster_similar_texts(
    shingles: Shingles, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Link texts with exact Jaccard similarity >= ``threshold`` and give each connected component its smallest label.

    Texts that already share a label are not compared, so a cluster of near-duplicates costs one comparison per text.
    """
    is_first = shingles.is_first()
    shingle_ids = shingles.numbers()[is_first]
    offsets = lengths_to_offsets(is_first)[shingles.offsets]
    sizes = np.diff(offsets)
    doc_freq = np.bincount(shingle_ids)
    labels = labels.copy()

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * threshold.denominator >= union * threshold.numerator

    candidates = np.flatnonzero(
        meets_threshold(segment_sums(doc_freq[shingle_ids] > 1, offsets), sizes)
        & (sizes > 0)
    )
    for i, text_id in enumerate(candidates):
        remaining = candidates[i + 1 :]
        if len(others := remaining[labels[remaining] != labels[text_id]]):
            in_text = np.zeros(len(doc_freq), bool)
            in_text[shingle_ids[offsets[text_id] : offsets[text_id + 1]]] = True
            intersection = segment_sums(
                in_text[shingle_ids[concat_ranges(offsets[others], sizes[others])]],
                lengths_to_offsets(sizes[others]),
            )
            labels_to_merge = labels[
                [
                    text_id,
                    *others[
                        meets_threshold(
                            intersection, sizes[text_id] + sizes[others] - intersection
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
