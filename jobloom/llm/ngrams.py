"""Exact counts of all frequent word n-grams, as DataFrames.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. An n-gram is represented as its tokens
joined by spaces. It may start with the end token preceding its text, but never extends further back. A "line" is an
n-gram string terminated by a line feed.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or

from jobloom.estimates import estimate_size_bytes
from jobloom.llm.arrays import (
    hash_strings,
    list_array,
    mixed,
    dictionary_encode,
    offsets_to_segment_ids,
    get_string_buffers,
    split_words,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, map_batches
from jobloom.llm.packets import (
    LINE_FEED,
    argsort_hashes,
    pack_lines,
    assign_shards,
    find_shard_offsets,
    strings_from_buffers,
    unpack_lines,
)
from jobloom.session import shuffle_partitions

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""

_SLICE_BYTES = 4 << 20
_SHARD_GRAMS = 500_000
# Spark's size estimate is used until tokens are counted. It is capped because unknown sizes are reported as huge.
_BYTES_PER_TOKEN, _MAX_EXPECTED_BYTES = 8, 1 << 36
_SHARDS_PER_PARTITION = 4
_GRAMS_PER_SLOT, _MAX_SLOTS = 8, 1 << 22
_TWO_BIT_MASKS = np.uint64(
    [1 << i | 1 << j for i in range(64) for j in range(64)]
).view(np.int64)
_PREFIX_BYTE_MASKS = np.uint64([(1 << 8 * n) - 1 for n in range(9)])


class Tokens:
    """A tokenized batch of texts. ``row`` maps each token to its text, and n-grams are indexed by their last token."""

    def __init__(self, texts: pa.Array):
        words, offsets = split_words(pc.ascii_lower(texts))
        data, starts = get_string_buffers(words)
        starts = np.insert(starts, offsets, starts[offsets])
        # Includes the end token that precedes the first text.
        tokens = strings_from_buffers(data, starts)
        joined = pc.binary_join(
            list_array(tokens, [0, len(tokens)]), pa.scalar(" ", tokens.type)
        )
        self._spaced = np.append(get_string_buffers(joined)[0], np.uint8(ord(" ")))
        self._starts = starts + np.arange(len(starts))
        self.offsets = offsets + np.arange(len(offsets))
        self.row = offsets_to_segment_ids(self.offsets)
        self._hashes = [_word_hashes(tokens[1:])]

    def has_gram(self, length: int) -> np.ndarray:
        return np.arange(len(self.row)) >= np.repeat(
            self.offsets[:-1] + length - 2, np.diff(self.offsets)
        )

    def hashes(self, length: int) -> np.ndarray:
        """Return the n-gram hash at each position. The batch wraps around, so an end token precedes the first text."""
        while len(self._hashes) < length:
            self._hashes.append(mixed(np.roll(self._hashes[-1], 1), self._hashes[0]))
        return self._hashes[length - 1]

    def grouped(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return ``positions`` sorted by hash, the offsets of the runs of equal n-grams, and one line per run.

        N-grams are compared as strings. Hash collisions may split an n-gram across multiple runs.
        """
        positions = positions[argsort_hashes(self.hashes(length)[positions])]
        lines = self._lines(positions, length)
        is_first = np.ones(len(positions) + 1, bool)
        is_first[1:-1] = pc.not_equal(lines[1:], lines[:-1])
        return positions, np.flatnonzero(is_first), lines.filter(is_first[:-1])

    def _lines(self, positions: np.ndarray, length: int) -> pa.Array:
        """Extract n-gram lines. As they overlap, use ``length`` copies of the texts, each split at different tokens."""
        boundaries = [
            self._starts[copy_idx::length] + copy_idx * len(self._spaced)
            for copy_idx in range(length)
        ]
        gram_idx, copy_idx = np.divmod(positions + 2 - length, length)
        grams = strings_from_buffers(
            np.tile(self._spaced, length), np.concatenate(boundaries)
        )
        data, offsets = get_string_buffers(
            grams.take(np.cumsum([0, *map(len, boundaries)])[copy_idx] + gram_idx)
        )
        data = np.require(data, requirements="W")
        data[offsets[1:] - 1] = LINE_FEED
        return strings_from_buffers(data, offsets)


@dataclass(frozen=True)
class GramFilter:
    """A Bloom filter used to avoid shuffling n-grams that cannot be in a table.

    There are no false negatives. Once the filter reaches its maximum size, the false positive rate grows. This costs
    time but does not affect results, because n-grams are counted and joined by their string value.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame, n_grams: int) -> "GramFilter":
        slots = np.zeros(min(n_grams // _GRAMS_PER_SLOT + 1, _MAX_SLOTS), np.int64)
        entries = map_batches(
            grams.select("gram"),
            functools.partial(_build_bloom_entries, len(slots)),
            "slot int, bits bigint",
        )
        slot_masks = entries.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots, masks = _bloom_slots_and_masks(hashes, len(self.slots))
        return self.slots[slots] & masks == masks


def hash_ngrams(grams: pa.Array) -> np.ndarray:
    """Hash n-gram strings to the same values as :meth:`Tokens.hashes`."""
    tokens = pc.split_pattern(grams, " ")
    token_hashes = _word_hashes(tokens.flatten())
    offsets = tokens.offsets.to_numpy()
    hashes = token_hashes[offsets[:-1]]
    lengths = np.diff(offsets)
    for position in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > position)
        hashes[active] = mixed(hashes[active], token_hashes[offsets[active] + position])
    return hashes


def choose_shard_count(spark: SparkSession, n_grams: int) -> int:
    """Return a shard count high enough to fill all partitions and split ``n_grams`` n-grams into small shards."""
    return max(
        _SHARDS_PER_PARTITION * shuffle_partitions(spark), n_grams // _SHARD_GRAMS
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct token in the ``text`` column as ``word``, with its count ``n``."""
    n_tokens = min(estimate_size_bytes(texts), _MAX_EXPECTED_BYTES) // _BYTES_PER_TOKEN
    return count_ngrams(texts, 1, 1, None, n_tokens).withColumnRenamed("gram", "word")


def count_ngrams(
    texts: DataFrame,
    length: int,
    min_count: int,
    shorter: GramFilter | None,
    n_tokens: int,
) -> DataFrame:
    """Return each ``gram`` of ``length`` tokens whose count ``n`` is at least ``min_count``.

    ``shorter`` holds the frequent (n-1)-grams for pruning, since an n-gram is never more frequent than its parts.
    Partial counts are shuffled as one compressed row per shard. ``n_tokens`` sets the shard count to keep shards small.
    """

    def merge_counts(shard: pa.Table) -> pa.Table:
        gram_ids, grams = dictionary_encode(
            unpack_lines(shard["grams"].combine_chunks())
        )
        counts = np.bincount(
            gram_ids, pc.list_flatten(shard["counts"]).to_numpy()
        ).astype(np.int64)
        frequent_grams = pc.ascii_rtrim(grams.filter(counts >= min_count), "\n").cast(
            pa.string()
        )
        return pa.table({"gram": frequent_grams, "n": counts[counts >= min_count]})

    map_fn = functools.partial(
        _count_ngram_batches,
        length,
        shorter,
        choose_shard_count(texts.sparkSession, n_tokens),
    )
    partial_counts = map_batches(
        texts, map_fn, "shard bigint, grams binary, counts array<int>"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "gram string, n bigint"
    )


def _count_ngram_batches(
    length: int,
    shorter: GramFilter | None,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = Tokens(batch["text"])
        is_candidate = tokens.has_gram(length)
        if shorter:
            maybe_frequent = shorter.passes(tokens.hashes(length - 1))
            is_candidate &= maybe_frequent & np.roll(maybe_frequent, 1)
        positions, run_offsets, lines = tokens.grouped(
            np.flatnonzero(is_candidate), length
        )
        shards, offsets = find_shard_offsets(
            tokens.hashes(length)[positions[run_offsets[:-1]]], n_shards
        )
        counts = list_array(np.diff(run_offsets).astype(np.int32), offsets)
        yield {"shard": shards, "grams": pack_lines(lines, offsets), "counts": counts}


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash words, with a vectorized fast path for the majority that fit in their first and last eight bytes."""
    data, offsets = get_string_buffers(words)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.diff(offsets)
    hashes = windows[offsets[:-1]] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    over_8_bytes = np.flatnonzero(lengths > 8)
    over_16_bytes = np.flatnonzero(lengths > 16)
    hashes[over_8_bytes] = mixed(
        hashes[over_8_bytes], windows[offsets[over_8_bytes + 1] - 8]
    )
    hashes[over_16_bytes] = hash_strings(words.take(over_16_bytes))
    return mixed(hashes, lengths + 1)


def _bloom_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select a slot from the upper half of each hash, and four of the slot's 64 bits from the lower half."""
    signed = hashes.view(np.int64)
    return (
        assign_shards(hashes, n_slots),
        _TWO_BIT_MASKS[signed & 4095] | _TWO_BIT_MASKS[signed >> 12 & 4095],
    )


def _build_bloom_entries(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        slots, masks = _bloom_slots_and_masks(hash_ngrams(batch["gram"]), n_slots)
        yield {"slot": slots.astype(np.int32), "bits": masks}
