"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each piece consumes three resources in a sequence: tokens, one document slot, and attention, which costs the square of
its length when documents do not attend to each other. Pieces are placed in decreasing order of length. A weighted norm
or dot product selects among the sequences with enough remaining capacity (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for vector bin packing", 2011).

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Only lengths are sent to the
pools, and pieces that fill an entire sequence are never shuffled.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from jobloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_string_buffers,
)
from jobloom.llm.corpus import Columns, map_batches, select_texts
from jobloom.llm.distinct_words import (
    WordTokenIds,
    number_words,
    starts_at_token_boundary,
)
from jobloom.llm.tokenizer_files import read_byte_level_tokenizer
from jobloom.workspace import materialize_counted

_PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for selecting a sequence.

    ``attention`` limits the sum of squared piece lengths and defaults to the cost of one full-length piece. ``weights``
    apply to tokens, documents and attention, each normalized by its capacity. The ``residual_norm`` rule minimizes the
    norm of the capacity left after placement. ``dot_product`` maximizes the dot product of free capacity and demand.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.capacity) < 1 or self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(
                f"capacities must be positive, and the rule residual_norm or dot_product: {self}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence (as its first piece's index) and offset. Ties go to the earliest sequence."""
        capacity = np.array(self.capacity)
        weights = np.array(self.weights) / capacity.astype(float) ** 2
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        remaining = np.tile(capacity[:, None], len(lengths))
        first_pieces = []
        assignments, offsets = np.empty((2, len(lengths)), np.int64)
        # Sequences before first_open are too full for any piece of the current length.
        first_open, current_length = 0, 0
        for piece in np.argsort(-lengths, kind="stable").tolist():
            demand = demands[piece]
            if demand[0] != current_length:
                first_open, current_length = 0, demand[0]
            candidates = first_open + np.flatnonzero(
                remaining[0, first_open : len(first_pieces)] >= demand[0]
            )
            first_open = candidates[0] if len(candidates) else len(first_pieces)
            best = (
                self._choose(remaining[:, candidates], demand, weights)
                if len(candidates)
                else None
            )
            sequence = len(first_pieces) if best is None else candidates[best]
            if best is None:
                first_pieces.append(piece)
            assignments[piece], offsets[piece] = (
                first_pieces[sequence],
                self.tokens - remaining[0, sequence],
            )
            remaining[:, sequence] -= demand
        return assignments, offsets

    def _choose(
        self, remaining: np.ndarray, demand: np.ndarray, weights: np.ndarray
    ) -> int | None:
        residual = remaining - demand[:, None]
        cost = (
            weights @ residual.astype(float) ** 2
            if self.rule == "residual_norm"
            else -(weights * demand) @ remaining
        )
        cost[residual.min(axis=0) < 0] = np.inf
        best = int(cost.argmin())
        return best if cost[best] < np.inf else None


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    pool_pieces: int = 32_768,
) -> DataFrame:
    """Tokenize documents with :func:`tokenize_into_pieces`, then pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, end_id, config.longest_piece),
        config,
        pool_pieces=pool_pieces,
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, piece_tokens: int
) -> DataFrame:
    """Encode each text with the byte-level tokenizer at ``tokenizer_path``, append ``end_id`` and split into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Only the first piece of a document may be shorter than ``piece_tokens``.

    Special token strings in a text are encoded as ordinary text. A null or empty text yields only ``end_id``. Each row
    is split independently, even if its ``doc_id`` is null or duplicated.
    """
    map_fn = functools.partial(
        _tokenize_and_split,
        read_byte_level_tokenizer(tokenizer_path),
        end_id,
        piece_tokens,
    )
    return map_batches(select_texts(docs), map_fn, _PIECE_COLUMNS)


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    *,
    pool_pieces: int = 32_768,
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within that sequence to the output of :func:`tokenize_into_pieces`.

    Each piece is placed exactly once, and sequences are filled contiguously from 0. Sequence IDs are not consecutive.
    """
    columns = ["doc_id", "piece", "start", "length", "ids"]
    is_partial = col("length") < config.tokens
    # Materialize the generated IDs so they stay stable when a downstream task is retried.
    with_ids = pieces.select(*columns, monotonically_increasing_id().alias("number"))
    materialized, totals = materialize_counted(
        with_ids, "pieces", partial=count_if(is_partial), longest=F.max("length")
    )
    if (totals["longest"] or 0) > config.longest_piece:
        raise ValueError(f"a piece of {totals['longest']} tokens fits no sequence")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        assignments, offsets = config.place(pool["length"].to_numpy())
        return pa.table(
            {
                "number": pool["number"],
                "sequence_id": pool["number"].take(assignments),
                "offset": offsets,
            }
        )

    partial_pieces = materialized.filter(is_partial)
    n_pools = max(1, math.ceil(totals["partial"] / pool_pieces))
    pools = partial_pieces.selectExpr(
        "number", "length", f"pmod(xxhash64(number), {n_pools}) AS pool"
    ).groupBy("pool")
    placements = pools.applyInArrow(
        pack_pool, "number bigint, sequence_id bigint, offset bigint"
    )
    full_pieces = materialized.filter(~is_partial).selectExpr(
        *columns, "number AS sequence_id", "0L AS offset"
    )
    return full_pieces.unionByName(
        partial_pieces.join(placements.hint("shuffle_hash"), "number").drop("number")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``, which define attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _tokenize_and_split(
    definition: str, end_id: int, piece_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for doc_ids, ids, offsets in _encode(definition, batches):
        ids = np.insert(ids, offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-n_ids // piece_tokens))
        row = offsets_to_segment_ids(piece_offsets)
        piece = np.arange(len(row)) - piece_offsets[row]
        first_length = ((n_ids - 1) % piece_tokens + 1)[row]
        length = np.where(piece == 0, first_length, piece_tokens)
        yield {
            "doc_id": doc_ids.take(row),
            "piece": piece,
            "start": first_length + piece * piece_tokens - length,
            "length": length,
            "ids": binary_array(ids, lengths_to_offsets(length)),
        }


def _encode(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    encoder, token_cache = None, WordTokenIds()
    for texts in number_words(batches):
        encoder = encoder or _WordEncoder(definition)
        token_cache.learn(texts.first_new, *encoder.encode(texts.new_words))
        yield texts.doc_ids, *token_cache.spell(texts.numbers, texts.offsets)


class _WordEncoder:
    """Encodes many words per tokenizer call, then recovers word boundaries from the byte lengths of the tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(words)
        is_chunk_start = ~starts_at_token_boundary(words) | (
            np.arange(len(words)) % _WORDS_PER_CALL == 0
        )
        chunks = [
            str(data[a:b], "utf-8")
            for a, b in itertools.pairwise([*offsets[:-1][is_chunk_start], offsets[-1]])
        ]
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
