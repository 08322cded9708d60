"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

Encoding runs in a single stage with no shuffle. Each task dictionary-encodes its words, Spark applies the ranked merges
to the bytes of each new word, and the task assembles each document's token ids from the results. A word is therefore
tokenized once per task regardless of its frequency, and nothing that grows with the corpus is broadcast or joined.
"""

import functools
import itertools
import json
import math
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
)
from tokenizers import Regex
from tokenizers.normalizers import Replace

from jobloom.estimates import estimate_size_bytes
from jobloom.llm.arrays import binary_array, list_array, get_string_buffers
from jobloom.llm.corpus import Columns, map_batches, select_texts
from jobloom.llm.distinct_words import WordTokenIds, number_words
from jobloom.llm.tokenizer_files import read_ranks

# Pre-tokenization pattern for the rank files: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row is either a new word with its dictionary index, or a document encoded as word indices.
_WORD_INDEX_SCHEMA = "number int, word binary, doc_id bigint, numbers binary"
_LONG_WORD_THRESHOLD = 48
_TASK_BYTES = 96 << 20
_MAX_TASKS = 1 << 30
# The four Unicode planes that contain letters and numbers, excluding surrogates.
_SCRIPT_CODE_POINTS = range(0xD800), range(0xE000, 0x40000)


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps each token's bytes to its id; lower ids merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        return cls(read_ranks(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including rows with a null or duplicate ``doc_id``.

        There is no special-token handling. Null or empty text produces no tokens.
        """
        # Coalesce small splits: the more text a task has, the more often it can reuse a tokenized word.
        n_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            estimate_size_bytes(docs) // _TASK_BYTES,
        )
        indexed_df = map_batches(
            select_texts(docs).coalesce(min(n_tasks, _MAX_TASKS)),
            _dictionary_encode_words,
            _WORD_INDEX_SCHEMA,
        )
        tokenized_df = indexed_df.select(
            "number",
            self.ids_of(col("word").cast("string")).alias("ids"),
            "doc_id",
            "numbers",
        )
        return map_batches(
            tokenized_df, _expand_to_token_ids, "doc_id bigint, ids array<int>"
        )

    def ids_of(self, text: Column) -> Column:
        """Return the token ids of ``text`` as one expression. Unlike :meth:`encode`, it retokenizes repeated words."""
        patterns = SPLIT_PATTERN, _build_extended_split_pattern()
        base_matches, extended_matches = (
            regexp_extract_all(text, lit(f"(?U){pattern}"), 0) for pattern in patterns
        )
        matches = _if_else(text.rlike(r"\p{Cn}"), extended_matches, base_matches)
        return flatten(
            transform(matches, lambda match: self._fold(match.cast("binary")))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to their concatenated bytes, which may contain incomplete UTF-8 characters.

        Null input returns null. Unknown ids raise an error.
        """
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        vocabulary = [
            tokens_by_id[rank].decode("latin-1") if rank in tokens_by_id else None
            for rank in range(max(tokens_by_id) + 1)
        ]
        # Latin-1 maps each byte to one character, so tokens can be concatenated as strings in one pass.
        token_lookup = _literal(vocabulary, "array<string>")
        tokens = transform(
            ids,
            lambda rank: coalesce(
                get(token_lookup, rank), raise_error("unknown token id")
            ),
        )
        return F.encode(array_join(tokens, ""), "ISO-8859-1")

    def _fold(self, word: Column) -> Column:
        """Apply BPE merges to a word, starting from its byte ids. A word of n bytes needs at most n - 1 merges."""
        byte_ids = _literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        ids = transform(
            split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: byte_ids[F.ascii(byte)],
        )

        def run_merge_step(state: Column, _: Column) -> Column:
            return _if_else(state["finished"], state, self._merge_best(state["ids"]))

        def run_merge_batch(state: Column, exponent: Column) -> Column:
            n_steps = least(
                call_function("shiftleft", lit(1), exponent), size(state["ids"]) - 1
            )
            return _if_else(
                state["finished"],
                state,
                aggregate(array_repeat(lit(0), n_steps), state, run_merge_step),
            )

        # aggregate() cannot exit early and even a no-op step copies the word, so run steps in batches of doubling size.
        exponents = sequence(
            lit(4), greatest(lit(4), ceil(log2(length(word))).cast("int"))
        )
        return aggregate(
            exponents,
            _build_merge_state(ids, finished=False),
            run_merge_batch,
            lambda state: state["ids"],
        )

    def _merge_best(self, ids: Column) -> Column:
        def merge_pair(rank: Column, right_index: Column) -> Column:
            remaining_ids = F.filter(ids, lambda _, index: index != right_index)
            merged_once = _evaluate_once(
                right_index - 1,
                lambda left_index: transform(
                    remaining_ids,
                    lambda token_id, i: _if_else(i == left_index, rank, token_id),
                ),
            )
            return _if_else(
                size(ids) < _LONG_WORD_THRESHOLD,
                merged_once,
                _merge_all_occurrences(ids, F.slice(ids, right_index, 2), rank),
            )

        def build_next_state(ranks: Column, min_rank: Column) -> Column:
            merged = _evaluate_once(
                array_position(ranks, min_rank).cast("int"),
                functools.partial(merge_pair, min_rank),
            )
            return _if_else(
                min_rank.isNull(),
                _build_merge_state(ids, finished=True),
                _build_merge_state(merged, finished=False),
            )

        pair_ranks = transform(
            ids, lambda left, i: self._rank_map[left.bitwiseXOR(get(ids, i + 1))][left]
        )
        return _evaluate_once(
            pair_ranks,
            lambda ranks: _evaluate_once(
                array_min(ranks), functools.partial(build_next_state, ranks)
            ),
        )

    @functools.cached_property
    def _rank_map(self) -> Column:
        """Merge ranks indexed by ``[left ^ right][left]``, bucketed because Spark map lookups are linear scans."""
        buckets: list[dict[int, int]] = [
            {} for _ in range(1 << max(self._ranks.values()).bit_length())
        ]
        for token, rank in self._ranks.items():
            if len(token) > 1:
                left, right = (
                    self._ranks[part] for part in _find_merge_pair(token, self._ranks)
                )
                buckets[left ^ right][left] = rank
        return _literal(
            [bucket or None for bucket in buckets], "array<map<string, int>>"
        ).cast("array<map<int, int>>")


@functools.cache
def _build_extended_split_pattern() -> str:
    """Extend the split pattern with letters and numbers that are unassigned in the JVM's older Unicode version."""
    pattern = SPLIT_PATTERN
    all_chars = "".join(map(chr, itertools.chain(*_SCRIPT_CODE_POINTS)))
    for category in (r"\p{L}", r"\p{N}"):
        runs = Replace(Regex(f"[^{category}]+"), " ").normalize_str(all_chars).split()
        char_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{char_ranges}]]]")
    return pattern


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the two tokens that merge into ``token``, since a rank file lists only the merge results."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(itertools.pairwise(parts))
        )
        if rank > ranks[token]:
            raise ValueError(f"the token {token!r} is not a merge of two earlier ones")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _merge_all_occurrences(ids: Column, pair: Column, rank: Column) -> Column:
    """Merge all occurrences of ``pair`` left to right, so a long word takes one step per rank, not per occurrence."""

    def serialize_ids(token_ids: Column) -> Column:
        return concat(
            lit(" "), array_join(token_ids.cast("array<string>"), "  "), lit(" ")
        )

    replaced = replace(
        serialize_ids(ids), serialize_ids(pair), serialize_ids(array(rank))
    )
    return split(trim(replaced), "  ").cast("array<int>")


def _build_merge_state(ids: Column, *, finished: bool) -> Column:
    return struct(ids.alias("ids"), lit(finished).alias("finished"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per reference."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def _if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    return call_function("if", condition, then, otherwise)


def _literal(value: list, data_type: str) -> Column:
    """Build an array literal that is constant-folded to one node; ``array(lit(...), ...)`` needs one per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _dictionary_encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for encoded in number_words(batches):
        nulls = pa.nulls(len(encoded.new_words))
        new_word_indices = encoded.first_new + np.arange(len(encoded.new_words))
        yield {
            "number": new_word_indices,
            "word": encoded.new_words,
            "doc_id": nulls,
            "numbers": nulls,
        }
        nulls = pa.nulls(len(encoded.doc_ids))
        doc_word_indices = binary_array(encoded.numbers, encoded.offsets)
        yield {
            "number": nulls,
            "word": nulls,
            "doc_id": encoded.doc_ids,
            "numbers": doc_word_indices,
        }


def _expand_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Expand each document's word indices into token ids.

    Runs in the same task as :func:`_dictionary_encode_words`, so each word arrives before the documents containing it.
    """
    word_token_ids = WordTokenIds()
    for batch in filter(len, batches):
        is_word = batch["number"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(is_word)) + 1, len(batch)]
        ):
            rows = batch[start:end]
            if is_word[start]:
                token_id_lists = rows["ids"]
                word_token_ids.learn(
                    rows["number"][0].as_py(),
                    token_id_lists.flatten().to_numpy(),
                    token_id_lists.offsets.to_numpy(),
                )
            else:
                index_bytes, byte_offsets = get_string_buffers(rows["numbers"])
                ids, offsets = word_token_ids.spell(
                    index_bytes.view(np.int32), byte_offsets // 4
                )
                yield {
                    "doc_id": rows["doc_id"],
                    "ids": list_array(ids.view(np.int32), offsets),
                }
