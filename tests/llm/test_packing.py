import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobloom.llm.distinct_words import number_words
from jobloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_documents,
    pack_pieces,
)
from jobloom.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


def reference_packing(config: PackingConfig, lengths: list[int]) -> list[list[int]]:
    """Return the piece lengths in each sequence, using a brute-force search for each piece's best fit."""

    def remaining_capacity(sequence: list[int]) -> np.ndarray:
        return (
            np.subtract(
                config.capacity,
                [sum(sequence), len(sequence), sum(n * n for n in sequence)],
            )
            / config.capacity
        )

    def placement_cost(sequence: list[int], length: int) -> float:
        if config.rule == "residual_norm":
            return np.dot(config.weights, remaining_capacity([*sequence, length]) ** 2)
        return -np.dot(
            config.weights,
            remaining_capacity(sequence) * (1 - remaining_capacity([length])),
        )

    sequences = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            sequence
            for sequence in sequences
            if remaining_capacity([*sequence, length]).min() >= 0
        ]:
            min(
                candidates, key=lambda sequence: placement_cost(sequence, length)
            ).append(length)
        else:
            sequences.append([length])
    return sequences


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 32), max_size=60),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_placement_matches_brute_force_reference(lengths, rule):
    config = PackingConfig(
        tokens=64, documents=4, attention=1024, weights=(1.0, 0.5, 0.25), rule=rule
    )
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        zip(*config.place(np.array(lengths, int)), lengths)
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert sorted(sequences.values()) == sorted(reference_packing(config, lengths))


def test_piece_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(1)
    chars = list("".join(filter(None, EDGE_CASE_TEXTS)))
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "".join(rng.choices(chars + [" "] * 30, k=n % 40)))
            for n in range(100, 3000)
        ),
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -32))):
            start = max(0, end - 32)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert_same_rows(
        tokenize_into_pieces(documents(spark, rows), vocabulary, END, 32), expected
    )


def test_sequences_are_contiguous_within_limits_and_nearly_full(spark, vocabulary):
    rng = random.Random(2)
    config = PackingConfig(tokens=128, documents=8)
    rows = [
        *make_edge_case_rows(long_words=500),
        *((n, generate_text(rng, rng.randrange(90))) for n in range(100, 2100)),
    ]
    docs = documents(spark, rows)
    packed = pack_documents(docs, vocabulary, END, config, pool_pieces=800)
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        tokenize_into_pieces(docs, vocabulary, END, 128),
    )

    sequences = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        assert len(sequences[piece.sequence_id]) == 4 * piece.offset
        sequences[piece.sequence_id] += piece.ids
    assembled = assemble_sequences(packed).collect()
    assert {sequence.sequence_id: sequence.ids for sequence in assembled} == sequences
    assert all(
        sum(sequence.lengths) <= 128 and len(sequence.lengths) <= 8
        for sequence in assembled
    )
    assert len(assembled) <= 1.02 * math.ceil(
        sum(sum(sequence.lengths) for sequence in assembled) / 128
    )


def test_word_ids_reset_when_cache_is_full():
    batches = [
        pa.record_batch({"doc_id": [1], "text": [text]})
        for text in ("a b", "a c d", "a b")
    ]
    result = [
        (batch.first_new, batch.numbers.tolist())
        for batch in number_words(batches, memory_bytes=300)
    ]
    assert result == [(0, [0, 1]), (2, [0, 2, 3]), (0, [0, 1])]


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, END).collect() == []


def test_rejects_oversized_pieces_and_non_byte_level_tokenizers(spark, vocabulary):
    docs = documents(spark, [(1, "a b c d e f")])
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(
            tokenize_into_pieces(docs, vocabulary, END, 8),
            PackingConfig(tokens=8, attention=16),
        )
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END)
