import functools
import itertools
import random

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from jobloom.llm import byte_pairs
from jobloom.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from jobloom.llm.distinct_words import number_words
from jobloom.llm.tokenizer_files import read_ranks, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings_applied,
    create_local_df,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SMALL_MERGE_RANKS = BYTE_RANKS | {b"aa": 256, b"ta": 257, b"aaaa": 258, b" ta": 300}


def assert_encodes_like_tiktoken(
    spark, ranks: dict[bytes, int], rows: list[tuple]
) -> None:
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = BytePairCodec(ranks)
    ids_col = col("ids").cast("string")
    result = codec.encode(documents(spark, rows)).select(
        "doc_id", ids_col, codec.decode("ids").alias("bytes")
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        result,
        [
            (doc_id, str(reference.encode_ordinary(text)), text.encode())
            for doc_id, text in texts
        ],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(1)
    chars = list("".join(filter(None, EDGE_CASE_TEXTS)))
    random_texts = [
        "".join(rng.choices(chars + [" "] * 30, k=n % 40)) for n in range(2000)
    ]
    long_words = [
        "a" * 4001,
        "=" * 777,
        " " * 500 + "x",
        "日本語" * 200,
        "".join(generate_words(rng, 300)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts + long_words)]
    assert_encodes_like_tiktoken(spark, read_ranks(tokenizer_path(name)), rows)


def test_unicode_pretokenization_matches_tiktoken(spark):
    """A letter, digit or symbol merges with the next byte only if both are in the same regex match."""
    pairs = [bytes([first, byte]) for first in b"a1!" for byte in range(0xC2, 0xF5)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    texts = (
        "".join(f"a{char} 1{char} !{char} " for char in batch)
        for batch in itertools.batched(map(chr, code_points), 100)
    )
    assert_encodes_like_tiktoken(spark, ranks, list(enumerate(texts)))


def test_word_cache_reset_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(
        byte_pairs, "number_words", functools.partial(number_words, memory_bytes=20_000)
    )
    rng = random.Random(2)
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_encodes_like_tiktoken(
            spark,
            SMALL_MERGE_RANKS,
            [(n, generate_text(rng, n % 30)) for n in range(300)],
        )


def test_very_long_word_merges_in_one_step_per_rank(spark):
    encoded = BytePairCodec(SMALL_MERGE_RANKS).encode(
        documents(spark, [(1, "a" * 400_003)])
    )
    assert encoded.first().ids == [258] * 100_000 + [256, 97]


def test_encoding_does_not_shuffle(spark):
    encoded = BytePairCodec(SMALL_MERGE_RANKS).encode(documents(spark, []))
    assert "Exchange" not in get_physical_plan(encoded) and encoded.collect() == []


def test_decode_accepts_partial_utf8_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(SMALL_MERGE_RANKS)
    ids_df = create_local_df(spark, [([0xC3, 256],), ([],), (None,)], "ids array<int>")
    assert_same_rows(
        ids_df.select(codec.decode("ids")), [(b"\xc3aa",), (b"",), (None,)]
    )
    for unknown_id in (-1, 299, 301):
        with pytest.raises(PySparkException, match="unknown token"):
            spark.range(1).select(codec.decode(lit([unknown_id]))).collect()


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_rejects_vocabulary_with_missing_bytes_or_merges(spark, ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks).encode(documents(spark, []))
