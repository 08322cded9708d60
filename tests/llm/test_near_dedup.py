import itertools
import random

import numpy as np
import pytest

from jobloom.llm.near_dedup import find_near_duplicates
from jobloom.llm.shingles import CirculantMinHash
from tests.llm.by_hand import reference_near_duplicates
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows


def generate_unique_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        generate_unique_words(rng, 1)[0] if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_duplicate_clusters(seed: int) -> list[tuple]:
    """Generate near-threshold variants, a chain of successive edits, texts sharing a passage, and exact duplicates."""
    rng = random.Random(seed)
    original = generate_unique_words(rng, 100)
    passage = generate_unique_words(rng, 70)
    texts = [
        replace_random_words(rng, original, rng.choice([1, 1, 2, 2, 3, 4]))
        for _ in range(120)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda prev, _: replace_random_words(rng, prev, 1),
        initial=generate_unique_words(rng, 60),
    )
    texts += [passage + generate_unique_words(rng, 12) for _ in range(60)] + [
        passage[:9]
    ] * 30
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


def found(docs, **options):
    return find_near_duplicates(docs, **options).drop("text_hash")


@pytest.mark.parametrize(
    ("size", "percent", "block_docs"), [(3, 85, 128), (3, 85, 6), (5, 80, 10)]
)
def test_components_match_all_pairs_reference(spark, size, percent, block_docs):
    rows = make_duplicate_clusters(size)
    result = found(
        documents(spark, rows),
        shingle_words=size,
        threshold=percent / 100,
        block_docs=block_docs,
    )
    assert_same_rows(result, reference_near_duplicates(rows, size, percent))


def test_finds_duplicates_across_blocks_of_same_bucket(spark):
    """A hash universe of size 1 forces all texts into the same LSH bucket."""
    rows = make_duplicate_clusters(7)
    single_bucket_minhash = CirculantMinHash(n_bands=1, band_rows=1, universe=1)
    assert_same_rows(
        found(documents(spark, rows), minhash=single_bucket_minhash, block_docs=20),
        reference_near_duplicates(rows, 5, 80),
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    rows, words = make_edge_case_rows(), [str(i) for i in range(23)]
    longest_text = max((text or "" for _, text in rows), key=len)
    rows += [
        (50, "ONE  two"),
        (51, f"{longest_text} more"),
        (52, " ".join(words[:19])),
        (53, " ".join(words[:22])),
    ]
    expected = reference_near_duplicates(rows, 3, 85)
    assert (53, 20, 52, False) in expected
    assert_same_rows(
        found(documents(spark, rows), shingle_words=3, threshold=0.85), expected
    )


def test_empty_input(spark):
    assert found(documents(spark, [])).collect() == []


def test_signature_values_are_minima_of_circularly_shifted_permutation():
    minhash = CirculantMinHash(n_bands=4, band_rows=2, universe=1000)
    hashes = np.arange(0, 3000, 7, dtype=np.uint64)
    rng = np.random.RandomState(minhash.seed)
    initial_perm = rng.permutation(1000)
    circulant_perm = rng.permutation(1000)
    expected = [
        np.roll(circulant_perm, shift)[initial_perm[hashes % 1000]].min()
        for shift in range(8, 0, -1)
    ]
    assert minhash.signatures(hashes, np.array([0, len(hashes)])).tolist() == [expected]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash.for_threshold(0.8)
    union = np.random.default_rng(1).integers(2**63, size=(2000, 100), dtype=np.uint64)
    offsets = np.arange(2001) * 90
    left_signatures, right_signatures = (
        minhash.signatures(subset.ravel(), offsets)
        for subset in (union[:, :90], union[:, 10:])
    )
    shared_bands = minhash.buckets(left_signatures) == minhash.buckets(right_signatures)
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.8, abs=0.005)
    assert (
        shared_bands.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.01)
        and shared_bands.any(axis=1).all()
    )
