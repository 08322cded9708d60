import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import substring

from jobloom.llm.exact_dedup import (
    MergeTrees,
    find_exact_copies,
    sha256,
    without_whitespace,
)
from tests.llm.corpora import documents, make_edge_case_rows, split_on_whitespace
from tests.support import assert_same_rows


def reference_exact_duplicates(rows: list[tuple], key_fn, rank_fn) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[key_fn(text or "")].append((rank_fn(text or ""), doc_id))
    results = [
        (member_id, min(group)[1], len(group), min(group)[1] == member_id)
        for group in groups.values()
        for _, member_id in group
    ]
    return results + [(None, None, 1, True) for doc_id, _ in rows if doc_id is None]


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows in which a third of the texts are identical."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcé \n", k=rng.randrange(8))) if n % 3 else "a b"
        for n in range(3000)
    ]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 10**6), len(texts)), texts),
    ]


def run_exact_dedup(docs, **options):
    return find_exact_copies(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


@pytest.mark.parametrize("fan_in", [2, 8])
def test_keeps_longest_duplicate_when_ignoring_whitespace(
    spark, as_if_large, rows, fan_in
):
    result = run_exact_dedup(
        documents(spark, rows, 8),
        normalize=without_whitespace,
        keep_longest=True,
        fan_in=fan_in,
    )
    assert_same_rows(
        result,
        reference_exact_duplicates(
            rows,
            lambda text: "".join(split_on_whitespace(text)),
            lambda text: -len(text),
        ),
    )


@pytest.mark.parametrize("verify_texts", [False, True])
def test_hash_collisions_do_not_merge_distinct_texts(spark, rows, verify_texts):
    def one_byte_digest(text):
        return substring(sha256(text), 1, 1)

    result = run_exact_dedup(
        documents(spark, rows), digest=one_byte_digest, verify_texts=verify_texts
    )
    assert_same_rows(result, reference_exact_duplicates(rows, str, lambda text: 0))


def test_empty_input(spark):
    assert run_exact_dedup(documents(spark, [])).collect() == []


def test_merge_trees_route_each_digest_to_one_root_and_balance_load():
    trees = MergeTrees.spanning(20, fan_in=3)
    rng = random.Random(2)
    root_counts = Counter()
    for digest in (rng.randbytes(32) for _ in range(2700)):
        nodes = set(range(27))
        for level in range(trees.levels):
            nodes = {trees.receiver(node, level, digest) for node in nodes}
            assert len(nodes) == 3 ** (2 - level)
        root_counts.update(nodes)
    assert len(root_counts) == 27 and max(root_counts.values()) < 140
