"""Tests for the built-in report queries, run against the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom.llm import queries
from tests.llm.by_hand import (
    COUNT_COLUMNS,
    reference_near_duplicates,
    reference_text_metrics,
    digest,
)
from tests.llm.corpora import lower, split_on_whitespace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_data_dir,
    read_table_rows,
)


@pytest.fixture(scope="module")
def tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}


def expected_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.shared_line_removal, queries.SHARED_LINE_REMOVAL_SQL),
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
    ],
    ids=["lines", "copies"],
)
def test_report_matches_reference_sql(spark, data_dir, report, sql):
    assert_matches_sql(report(spark, data_dir), sql, data_dir)


def test_rule_verdicts(spark, tables, texts):
    result = queries.rule_verdicts(spark, tables).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        result,
        [(doc_id, *reference_text_metrics(text)) for doc_id, text in texts.items()],
    )


def test_near_copy_groups(spark, tables, texts):
    assert_same_rows(
        queries.near_copy_groups(spark, tables),
        reference_near_duplicates(list(texts.items()), 3, 85),
    )


def test_text_likelihoods_exceed_unigram_baseline_on_held_out_texts(spark):
    tables = get_sample_data_dir("sf0.01")
    tokens_by_doc = {
        row["doc_id"]: [*split_on_whitespace(lower(row["text"])), None]
        for row in read_table_rows(tables, "documents")
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if expected_fold(doc_id, 7) != 2
        for token in tokens
    )
    n_tokens = counts.total()

    def build_expected_row(doc_id: int, tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            expected_fold(doc_id, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            n_tokens,
            base_score,
        )

    result = queries.text_likelihoods(spark, tables)
    assert_same_rows(
        result.drop("score"),
        [build_expected_row(*entry) for entry in tokens_by_doc.items()],
    )
    assert (
        result.filter("held_out").selectExpr("avg(int(score > base_score))").first()[0]
        > 0.9
    )


def test_token_round_trips(spark, tables, texts):
    result = queries.token_round_trips(spark, tables).select("doc_id", "decoded_sha256")
    assert_same_rows(
        result,
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in texts.items()
        ],
    )


def test_archived_pages(spark, tables):
    pages = [
        (row["page_id"], row["html"].encode())
        for row in read_table_rows(tables, "pages")
    ]
    expected = [
        (page_id, len(payload), digest(payload), "response", None, True)
        for page_id, payload in pages
    ]
    assert_same_rows(queries.archived_pages(spark, tables), expected)


@pytest.mark.parametrize(
    ("report", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_recall_and_false_positive_rate(spark, report, label, least):
    tables = get_sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    held_out_df = report(spark, tables).filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[1] > least and positive_rate_by_label[0] < 0.05


@pytest.mark.parametrize("report", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tables, tmp_path, report
):
    def flip_held_out_labels(row: dict) -> dict:
        return row | {
            name: 1 - row[name]
            for name in ("quality", "toxic")
            if expected_fold(row["doc_id"], 4) == 2
        }

    pq.write_table(
        pa.Table.from_pylist(
            list(map(flip_held_out_labels, read_table_rows(tables, "labels")))
        ),
        tmp_path / "labels.parquet",
    )
    docs_without_metadata = pq.read_table(
        f"{tables}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_without_metadata, tmp_path / "documents.parquet")
    assert_same_rows(report(spark, str(tmp_path)), report(spark, tables))
