"""Sampling and fold assignment of labelled training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, xxhash64

from jobloom.llm.corpus import sanitize_text
from jobloom.workspace import materialize_counted, collect_and_broadcast


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, folder: str
) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``label`` and the full ``text`` of up to ``max_examples`` documents, plus the row count.

    ``labels`` has ``doc_id`` and an integer ``label``; rows with a null in either are dropped. Documents are sampled
    by a hash of their id, so the sample does not depend on partitioning. If a document has multiple labels or texts,
    the smallest label and the last text in sort order are used. The sample is materialized in ``folder``.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("label").cast("int")
    ).dropna()
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    matched_labels = (
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .min("label")
    )
    # Broadcast the small set of sampled ids so that only their texts are shuffled.
    sampled_labels, _ = collect_and_broadcast(
        matched_labels.toDF("doc_id", "label").orderBy(xxhash64("doc_id"), "doc_id"),
        max_examples,
    )
    examples = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples, totals = materialize_counted(examples, "examples", folder, n=count("*"))
    return examples, totals["n"]
