"""Build training sequences from raw documents: quality filtering, deduplication, tokenization and packing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///tables hdfs:///packed

Each stage takes the session, the previous stage's output and the table directory. All but the last return a subset of
the input rows and preserve all columns, regardless of their names. Null text is treated as empty, a null language or
source forms its own group, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from jobloom import build_session
from jobloom.jobs.tables import read_table
from jobloom.llm.corpus import (
    repartition_if_small,
    drop_duplicate_rows,
    drop_rejected_rows,
)
from jobloom.llm.exact_dedup import find_exact_copies, without_whitespace
from jobloom.llm.near_dedup import find_near_duplicates
from jobloom.llm.quality_rules import apply_quality_rules
from jobloom.llm.queries import (
    QUALITY_THRESHOLD,
    quality_classifier,
    build_training_pieces,
)
from jobloom.workspace import materialize, temporary_folder


def drop_poor_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows scoring at least ``QUALITY_THRESHOLD``. The classifier trains on labelled documents in ``sf_dir``."""
    return repartition_if_small(docs).filter(
        quality_classifier(spark, sf_dir).probability("text") >= QUALITY_THRESHOLD
    )


def drop_poor_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the base quality rule and the thresholds for their language and source."""
    return drop_rejected_rows(
        docs, apply_quality_rules(docs).filter("NOT kept"), also_by=("lang", "source")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, break ties by lowest id, and drop duplicate rows."""
    duplicates_df = find_exact_copies(
        docs, normalize=without_whitespace, keep_longest=True
    )
    return drop_duplicate_rows(
        drop_rejected_rows(docs, duplicates_df.filter("NOT kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingle similarity >= 0.8), plus rows with a null id."""
    return drop_rejected_rows(
        docs,
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and assign each chunk a position in a 1,024-token sequence."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", drop_poor_by_classifier),
    ("quality_rules", drop_poor_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is materialized to shared storage; only the last is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, temp_dir)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
