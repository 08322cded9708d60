"""Shared helpers for preparing operator input, processing Arrow batches and filtering documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.estimates import estimate_size_bytes

_MIN_TASK_BYTES = 256 << 10
_SMALL_BYTES_PER_CORE = 4 << 20

Columns = Mapping[str, Sequence]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_hash(column: Column | str = "text") -> Column:
    """Hash the sanitized text so that rows with a shared or null ``doc_id`` can be filtered independently."""
    return xxhash64(sanitize_text(column)).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_columns`` and the sanitized ``text``, repartitioning small inputs."""
    return repartition_if_small(docs).select(
        col("doc_id").cast("bigint"), *extra_columns, sanitize_text().alias("text")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes, which is often one unsplittable file. Larger inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if 2 * _MIN_TASK_BYTES <= size_bytes <= n_cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(min(n_cores, size_bytes // _MIN_TASK_BYTES))
    return df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the named arrays or lists it yields to ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def drop_rejected_rows(
    docs: DataFrame, rejected: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, ``text_hash`` and ``also_by``, keeping all columns."""
    rejected = rejected.select(
        *(col(name).alias(name) for name in ("text_hash", "doc_id", *also_by))
    )
    join_conditions = [
        docs[name].eqNullSafe(rejected[name]) for name in ("doc_id", *also_by)
    ]
    return docs.join(
        rejected,
        [text_hash(docs["text"]) == rejected["text_hash"], *join_conditions],
        "anti",
    )


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id`` and text, keeping all columns."""
    deduplicated = docs.groupBy(text_hash(), "doc_id").agg(
        first(struct("*")).alias("row")
    )
    return deduplicated.select("row.*")
