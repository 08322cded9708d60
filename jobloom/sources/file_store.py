"""Helpers for files represented as ``filename`` and ``content`` rows, loaded from a directory or a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, substr

from jobloom.functions.sql_text import literal
from jobloom.functions.text import file_extension, file_name, file_stem
from jobloom.session import min_task_rows
from jobloom.storage import StoragePath

# SQL expressions over the content column.
TEXT = "CAST(content AS STRING)"
IS_UTF8 = f"is_valid_utf8({TEXT})"
TEXT_WITHOUT_BOM = (
    "CAST(if(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content) AS STRING)"
)

_BYTES_PER_RECORD = 100


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-empty files, with filenames relative to ``folder``. Content is loaded only if used."""
    root = StoragePath(spark, folder)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root.as_pattern())
    )
    return files_df.select(
        substr("path", lit(len(str(root)) + 2)).alias("filename"),
        col("modificationTime").alias("uploaded_at"),
        "content",
    )


def split_into_batches(
    files_df: DataFrame, parse_records: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return small files as one row each, and large files as record batches repartitioned across tasks.

    ``parse_records`` adds ``body``, an array of each file's records. Both results also include ``offset``, the
    zero-based index of the row's first record in its file. Small files, the common case, are not shuffled.
    """
    batch_size = min_task_rows(files_df.sparkSession)
    is_large = length("content") > batch_size * _BYTES_PER_RECORD
    offsets_sql = f"sequence(0, greatest(array_size(body) - 1, 0), {batch_size})"
    batches_sql = f"transform({offsets_sql}, offset -> named_struct('offset', offset, 'body', slice(body, offset + 1, {batch_size})))"
    large_df = parse_records(files_df.filter(is_large)).withColumn(
        "batch", expr(f"explode_outer({batches_sql})")
    )
    large_df = large_df.withColumns(
        {"body": col("batch.body"), "offset": col("batch.offset")}
    ).drop("batch")
    return parse_records(files_df.filter(~is_large)).withColumn(
        "offset", lit(0)
    ), large_df.repartition("filename", "offset")


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return the name, stem, format, size and SHA-256 of each non-empty file without decoding its content."""
    basename_sql = file_name("filename")
    return files_df.filter("length(content) > 0").selectExpr(
        "filename",
        f"{file_stem(basename_sql)} AS stem",
        f"{file_extension(basename_sql)} AS format",
        "CAST(length(content) AS BIGINT) AS n_bytes",
        "sha2(content, 256) AS checksum",
    )


def extract_text_lines(files_df: DataFrame) -> DataFrame:
    """Return ``filename`` and ``line`` for each line of every valid UTF-8 file, splitting on LF, CRLF or CR."""
    line_pattern = literal(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)")
    lines_sql = (
        f"explode(regexp_extract_all({TEXT_WITHOUT_BOM}, {line_pattern})) AS line"
    )
    return files_df.filter(IS_UTF8).selectExpr("filename", lines_sql)
