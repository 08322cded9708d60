"""Jobs that process uploaded files in the file store."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobloom.jobs.tables import document, read_sink, read_table
from jobloom.plans.job import Template
from jobloom.plans.per_file import read_each_file, run_on_each_file
from jobloom.sources.conversion import (
    convert_stored_files,
    read_converted_records,
    read_converted_values,
)
from jobloom.sources.file_store import describe_files, extract_text_lines
from jobloom.workspace import unique_folder_path

_NAME_SCHEMA = "first_name string, last_name string, age double"


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, size and checksum of every non-empty upload."""
    return describe_files(read_table(spark, data_dir, "uploads"))


UPLOAD_INVENTORY_SQL = r"""
SELECT filename, if(dotted, regexp_replace(name, '\.[^.]*$', ''), name) AS stem,
       if(dotted, string_split(name, '.')[-1], '') AS format, octet_length(content) AS n_bytes,
       sha256(content) AS checksum
FROM (SELECT *, string_split(filename, '/')[-1] AS name, contains(ltrim(name, '.'), '.') AS dotted FROM uploads)
WHERE octet_length(content) > 0
"""


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each uploaded text file."""
    return extract_text_lines(read_table(spark, data_dir, "uploads"))


def uploads_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every upload from CSV to JSON objects keyed by its own header, and return one row per value."""
    output_root = output_dir or unique_folder_path(spark, "converted")
    convert_stored_files(
        read_table(spark, data_dir, "uploads"),
        f"{output_root}/records",
        f"{output_root}/rejected",
    )
    return read_converted_values(spark, f"{output_root}/records")


def encoded_files_as_json(
    files: DataFrame, encodings: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files whose ``encoding`` column is in ``encodings`` to JSON, preserving each file's encoding.

    Returns each written record with its header ``names``, the matching ``cells`` and any extra fields in ``surplus``.
    """
    output_root = output_dir or unique_folder_path(files.sparkSession, "converted")

    def convert(encoding: str) -> DataFrame:
        records_path = f"{output_root}/{encoding}/records"
        rejected_path = f"{output_root}/{encoding}/rejected"
        convert_stored_files(
            files.filter(col("encoding") == encoding),
            records_path,
            rejected_path,
            encoding=encoding,
        )
        records_df = read_converted_records(
            files.sparkSession, records_path, encoding=encoding
        )
        return records_df.select(
            "filename", lit(encoding).alias("encoding"), *records_df.columns[1:]
        )

    return functools.reduce(DataFrame.unionByName, map(convert, encodings))


def full_names_per_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full-name template on every upload, recording failures in a separate output."""
    output_root = output_dir or unique_folder_path(spark, "names")
    uploads_df = read_table(spark, data_dir, "uploads")
    template = Template.from_json(document("full_names"))
    records_output, _ = run_on_each_file(
        uploads_df,
        template,
        _NAME_SCHEMA,
        f"{output_root}/records",
        f"{output_root}/failures",
    )
    return read_sink(spark, records_output.sink)


def unusable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that the full-name template cannot process, with failure reasons to report to their owners."""
    _, failures_df = read_each_file(
        read_table(spark, data_dir, "uploads"), _NAME_SCHEMA
    )
    return failures_df
