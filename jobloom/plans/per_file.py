"""Apply a template to many CSV files independently, in a single Spark job.

Running one job per file would be dominated by startup overhead. Instead, the records of all files are combined into
one dataset with a ``filename`` column, and the steps are rewritten to keep each file's rows separate.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, inline
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from jobloom.errors import InvalidDocument
from jobloom.estimates import has_operator
from jobloom.functions import csv_text
from jobloom.functions.sql_text import identifier, literal, matches_fully
from jobloom.operators.spread import skew_lookup_join
from jobloom.plans.job import Template
from jobloom.plans.steps import (
    Join,
    Reduce,
    Select,
    Step,
    apply_steps,
    validate_dataset_references,
)
from jobloom.sources.endpoints import Sink
from jobloom.sources.file_store import IS_UTF8, TEXT_WITHOUT_BOM, split_into_batches
from jobloom.sources.writers import WriteResult, write_sinks
from jobloom.workspace import materialize_counted, temporary_folder

FILENAME = "filename"

_PLAIN_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def run_on_each_file(
    files: DataFrame,
    template: Template,
    schema_ddl: str,
    output_path: str,
    failures_path: str,
) -> list[WriteResult]:
    """Run a template with one source and one sink on every file that matches ``schema_ddl``.

    ``files`` has ``filename`` and ``content`` columns; ``schema_ddl`` is a DDL string such as
    ``"name string, age double"``. Results are written to ``output_path`` as Parquet with their file name. Rejected
    files are listed in ``failures_path`` as JSON with a rejection reason.
    """
    if len(template.sources) != 1 or len(template.sinks) != 1:
        raise InvalidDocument(
            "only a template with one source and one sink can run on each file"
        )
    source = template.sources[0].name
    sink = template.sinks[0].name
    validate_dataset_references([source], template.transformations, [sink])
    steps = scope_steps_per_file(template.transformations)
    with temporary_folder(files.sparkSession) as temp_dir:
        records_df, rejected_df = read_each_file(files, schema_ddl, temp_dir)
        result_df = apply_steps(steps, {source: records_df})[sink]
        if has_operator(result_df, "WINDOW"):
            raise InvalidDocument(
                "a window function would mix the rows of different files"
            )
        return write_sinks(
            [
                (result_df, Sink(sink, "parquet", output_path)),
                (rejected_df, Sink("failures", "json", failures_path)),
            ]
        )


def read_each_file(
    files: DataFrame, schema_ddl: str, staging_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the records of the valid files, and the ``filename`` and ``reason`` for each rejected file.

    A file is valid if it is UTF-8, its header contains each schema column exactly once, in any order and case, and
    all their values match the column types. Empty and missing values become null; whitespace is not trimmed.

    Each file is parsed once, eagerly. Both results read the data materialized in ``staging_dir``, which defaults to
    the shared workspace folder.
    """
    schema = StructType.fromDDL(schema_ddl)
    batches_df = _with_cells(
        DataFrame.unionByName(*split_into_batches(files, _split_header_and_body))
    )
    casts_sql = ", ".join(
        f"try_cast({_cell(f)} AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
        for f in schema
    )
    parsed_df = batches_df.selectExpr(
        FILENAME,
        "offset",
        f"{_rejection_reason_sql(schema)} AS reason",
        f"transform(body, cells -> struct({casts_sql})) AS records",
    )
    parsed_df, metrics = materialize_counted(
        parsed_df,
        "parsed-files",
        staging_dir,
        later_batches=count_if(col("offset") > 0),
    )
    valid_df = parsed_df.filter("reason IS NULL")
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(FILENAME, "reason")
    if metrics["later_batches"]:
        # Reject a multi-batch file entirely if any of its batches is invalid.
        rejected_df = rejected_df.groupBy(FILENAME).agg(F.min("reason").alias("reason"))
        valid_df = skew_lookup_join(
            valid_df, rejected_df.select(FILENAME), FILENAME, "anti"
        )
    return valid_df.select(FILENAME, inline("records")), rejected_df


def scope_steps_per_file(steps: Iterable[Step]) -> list[Step]:
    """Rewrite steps to preserve and group by the file name. Joins are rejected as they would match across files."""
    scoped_steps = []
    for step in steps:
        if isinstance(step, Join):
            raise InvalidDocument(
                f"the step that gives {step.output!r} would mix the rows of different files"
            )
        if isinstance(step, Select) and not {"*", FILENAME} & set(step.columns):
            step = replace(step, columns=(FILENAME, *step.columns))
        elif isinstance(step, Reduce) and FILENAME not in step.group_by:
            step = replace(step, group_by=(FILENAME, *step.group_by))
        scoped_steps.append(step)
    return scoped_steps


def _split_header_and_body(files: DataFrame) -> DataFrame:
    """Split each file into lowercase header names and data records; ``body`` is null if the file is not UTF-8."""
    text = f"CASE WHEN {IS_UTF8} THEN {TEXT_WITHOUT_BOM} END"
    return files.selectExpr(
        FILENAME, f"{csv_text.records(text)} AS records"
    ).selectExpr(
        FILENAME,
        f"transform(coalesce({csv_text.cells('get(records, 0)')}, array()), name -> lower(name)) AS header",
        "slice(records, 2, size(records)) AS body",
    )


def _with_cells(batches_df: DataFrame) -> DataFrame:
    return batches_df.withColumn(
        "body", expr(f"transform(body, record -> {csv_text.cells('record')})")
    )


def _rejection_reason_sql(schema: StructType) -> str:
    """Build a SQL expression that returns the rejection reason for ``header`` and ``body``, or null if valid."""
    return " ".join(
        [
            "CASE WHEN body IS NULL THEN 'not valid UTF-8'",
            *map(_column_rejection_clauses, schema),
            "END",
        ]
    )


def _cell(field: StructField) -> str:
    return f"nullif(get(cells, int(array_position(header, {literal(field.name.lower())})) - 1), '')"


def _column_rejection_clauses(field: StructField) -> str:
    """Build the WHEN clauses that reject a file if ``field`` is missing, duplicated or has an invalid value."""
    occurrences = f"size(filter(header, name -> name = {literal(field.name.lower())}))"
    clauses = f"WHEN {occurrences} <> 1 THEN {literal(f'the header does not have {field.name} exactly once')}"
    if isinstance(field.dataType, StringType):
        return clauses
    sql_type = field.dataType.simpleString()
    is_valid = f"try_cast(value AS {sql_type}) IS NOT NULL"
    if isinstance(field.dataType, NumericType):
        is_valid = f"{matches_fully('value', _PLAIN_NUMBER)} AND {is_valid}"
    has_invalid_value = f"exists(transform(body, cells -> {_cell(field)}), value -> value IS NOT NULL AND NOT ({is_valid}))"
    return f"{clauses} WHEN {has_invalid_value} THEN {literal(f'a value of {field.name} is no {sql_type}')}"
