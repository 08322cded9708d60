"""Jobs that load the text files which offices deliver as ``feeds/office=O/day=D/NAME.EXT`` under a ``root``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, greatest, lit

from jobloom.functions import casts
from jobloom.functions.sql_text import identifier, matches_fully
from jobloom.operators.column_types import describe_columns, infer_types
from jobloom.plans.flow import Flow
from jobloom.sources.deliveries import (
    filter_by_extension,
    list_unmatched_files,
    read_partitioned_files,
)
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.formats import DOUBLED_QUOTES
from jobloom.sources.readers import JSON_LINES, XML_LINES, read_source
from jobloom.sources.writers import write_sink
from jobloom.workspace import materialize, unique_folder_path

CSV_HEADER = (
    "person_id",
    "first_name",
    "last_name",
    "age",
    "joined_on",
    "balance",
    "active",
    "postal_code",
)

_CSV_STRING_SCHEMA = ", ".join(f"{name} string" for name in CSV_HEADER)
# Header rows repeat within the files, so they are read as data and filtered out afterwards.
_CSV_RECORDS = Flow("csv").filter("person_id IS DISTINCT FROM 'person_id'")

_LEGACY_DIALECT = {
    "sep": ";",
    **DOUBLED_QUOTES,
    "comment": "#",
    "nullValue": "NA",
    "emptyValue": "NA",
    "dateFormat": "dd.MM.yyyy",
    "mode": "DROPMALFORMED",
}


def legacy_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the headerless, semicolon-delimited ``.txt`` files, dropping malformed records."""
    schema = "person_id string, first_name string, last_name string, age string, joined_on string"
    source = filter_by_extension(
        Source("legacy", "csv", root, _LEGACY_DIALECT, schema), "txt"
    )
    # Spark's reader accepts non-ASCII digits and the year 0, so parse these columns explicitly.
    parsed_columns = {
        "person_id": expr(casts.parse_integer("person_id", "BIGINT")),
        "age": expr(casts.parse_integer("age")),
        "joined_on": expr(
            casts.parse_formatted_date("joined_on", source.option("dateFormat"))
        ),
    }
    parse_failures = [
        col(name).isNotNull() & parsed.isNull()
        for name, parsed in parsed_columns.items()
    ]
    valid_df = (
        read_source(spark, source)
        .filter(~greatest(*parse_failures))
        .withColumns(parsed_columns)
    )
    # With column pruning, Spark validates only the columns a query reads. Materialize so all queries see the same rows.
    return materialize(valid_df, "legacy")


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``.json`` files. Lines that are not valid JSON objects are preserved in ``broken_line``."""
    schema = """person_id bigint, first_name string, last_name string, age bigint,
        address struct<city_code: string>, tags array<string>"""
    records_df = read_source(
        spark,
        filter_by_extension(Source("json", JSON_LINES, root, schema=schema), "json"),
    )
    return records_df.select(
        "person_id",
        "first_name",
        "last_name",
        "age",
        "address.city_code",
        "tags",
        "broken_line",
    )


def xml_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the well-formed ``person`` elements from the ``.xml`` files, with a tag count for each."""
    schema = (
        "_id bigint, first_name string, last_name string, age int, tag array<string>"
    )
    source = filter_by_extension(
        Source("xml", XML_LINES, root, {"rowTag": "person"}, schema), "xml"
    )
    people = (
        Flow("xml")
        .filter("broken_line IS NULL")
        .map(person_id="_id", n_tags="coalesce(array_size(tag), 0)")
    )
    columns = ("person_id", "first_name", "last_name", "age", "n_tags")
    return people.select(*columns).apply({"xml": read_source(spark, source)})


def csv_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile each column of the ``.csv`` files: inferred type, null and value counts, min and max.

    No schema is declared: column names come from the header, and repeated header rows are dropped.
    """
    raw_df = read_source(
        spark,
        filter_by_extension(
            Source("csv", "csv", root, DOUBLED_QUOTES | {"header": "true"}), "csv"
        ),
    )
    records_df = raw_df.filter(
        array(*map(identifier, raw_df.columns)) != lit(raw_df.columns)
    )
    return describe_columns(infer_types(records_df)).withColumnRenamed(
        "column_type", "inferred_type"
    )


def mixed_records(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Read people from all CSV and JSON files, choosing the format by extension. Write a report of skipped files."""
    sources = (
        Source("csv", "csv", root, DOUBLED_QUOTES, _CSV_STRING_SCHEMA),
        Source(
            "json",
            JSON_LINES,
            root,
            schema="person_id bigint, last_name string, age int",
        ),
    )
    source_dfs = {
        source.name: read_source(
            spark, filter_by_extension(source, source.name, any_case=True)
        )
        for source in sources
    }
    report_sink = Sink(
        "unread",
        "json",
        f"{output_dir or unique_folder_path(spark, 'delivery')}/unread_files",
    )
    write_sink(list_unmatched_files(spark, root, source_dfs), report_sink)

    integer_casts = {
        "person_id": casts.parse_integer("person_id", "BIGINT"),
        "age": casts.parse_integer("age"),
    }
    columns = ("format", "person_id", "last_name", "age")
    from_csv = _CSV_RECORDS.map(format="'csv'", **integer_casts).select(*columns)
    from_json = (
        Flow("json").filter("broken_line IS NULL").map(format="'json'").select(*columns)
    )
    return from_csv.merge(from_json).apply(source_dfs)


def records_per_office_and_day(spark: SparkSession, root: str) -> DataFrame:
    """Count all CSV records and those of people over 18, grouped by the office and day in the partition path."""
    source = Source(
        "csv",
        "csv",
        root,
        DOUBLED_QUOTES,
        f"{_CSV_STRING_SCHEMA}, office string, day string",
    )
    over_18 = f"CASE WHEN {matches_fully('age', '[0-9]+')} THEN double(age) > 18 END"
    counts = (
        _CSV_RECORDS.map(day=casts.parse_iso_date("day"))
        .filter(f"{matches_fully('office', '[a-z]+')} AND day IS NOT NULL")
        .reduce("office", "day", n_records="count(*)", n_over_18=f"count_if({over_18})")
    )
    return counts.apply(
        {"csv": read_partitioned_files(spark, source, "feeds/office=?*/day=?*/*.csv")}
    )
