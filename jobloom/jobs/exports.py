"""Jobs that export tables to other file formats. Each reads its output back and returns it."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from jobloom.functions.text import (
    CONTROL_CHARACTERS,
    INVALID_XML_CHARACTERS,
    replace_with_spaces,
    trim_to_null,
)
from jobloom.jobs.tables import (
    ACTIVITY,
    MEMBERSHIPS,
    ORDER_ACTIVITY,
    PEOPLE,
    PROFILES,
    SCHEMAS,
    read_sink,
    table_source,
    write_flows,
)
from jobloom.plans.flow import Flow, template_of
from jobloom.plans.job import Job
from jobloom.plans.runner import run_job
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.formats import LOSSLESS_CSV
from jobloom.workspace import unique_folder_path


def people_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the people table as one CSV file with a header, in the default dialect, and return the file's lines.

    That dialect cannot safely encode line breaks or backslashes in a name, so they are replaced with spaces.
    """
    sanitized = PEOPLE.map(
        first_name=replace_with_spaces("first_name", CONTROL_CHARACTERS + r"\\")
    )
    export = sanitized.select(
        "person_id", "first_name", "age", "balance", "joined_on", "active"
    )
    path = f"{output_dir or unique_folder_path(spark, 'export')}/people.csv"
    write_flows(
        spark,
        data_dir,
        (export, Sink("export", "csv", path, {"header": "true"}, single_file=True)),
    )
    return spark.read.text(path).toDF("line")


PEOPLE_CSV_LINES_SQL = r"""
SELECT 'person_id,first_name,age,balance,joined_on,active' AS line
UNION ALL
SELECT concat(person_id, ',',
              CASE WHEN name = '' OR regexp_matches(name, '[,"]') THEN '"' || replace(name, '"', '\"') || '"'
                   ELSE name END,
              ',', age, ',', balance, ',', joined_on, ',', active)
FROM (SELECT *, trim(regexp_replace(first_name, '[\x00-\x1F\\]', ' ', 'g'), ' ') AS name FROM people)
"""


def profile_json_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export profiles as JSON Lines, omitting null fields, and return each line's keys and parsed values."""
    path = f"{output_dir or unique_folder_path(spark, 'export')}/profiles.json"
    export = PROFILES.select("person_id", "address", "tags", "bio")
    write_flows(
        spark,
        data_dir,
        (export, Sink("export", "json", path, {"ignoreNullFields": "true"})),
    )
    parsed_json = from_json(
        "value", "person_id bigint, address string, tags array<string>, bio string"
    )
    lines_df = spark.read.text(path).withColumn("decoded", parsed_json)
    return lines_df.selectExpr(
        "decoded.person_id",
        "array_join(json_object_keys(value), ',') AS members",
        "array_join(json_object_keys(decoded.address), ',') AS address_members",
        "decoded.tags",
        "decoded.bio",
    )


PROFILE_JSON_MEMBERS_SQL = """
SELECT person_id,
       concat_ws(',', 'person_id', if(address IS NULL, NULL, 'address'), if(tags IS NULL, NULL, 'tags'),
                 if(bio IS NULL, NULL, 'bio')) AS members,
       CASE WHEN address IS NOT NULL THEN
           concat_ws(',', if(address.street IS NULL, NULL, 'street'), if(address.city_code IS NULL, NULL, 'city_code'),
                     if(address.postal_code IS NULL, NULL, 'postal_code'), if(address.geo IS NULL, NULL, 'geo'))
       END AS address_members,
       tags, bio
FROM profiles
"""


def people_through_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the people table as ``person`` elements, replacing invalid XML characters in names with spaces."""
    clean_names = {
        name: trim_to_null(replace_with_spaces(name, INVALID_XML_CHARACTERS))
        for name in ("first_name", "last_name")
    }
    export = PEOPLE.map(**clean_names).select(
        "person_id", *clean_names, "age", "balance"
    )
    path = f"{output_dir or unique_folder_path(spark, 'export')}/people.xml"
    sink = Sink(
        "export",
        "xml",
        path,
        {"rootTag": "people", "rowTag": "person", "ignoreSurroundingSpaces": "false"},
    )
    write_flows(spark, data_dir, (export, sink))
    # Spark's XML reader strips the sign before parsing, so the minimum int overflows unless read as a bigint.
    schema = "person_id bigint, first_name string, last_name string, age bigint, balance decimal(12,2)"
    return read_sink(spark, sink, schema).withColumn("age", col("age").cast("int"))


PEOPLE_THROUGH_XML_SQL = r"""
SELECT person_id,
       nullif(trim(regexp_replace(first_name, '[\x00-\x1F\x{FFFE}\x{FFFF}]', ' ', 'g'), ' '), '') AS first_name,
       nullif(trim(regexp_replace(last_name, '[\x00-\x1F\x{FFFE}\x{FFFF}]', ' ', 'g'), ' '), '') AS last_name,
       age, balance
FROM people
"""


def documents_through_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip long, multi-line documents through CSV. This is lossless, except that empty strings become null."""
    sink = Sink(
        "export",
        "csv",
        f"{output_dir or unique_folder_path(spark, 'export')}/documents.csv",
        LOSSLESS_CSV,
    )
    write_flows(
        spark,
        data_dir,
        (Flow("documents").select("doc_id", "text", "lang", "source", "n_chars"), sink),
    )
    return read_sink(
        spark,
        sink,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


DOCUMENTS_THROUGH_CSV_SQL = """
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source, n_chars FROM documents
"""


def memberships_through_one_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export memberships as a single JSON Lines file. Part files are written in parallel, then concatenated."""
    path = f"{output_dir or unique_folder_path(spark, 'export')}/memberships.json"
    sink = Sink(
        "export",
        "json",
        path,
        {"timestampNTZFormat": LOSSLESS_CSV["timestampNTZFormat"]},
        single_file=True,
    )
    write_flows(spark, data_dir, (MEMBERSHIPS, sink))
    return read_sink(spark, sink, SCHEMAS["memberships"])


MEMBERSHIPS_THROUGH_ONE_FILE_SQL = "SELECT * FROM memberships"


def activity_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive activity as Parquet partitioned by month received, so downstream jobs can prune partitions."""
    path = f"{output_dir or unique_folder_path(spark, 'archive')}/activity"
    sink = Sink("archive", "parquet", path, partition_by=("month",))
    write_flows(
        spark, data_dir, (ACTIVITY.map(month="trunc(date(received_at), 'month')"), sink)
    )
    return read_sink(spark, sink, f"{SCHEMAS['activity']}, month date")


ACTIVITY_BY_MONTH_SQL = (
    "SELECT *, date_trunc('month', received_at)::DATE AS month FROM activity"
)


def profiles_through_orc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the nested profiles as ORC, which preserves their schema and nulls at every nesting level."""
    sink = Sink(
        "export",
        "orc",
        f"{output_dir or unique_folder_path(spark, 'export')}/profiles.orc",
    )
    write_flows(spark, data_dir, (PROFILES, sink))
    return read_sink(spark, sink)


PROFILES_THROUGH_ORC_SQL = "SELECT * FROM profiles"


def orders_in_three_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders as Parquet, daily totals as CSV and per-person totals as JSON Lines in a single run."""
    aggregations = {"n_orders": "count(*)", "amount": "sum(amount)"}
    orders = ORDER_ACTIVITY.derive(
        record_key="string(activity_id)", n_orders="1L", amount="amount::DECIMAL(22, 2)"
    )
    by_day = ORDER_ACTIVITY.map(record_key="date(occurred_at)").reduce(
        "record_key", **aggregations
    )
    by_person = ORDER_ACTIVITY.map(record_key="string(person_id)").reduce(
        "record_key", **aggregations
    )
    base_dir = output_dir or unique_folder_path(spark, "orders")
    result = write_flows(
        spark,
        data_dir,
        (orders, Sink("orders", "parquet", f"{base_dir}/orders.parquet")),
        (by_day, Sink("by_day", "csv", f"{base_dir}/by_day.csv", {"header": "true"})),
        (by_person, Sink("by_person", "json", f"{base_dir}/by_person.json")),
    )
    sinks = [output.sink for output in result.outputs]
    return _read_sinks(
        spark, sinks, "record_key string, n_orders bigint, amount decimal(22,2)"
    )


ORDERS_IN_THREE_FORMATS_SQL = """
WITH placed AS (SELECT * FROM activity WHERE kind = 'order')
SELECT 'orders' AS sink, activity_id::VARCHAR AS record_key, 1::BIGINT AS n_orders, amount::DECIMAL(22,2) AS amount
FROM placed
UNION ALL SELECT 'by_day', occurred_at::DATE::VARCHAR, count(*), sum(amount)::DECIMAL(22,2) FROM placed GROUP BY 2
UNION ALL SELECT 'by_person', person_id::VARCHAR, count(*), sum(amount)::DECIMAL(22,2) FROM placed GROUP BY 2
"""


def archive_inactive_people(
    spark: SparkSession, people_path: str, archive_path: str
) -> DataFrame:
    """Overwrite a Parquet people table in place with its active rows, and move all others to ``archive_path``.

    Returns the resulting rows from both paths, with a ``sink`` column identifying each row's destination.
    """
    people = Flow("stored")
    template = template_of(
        people.filter("active").named("kept"),
        people.filter("active IS NOT TRUE").named("archive"),
    )
    sinks = [
        Sink("kept", "parquet", people_path),
        Sink("archive", "parquet", archive_path),
    ]
    run_job(spark, template.bind([Source("stored", "parquet", people_path)], sinks))
    return _read_sinks(spark, sinks)


def daily_arrivals_job(
    data_dir: str, output_dir: str, cutoff_date: str | None = None
) -> Job:
    """Build a job that writes row count and total amount per day received as JSON. ``cutoff_date`` is exclusive."""
    activity = (
        ACTIVITY.filter(f"received_at < TIMESTAMP_NTZ '{cutoff_date}'")
        if cutoff_date
        else ACTIVITY
    )
    totals = activity.map(day="date(received_at)").reduce(
        "day", n_rows="count(*)", total_amount="sum(amount)"
    )
    sink = Sink("totals", "json", output_dir)
    return template_of(totals.named("totals")).bind(
        [table_source(data_dir, "activity")], [sink]
    )


def _read_sinks(
    spark: SparkSession, sinks: list[Sink], schema: str | None = None
) -> DataFrame:
    sink_dfs = (
        read_sink(spark, sink, schema).select(lit(sink.input).alias("sink"), "*")
        for sink in sinks
    )
    return functools.reduce(DataFrame.unionByName, sink_dfs)
