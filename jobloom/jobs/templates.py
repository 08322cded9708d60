"""End-to-end jobs that run JSON job definitions, templates and run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobloom.jobs.tables import document, read_sink, read_table, table_source
from jobloom.plans.flow import Flow, template_of
from jobloom.plans.job import Job
from jobloom.plans.requests import (
    FileBinding,
    RunRequest,
    run_queued_requests,
    run_request,
)
from jobloom.plans.runner import run_job
from jobloom.session import run_concurrently
from jobloom.sources.conversion import convert_csv_file
from jobloom.sources.endpoints import Sink
from jobloom.workspace import unique_folder_path


def publish_full_names(
    spark: SparkSession, root: str, source: str = "data.csv", sink: str = "output.csv"
) -> DataFrame:
    """Run the full-name template on a CSV file under a storage root, and return the published file's records.

    The source must have the columns ``person_id``, ``first_name``, ``last_name`` and ``age``.
    """
    request = RunRequest(
        (FileBinding(source, "input_data"),), (FileBinding(sink, "output_data"),)
    )
    (output,) = run_request(spark, document("full_names"), request, root).outputs
    schema = "person_id bigint, first_name string, last_name string, age int, name string, name_upper string"
    return read_sink(spark, output.sink, schema)


def city_ages(
    spark: SparkSession, data_dir: str, people_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and mean age of people over 21 per known city, from a CSV export and the new data batch.

    The job is a single JSON definition using all six step types. The export has ``person_id``, ``age`` and
    ``city_code``.
    """
    paths = {
        "people_csv": people_csv,
        "tables": data_dir,
        "output": output_dir or unique_folder_path(spark, "ages"),
    }
    (output,) = run_job(
        spark, Job.from_json(document("city_ages")).with_paths(**paths)
    ).outputs
    return read_sink(spark, output.sink)


def spending_by_decade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the person count, buyer count and net amount per ten-year age bucket.

    The job definition is written as a user would write it: steps omit their types and reuse dataset names.
    It also writes each person's spending.
    """
    paths = {
        "tables": data_dir,
        "output": output_dir or unique_folder_path(spark, "spending"),
    }
    job = Job.from_json(document("spending_by_decade")).with_paths(**paths)
    _, by_decade = run_job(spark, job, job_id="spending-by-decade").outputs
    return read_sink(spark, by_decade.sink)


SPENDING_BY_DECADE_SQL = """
SELECT decade, count(DISTINCT person_id) AS n_people,
       count(DISTINCT person_id) FILTER (WHERE kind = 'order') AS n_buyers,
       (sum(amount) FILTER (WHERE kind IN ('order', 'refund')))::DECIMAL(22,2) AS net_amount
FROM (SELECT person_id, max(age) // 10 * 10 AS decade FROM people WHERE age BETWEEN 0 AND 120 GROUP BY person_id)
     LEFT JOIN activity USING (person_id)
GROUP BY decade
"""


def active_balances_per_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active row count and total balance per city by running one template on both people tables."""
    balances = (
        Flow("roster")
        .filter("active")
        .reduce("city_code", n_rows="count(*)", total_balance="sum(balance)")
    )
    template = template_of(balances.named("report"))
    output_root = output_dir or unique_folder_path(spark, "balances")

    def run_for_table(table: str) -> DataFrame:
        sink = Sink("report", "parquet", f"{output_root}/{table}")
        run_job(
            spark,
            template.bind([table_source(data_dir, table, dataset="roster")], [sink]),
        )
        return read_sink(spark, sink).select(lit(table).alias("bound_to"), "*")

    return DataFrame.unionByName(
        *run_concurrently(spark, run_for_table, ["people", "people_extra"])
    )


ACTIVE_BALANCES_PER_DELIVERY_SQL = """
SELECT bound_to, city_code, count(*) AS n_rows, sum(balance)::DECIMAL(22,2) AS total_balance
FROM (SELECT *, 'people' AS bound_to FROM people
      UNION ALL BY NAME SELECT *, 'people_extra' AS bound_to FROM people_extra)
WHERE active GROUP BY bound_to, city_code
"""


def activity_through_orc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the activity log from Parquet through ORC with an empty template, writing part files in parallel."""
    output_root = output_dir or unique_folder_path(spark, "converted")

    def convert(root: str, source: str, sink: str) -> Sink:
        request = RunRequest(
            (FileBinding(source, "data"),), (FileBinding(sink, "data"),)
        )
        result = run_request(
            spark,
            template_of(Flow("data")),
            request,
            root,
            output_root=output_root,
            single_files=False,
        )
        return result.outputs[0].sink

    convert(data_dir, "activity.parquet", "activity.orc")
    return read_sink(spark, convert(output_root, "activity.orc", "from_orc.parquet"))


ACTIVITY_THROUGH_ORC_SQL = "SELECT * FROM activity"


def adults_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish people over 18 as a single CSV file, convert it to JSON, and read it back with all values as strings."""
    columns = ("person_id", "age", "joined_on", "balance", "active")
    template = template_of(
        Flow("roster").filter("age > 18").select(*columns).named("adults")
    )
    request = RunRequest(
        (FileBinding("people.parquet", "roster"),),
        (FileBinding("adults.csv", "adults"),),
    )
    output_root = output_dir or unique_folder_path(spark, "adults")
    (published,) = run_request(
        spark, template, request, data_dir, output_root=output_root
    ).outputs
    converted = convert_csv_file(
        spark, published.sink.path, f"{output_root}/adults.json"
    )
    return spark.read.json(
        converted.sink.path, ", ".join(f"{name} string" for name in columns)
    )


ADULTS_AS_JSON_SQL = """
SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (SELECT person_id, age, joined_on, balance, active FROM people WHERE age > 18)
"""


def request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_files: bool = False,
) -> DataFrame:
    """Run every queued request against the tables using its stored template, and report each request's outputs.

    Each output is a directory of part files, unless ``single_files`` is set to merge them into one file.
    """
    requests, templates = (
        read_table(spark, data_dir, table)
        for table in ("run_requests", "job_templates")
    )
    output_root = output_dir or unique_folder_path(spark, "requests")
    return run_queued_requests(
        requests, templates, data_dir, output_root, single_files=single_files
    ).drop("error")
