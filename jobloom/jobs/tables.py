"""Input tables and I/O helpers for the built-in jobs. Each table is a Parquet file or directory ``<name>.parquet``."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.flow import Flow, template_of
from jobloom.plans.runner import JobResult, run_job
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.readers import read_source
from jobloom.storage import escape_wildcards

SCHEMAS = {
    "people": """person_id bigint, first_name string, last_name string, age int, email string, city_code string,
        referrer_id bigint, joined_on date, balance decimal(12,2), active boolean, updated_at timestamp_ntz""",
    "people_extra": """person_id bigint, updated_at timestamp_ntz, last_name string, first_name string,
        city_code string, email string, age double, active boolean, balance decimal(12,2), joined_on date,
        referrer_id bigint""",
    "activity": """activity_id bigint, person_id bigint, kind string, channel string, city_code string,
        occurred_at timestamp_ntz, received_at timestamp_ntz, quantity int, amount decimal(12,2), duration_s double,
        flags int, url string, attrs string""",
    "memberships": """membership_id bigint, person_id bigint, tier string, valid_from timestamp_ntz,
        valid_to timestamp_ntz, monthly_fee decimal(12,2)""",
    "profiles": """person_id bigint,
        address struct<street: string, city_code: string, postal_code: string, geo: struct<lat: double, lon: double>>,
        tags array<string>, scores array<int>, contacts array<struct<kind: string, value: string>>, prefs string,
        custom_field string, bio string""",
    "feed_lines": "line_id bigint, path string, line string",
    "uploads": "filename string, uploaded_at timestamp_ntz, content binary",
    "cities": "city_code string, city_name string, region_name string, time_zone string",
    "age_bands": "band string, min_age int, max_age int",
}

ACTIVITY = Flow("activity")
CITIES = Flow("cities")
MEMBERSHIPS = Flow("memberships")
PEOPLE = Flow("people")
PEOPLE_EXTRA = Flow("people_extra")
PROFILES = Flow("profiles")
ORDER_ACTIVITY = ACTIVITY.filter("kind = 'order'")
TIMED_ACTIVITY = ACTIVITY.filter("person_id IS NOT NULL AND occurred_at IS NOT NULL")


def table_source(data_dir: str, table: str, dataset: str | None = None) -> Source:
    """Build a ``Source`` for a table. Tables not listed in ``SCHEMAS`` use the schema stored in their Parquet files."""
    return Source(
        dataset or table,
        "parquet",
        f"{data_dir}/{table}.parquet",
        schema=SCHEMAS.get(table),
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_source(spark, table_source(data_dir, table))


def run_flow(spark: SparkSession, data_dir: str, flow: Flow) -> DataFrame:
    """Apply a flow, reading each input from the table of the same name."""
    return flow.apply(
        {table: read_table(spark, data_dir, table) for table in flow.inputs}
    )


def write_flows(
    spark: SparkSession, data_dir: str, *outputs: tuple[Flow, Sink]
) -> JobResult:
    """Run a single job that writes each flow to its paired sink."""
    template = template_of(
        *(flow.select("*").named(sink.input) for flow, sink in outputs)
    )
    sources = [
        table_source(data_dir, placeholder.name) for placeholder in template.sources
    ]
    return run_job(spark, template.bind(sources, [sink for _, sink in outputs]))


def read_sink(spark: SparkSession, sink: Sink, schema: str | None = None) -> DataFrame:
    """Read a sink's current contents using the options it was written with."""
    return read_source(
        spark,
        Source(
            sink.input, sink.format, escape_wildcards(sink.path), sink.options, schema
        ),
    )


def document(name: str) -> str:
    """Return the text of a JSON spec bundled with this package."""
    return (
        resources.files(__package__)
        .joinpath("documents", f"{name}.json")
        .read_text(encoding="utf-8")
    )
