"""Structured Streaming jobs that read a table as a file stream.

Each job processes new files incrementally and returns its persisted output. Rerunning with the same
``output_dir`` resumes from the checkpoint.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobloom.jobs.tables import (
    ACTIVITY,
    CITIES,
    TIMED_ACTIVITY,
    document,
    read_sink,
    read_table,
    table_source,
)
from jobloom.jobs.windows import PERSON_SESSIONS_SQL, SESSION_GAP
from jobloom.plans.job import Template
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.readers import stream_source
from jobloom.streaming.distinct_store import DeduplicationStore
from jobloom.streaming.runner import (
    for_each_batch,
    start_complete_stream,
    stream_template,
)
from jobloom.streaming.session_store import SessionStore
from jobloom.workspace import unique_folder_path

# A backlog is processed in micro-batches of this size, each committed as it completes.
_BATCH_BYTES = 64 << 30


def _build_stream_source(
    data_dir: str, table: str, dataset: str | None = None
) -> Source:
    # A file stream requires a directory or a glob. As a glob, the name matches either a single file or a directory.
    glob_pattern = f"{data_dir}/{{{table}}}.parquet"
    options = {"maxBytesPerTrigger": str(_BATCH_BYTES)}
    return replace(
        table_source(data_dir, table, dataset), path=glob_pattern, options=options
    )


def streamed_full_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the ``full_names`` template to the ``people`` file stream."""
    base_dir = output_dir or unique_folder_path(spark, "names")
    template = Template.from_json(document("full_names"))
    sink = Sink("output_data", "parquet", f"{base_dir}/names")
    source = _build_stream_source(data_dir, "people", "input_data")
    stream_template(
        spark, template, source, sink, f"{base_dir}/checkpoint"
    ).awaitTermination()
    return read_sink(
        spark, sink, "person_id bigint, age int, name string, name_upper string"
    )


STREAMED_FULL_NAMES_SQL = """
SELECT person_id, age, first_name || ' ' || last_name AS name, upper(replace(name, 'ß', 'SS')) AS name_upper
FROM people WHERE age > 18
"""


def streamed_deduplicated_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the activity stream with each city's region and deduplicate it, however late duplicates arrive."""
    base_dir = output_dir or unique_folder_path(spark, "activity")
    activity_with_region = ACTIVITY.join(CITIES, "city_code", "left").select(
        "activity_id", "person_id", "received_at", "amount", "region_name"
    )
    stream_df = stream_source(spark, _build_stream_source(data_dir, "activity"))
    enriched_df = activity_with_region.apply(
        {"activity": stream_df, "cities": read_table(spark, data_dir, "cities")}
    )
    store = DeduplicationStore(f"{base_dir}/activity", "activity_id", "received_at")
    for_each_batch(enriched_df, store.add, f"{base_dir}/checkpoint").awaitTermination()
    return store.read(spark, like=enriched_df)


STREAMED_DEDUPLICATED_ACTIVITY_SQL = """
SELECT DISTINCT activity_id, person_id, received_at, amount, region_name
FROM activity LEFT JOIN cities USING (city_code)
"""


def streamed_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the row count and total amount per day and channel in a single file, including all late data."""
    base_dir = output_dir or unique_folder_path(spark, "totals")
    daily_totals = (
        ACTIVITY.filter("occurred_at IS NOT NULL")
        .map(day="date(occurred_at)")
        .reduce("day", "channel", n_rows="count(*)", total_amount="sum(amount)")
    )
    totals_df = daily_totals.apply(
        {"activity": stream_source(spark, _build_stream_source(data_dir, "activity"))}
    )
    sink = Sink(
        "totals", "parquet", f"{base_dir}/daily_totals.parquet", single_file=True
    )
    start_complete_stream(totals_df, sink, f"{base_dir}/checkpoint").awaitTermination()
    return read_sink(spark, sink, totals_df.schema.toDDL())


STREAMED_DAILY_TOTALS_SQL = """
SELECT occurred_at::DATE AS day, channel, count(*) AS n_rows, sum(amount)::DECIMAL(22,2) AS total_amount
FROM activity WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""


def streamed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each person's activity incrementally. Late events can extend or merge existing sessions."""
    base_dir = output_dir or unique_folder_path(spark, "sessions")
    stream_df = stream_source(spark, _build_stream_source(data_dir, "activity"))
    events_df = TIMED_ACTIVITY.select("person_id", "occurred_at").apply(
        {"activity": stream_df}
    )
    store = SessionStore(
        base_dir, ["person_id"], "occurred_at", SESSION_GAP, {"n_rows": lit(1)}
    )
    for_each_batch(events_df, store.add, f"{base_dir}/checkpoint").awaitTermination()
    return store.read(spark, like=events_df)


STREAMED_SESSIONS_SQL = f"SELECT * EXCLUDE (total_amount) FROM ({PERSON_SESSIONS_SQL})"
