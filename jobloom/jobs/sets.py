"""Jobs that apply set operations (union, distinct, intersect, except) to the people tables."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.tables import PEOPLE, PEOPLE_EXTRA, read_table, run_flow
from jobloom.plans.flow import Flow

_IDENTITY_COLUMNS = ("person_id", "first_name", "last_name", "email", "city_code")

_REGISTERED_SQL = f"SELECT {', '.join(_IDENTITY_COLUMNS)} FROM people"
_DELIVERED_SQL = f"SELECT {', '.join(_IDENTITY_COLUMNS)} FROM people_extra"


def appended_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``age`` and union all rows of ``people`` and ``people_extra`` by name, as their column order differs."""
    datasets = {
        table: read_table(spark, data_dir, table).drop("age")
        for table in ("people", "people_extra")
    }
    return PEOPLE.merge(PEOPLE_EXTRA).apply(datasets)


APPENDED_DELIVERIES_SQL = """
SELECT * EXCLUDE (age) FROM people UNION ALL BY NAME SELECT * EXCLUDE (age) FROM people_extra
"""


def union_name_lists(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two DataFrames with ``person_id``, ``age`` and a ``full_name`` struct, and flatten the struct.

    Numeric types are widened and struct fields are matched by name. String IDs are cast to numbers, and an invalid
    cast fails the job.
    """
    combined = (
        Flow("first")
        .merge(Flow("second"))
        .select("person_id", "age", "full_name.first_name", "full_name.last_name")
    )
    return combined.apply({"first": first_df, "second": second_df})


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from ``people``. Records of the same person that differ in any column are kept."""
    people_df = read_table(spark, data_dir, "people")
    return PEOPLE.distinct(*people_df.columns).apply({"people": people_df})


DISTINCT_PEOPLE_SQL = "SELECT DISTINCT * FROM people"


def people_in_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of ``people`` and ``people_extra`` on the identity columns."""
    combined = PEOPLE.select(*_IDENTITY_COLUMNS).merge(
        PEOPLE_EXTRA.select(*_IDENTITY_COLUMNS)
    )
    return run_flow(spark, data_dir, combined.distinct(*_IDENTITY_COLUMNS))


PEOPLE_IN_EITHER_SQL = f"{_REGISTERED_SQL} UNION {_DELIVERED_SQL}"


def people_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of ``people`` and ``people_extra`` on the identity columns."""
    return run_flow(spark, data_dir, PEOPLE.intersect(PEOPLE_EXTRA, *_IDENTITY_COLUMNS))


PEOPLE_IN_BOTH_SQL = f"{_REGISTERED_SQL} INTERSECT {_DELIVERED_SQL}"


def people_only_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in ``people_extra`` that are not in ``people``, compared on the identity columns."""
    return run_flow(spark, data_dir, PEOPLE_EXTRA.subtract(PEOPLE, *_IDENTITY_COLUMNS))


PEOPLE_ONLY_DELIVERED_SQL = f"{_DELIVERED_SQL} EXCEPT {_REGISTERED_SQL}"
