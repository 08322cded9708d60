"""Projection and filter jobs, and examples of how steps resolve dataset names."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.sql_text import identifier
from jobloom.jobs.tables import (
    ACTIVITY,
    MEMBERSHIPS,
    PEOPLE,
    PROFILES,
    read_table,
    run_flow,
    table_source,
)
from jobloom.plans.steps import Filter, Join, Map, Reduce, Select, apply_steps


def projected_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and reorder four columns of the wide activity log. Column pruning avoids reading the rest."""
    return run_flow(
        spark,
        data_dir,
        ACTIVITY.select("received_at", "person_id", "amount", "activity_id"),
    )


PROJECTED_ACTIVITY_SQL = (
    "SELECT received_at, person_id, amount, activity_id FROM activity"
)


def flat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten profiles into city code, postal code, coordinates and an array of contact kinds."""
    flattened = PROFILES.map(contact_kinds="contacts.kind").select(
        "person_id",
        "address.city_code",
        "address.postal_code",
        "address.geo.*",
        "contact_kinds",
    )
    return run_flow(spark, data_dir, flattened)


FLAT_PROFILES_SQL = """
SELECT person_id, address.city_code, address.postal_code, address.geo.lat, address.geo.lon,
       list_transform(contacts, lambda contact: contact.kind) AS contact_kinds
FROM profiles
"""


def large_remote_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-store orders with an amount of at least 100. Rows with a null amount or channel are dropped."""
    large_orders = ACTIVITY.filter(
        "kind = 'order' AND amount >= 100 AND channel <> 'store'"
    )
    return run_flow(
        spark,
        data_dir,
        large_orders.select("activity_id", "person_id", "channel", "amount"),
    )


LARGE_REMOTE_ORDERS_SQL = """
SELECT activity_id, person_id, channel, amount FROM activity
WHERE kind = 'order' AND amount >= 100 AND channel <> 'store'
"""


def membership_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column with each membership's duration in calendar days, or null if it has no end date."""
    return run_flow(
        spark, data_dir, MEMBERSHIPS.map(n_days="datediff(valid_to, valid_from)")
    )


MEMBERSHIP_DURATIONS_SQL = (
    "SELECT *, (valid_to::DATE - valid_from::DATE)::INT AS n_days FROM memberships"
)


def cleaned_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize emails and null out invalid ages. Derived columns replace existing ones by case-insensitive name."""
    cleaned = PEOPLE.map(
        EMAIL="trim(email)",
        email="nullif(lower(email), '')",
        age="CASE WHEN age BETWEEN 0 AND 120 THEN age END",
    )
    return run_flow(spark, data_dir, cleaned)


CLEANED_PEOPLE_SQL = """
SELECT * REPLACE (nullif(lower(replace(trim(email, ' '), 'İ', 'i' || chr(775))), '') AS email,
                  CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age)
FROM people
"""


def profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tags into one row each, with the profile's tag count. A profile without tags keeps one row."""
    exploded = PROFILES.map(
        n_tags="coalesce(array_size(tags), 0)", tag="explode_outer(tags)"
    )
    return run_flow(spark, data_dir, exploded.select("person_id", "tag", "n_tags"))


PROFILE_TAGS_SQL = """
SELECT person_id, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag,
       coalesce(len(tags), 0)::INT AS n_tags
FROM profiles
"""


def wealthy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a balance above the mean, a city in a known region and at least one order.

    Subqueries in a step cannot resolve dataset names, so they reference tables by path.
    """
    people_table, cities_table, activity_table = (
        f"parquet.{identifier(table_source(data_dir, table).path)}"
        for table in ("people", "cities", "activity")
    )
    # DISTINCT deduplicates high-volume buyers before the shuffle. Wrapping the join key in a struct gives the join
    # its own shuffle, whose skewed partitions adaptive query execution (AQE) can split.
    buyers_sql = f"SELECT DISTINCT struct(person_id AS id) AS buyer FROM {activity_table} WHERE kind = 'order'"
    high_balance_buyers = (
        # Multiplying by the count keeps the comparison exact; a decimal mean would be rounded.
        PEOPLE.filter(
            f"balance * (SELECT count(balance) FROM {people_table}) > (SELECT sum(balance) FROM {people_table})"
        )
        .filter(
            f"city_code IN (SELECT city_code FROM {cities_table} WHERE region_name IS NOT NULL)"
        )
        .filter(f"EXISTS (SELECT 1 FROM ({buyers_sql}) WHERE buyer.id = person_id)")
    )
    return run_flow(
        spark, data_dir, high_balance_buyers.select("person_id", "city_code", "balance")
    )


WEALTHY_BUYERS_SQL = """
SELECT person_id, city_code, balance FROM people p
WHERE balance > (SELECT avg(balance) FROM people)
  AND city_code IN (SELECT city_code FROM cities WHERE region_name IS NOT NULL)
  AND EXISTS (SELECT 1 FROM activity a WHERE a.person_id = p.person_id AND a.kind = 'order')
"""


def people_past_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people older than one and flag those aged two, applying steps to a DataFrame rather than to files."""
    steps = [
        Filter(input="source", condition="age > 1", output="older"),
        Map(input="older", new_column="is_two", expression="age = 2", output="marked"),
    ]
    datasets = apply_steps(steps, {"source": read_table(spark, data_dir, "people")})
    return datasets["marked"].select("person_id", "first_name", "age", "is_two")


PEOPLE_PAST_ONE_SQL = (
    "SELECT person_id, first_name, age, age = 2 AS is_two FROM people WHERE age > 1"
)


def open_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memberships with no end date. The first four steps are disabled and pass their input through."""
    steps = [
        Select(input="memberships", columns=("tier",), output="tiers", enabled=False),
        Filter(input="tiers", condition="false", output="none", enabled=False),
        Map(
            input="none",
            new_column="draft",
            expression="to be ( written",
            output="drafted",
            enabled=False,
        ),
        Reduce(
            input="drafted",
            group_by=("tier",),
            aggregation={"n": "count(*)"},
            output="counted",
            enabled=False,
        ),
        Filter(input="counted", condition="valid_to IS NULL", output="open"),
    ]
    return apply_steps(
        steps, {"memberships": read_table(spark, data_dir, "memberships")}
    )["open"]


OPEN_MEMBERSHIPS_SQL = "SELECT * FROM memberships WHERE valid_to IS NULL"


def active_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and total people per city. Rebinding the name ``data`` does not affect the ``Data`` branch."""
    steps = [
        Reduce(
            input="data",
            group_by=("city_code",),
            aggregation={"n_all": "count(*)"},
            output="Data",
        ),
        Filter(input="data", condition="active", output="data"),
        Reduce(
            input="data",
            group_by=("city_code",),
            aggregation={"n_active": "count(*)"},
            output="data",
        ),
        Join(left="data", right="Data", on="city_code", how="inner", output="data"),
    ]
    return apply_steps(steps, {"data": read_table(spark, data_dir, "people")})["data"]


ACTIVE_PER_CITY_SQL = """
SELECT city_code, count(*) FILTER (WHERE active) AS n_active, count(*) AS n_all
FROM people WHERE city_code IS NOT NULL GROUP BY city_code HAVING n_active > 0
"""
