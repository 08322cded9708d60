"""Jobs that join tables.

A single person can be a hot key in any table, so the joins are marked as ``skewed`` and their input columns are
pruned first. There are no broadcast hints; Spark decides whether a table is small enough to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.tables import (
    ACTIVITY,
    MEMBERSHIPS,
    ORDER_ACTIVITY,
    PEOPLE,
    PEOPLE_EXTRA,
    PROFILES,
    run_flow,
)
from jobloom.plans.clauses import Latest, Within
from jobloom.plans.flow import Flow

_ACTIVITY_TIMES = ACTIVITY.select("activity_id", "person_id", "occurred_at")


def activity_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join activity to people, adding the last name and age from every matching person record."""
    activity = ACTIVITY.select("person_id", "activity_id", "kind", "amount")
    people = PEOPLE.select("person_id", "last_name", "age")
    return run_flow(
        spark, data_dir, activity.join(people, "person_id", "inner", skewed=True)
    )


ACTIVITY_WITH_PEOPLE_SQL = """
SELECT person_id, activity_id, kind, amount, last_name, age FROM activity JOIN people USING (person_id)
"""


def activity_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join activity to profiles, adding the person's postal code where a profile exists."""
    addresses = PROFILES.derive(
        "person_id", postal_code="address.postal_code", found="true"
    )
    enriched = _ACTIVITY_TIMES.join(addresses, "person_id", "left", skewed=True).derive(
        "person_id",
        "activity_id",
        "occurred_at",
        "postal_code",
        has_profile="found IS NOT NULL",
    )
    return run_flow(spark, data_dir, enriched)


ACTIVITY_WITH_PROFILES_SQL = """
SELECT a.person_id, activity_id, occurred_at, p.address.postal_code, p.person_id IS NOT NULL AS has_profile
FROM activity a LEFT JOIN profiles p ON a.person_id = p.person_id
"""


def delivery_with_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join memberships to ``people_extra``, keeping incoming rows that have no membership."""
    memberships = MEMBERSHIPS.select("person_id", "membership_id", "tier")
    incoming = PEOPLE_EXTRA.select("person_id", "last_name", "email")
    return run_flow(
        spark, data_dir, memberships.join(incoming, "person_id", "right", skewed=True)
    )


DELIVERY_WITH_MEMBERSHIPS_SQL = """
SELECT e.person_id, membership_id, tier, last_name, email
FROM memberships m RIGHT JOIN people_extra e ON m.person_id = e.person_id
"""


def reconciled_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join existing and incoming balances, with a ``side`` column showing which inputs have the person."""
    existing = PEOPLE.derive("person_id", old_balance="balance", registered="true")
    incoming = PEOPLE_EXTRA.derive("person_id", new_balance="balance", delivered="true")
    side = "CASE WHEN registered AND delivered THEN 'both' WHEN registered THEN 'left' ELSE 'right' END"
    joined = existing.join(incoming, "person_id", "full", skewed=True)
    return run_flow(
        spark,
        data_dir,
        joined.derive("person_id", "old_balance", "new_balance", side=side),
    )


RECONCILED_BALANCES_SQL = """
SELECT coalesce(p.person_id, e.person_id) AS person_id, p.balance AS old_balance, e.balance AS new_balance,
       CASE WHEN p.person_id = e.person_id THEN 'both' WHEN p.person_id IS NULL THEN 'right' ELSE 'left' END AS side
FROM people p FULL JOIN people_extra e ON p.person_id = e.person_id
"""


def people_who_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person records with at least one order, using a semi join to avoid fan-out."""
    people = PEOPLE.select("person_id", "last_name", "age")
    return run_flow(
        spark, data_dir, people.join(ORDER_ACTIVITY, "person_id", "semi", skewed=True)
    )


PEOPLE_WHO_ORDERED_SQL = """
SELECT person_id, last_name, age FROM people WHERE person_id IN (SELECT person_id FROM activity WHERE kind = 'order')
"""


def orphaned_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity rows with no match in the people table, including those with a null ``person_id``."""
    activity = ACTIVITY.select("person_id", "activity_id", "kind", "received_at")
    return run_flow(
        spark, data_dir, activity.join(PEOPLE, "person_id", "anti", skewed=True)
    )


ORPHANED_ACTIVITY_SQL = """
SELECT person_id, activity_id, kind, received_at FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.person_id = a.person_id)
"""


def membership_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join memberships to produce every ordered pair for each person.

    The ``cross`` join type still applies the join key and runs as an equi-join. Every pair is part of the output,
    so the row count cannot be reduced; pairs for a hot key are generated in blocks across many tasks.
    """
    left = MEMBERSHIPS.derive("person_id", left_id="membership_id", left_tier="tier")
    right = MEMBERSHIPS.derive("person_id", right_id="membership_id", right_tier="tier")
    return run_flow(
        spark, data_dir, left.join(right, "person_id", "cross", skewed=True)
    )


MEMBERSHIP_PAIRS_SQL = """
SELECT person_id, l.membership_id AS left_id, l.tier AS left_tier, r.membership_id AS right_id, r.tier AS right_tier
FROM memberships l JOIN memberships r USING (person_id)
"""


def matches_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match existing and incoming people on trimmed names and ``joined_on``, for use when IDs are unreliable.

    The join key is a struct, so its fields are compared with null-safe equality.
    """
    join_key = "named_struct('first_name', trim(first_name), 'last_name', trim(last_name), 'joined_on', joined_on)"
    existing = PEOPLE.derive(identity=join_key, known_id="person_id")
    incoming = PEOPLE_EXTRA.derive(identity=join_key, delivered_id="person_id")
    matched = existing.join(incoming, "identity", "inner", skewed=True)
    return run_flow(
        spark, data_dir, matched.select("identity.*", "known_id", "delivered_id")
    )


MATCHES_BY_NAME_SQL = """
SELECT trim(p.first_name, ' ') AS first_name, trim(p.last_name, ' ') AS last_name, p.joined_on,
       p.person_id AS known_id, e.person_id AS delivered_id
FROM people p JOIN people_extra e
  ON trim(p.first_name, ' ') IS NOT DISTINCT FROM trim(e.first_name, ' ')
 AND trim(p.last_name, ' ') IS NOT DISTINCT FROM trim(e.last_name, ' ')
 AND p.joined_on IS NOT DISTINCT FROM e.joined_on
"""


def people_in_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range join people to every age band containing their age. Bands may overlap or be unbounded on either side."""
    in_band = Within("age", "min_age", "max_age", include_high=True)
    matched = PEOPLE.select("person_id", "age").match(Flow("age_bands"), in_band)
    return run_flow(spark, data_dir, matched.select("person_id", "age", "band"))


PEOPLE_IN_AGE_BANDS_SQL = """
SELECT person_id, age, band FROM people JOIN age_bands ON age BETWEEN coalesce(min_age, age) AND coalesce(max_age, age)
"""


def memberships_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range join each activity row to all of the person's memberships that were valid at the event time."""
    with_valid_from = MEMBERSHIPS.filter("valid_from IS NOT NULL")
    periods = with_valid_from.select(
        "person_id", "membership_id", "tier", "valid_from", "valid_to"
    )
    matched = _ACTIVITY_TIMES.match(
        periods, Within("occurred_at", "valid_from", "valid_to"), on="person_id"
    )
    return run_flow(
        spark,
        data_dir,
        matched.select(
            "activity_id", "person_id", "occurred_at", "membership_id", "tier"
        ),
    )


MEMBERSHIPS_IN_FORCE_SQL = """
SELECT activity_id, person_id, occurred_at, membership_id, tier FROM activity JOIN memberships USING (person_id)
WHERE valid_from <= occurred_at AND (valid_to IS NULL OR occurred_at < valid_to)
"""


def latest_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each distinct activity to the person's most recently started membership, even if it has expired."""
    memberships = MEMBERSHIPS.select("person_id", "membership_id", "tier", "valid_from")
    as_of = Latest(
        "occurred_at", "valid_from", tie_breaker="membership_id", distinct=True
    )
    columns = (
        "activity_id",
        "person_id",
        "occurred_at",
        "membership_id",
        "tier",
        "valid_from",
    )
    return run_flow(
        spark,
        data_dir,
        _ACTIVITY_TIMES.match(memberships, as_of, on="person_id").select(*columns),
    )


LATEST_MEMBERSHIP_SQL = """
SELECT activity_id, person_id, occurred_at, membership_id, tier, valid_from
FROM activity JOIN memberships USING (person_id) WHERE valid_from <= occurred_at
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY valid_from DESC, membership_id DESC) = 1
"""
