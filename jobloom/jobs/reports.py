"""Multi-branch jobs for reporting, validation and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobloom.functions.casts import is_finite
from jobloom.functions.sql_text import matches_fully
from jobloom.jobs.tables import (
    ACTIVITY,
    CITIES,
    ORDER_ACTIVITY,
    PEOPLE,
    PEOPLE_EXTRA,
    TIMED_ACTIVITY,
    read_sink,
    read_table,
    run_flow,
    write_flows,
)
from jobloom.operators.snapshots import Snapshot
from jobloom.plans.flow import Flow
from jobloom.sources.endpoints import Sink
from jobloom.workspace import materialize, unique_folder_path


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and revenue of finished and pending orders per market segment. Uses all six step types."""
    orders = Flow("orders")
    eligible_orders = orders.filter("o_orderstatus = 'F'").merge(
        orders.filter("o_orderstatus = 'P'")
    )
    revenue = (
        eligible_orders.map(
            c_custkey="o_custkey",
            price=f"CASE WHEN {is_finite('o_totalprice')} THEN o_totalprice END",
        )
        # Pre-aggregate by customer to shrink the join input and avoid skew from high-volume customers.
        .reduce("c_custkey", n_orders="count(*)", revenue="sum(price)")
        .join(Flow("customer").select("c_custkey", "c_mktsegment"), "c_custkey")
        .reduce("c_mktsegment", n_orders="sum(n_orders)", revenue="sum(revenue)")
    )
    return run_flow(spark, data_dir, revenue)


SEGMENT_REVENUE_SQL = """
SELECT c_mktsegment, count(*) AS n_orders, sum(o_totalprice) FILTER (WHERE isfinite(o_totalprice)) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey WHERE o_orderstatus IN ('F', 'P') GROUP BY c_mktsegment
"""


def region_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate activity, then write the net amount and the order, refund and buyer counts per day and region."""
    sales = (
        ACTIVITY.filter(
            f"occurred_at IS NOT NULL AND {matches_fully('kind', '(?i) *(order|refund) *')}"
        )
        .map(day="date(occurred_at)", is_order=matches_fully("kind", "(?i) *order *"))
        .distinct("activity_id", "person_id", "city_code", "day", "is_order", "amount")
    )
    sales_with_region = sales.join(CITIES, "city_code", "left").map(
        region_name="coalesce(region_name, 'unknown')"
    )
    report = sales_with_region.reduce(
        "day",
        "region_name",
        n_orders="count_if(is_order)",
        n_refunds="count_if(NOT is_order)",
        net_amount="coalesce(sum(amount), 0)",
        n_buyers="count(DISTINCT CASE WHEN is_order THEN person_id END)",
    )
    sink = Sink(
        "report",
        "parquet",
        f"{output_dir or unique_folder_path(spark, 'revenue')}/region_daily_revenue",
    )
    write_flows(spark, data_dir, (report, sink))
    return read_sink(spark, sink)


REGION_DAILY_REVENUE_SQL = """
SELECT occurred_at::DATE AS day, coalesce(region_name, 'unknown') AS region_name,
       count(*) FILTER (WHERE clean_kind = 'order') AS n_orders,
       count(*) FILTER (WHERE clean_kind = 'refund') AS n_refunds,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS net_amount,
       count(DISTINCT person_id) FILTER (WHERE clean_kind = 'order') AS n_buyers
FROM (SELECT DISTINCT *, lower(trim(kind, ' ')) AS clean_kind FROM activity) LEFT JOIN cities USING (city_code)
WHERE occurred_at IS NOT NULL AND clean_kind IN ('order', 'refund') GROUP BY 1, 2
"""


def upsert_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``people_extra`` into the stored snapshot, which is initialized from ``people`` on the first run."""
    path = f"{output_dir or unique_folder_path(spark, 'register')}/snapshot"
    snapshot = Snapshot(
        spark, path, "person_id", "updated_at", ["balance", "email", "city_code"]
    )

    def read_with_origin(table: Flow) -> DataFrame:
        return run_flow(
            spark, data_dir, table.map(age="double(age)", origin=f"'{table.name}'")
        )

    if not snapshot.exists():
        snapshot.fold_in(read_with_origin(PEOPLE))
    snapshot.fold_in(read_with_origin(PEOPLE_EXTRA))
    return snapshot.read().select(
        "person_id", "email", "city_code", "balance", "updated_at", "origin"
    )


UPSERT_REGISTER_SQL = """
SELECT person_id, email, city_code, balance, updated_at, origin
FROM (SELECT *, 'people' AS origin FROM people UNION ALL BY NAME SELECT *, 'people_extra' AS origin FROM people_extra)
WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC NULLS LAST, origin DESC,
                           balance DESC NULLS LAST, email DESC NULLS LAST, city_code DESC NULLS LAST) = 1
"""


def validate_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ``people_extra`` rows to one sink, and quarantine invalid rows with the first rule they fail."""
    validated = PEOPLE_EXTRA.map(delivered="struct(*)").join(
        CITIES.derive("city_code", known="true"), "city_code", "left"
    )
    validated = validated.map(
        reason="""CASE WHEN person_id IS NULL THEN 'missing_id'
                       WHEN NOT (age BETWEEN 0 AND 120 AND age = rint(age)) THEN 'bad_age'
                       WHEN city_code IS NOT NULL AND known IS NULL THEN 'unknown_city' END"""
    )
    base_dir = output_dir or unique_folder_path(spark, "delivery")
    accepted, quarantine = (
        Sink(name, "parquet", f"{base_dir}/{name}")
        for name in ("accepted", "quarantine")
    )
    write_flows(
        spark,
        data_dir,
        (validated.filter("reason IS NULL").select("delivered.*"), accepted),
        (
            validated.filter("reason IS NOT NULL").select("delivered.*", "reason"),
            quarantine,
        ),
    )
    valid_df, invalid_df = (
        read_sink(spark, sink).withColumn("sink", lit(sink.input))
        for sink in (accepted, quarantine)
    )
    combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return combined_df.select("sink", "reason", "person_id", "last_name", "city_code")


VALIDATE_DELIVERY_SQL = """
SELECT if(reason IS NULL, 'accepted', 'quarantine') AS sink, reason, person_id, last_name, city_code
FROM (SELECT *, CASE WHEN person_id IS NULL THEN 'missing_id'
                     WHEN age NOT IN (SELECT range::DOUBLE FROM range(121)) THEN 'bad_age'
                     WHEN city_code IS NOT NULL AND city_code NOT IN (SELECT city_code FROM cities)
                     THEN 'unknown_city' END AS reason
      FROM people_extra)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first active month.

    The only large shuffle collects each person's active months. That set stays small, with one entry per month.
    """
    retention = (
        TIMED_ACTIVITY.reduce(
            "person_id", months="collect_set(trunc(date(occurred_at), 'month'))"
        )
        .map(cohort="array_min(months)", active_in="explode(months)")
        .map(
            months_since="12 * (year(active_in) - year(cohort)) + month(active_in) - month(cohort)"
        )
        .reduce("cohort", "months_since", n_persons="count(*)")
        .map(share="n_persons / max(n_persons) OVER (PARTITION BY cohort)")
    )
    return run_flow(spark, data_dir, retention)


COHORT_RETENTION_SQL = """
WITH cohorts AS (SELECT person_id, date_trunc('month', min(occurred_at))::DATE AS cohort FROM activity GROUP BY 1),
     sizes AS (SELECT cohort, count(person_id) AS size FROM cohorts GROUP BY 1)
SELECT cohort, datediff('month', cohort, date_trunc('month', occurred_at))::INT AS months_since,
       count(DISTINCT person_id) AS n_persons, n_persons / any_value(size) AS share
FROM activity JOIN cohorts USING (person_id) JOIN sizes USING (cohort) WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""


def reach_from_daily_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches of active people per day and channel, and union them to estimate monthly and overall reach.

    Each HyperLogLog sketch takes at most 16 KB and has a standard error of 0.8%, regardless of the number of unions.
    """
    activity_with_day = TIMED_ACTIVITY.map(day="date(occurred_at)")
    sink = Sink(
        "sketches",
        "parquet",
        f"{output_dir or unique_folder_path(spark, 'reach')}/daily_sketches",
    )
    write_flows(
        spark,
        data_dir,
        (
            activity_with_day.reduce(
                "day", "channel", persons="hll_sketch_agg(person_id, 14)"
            ),
            sink,
        ),
    )
    reach = (
        Flow("sketches")
        .map(period="explode(array(date_format(day, 'yyyy-MM'), 'all'))")
        .reduce(
            "channel",
            "period",
            n_days="count(*)",
            approx_persons="hll_sketch_estimate(hll_union_agg(persons))",
        )
    )
    return reach.apply(
        {"sketches": read_sink(spark, sink, "day date, channel string, persons binary")}
    )


def predicted_amounts(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-05-01"
) -> DataFrame:
    """Regress amount on quantity per channel using orders received before ``cutoff``, then score the later orders."""
    columns = ("activity_id", "channel", "quantity", "amount")
    orders = ORDER_ACTIVITY.filter("channel IS NOT NULL AND quantity IS NOT NULL")
    training = orders.filter(
        f"received_at < TIMESTAMP_NTZ '{cutoff}' AND amount IS NOT NULL"
    ).distinct(*columns)
    coefficients = training.reduce(
        "channel",
        slope="CASE WHEN min(quantity) < max(quantity) THEN regr_slope(amount, quantity) END",
        intercept="CASE WHEN min(quantity) < max(quantity) THEN regr_intercept(amount, quantity) END",
    )
    holdout = orders.filter(f"received_at >= TIMESTAMP_NTZ '{cutoff}'").distinct(
        *columns
    )
    scored = holdout.join(Flow("model"), "channel", "left").derive(
        *columns, "slope", "intercept", predicted="intercept + slope * quantity"
    )
    # Materialize the model so Spark knows it can be broadcast, avoiding a shuffle on the low-cardinality channel key.
    model_df = materialize(run_flow(spark, data_dir, coefficients), "model")
    return scored.apply(
        {"activity": read_table(spark, data_dir, "activity"), "model": model_df}
    )


PREDICTED_AMOUNTS_SQL = """
WITH usable AS (SELECT DISTINCT * FROM activity WHERE kind = 'order' AND channel IS NOT NULL AND quantity IS NOT NULL),
     lines AS (SELECT channel, regr_slope(amount, quantity) AS slope, regr_intercept(amount, quantity) AS intercept
               FROM usable WHERE received_at < '2025-05-01' AND amount IS NOT NULL
               GROUP BY channel HAVING count(DISTINCT quantity) > 1)
SELECT activity_id, channel, quantity, amount, slope, intercept, intercept + slope * quantity AS predicted
FROM usable LEFT JOIN lines USING (channel) WHERE received_at >= '2025-05-01'
"""
