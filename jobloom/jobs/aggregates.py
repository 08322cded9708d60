"""Aggregation jobs. Spark runs a partial aggregation first, so a hot key shuffles only one row per task."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.casts import is_finite
from jobloom.jobs.tables import ACTIVITY, MEMBERSHIPS, ORDER_ACTIVITY, run_flow
from jobloom.plans.clauses import Lists, Percentiles
from jobloom.plans.flow import Flow

_ACTIVITY_WITH_DURATION = ACTIVITY.filter(is_finite("duration_s"))
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def amounts_per_person_and_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the sum, mean, min and max amount per person and kind. Null keys form their own groups."""
    summary = ACTIVITY.reduce(
        "person_id",
        "kind",
        n_rows="count(*)",
        n_amounts="count(amount)",
        total_amount="sum(amount)",
        mean_amount="try_divide(double(sum(amount)), count(amount))",
        min_amount="min(amount)",
        max_amount="max(amount)",
    )
    return run_flow(spark, data_dir, summary)


AMOUNTS_PER_PERSON_AND_KIND_SQL = """
SELECT person_id, kind, count(*) AS n_rows, count(amount) AS n_amounts, sum(amount)::DECIMAL(22,2) AS total_amount,
       avg(amount) AS mean_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM activity GROUP BY person_id, kind
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals for reconciling a copy of the activity table, even if the table is empty."""
    totals = ACTIVITY.reduce(
        n_rows="count(*)",
        n_with_person="count(person_id)",
        total_quantity="sum(quantity)",
        total_amount="sum(amount)",
        first_at="min(occurred_at)",
        last_at="max(occurred_at)",
    )
    return run_flow(spark, data_dir, totals)


CONTROL_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(person_id) AS n_with_person, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DECIMAL(22,2) AS total_amount, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM activity
"""


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net and gross revenue and weighted averages of complete line items per return flag and line status."""
    all_finite = " AND ".join(
        map(is_finite, ("l_quantity", "l_extendedprice", "l_discount", "l_tax"))
    )
    net_price = "l_extendedprice * (1 - l_discount)"
    valid_items = Flow("lineitem").filter(all_finite)
    revenue = valid_items.reduce(
        "l_returnflag",
        "l_linestatus",
        net_revenue=f"sum({net_price})",
        gross_revenue=f"sum({net_price} * (1 + l_tax))",
        weighted_discount="try_divide(sum(l_extendedprice * l_discount), sum(l_extendedprice))",
        net_per_unit=f"try_divide(sum({net_price}), sum(l_quantity))",
    )
    return run_flow(spark, data_dir, revenue)


REVENUE_BY_STATUS_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_extendedprice * (1 - l_discount)) AS net_revenue,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS gross_revenue,
       sum(l_extendedprice * l_discount) / nullif(sum(l_extendedprice), 0) AS weighted_discount,
       net_revenue / nullif(sum(l_quantity), 0) AS net_per_unit
FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
GROUP BY l_returnflag, l_linestatus
"""


def distinct_counts_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct values per channel. Spark shuffles by the values, not by the few channels."""
    counts = ACTIVITY.reduce(
        "channel",
        n_activities="count(DISTINCT activity_id)",
        n_persons="count(DISTINCT person_id)",
        n_urls="count(DISTINCT url)",
        n_person_days="count(DISTINCT person_id, date(occurred_at))",
        distinct_quantity_total="sum(DISTINCT quantity)",
    )
    return run_flow(spark, data_dir, counts)


DISTINCT_COUNTS_PER_CHANNEL_SQL = """
SELECT channel, count(DISTINCT activity_id) AS n_activities, count(DISTINCT person_id) AS n_persons,
       count(DISTINCT url) AS n_urls, count(DISTINCT person_id || '/' || occurred_at::DATE) AS n_person_days,
       sum(DISTINCT quantity)::BIGINT AS distinct_quantity_total
FROM activity GROUP BY channel
"""


def kinds_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot activity to one row per person, with a count for each main kind and one for all other kinds."""
    pivot = ACTIVITY.reduce(
        "person_id",
        n_view="count_if(kind = 'view')",
        n_cart="count_if(kind = 'cart')",
        n_order="count_if(kind = 'order')",
        n_refund="count_if(kind = 'refund')",
        n_other="count_if(kind IS NULL OR kind NOT IN ('view', 'cart', 'order', 'refund'))",
        order_amount="sum(amount) FILTER (WHERE kind = 'order')",
        refund_amount="sum(amount) FILTER (WHERE kind = 'refund')",
    )
    return run_flow(spark, data_dir, pivot)


KINDS_PER_PERSON_SQL = """
SELECT person_id, count(*) FILTER (WHERE kind = 'view') AS n_view, count(*) FILTER (WHERE kind = 'cart') AS n_cart,
       count(*) FILTER (WHERE kind = 'order') AS n_order, count(*) FILTER (WHERE kind = 'refund') AS n_refund,
       count(*) - n_view - n_cart - n_order - n_refund AS n_other,
       (sum(amount) FILTER (WHERE kind = 'order'))::DECIMAL(22,2) AS order_amount,
       (sum(amount) FILTER (WHERE kind = 'refund'))::DECIMAL(22,2) AS refund_amount
FROM activity GROUP BY person_id
"""


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance, skewness and kurtosis of amount per channel, and its correlation with quantity.

    Statistics that are undefined for a constant column are null in that case.
    """
    amount_varies = "min(amount) < max(amount)"
    quantity_varies = "min(quantity) < max(quantity)"
    # Spark's corr fails the job on a constant column, even inside a CASE branch that is not taken.
    correlation = "try_divide(covar_samp(quantity, amount), stddev_samp(quantity) * stddev_samp(amount))"
    statistics = ACTIVITY.filter("quantity IS NOT NULL AND amount IS NOT NULL").reduce(
        "channel",
        n="count(*)",
        amount_variance="var_samp(amount)",
        amount_deviation="stddev_samp(amount)",
        covariance="covar_samp(quantity, amount)",
        correlation=f"CASE WHEN {amount_varies} AND {quantity_varies} THEN {correlation} END",
        slope=f"CASE WHEN {quantity_varies} THEN regr_slope(amount, quantity) END",
        amount_skew=f"CASE WHEN {amount_varies} THEN skewness(amount) END",
        amount_excess_kurtosis=f"CASE WHEN {amount_varies} THEN kurtosis(amount) END",
    )
    return run_flow(spark, data_dir, statistics)


AMOUNT_STATISTICS_SQL = """
SELECT channel, count(*) AS n, var_samp(amount) AS amount_variance, stddev_samp(amount) AS amount_deviation,
       covar_samp(quantity, amount) AS covariance,
       if(count(DISTINCT amount) > 1 AND count(DISTINCT quantity) > 1, corr(quantity, amount), NULL) AS correlation,
       if(count(DISTINCT quantity) > 1, regr_slope(amount, quantity), NULL) AS slope,
       if(count(DISTINCT amount) > 1, avg(away ** 3) / avg(away ** 2) ** 1.5, NULL) AS amount_skew,
       if(count(DISTINCT amount) > 1, avg(away ** 4) / avg(away ** 2) ** 2 - 3, NULL) AS amount_excess_kurtosis
FROM (SELECT channel, quantity, amount, amount - avg(amount) OVER (PARTITION BY channel) AS away
      FROM activity WHERE quantity IS NOT NULL AND amount IS NOT NULL)
GROUP BY channel
"""


def exact_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, tail percentiles and mode of finite durations per kind."""
    statistics = Percentiles("duration_s", _PERCENTILES, count="n", mode="most_common")
    return run_flow(
        spark, data_dir, _ACTIVITY_WITH_DURATION.summarise(["kind"], statistics)
    )


EXACT_DURATIONS_SQL = """
SELECT kind, count(*) AS n, quantile_cont(duration_s, 0.5) AS p50, quantile_cont(duration_s, 0.9) AS p90,
       quantile_cont(duration_s, 0.99) AS p99, first(duration_s ORDER BY copies DESC, duration_s) AS most_common
FROM (SELECT kind, duration_s, count(*) OVER (PARTITION BY kind, duration_s) AS copies
      FROM activity WHERE isfinite(duration_s))
GROUP BY kind
"""


def estimated_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per city with a quantile sketch, to within 0.1% rank error."""
    quantiles = ", ".join(map(str, _PERCENTILES.values()))
    approx_percentiles = _ACTIVITY_WITH_DURATION.reduce(
        "city_code",
        n="count(*)",
        found=f"percentile_approx(duration_s, array({quantiles}), 5000)",
    )
    columns = {name: f"found[{index}]" for index, name in enumerate(_PERCENTILES)}
    return run_flow(
        spark, data_dir, approx_percentiles.derive("city_code", "n", **columns)
    )


def estimated_reach_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people and URLs per kind with HyperLogLog sketches (1.6% standard error)."""
    reach = ACTIVITY.reduce(
        "kind",
        n_rows="count(*)",
        approx_persons="hll_sketch_estimate(hll_sketch_agg(person_id, 12))",
        # The sketch ignores empty strings, so add one to count them as a distinct value.
        approx_urls="hll_sketch_estimate(hll_sketch_agg(url, 12)) + int(bool_or(url <=> ''))",
    )
    return run_flow(spark, data_dir, reach)


def tier_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each person's tiers as an array ordered by start time, a sorted set and a delimited string."""
    with_person_id = MEMBERSHIPS.filter("person_id IS NOT NULL")
    histories = with_person_id.summarise(
        ["person_id"], Lists(("valid_from", "membership_id"), {"tier_history": "tier"})
    )
    columns = {
        "tier_set": "sort_array(array_distinct(tier_history))",
        "tier_path": "array_join(tier_history, '>')",
    }
    return run_flow(spark, data_dir, histories.map(**columns))


TIER_HISTORIES_SQL = """
SELECT *, list_sort(list_distinct(tier_history)) AS tier_set,
       coalesce(array_to_string(tier_history, '>'), '') AS tier_path
FROM (SELECT person_id,
             coalesce(list(tier ORDER BY valid_from NULLS FIRST, membership_id) FILTER (WHERE tier IS NOT NULL), [])
                 AS tier_history
      FROM memberships WHERE person_id IS NOT NULL GROUP BY person_id)
"""


def person_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first and last kind, highest-amount activity, and boolean and bitwise aggregates."""
    summary = ACTIVITY.reduce(
        "person_id",
        first_kind="min_by(kind, struct(received_at, activity_id))",
        last_kind="max_by(kind, struct(received_at, activity_id))",
        top_activity_id="max_by(activity_id, struct(amount, activity_id)) FILTER (WHERE amount IS NOT NULL)",
        any_refund="bool_or(kind = 'refund')",
        all_web="bool_and(channel = 'web')",
        flags_seen="bit_or(flags)",
    )
    return run_flow(spark, data_dir, summary)


PERSON_HIGHLIGHTS_SQL = """
SELECT person_id, first(kind ORDER BY received_at, activity_id) AS first_kind,
       last(kind ORDER BY received_at, activity_id) AS last_kind,
       last(activity_id ORDER BY amount, activity_id) FILTER (WHERE amount IS NOT NULL) AS top_activity_id,
       bool_or(kind = 'refund') AS any_refund, bool_and(channel = 'web') AS all_web, bit_or(flags) AS flags_seen
FROM activity GROUP BY person_id
"""


def heavy_buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person and month with at least two orders and a total amount above 200."""
    heavy_buyers = (
        ORDER_ACTIVITY.filter("person_id IS NOT NULL AND occurred_at IS NOT NULL")
        .map(month="trunc(date(occurred_at), 'month')")
        .reduce("person_id", "month", n_orders="count(*)", total_amount="sum(amount)")
        .filter("n_orders >= 2 AND total_amount > 200")
    )
    return run_flow(spark, data_dir, heavy_buyers)


HEAVY_BUYERS_PER_MONTH_SQL = """
SELECT person_id, date_trunc('month', occurred_at)::DATE AS month, count(*) AS n_orders,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM activity WHERE kind = 'order' AND person_id IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL HAVING n_orders >= 2 AND total_amount > 200
"""
