"""Window jobs: rankings, lag/lead, running totals, time windows and top-N queries.

The activity log contains duplicate rows. Jobs that must count each activity once deduplicate before sorting.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.times import microseconds_between
from jobloom.jobs.tables import ACTIVITY, ORDER_ACTIVITY, TIMED_ACTIVITY, run_flow
from jobloom.operators.window_functions import WindowFunction
from jobloom.plans.clauses import Sessions
from jobloom.plans.flow import Flow

SESSION_GAP = timedelta(minutes=30)

_EVENT_TIME_ORDER = ("occurred_at", "activity_id")
_DISTINCT_TIMED_ACTIVITY_SQL = "(SELECT DISTINCT * FROM activity WHERE person_id IS NOT NULL AND occurred_at IS NOT NULL)"
_PRICED_ORDERS = ORDER_ACTIVITY.filter("amount IS NOT NULL").distinct(
    "activity_id", "person_id", "amount"
)


def _apply_person_window(*columns: str, **functions: WindowFunction) -> Flow:
    activity = TIMED_ACTIVITY.select(
        "activity_id", "person_id", "occurred_at", *columns
    )
    return activity.window(["person_id"], _EVENT_TIME_ORDER, distinct=True, **functions)


def amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each person's activities by descending amount, using all the standard ranking functions."""
    priced_activity = ACTIVITY.filter("person_id IS NOT NULL AND amount IS NOT NULL")
    ranked = priced_activity.select("activity_id", "person_id", "amount").window(
        ["person_id"],
        ["-amount", "activity_id"],
        distinct=True,
        position=WindowFunction("row_number"),
        place=WindowFunction("rank"),
        dense_place=WindowFunction("dense_rank"),
        relative_place=WindowFunction("percent_rank"),
        share_at_or_above=WindowFunction("cume_dist"),
        quartile=WindowFunction("ntile", n=4),
    )
    return run_flow(spark, data_dir, ranked)


AMOUNT_RANKS_SQL = """
SELECT activity_id, person_id, amount, row_number() OVER by_row AS position, rank() OVER by_amount AS place,
       dense_rank() OVER by_amount AS dense_place, percent_rank() OVER by_amount AS relative_place,
       cume_dist() OVER by_amount AS share_at_or_above, (ntile(4) OVER by_row)::INT AS quartile
FROM (SELECT DISTINCT * FROM activity WHERE person_id IS NOT NULL AND amount IS NOT NULL)
WINDOW by_row AS (PARTITION BY person_id ORDER BY amount DESC, activity_id),
       by_amount AS (PARTITION BY person_id ORDER BY amount DESC)
"""


def buyer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by descending order total and add a running total. Ties get the same rank and running total."""
    orders = ORDER_ACTIVITY.filter("person_id IS NOT NULL AND amount IS NOT NULL")
    ranked = orders.reduce("person_id", total_amount="sum(amount)").window(
        [],
        ["-total_amount", "person_id"],
        place=WindowFunction("rank"),
        cumulative_amount=WindowFunction("sum", "total_amount", through="ties"),
    )
    return run_flow(spark, data_dir, ranked)


BUYER_RANKING_SQL = """
SELECT person_id, sum(amount)::DECIMAL(22,2) AS total_amount, rank() OVER down AS place,
       (sum(sum(amount)) OVER down)::DECIMAL(32,2) AS cumulative_amount
FROM activity WHERE kind = 'order' AND person_id IS NOT NULL AND amount IS NOT NULL
GROUP BY person_id WINDOW down AS (ORDER BY sum(amount) DESC)
"""


def neighbouring_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each activity, return the person's previous, next, first, second and last activity kinds.

    ``gap_micros`` is the time since the person's previous activity.
    """
    windowed = _apply_person_window(
        "kind",
        previous_kind=WindowFunction("lag", "kind"),
        next_kind=WindowFunction("lead", "kind"),
        previous_at=WindowFunction("lag", "occurred_at"),
        first_kind=WindowFunction("first_value", "kind"),
        second_kind=WindowFunction("nth_value", "kind", n=2),
        final_kind=WindowFunction("last_value", "kind"),
    ).map(gap_micros=microseconds_between("previous_at", "occurred_at"))
    output_columns = (
        "previous_kind",
        "next_kind",
        "gap_micros",
        "first_kind",
        "second_kind",
        "final_kind",
    )
    return run_flow(
        spark, data_dir, windowed.select("activity_id", "person_id", *output_columns)
    )


NEIGHBOURING_ACTIVITY_SQL = f"""
SELECT activity_id, person_id, lag(kind) OVER whole AS previous_kind, lead(kind) OVER whole AS next_kind,
       epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER whole) AS gap_micros,
       first_value(kind) OVER whole AS first_kind, nth_value(kind, 2) OVER whole AS second_kind,
       last_value(kind) OVER whole AS final_kind
FROM {_DISTINCT_TIMED_ACTIVITY_SQL}
WINDOW whole AS (PARTITION BY person_id ORDER BY occurred_at, activity_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def running_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's running total, plus the mean quantity and maximum amount over a rolling 3-row window."""
    functions = {
        "running_amount": WindowFunction("sum", "amount"),
        "moving_quantity": WindowFunction("avg", "quantity", last_rows=3),
        "moving_max_amount": WindowFunction("max", "amount", last_rows=3),
    }
    windowed = _apply_person_window("quantity", "amount", **functions)
    return run_flow(
        spark, data_dir, windowed.select("activity_id", "person_id", *functions)
    )


RUNNING_AMOUNTS_SQL = f"""
SELECT activity_id, person_id, (sum(amount) OVER timeline)::DECIMAL(22,2) AS running_amount,
       avg(quantity) OVER (timeline ROWS 2 PRECEDING) AS moving_quantity,
       max(amount) OVER (timeline ROWS 2 PRECEDING) AS moving_max_amount
FROM {_DISTINCT_TIMED_ACTIVITY_SQL} WINDOW timeline AS (PARTITION BY person_id ORDER BY occurred_at, activity_id)
"""


def last_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each activity, compute the person's trailing 24-hour count and total amount, and their cumulative count."""
    functions = {
        "n_last_day": WindowFunction("count", last_seconds=24 * 3600),
        "amount_last_day": WindowFunction("sum", "amount", last_seconds=24 * 3600),
        "n_so_far": WindowFunction("count", through="ties"),
    }
    windowed = _apply_person_window("amount", **functions)
    return run_flow(
        spark,
        data_dir,
        windowed.select("activity_id", "person_id", "occurred_at", *functions),
    )


LAST_DAY_ACTIVITY_SQL = f"""
SELECT activity_id, person_id, occurred_at, count(*) OVER (timeline RANGE INTERVAL 24 HOURS PRECEDING) AS n_last_day,
       (sum(amount) OVER (timeline RANGE INTERVAL 24 HOURS PRECEDING))::DECIMAL(22,2) AS amount_last_day,
       count(*) OVER timeline AS n_so_far
FROM {_DISTINCT_TIMED_ACTIVITY_SQL} WINDOW timeline AS (PARTITION BY person_id ORDER BY occurred_at)
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount per activity kind in one-hour tumbling windows."""
    hourly = (
        ACTIVITY.map(hour="window(occurred_at, '1 hour')")
        .reduce("hour", "kind", n_rows="count(*)", total_amount="sum(amount)")
        .map(window_start="hour.start", window_end="hour.end")
    )
    return run_flow(
        spark,
        data_dir,
        hourly.select("window_start", "window_end", "kind", "n_rows", "total_amount"),
    )


HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', occurred_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, kind,
       count(*) AS n_rows, sum(amount)::DECIMAL(22,2) AS total_amount
FROM activity WHERE occurred_at IS NOT NULL GROUP BY window_start, kind
"""


def sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct people per channel in one-hour windows that slide every 15 minutes."""
    window_counts = (
        ACTIVITY.map(
            hour="window(occurred_at, '1 hour', '15 minutes')",
            window_start="hour.start",
        )
        .reduce(
            "window_start",
            "channel",
            n_rows="count(*)",
            n_persons="count(DISTINCT person_id)",
        )
        .map(window_end="window_start + INTERVAL 1 HOUR")
    )
    return run_flow(
        spark,
        data_dir,
        window_counts.select(
            "window_start", "window_end", "channel", "n_rows", "n_persons"
        ),
    )


SLIDING_LOAD_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, channel, count(*) AS n_rows,
       count(DISTINCT person_id) AS n_persons
FROM (SELECT time_bucket(INTERVAL 15 MINUTES, occurred_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
      FROM activity WHERE occurred_at IS NOT NULL)
GROUP BY window_start, channel
"""


def person_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each person's activity, splitting on gaps longer than 30 minutes. Duplicate rows are counted."""
    sessions = Sessions(
        "occurred_at", SESSION_GAP.seconds, {"n_rows": "1", "total_amount": "amount"}
    )
    return run_flow(spark, data_dir, TIMED_ACTIVITY.summarise(["person_id"], sessions))


PERSON_SESSIONS_SQL = """
SELECT person_id, min(occurred_at) AS session_start, max(occurred_at) + INTERVAL 30 MINUTES AS session_end,
       count(*) AS n_rows, sum(amount)::DECIMAL(22,2) AS total_amount
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY person_id ORDER BY occurred_at) AS number
      FROM (SELECT person_id, occurred_at, amount,
                   occurred_at - INTERVAL 30 MINUTES > lag(occurred_at) OVER timeline AS opens
            FROM activity WHERE person_id IS NOT NULL AND occurred_at IS NOT NULL
            WINDOW timeline AS (PARTITION BY person_id ORDER BY occurred_at)))
GROUP BY person_id, number
"""


def largest_orders_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's top three orders by amount, breaking ties by lowest ``activity_id``."""
    top_orders = _PRICED_ORDERS.filter("person_id IS NOT NULL").top(
        3, "amount DESC, activity_id", per=["person_id"]
    )
    return run_flow(
        spark,
        data_dir,
        top_orders.select("person_id", "position", "activity_id", "amount"),
    )


LARGEST_ORDERS_PER_PERSON_SQL = """
SELECT person_id, (row_number() OVER (PARTITION BY person_id ORDER BY amount DESC, activity_id))::INT AS position,
       activity_id, amount
FROM (SELECT DISTINCT * FROM activity WHERE kind = 'order' AND person_id IS NOT NULL AND amount IS NOT NULL)
QUALIFY position <= 3
"""


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall top 100 orders by amount, breaking ties by lowest ``activity_id``."""
    top_orders = _PRICED_ORDERS.top(100, "amount DESC, activity_id")
    return run_flow(
        spark,
        data_dir,
        top_orders.select("position", "activity_id", "person_id", "amount"),
    )


LARGEST_ORDERS_SQL = """
SELECT (row_number() OVER (ORDER BY amount DESC, activity_id))::INT AS position, activity_id, person_id, amount
FROM (SELECT DISTINCT * FROM activity WHERE kind = 'order' AND amount IS NOT NULL) QUALIFY position <= 100
"""
