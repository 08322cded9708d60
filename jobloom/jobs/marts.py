"""Data mart jobs, each defined entirely by one JSON job spec in ``documents``.

Each function runs its spec on the tables in ``data_dir``, overwrites the output under ``output_dir`` and returns
it. ``python -m jobloom run DOCUMENT --set tables=... --set output=...`` is the CLI equivalent.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.tables import document, read_sink
from jobloom.plans.job import Job
from jobloom.plans.runner import run_job
from jobloom.workspace import unique_folder_path


def run_document(
    spark: SparkSession, job_json: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a single-sink job whose paths use ``${tables}`` and ``${output}`` placeholders, and return its output."""
    job = Job.from_json(job_json).with_paths(
        tables=data_dir, output=output_dir or unique_folder_path(spark, "mart")
    )
    (output,) = run_job(spark, job).outputs
    return read_sink(spark, output.sink)


def funnel_by_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute session counts by funnel stage (view, cart, order) and median session duration per month and tier."""
    return run_document(spark, document("funnel_by_tier"), data_dir, output_dir)


FUNNEL_BY_TIER_SQL = """
WITH marked AS (
    SELECT *, occurred_at - INTERVAL 30 MINUTES > lag(occurred_at) OVER timeline AS opens
    FROM (SELECT DISTINCT * FROM activity WHERE person_id IS NOT NULL AND occurred_at IS NOT NULL)
    WINDOW timeline AS (PARTITION BY person_id ORDER BY occurred_at, activity_id)),
sessions AS (
    SELECT person_id, min(occurred_at) AS started_at,
           (epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1e6 AS seconds,
           string_agg(if(kind IN ('view', 'cart', 'order'), kind[1], '-'), '' ORDER BY occurred_at, activity_id) AS path
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY person_id ORDER BY occurred_at) AS number FROM marked)
    GROUP BY person_id, number),
with_tier AS (
    SELECT s.*, tier FROM sessions s LEFT JOIN memberships m
      ON s.person_id = m.person_id AND valid_from <= started_at AND (valid_to IS NULL OR started_at < valid_to)
    QUALIFY row_number() OVER (PARTITION BY s.person_id, started_at ORDER BY valid_from DESC, membership_id DESC) = 1)
SELECT date_trunc('month', started_at)::DATE AS month, tier, count(*) AS n_sessions,
       count(*) FILTER (path LIKE '%v%') AS n_viewed, count(*) FILTER (path LIKE '%v%c%') AS n_carted,
       count(*) FILTER (path LIKE '%v%c%o%') AS n_ordered, median(seconds) AS median_seconds
FROM with_tier GROUP BY ALL
"""


def campaign_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each order with the buyer's campaign click count and last campaign click in the preceding week."""
    return run_document(spark, document("campaign_attribution"), data_dir, output_dir)


def monthly_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute opening, closing, peak and end-of-day running totals of orders and refunds per person and month."""
    return run_document(spark, document("monthly_statements"), data_dir, output_dir)


MONTHLY_STATEMENTS_SQL = """
SELECT person_id, date_trunc('month', occurred_at)::DATE AS month, count(*) AS n_entries,
       first(total - amount ORDER BY place)::DECIMAL(22,2) AS opening_total,
       last(total ORDER BY place) AS closing_total,
       max(total) AS peak_total, list(total ORDER BY place) FILTER (ends_day) AS day_totals
FROM (SELECT *, (sum(amount) OVER timeline)::DECIMAL(22,2) AS total, row_number() OVER timeline AS place,
             occurred_at::DATE IS DISTINCT FROM lead(occurred_at::DATE) OVER timeline AS ends_day
      FROM (SELECT DISTINCT * FROM activity WHERE kind IN ('order', 'refund'))
      WHERE person_id IS NOT NULL AND occurred_at IS NOT NULL AND amount IS NOT NULL
      WINDOW timeline AS (PARTITION BY person_id ORDER BY occurred_at, activity_id))
GROUP BY ALL
"""


def buyer_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores as quintiles from 1 to 5."""
    return run_document(spark, document("buyer_scores"), data_dir, output_dir)


BUYER_SCORES_SQL = """
SELECT person_id, (max(last_day) OVER () - last_day)::INT AS recency_days, n_orders, total_amount,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM (SELECT person_id, max(occurred_at)::DATE AS last_day, count(*) AS n_orders,
             sum(amount)::DECIMAL(22,2) AS total_amount
      FROM (SELECT DISTINCT * FROM activity WHERE kind = 'order')
      WHERE person_id IS NOT NULL AND occurred_at IS NOT NULL AND amount IS NOT NULL GROUP BY person_id)
"""


def person_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each person's email, city and balance, with numbered versions."""
    return run_document(spark, document("person_history"), data_dir, output_dir)


PERSON_HISTORY_SQL = """
WITH states AS (
    FROM (SELECT *, 0 AS delivery FROM people UNION ALL BY NAME SELECT *, 1 AS delivery FROM people_extra)
    WHERE person_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id, updated_at
        ORDER BY delivery DESC, balance DESC NULLS LAST, email DESC NULLS LAST, city_code DESC NULLS LAST) = 1),
changes AS (
    FROM states WINDOW timeline AS (PARTITION BY person_id ORDER BY updated_at)
    QUALIFY row_number() OVER timeline = 1 OR email IS DISTINCT FROM lag(email) OVER timeline
        OR city_code IS DISTINCT FROM lag(city_code) OVER timeline
        OR balance IS DISTINCT FROM lag(balance) OVER timeline)
SELECT person_id, row_number() OVER versions AS version_no, email, city_code, balance, updated_at AS valid_from,
       lead(updated_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY person_id ORDER BY updated_at)
"""


def sales_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each line item with its order date, brand, and customer and supplier nation and region.

    Line items are the preserved side of every outer join, so adaptive query execution (AQE) can split skewed
    partitions. Nation and region names are joined last, so that they are never shuffled.
    """
    return run_document(spark, document("sales_fact_table"), data_dir, output_dir)


SALES_FACT_TABLE_SQL = """
WITH places AS (SELECT n_nationkey, n_name, r_name FROM nation LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT l_orderkey, l_linenumber, o_orderdate::DATE AS order_date, c_mktsegment, c.n_name AS customer_nation,
       c.r_name AS customer_region, s.n_name AS supplier_nation, s.r_name AS supplier_region, p_brand, l_quantity,
       if(isfinite(l_extendedprice) AND isfinite(l_discount), l_extendedprice * (1 - l_discount), NULL) AS net_amount,
       (l_shipdate::DATE - order_date)::INT AS days_to_ship
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
     LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN part ON l_partkey = p_partkey
     LEFT JOIN places c ON c_nationkey = c.n_nationkey LEFT JOIN places s ON s_nationkey = s.n_nationkey
"""
