"""Jobs that derive columns with row-level scalar expressions. Malformed values never fail a job."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions import casts
from jobloom.functions.sql_text import literals, matches_fully
from jobloom.functions.times import get_supported_timezones
from jobloom.jobs.tables import (
    ACTIVITY,
    CITIES,
    PEOPLE,
    PEOPLE_EXTRA,
    PROFILES,
    run_flow,
)

_EMAIL_PATTERN = r"[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sort, display and search variants of trimmed names, and the edit distance between first and last name."""
    variants = PEOPLE.map(given="trim(first_name)", family="trim(last_name)").derive(
        "person_id",
        sort_name="concat_ws(', ', family, given)",
        initials="upper(left(given, 1) || left(family, 1))",
        slug="replace(lower(family), ' ', '-')",
        short_code="lpad(family, 8, '*')",
        name_length="length(family)",
        name_distance="levenshtein(given, family)",
    )
    return run_flow(spark, data_dir, variants)


# DuckDB converts case per character and computes edit distance in bytes, so special Unicode case mappings are
# applied explicitly and each name's characters are translated to single-byte characters.
NAME_VARIANTS_SQL = r"""
SELECT person_id, concat_ws(', ', surname, given) AS sort_name,
       upper(replace(given[:1] || surname[:1], 'ß', 'SS')) AS initials,
       replace(lower(regexp_replace(replace(surname, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
               ' ', '-') AS slug,
       lpad(surname, 8, '*') AS short_code, length(surname)::INT AS name_length,
       levenshtein(translate(given, letters, bytes), translate(surname, letters, bytes))::INT AS name_distance
FROM (SELECT person_id, trim(first_name, ' ') AS given, trim(last_name, ' ') AS surname,
             array_to_string(list_distinct(string_split(given || surname, '')), '') AS letters,
             array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
      FROM people)
"""


def email_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each email's format, extract its domain, flag test addresses and mask digits."""
    checks = PEOPLE.derive(
        "person_id",
        well_formed=matches_fully("email", _EMAIL_PATTERN),
        domain="CASE WHEN well_formed THEN regexp_extract(email, '@(.+)') END",
        n_labels="array_size(split(domain, '[.]'))",
        is_test=r"email RLIKE r'(?i)\.test\z'",
        masked="regexp_replace(email, '[0-9]+', '#')",
    )
    return run_flow(spark, data_dir, checks)


EMAIL_CHECKS_SQL = r"""
SELECT person_id, regexp_full_match(email, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS well_formed,
       CASE WHEN well_formed THEN split_part(email, '@', 2) END AS domain,
       len(string_split(domain, '.'))::INT AS n_labels, regexp_matches(email, '\.[tT][eE][sS][tT]$') AS is_test,
       regexp_replace(email, '[0-9]+', '#', 'g') AS masked
FROM people
"""


def review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive review flags for each person record using three-valued logic, where null means unknown, not false."""
    flags = PEOPLE.derive(
        "person_id",
        working_age="age BETWEEN 18 AND 64",
        active_debtor="active AND balance < 0",
        needs_review="NOT active OR age > 120",
        plausible_age="age NOT IN (-1, 0, 999)",
        self_referred="referrer_id <=> person_id",
        no_email="email IS NULL",
    )
    return run_flow(spark, data_dir, flags)


REVIEW_FLAGS_SQL = """
SELECT person_id, age >= 18 AND age <= 64 AS working_age, active AND balance < 0 AS active_debtor,
       NOT active OR age > 120 AS needs_review, age NOT IN (-1, 0, 999) AS plausible_age,
       coalesce(referrer_id = person_id, false) AS self_referred, email IS NULL AS no_email
FROM people
"""


def imputed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add age groups to the manually maintained ``people_extra`` and impute missing names, balances and states."""
    imputed = PEOPLE_EXTRA.derive(
        "person_id",
        clean_age="CASE WHEN age BETWEEN 0 AND 120 THEN age END",
        age_group="""CASE WHEN clean_age IS NULL THEN 'unknown' WHEN clean_age < 18 THEN 'minor'
                          WHEN clean_age < 65 THEN 'adult' ELSE 'senior' END""",
        label="coalesce(nullif(last_name, ''), nullif(first_name, ''), nullif(email, ''), 'anonymous')",
        balance_or_zero="nvl(balance, 0)",
        state="if(active, 'active', 'inactive')",
    )
    return run_flow(spark, data_dir, imputed)


IMPUTED_DELIVERY_SQL = """
SELECT person_id, CASE WHEN NOT isnan(age) AND age BETWEEN 0 AND 120 THEN age END AS clean_age,
       CASE WHEN clean_age >= 65 THEN 'senior' WHEN clean_age >= 18 THEN 'adult'
            WHEN clean_age >= 0 THEN 'minor' ELSE 'unknown' END AS age_group,
       coalesce(nullif(last_name, ''), nullif(first_name, ''), nullif(email, ''), 'anonymous') AS label,
       coalesce(balance, 0)::DECIMAL(12,2) AS balance_or_zero, if(active, 'active', 'inactive') AS state
FROM people_extra
"""


def price_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit prices, rounded amounts, packs of six and scaled values. Undefined results are null."""
    derived = ACTIVITY.derive(
        "activity_id",
        unit_price="try_divide(double(amount), quantity)",
        rounded_amount="bigint(round(amount))",
        floor_amount="bigint(floor(amount))",
        charge="if(abs(amount) < 5, 5, abs(amount))",
        full_packs="quantity DIV 6",
        loose_units="quantity % 6",
        half_quantity="quantity / 2",
        root_quantity="CASE WHEN quantity >= 0 THEN sqrt(quantity) END",
        log_amount="ln(amount)",
    )
    return run_flow(spark, data_dir, derived)


PRICE_ARITHMETIC_SQL = """
SELECT activity_id, amount::DOUBLE / nullif(quantity, 0) AS unit_price, round(amount)::BIGINT AS rounded_amount,
       floor(amount)::BIGINT AS floor_amount,
       CASE WHEN amount IS NOT NULL THEN greatest(abs(amount), 5)::DECIMAL(12,2) END AS charge,
       trunc(quantity / 6)::BIGINT AS full_packs, quantity % 6 AS loose_units, quantity / 2 AS half_quantity,
       CASE WHEN quantity >= 0 THEN sqrt(quantity) END AS root_quantity,
       CASE WHEN amount > 0 THEN ln(amount) END AS log_amount
FROM activity
"""


def typed_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a free-text field as an integer, a decimal, a date and a boolean, returning null where parsing fails."""
    parsed = PROFILES.map(entry="trim(custom_field)").derive(
        "person_id",
        as_int=casts.parse_integer("entry"),
        as_decimal=casts.parse_decimal("entry", 12, 2),
        as_date=casts.parse_iso_date("entry"),
        as_boolean=casts.parse_boolean("entry"),
        truncated="bigint(as_decimal)",
        as_text="string(as_decimal)",
    )
    return run_flow(spark, data_dir, parsed)


TYPED_CUSTOM_FIELDS_SQL = r"""
SELECT person_id, CASE WHEN entry SIMILAR TO '[+-]?[0-9]+' THEN try_cast(entry AS INT) END AS as_int,
       CASE WHEN entry SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
            THEN try_cast(try_cast(entry AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS as_decimal,
       CASE WHEN entry SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND entry >= '0001'
            THEN try_cast(entry AS DATE) END AS as_date,
       CASE WHEN lower(entry) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(entry) IN ('f', 'false', 'n', 'no', '0') THEN false END AS as_boolean,
       trunc(as_decimal)::BIGINT AS truncated, as_decimal::VARCHAR AS as_text
FROM (SELECT person_id, trim(custom_field, ' ') AS entry FROM profiles)
"""


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each activity's calendar fields, arrival delay in days and local time in its city's time zone."""
    timezones = CITIES.filter(
        f"time_zone IN {literals(get_supported_timezones(spark))}"
    ).select("city_code", "time_zone")
    derived = ACTIVITY.join(timezones, "city_code", "left").derive(
        "activity_id",
        day="date(occurred_at)",
        week_start="trunc(day, 'week')",
        weekday="dayofweek(day)",
        month_label="date_format(day, 'yyyy-MM')",
        renewal_day="add_months(day, 1)",
        days_late="datediff(received_at, day)",
        local_time="convert_timezone('UTC', time_zone, occurred_at)",
    )
    return run_flow(spark, data_dir, derived)


CALENDAR_FIELDS_SQL = """
SELECT activity_id, occurred_at::DATE AS day, date_trunc('week', occurred_at)::DATE AS week_start,
       (dayofweek(occurred_at) + 1)::INT AS weekday, strftime(occurred_at, '%Y-%m') AS month_label,
       (occurred_at + INTERVAL 1 MONTH)::DATE AS renewal_day, (received_at::DATE - occurred_at::DATE)::INT AS days_late,
       timezone(time_zone, timezone('UTC', occurred_at)) AS local_time
FROM activity LEFT JOIN (SELECT * FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
     USING (city_code)
"""


def fingerprints_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and deterministically bucket each URL, encode the kind, and apply bitwise operations to the low flag byte."""
    derived = ACTIVITY.map(low_bits="flags & 255").derive(
        "activity_id",
        url_md5="md5(url)",
        url_sha256="sha2(url, 256)",
        kind_base64=r"replace(base64(kind), '\r\n')",
        kind_hex="hex(kind)",
        url_bucket="CASE WHEN url IS NOT NULL THEN int(pmod(xxhash64(url), 64)) END",
        has_bit_4="(low_bits & 4) <> 0",
        n_bits="bit_count(low_bits)",
        mixed_flags="shiftleft(low_bits, 1) ^ 5",
    )
    return run_flow(spark, data_dir, derived)
