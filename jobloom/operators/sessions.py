"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

START, END = "session_start", "session_end"


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with its keys, first timestamp, last timestamp plus ``gap``, and ``sums``.

    Rows exactly ``gap`` apart belong to the same session. Rows with a null timestamp are dropped.
    """
    return merge_sessions(build_partial_sessions(df, keys, time_col, gap, sums), keys)


def build_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate rows into one partial session per key and tumbling window of length ``gap``.

    Rows in the same window always share a session. Aggregation starts before the shuffle, and the output per key is
    bounded by the time span regardless of row count: 17,520 partial sessions a year for a 30-minute gap.
    """
    tumbling_window = window(
        time_col, f"{gap // timedelta(microseconds=1)} microseconds"
    ).alias("_stretch")
    totals = (F.sum(value).alias(name) for name, value in sums.items())
    partial_sessions = df.groupBy(*keys, tumbling_window).agg(
        F.min(time_col).alias(START), (F.max(time_col) + lit(gap)).alias(END), *totals
    )
    return partial_sessions.drop("_stretch")


def merge_sessions(partial_sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent or overlapping sessions, partial or complete, summing all other columns."""
    window_spec = Window.partitionBy(*keys).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = partial_sessions.withColumn(
        "_opens", col(START) > max_previous_end
    )
    with_session_id = with_start_flag.withColumn(
        "_session", count_if("_opens").over(window_spec)
    )
    measures = (
        field
        for field in partial_sessions.schema
        if field.name not in (*keys, START, END)
    )
    totals = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    sessions = with_session_id.groupBy(*keys, "_session").agg(
        F.min(START).alias(START), F.max(END).alias(END), *totals
    )
    return sessions.drop("_session")
