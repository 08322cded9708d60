"""Helpers for tables partitioned by day, week or month, so each batch accesses only the relevant partitions."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from jobloom.storage import StoragePath

PERIOD = "period"


def truncate_to_period(timestamp: Column, granularity: str) -> Column:
    """Truncate ``timestamp`` to the start date of its ``day``, ``week`` or ``month``."""
    day = timestamp.cast("date")
    return day if granularity == "day" else trunc(day, granularity)


def partition(table_path: StoragePath, period: datetime.date) -> StoragePath:
    return table_path / f"{PERIOD}={period}"


def read_table(
    spark: SparkSession,
    table_path: StoragePath,
    schema: StructType,
    periods: Iterable[datetime.date] | None = None,
) -> DataFrame:
    """Read a table, treating a missing one as empty. If ``periods`` is given, list and read only those partitions."""
    paths = (
        [table_path]
        if periods is None
        else [partition(table_path, period) for period in set(periods)]
    )
    existing_paths = [path.as_pattern() for path in paths if path.exists()]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", str(table_path)) if existing_paths else reader
    ).parquet(*existing_paths)
