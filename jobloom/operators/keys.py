"""Utilities for key columns and helper columns, shared across operators."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import AtomicType, VariantType

from jobloom.functions.sql_text import identifier


def helper_prefix(*name_lists: Iterable[str]) -> str:
    """Return more underscores than any given name starts with, so helper columns cannot collide with user columns."""
    return "_" * (
        1
        + max(
            (
                len(name) - len(name.lstrip("_"))
                for names in name_lists
                for name in names
            ),
            default=0,
        )
    )


def all_not_null(names: Iterable[str]) -> Column:
    return _all_of(col(identifier(name)).isNotNull() for name in names)


def row_hash(rows: DataFrame) -> Column:
    """Hash each row's atomic columns, so rows with the same key can be distributed across partitions."""
    atomic_fields = (
        field for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    names = [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]
    lowercase_names = [name.lower() for name in rows.columns]
    return xxhash64(
        lit(0),
        *(
            identifier(name)
            for name in names
            if lowercase_names.count(name.lower()) == 1
        ),
    )


def salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries but differs for duplicate rows in different partitions."""
    return xxhash64(spark_partition_id(), row_hash(rows))


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table on ``keys`` using null-safe equality."""
    prefix = helper_prefix(rows.columns, table.columns)
    key_aliases = {key: f"{prefix}wanted_{index}" for index, key in enumerate(keys)}
    join_condition = _all_of(
        col(identifier(key)).eqNullSafe(col(alias))
        for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))
