"""Equi-joins on a single join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from jobloom.errors import InvalidDocument
from jobloom.functions.sql_text import identifier
from jobloom.operators.spread import skew_join, skew_lookup_join

# Accepted join type aliases, lowercase and without underscores. A cross join with a join key is an inner join.
_JOIN_TYPES = {
    "inner": "inner",
    "cross": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "outer": "full",
    "full": "full",
    "fullouter": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}


def normalize_join_type(how: str) -> str:
    join_type = _JOIN_TYPES.get(how.lower().replace("_", ""))
    if join_type is None:
        raise InvalidDocument(
            f"unknown kind of join {how!r}; use one of {sorted(set(_JOIN_TYPES.values()))}"
        )
    return join_type


def equi_join(
    left: DataFrame, right: DataFrame, on: str, how: str, *, skewed: bool = False
) -> DataFrame:
    """Join two DataFrames on the key column ``on``. Null keys never match.

    The result has the join key, the other left columns and, except for semi and anti joins, the other right columns.

    Adaptive query execution (AQE) handles skew on either side of an inner join and on the preserved side of other
    joins. It cannot split the null-supplying side of an outer join, and because it detects skew by compressed size, it
    misses duplicate rows and high-fanout keys. ``skewed`` handles these cases at the cost of an extra scan of the keys.
    """
    join_type = normalize_join_type(how)
    # Build the standard join first so that an invalid key raises Spark's own error.
    joined = left.join(right, on, join_type)
    if left.isStreaming or right.isStreaming:
        return joined
    if join_type in ("semi", "anti"):
        right_keys = _distinct_keys(right, on)
        return (
            skew_lookup_join(left, right_keys, on, join_type)
            if skewed
            else left.join(right_keys, on, join_type)
        )
    return skew_join(left, right, [on], join_type) if skewed else joined


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key``, deduplicating hot keys before the shuffle.

    AQE splits the other side of the join only when both sides come directly from a shuffle. Grouping by a struct of
    the key forces Spark to reshuffle the deduplicated rows instead of reusing their partitioning for the join.
    """
    return (
        df.select(struct(col(identifier(key)).alias(key)).alias("_key"))
        .distinct()
        .select("_key.*")
    )
