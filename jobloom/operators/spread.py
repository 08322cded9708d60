"""Equi-joins that handle data skew by salting hot keys.

Each hot key gets a two-dimensional salt grid. A left row is assigned to one grid row and a right row to one grid
column, and each is replicated across those cells, so every pair is joined in exactly one cell. If a key is hot on
only one side, its grid is one-dimensional: that side is salted, and the few rows on the other side are replicated.

Hot keys are detected by sampling. This only affects load balancing: the result is exact whichever keys are detected.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    when,
)

from jobloom.estimates import fits_broadcast, task_rows
from jobloom.functions.sql_text import identifier
from jobloom.operators.keys import all_not_null, helper_prefix, look_up, salt
from jobloom.session import join_fanout_threshold, max_skew_splits
from jobloom.workspace import collect_and_broadcast

_log = logging.getLogger(__name__)

_MIN_SAMPLES = 8
# Cells are hash-partitioned, so keep them small enough for several to share a task.
_CELLS_PER_TASK = 4


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware equivalent of ``left.join(right, keys, how)`` for inner, left, right and full joins.

    Unless one side is a small lookup table, the join keys of both sides are scanned eagerly. Filter rows and select
    columns first, because Spark cannot push later filters or column pruning past the salt.
    """
    if (
        how in ("inner", "left")
        and fits_broadcast(right)
        and not _has_high_fanout(right, keys)
    ):
        return left.join(broadcast(right), list(keys), how)
    if (
        how in ("inner", "right")
        and fits_broadcast(left)
        and not _has_high_fanout(left, keys)
    ):
        return broadcast(left).join(right, list(keys), how)
    skew_threshold = task_rows(left, right)
    prefix = helper_prefix(left.columns, right.columns)
    # Sample enough rows to detect the smallest key whose join output would fill a task.
    grids_df = _plan_salt_grids(
        left,
        right,
        keys,
        prefix,
        skew_threshold,
        _MIN_SAMPLES / (2 * math.isqrt(skew_threshold)),
    )
    return _join_on_salt_grids(left, right, keys, how, prefix, grids_df)


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti :func:`skew_join` against a lookup table with unique keys.

    The join cannot fan out, so a small sample of ``df`` alone is enough to detect hot keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, keys, how)
    skew_threshold = task_rows(df)
    prefix = helper_prefix(df.columns, lookup_df.columns)
    grids_df = _plan_salt_grids(
        df,
        lookup_df.limit(0),
        keys,
        prefix,
        skew_threshold,
        _MIN_SAMPLES**2 / skew_threshold,
    )
    return _join_on_salt_grids(df, lookup_df, keys, how, prefix, grids_df)


def _has_high_fanout(lookup_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key in a small table has enough rows to overload a task, even in a broadcast join."""
    counts_df = (
        lookup_df.filter(all_not_null(keys))
        .groupBy(struct(*map(identifier, keys)).alias("key"))
        .count()
    )
    return not counts_df.filter(
        col("count") > join_fanout_threshold(lookup_df.sparkSession)
    ).isEmpty()


def _plan_salt_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefix: str,
    skew_threshold: int,
    sample_fraction: float,
) -> DataFrame | None:
    """Return the hottest keys with their salt grid dimensions, or None if there are no hot keys.

    A grid's cell count scales with the key's estimated work, and its shape with the ratio of left to right rows.
    """
    sample_fraction = min(1.0, sample_fraction)
    max_splits = max_skew_splits(left.sparkSession)
    quoted_keys = [identifier(key) for key in keys]
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    keys_df = (
        left.selectExpr(*quoted_keys, "true")
        .union(right.selectExpr(*quoted_keys, "false"))
        .toDF(*key_aliases, "is_left")
    )
    counts_df = (
        keys_df.sample(sample_fraction, seed=1)
        .groupBy(key_aliases)
        .agg(
            count("*").alias("samples"),
            (count_if("is_left") / sample_fraction).alias("n_left"),
            (count_if(~col("is_left")) / sample_fraction).alias("n_right"),
        )
    )
    grids_df = counts_df.filter(f"samples >= {_MIN_SAMPLES}").selectExpr(
        *key_aliases,
        "n_left + n_right + n_left * n_right AS work",
        f"least(ceil({_CELLS_PER_TASK} * work / {skew_threshold}), {max_splits}) AS cells",
        "if(n_right = 0, cells, least(cells, greatest(1, ceil(sqrt(cells * n_left / n_right))))) AS height",
        "ceil(cells / height) AS width",
    )
    ranked_df = (
        grids_df.filter(f"work > {skew_threshold}")
        .orderBy(desc("work"))
        .select(*key_aliases, "height", "width")
    )
    hot_keys_df, n_hot_keys = collect_and_broadcast(
        ranked_df.toDF(*keys, f"{prefix}height", f"{prefix}width"), max_splits
    )
    if n_hot_keys == max_splits:
        _log.warning(
            "only the %d heaviest keys of a join are split; more shuffle partitions allow more",
            max_splits,
        )
    return hot_keys_df if n_hot_keys else None


def _join_on_salt_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    prefix: str,
    grids_df: DataFrame | None,
) -> DataFrame:
    if grids_df is None:
        return left.join(right, list(keys), how)
    salt_col, height_col, width_col, cells_col, cell_col = (
        f"{prefix}{suffix}" for suffix in ("line", "height", "width", "cells", "cell")
    )
    left_is_copy = f"{prefix}left_is_copy"
    right_is_copy = f"{prefix}right_is_copy"

    def replicate_to_cells(df: DataFrame, cells_sql: str, is_copy: str) -> DataFrame:
        """Replicate each row to its grid cells. Null keys never match, so those rows are salted but not replicated."""
        null_key_cells = expr(f"array(pmod({salt_col}, {height_col} * {width_col}))")
        target_cells = when(col(height_col).isNull(), array(lit(0))).when(
            all_not_null(keys), expr(cells_sql)
        )
        salted_df = look_up(
            df.withColumn(salt_col, salt(df)), grids_df, keys
        ).withColumn(cells_col, target_cells.otherwise(null_key_cells))
        replicated_df = salted_df.selectExpr(
            "*",
            f"size({cells_col}) > 1 AS {is_copy}",
            f"explode_outer({cells_col}) AS {cell_col}",
        )
        return replicated_df.drop(salt_col, height_col, width_col, cells_col)

    # Cells are numbered in row-major order.
    row_start = f"pmod({salt_col}, {height_col}) * {width_col}"
    left = replicate_to_cells(
        left, f"sequence({row_start}, {row_start} + {width_col} - 1)", left_is_copy
    )
    right = replicate_to_cells(
        right,
        f"sequence(pmod({salt_col}, {width_col}), {height_col} * {width_col} - 1, {width_col})",
        right_is_copy,
    )
    # Force a sort-merge join: Spark's size estimates ignore replication, and a broadcast would not shuffle the cells.
    joined_df = left.join(right.hint("merge"), [*keys, cell_col], how)
    if how not in ("semi", "anti"):
        # Rows are replicated only if the other side has their key, so a copy with no match in its own cell is not a
        # true unmatched row and must be dropped.
        is_unmatched_copy = f"({left_is_copy} AND {right_is_copy} IS NULL) OR ({right_is_copy} AND {left_is_copy} IS NULL)"
        joined_df = joined_df.filter(f"NOT ({is_unmatched_copy})")
    return joined_df.drop(cell_col, left_is_copy, right_is_copy)
