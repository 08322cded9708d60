"""Exact order statistics for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    lit,
    min_by,
    mode,
    sort_array,
    struct,
    when,
)

from jobloom.errors import InvalidDocument
from jobloom.estimates import fits_one_task
from jobloom.functions.sql_text import identifier
from jobloom.operators.window_functions import WindowFunction
from jobloom.operators.windows import with_windows

_CUMULATIVE_COUNT_WINDOWS = {
    "end": WindowFunction("sum", "copies"),
    "n": WindowFunction("sum", "copies", through="end"),
}


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    fractions: Mapping[str, float],
    count_col: str | None = "n",
    mode_col: str | None = "most_common",
) -> DataFrame:
    """Compute the count, interpolated percentiles and mode of the SQL ``value_expr`` per group, ignoring nulls.

    Ties for the mode resolve to the smallest value. Spark's built-in ``percentile`` and ``mode`` hold all distinct
    values of a group in one task's memory. This instead counts each value, computes cumulative counts with sliced
    windows, and reads each percentile from the one or two values at its position. Input that fits in one task is
    sorted directly.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise InvalidDocument(
            f"percentiles are given as fractions from 0 to 1, not as {list(fractions.values())}"
        )
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    values = df.selectExpr(*map(identifier, keys), value_expr).toDF(
        *key_aliases, "value"
    )
    stats = (
        _percentiles_by_sorting if fits_one_task(values) else _percentiles_by_counting
    )(values, key_aliases, fractions.values())

    def interpolate(index: int, fraction: float) -> Column:
        lower = col("ends")[2 * index]
        upper = col("ends")[2 * index + 1]
        position = _position(fraction)
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position - floor(position))
        )

    measures = [
        (count_col, col("n")),
        *(
            (name, interpolate(index, fraction))
            for index, (name, fraction) in enumerate(fractions.items())
        ),
        (mode_col, col("mode")),
    ]
    output_cols = {name: column for name, column in measures if name}
    return stats.select(*key_aliases, *output_cols.values()).toDF(*keys, *output_cols)


def _percentiles_by_counting(
    values: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Return ``n``, ``mode`` and ``ends`` (each fraction's lower and upper interpolation values) per group."""
    counts = values.groupBy(*keys, "value").agg(count("value").alias("copies"))

    def get_value_at(index: Column) -> Column:
        contains_index = (col("end") - col("copies") <= index) & (index < col("end"))
        return F.max(when(contains_index, col("value").cast("double")))

    return (
        with_windows(counts, keys, ["value"], _CUMULATIVE_COUNT_WINDOWS)
        .groupBy(keys)
        .agg(
            coalesce(F.max("n"), lit(0)).alias("n"),
            min_by("value", struct(-col("copies"), "value")).alias("mode"),
            array(*map(get_value_at, _interpolation_indexes(fractions))).alias("ends"),
        )
    )


def _percentiles_by_sorting(
    values: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Compute the same result as :func:`_percentiles_by_counting` by sorting, normalizing -0.0 to 0.0 to match it."""
    value = expr("if(value = 0, abs(value), value)")
    groups = values.groupBy(keys).agg(
        count(value).alias("n"),
        mode(value, deterministic=True).alias("mode"),
        sort_array(collect_list(value.cast("double"))).alias("sorted"),
    )
    return groups.withColumn(
        "ends",
        array(
            *(
                get("sorted", index.cast("int"))
                for index in _interpolation_indexes(fractions)
            )
        ),
    )


def _position(fraction: float) -> Column:
    return (col("n") - 1) * float(fraction)


def _interpolation_indexes(fractions: Iterable[float]) -> list[Column]:
    return [
        round_fn(_position(fraction))
        for fraction in fractions
        for round_fn in (floor, ceil)
    ]
