"""Exact window functions and ordered list aggregation that avoid sorting an entire hot group in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from jobloom.errors import InvalidDocument
from jobloom.estimates import fits_one_task
from jobloom.functions.sql_text import identifier
from jobloom.operators.keys import helper_prefix
from jobloom.operators.sliced_windows import (
    apply_sliced_windows,
    unsliced_window_column,
)
from jobloom.operators.slices import Cuts, repartition_for_window, needs_more_tasks
from jobloom.operators.window_functions import WindowFunction
from jobloom.workspace import materialize_if_expensive


def with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, WindowFunction],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add a column for each window function, partitioned by ``keys`` and ordered by ``order_by``.

    Both take SQL expressions. Sorting is ascending with nulls first, so use ``-amount`` for descending order; tied
    rows are ordered arbitrarily. ``distinct`` deduplicates the rows first, in the same shuffle.

    Unless the input is small, its keys are sampled eagerly. Groups that would overload a task are then split into
    slices, and the task count scales with the row count.
    """
    if not order_by or not functions:
        raise InvalidDocument("a window needs an order and at least one column")
    if any(function.last_seconds for function in functions.values()):
        return _with_rolling_sums(df, keys, order_by, functions, distinct)
    df, boundaries, n_rows = _plan_slices(df, keys, order_by)
    if boundaries:
        return apply_sliced_windows(df, n_rows, boundaries, functions, distinct)
    if keys and (distinct or needs_more_tasks(df, n_rows)):
        df = repartition_for_window(df, n_rows, *map(expr, keys))
    if distinct:
        df = df.distinct()
    return df.withColumns(
        {
            name: unsliced_window_column(function, keys, order_by)
            for name, function in functions.items()
        }
    )


def collect_ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    list_exprs: Mapping[str, str],
) -> DataFrame:
    """Group by ``keys`` and collect the non-null values of each ``name: SQL`` entry in ``list_exprs``, in order.

    Slices are sorted independently, so the task that builds a long list only has to concatenate them.
    """

    def collect_sorted(value: Column, sort_exprs: Sequence[str]) -> Column:
        sort_cols = (
            expr(sql).alias(f"order_{index}") for index, sql in enumerate(sort_exprs)
        )
        return sort_array(
            collect_list(
                when(value.isNotNull(), struct(*sort_cols, value.alias("value")))
            )
        )["value"]

    keys, slice_col = [
        identifier(key) for key in keys
    ], f"{helper_prefix(df.columns, list_exprs)}slice"
    collect_aggs = [
        collect_sorted(expr(sql), order_by).alias(name)
        for name, sql in list_exprs.items()
    ]
    df, boundaries, _ = _plan_slices(df, keys, order_by)
    if not boundaries:
        return df.groupBy(keys).agg(*collect_aggs)
    concat_aggs = (
        flatten(collect_sorted(col(identifier(name)), [slice_col])).alias(name)
        for name in list_exprs
    )
    return (
        boundaries.number(df, slice_col)
        .groupBy(*keys, slice_col)
        .agg(*collect_aggs)
        .groupBy(keys)
        .agg(*concat_aggs)
    )


def _plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Cuts | None, int]:
    """Return the possibly materialized input, its slice boundaries and its estimated row count.

    The count is 0 if the input is too small to need sampling.
    """
    df = materialize_if_expensive(df)
    return (
        (df, None, 0)
        if fits_one_task(df)
        else (df, *Cuts.choose_and_count(df, keys, order_by))
    )


def _with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, WindowFunction],
    distinct: bool,
) -> DataFrame:
    """Add time-based rolling sums and counts, computed as running sums of deltas.

    Spark re-aggregates a sliding frame for every row, which is quadratic in a hot group. Here each value is added at
    its timestamp and subtracted just after the window duration, so the work is linear. The result is exact for
    integers and decimals. A row with a null timestamp has an empty frame.
    """
    prefix = helper_prefix(df.columns, functions)
    duration_col, running_aggs, output_cols = f"{prefix}span", {}, {}

    def build_delta_sum(value: str, seconds: int) -> WindowFunction:
        return WindowFunction(
            "sum",
            f"CASE {duration_col} WHEN 0 THEN {value} WHEN {seconds} THEN -({value}) END",
            1,
            "ties",
        )

    for index, (name, function) in enumerate(functions.items()):
        result_col = f"{prefix}result_{index}"
        count_col = f"{prefix}present_{index}"
        if function.last_seconds:
            running_aggs[count_col] = build_delta_sum(
                f"int(({function.of}) IS NOT NULL)", function.last_seconds
            )
            running_aggs[result_col] = (
                build_delta_sum(function.of, function.last_seconds)
                if function.function == "sum"
                else None
            )
            output_cols[name] = (
                when(col(count_col) > 0, col(result_col))
                if running_aggs[result_col]
                else col(count_col)
            )
        elif function.through != "row":
            running_aggs[result_col] = replace(
                function, of=f"CASE WHEN {duration_col} = 0 THEN {function.of} END"
            )
            output_cols[name] = col(result_col)
        else:
            raise InvalidDocument(
                f"{name!r} counts rows, so it needs another window than the one with last_seconds"
            )

    running_aggs = {
        name: function for name, function in running_aggs.items() if function
    }
    durations = sorted(
        {0, *(function.last_seconds or 0 for function in functions.values())}
    )
    delay_clauses = " ".join(
        f"WHEN {seconds} THEN INTERVAL '{seconds}.000001' SECOND"
        for seconds in durations[1:]
    )
    event_time_sql = f"({order_by[0]}) + CASE {duration_col} {delay_clauses} ELSE INTERVAL '0' SECOND END"
    deltas_df = df.withColumn(duration_col, explode(lit(durations)))
    summed_df = with_windows(
        deltas_df,
        keys,
        [event_time_sql, *order_by[1:]],
        running_aggs,
        distinct=distinct,
    )
    return (
        summed_df.filter(col(duration_col) == 0)
        .withColumns(output_cols)
        .drop(duration_col, *running_aggs)
    )
