"""Window functions over groups that are split into slices.

Each function is evaluated within its slice and then adjusted using a summary with one row per slice, which holds
aggregates of the preceding slices or the few values at their boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from jobloom.operators.keys import helper_prefix
from jobloom.operators.slices import Cuts, repartition_for_window
from jobloom.operators.window_functions import (
    AGGREGATES,
    FIRST,
    LAST,
    OFFSETS,
    WindowFunction,
)

_ROW_NUMBER = WindowFunction("row_number")
_SIZE = WindowFunction("count", through="end")


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


# Functions for merging partial results: (aggregate across slices, pairwise combiner). Nulls are ignored.
_MERGE_FUNCTIONS = {
    "count": (F.sum, _null_safe_add),
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def apply_sliced_windows(
    rows: DataFrame,
    n_rows: int,
    cuts: Cuts,
    functions: Mapping[str, WindowFunction],
    distinct: bool,
) -> DataFrame:
    plan = _SlicedPlan(rows, cuts, helper_prefix(rows.columns, functions))
    return plan.build(
        {name: plan.column(function) for name, function in functions.items()},
        n_rows,
        distinct,
    )


def tile(row_number: Column, group_size: Column, n_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a row number and group size. Tiles are near-equal in size, larger ones first."""
    base_size = floor(group_size / n_tiles)
    n_large = group_size % n_tiles
    large_tile_no = ceil(row_number / (base_size + 1))
    return (
        when(large_tile_no <= n_large, large_tile_no)
        .otherwise(ceil(try_divide(row_number - n_large, base_size)))
        .cast("int")
    )


class _SlicedPlan:
    """Collects helper columns for three stages: slice-local windows, per-slice aggregates and cross-slice adjustments."""

    def __init__(self, rows: DataFrame, cuts: Cuts, own: str):
        self._rows = rows
        self._cuts = cuts
        self._own = own
        self._slice = f"{own}slice"
        self._keys = {
            f"{own}key_{index}": expr(key) for index, key in enumerate(cuts.keys)
        }
        self._locals: dict[WindowFunction, str] = {}
        self._totals: dict[str, Column] = {}
        self._carried: dict[str, Column] = {}

    def column(self, function: WindowFunction) -> Column:
        builder = self._aggregate if function.function in AGGREGATES else self._rank
        return (self._offset if function.function in OFFSETS else builder)(
            function
        ).cast(self._type(function))

    def build(
        self, columns: dict[str, Column], n_rows: int, distinct: bool
    ) -> DataFrame:
        partition_keys = [self._slice, *self._cuts.keys]
        local_cols = {
            name: function.over(partition_keys, self._cuts.order)
            for function, name in self._locals.items()
        }

        def apply_local_windows(rows: DataFrame) -> DataFrame:
            return (rows.distinct() if distinct else rows).withColumns(local_cols)

        shuffled = repartition_for_window(
            self._cuts.number(self._rows, self._slice), n_rows, self._slice
        )
        # Deduplication needs every column, so the summary can reuse the same shuffle as long as its filter is not
        # pushed down, which referencing the partition id prevents. Without deduplication, the summary shuffles only
        # the few columns it needs from the sliced groups.
        min_slice_id = least(spark_partition_id(), lit(0)) if distinct else lit(0)
        slices = apply_local_windows(
            shuffled.filter(col(self._slice) >= min_slice_id)
        ).groupBy(self._slice, *_alias_columns(self._keys))
        summary = slices.agg(*_alias_columns(self._totals)).select(
            self._slice, *_alias_columns(self._carried)
        )
        adjusted = (
            apply_local_windows(shuffled)
            .join(summary, self._slice, "left")
            .withColumns(columns)
        )
        return adjusted.drop(self._slice, *local_cols, *self._carried)

    def _rank(self, function: WindowFunction) -> Column:
        match function.function:
            case "row_number":
                return self._aggregate(WindowFunction("count"))
            case "ntile":
                return tile(self._rank(_ROW_NUMBER), self._aggregate(_SIZE), function.n)
            case "percent_rank":
                return (self._rank(WindowFunction("rank")) - 1) / greatest(
                    self._aggregate(_SIZE) - 1, lit(1)
                )
            case "cume_dist":
                return self._aggregate(
                    WindowFunction("count", through="ties")
                ) / self._aggregate(_SIZE)
        slice_size = self._total(F.count("*"))
        n_preceding_ties = _coalesce_zero(
            F.sum(slice_size).over(self._earlier(tied=True))
        )
        if function.function == "rank":
            rank_offset = (
                _coalesce_zero(F.sum(slice_size).over(self._earlier()))
                - n_preceding_ties
            )
        else:
            # A slice that continues a run of ties contains only that value, so it adds no new distinct value.
            continues_tie = (
                self._lowest()
                .eqNullSafe(lag(self._lowest()).over(self._slices()))
                .cast("int")
            )
            n_new_values = self._total(F.max(self._local(function))) - continues_tie
            rank_offset = (
                _coalesce_zero(F.sum(n_new_values).over(self._earlier()))
                - continues_tie
            )
        return self._local(function) + _coalesce_zero(self._carry(rank_offset))

    def _aggregate(self, function: WindowFunction) -> Column:
        if function.function == "avg":
            input_expr = (
                f"double({function.of})"
                if self._type(function) == DoubleType()
                else function.of
            )
            total, count = (
                self._aggregate(replace(function, function=agg_name, of=input_expr))
                for agg_name in ("sum", "count")
            )
            return try_divide(total, count)
        (merge, combine), result_type = _MERGE_FUNCTIONS[function.function], self._type(
            function
        )
        if function.last_rows:
            value = expr(function.of)
            agg_input = (
                value.isNotNull() if function.function == "count" else value
            ).cast(result_type)
            n_missing = function.last_rows - self._local(_ROW_NUMBER)
            preceding_values = F.slice(
                self._carry(
                    self._beyond_edge(agg_input, function.last_rows, before=True)
                ),
                1,
                n_missing,
            )
            merged = F.aggregate(
                preceding_values,
                lit(None).cast(result_type),
                lambda acc, x: combine(acc, x).cast(result_type),
            )
            return combine(self._local(function), when(n_missing > 0, merged)).cast(
                result_type
            )
        total = self._total(call_function(function.function, expr(function.of)))
        cross_slice_total = merge(total).over(self._earlier())
        if function.through != "row":
            cross_slice_total = combine(
                cross_slice_total,
                merge(total).over(
                    self._earlier(tied=function.through == "ties", reverse=True)
                ),
            )
        return combine(self._local(function), self._carry(cross_slice_total)).cast(
            result_type
        )

    def _offset(self, function: WindowFunction) -> Column:
        value, n = expr(function.of), function.n
        if function.function in ("lag", "lead"):
            boundary_distance = self._from_edge(start=function.function == "lag")
            adjacent_values = self._carry(
                self._beyond_edge(value, n, before=function.function == "lag")
            )
            return when(boundary_distance > n, self._local(function)).otherwise(
                get(adjacent_values, (n - boundary_distance).cast("int"))
            )
        n = n if function.function == "nth_value" else 1
        from_start = function.function != "last_value"
        slice_window = self._slices(reverse=not from_start)
        boundary_values = flatten(
            collect_list(self._edge(value, n, start=from_start)).over(
                slice_window.rowsBetween(0, n - 1)
            )
        )
        group_value = self._carry(
            first(get(boundary_values, n - 1)).over(
                slice_window.rowsBetween(FIRST, LAST)
            )
        )
        return when(col(self._slice) < 0, self._local(function)).otherwise(group_value)

    def _beyond_edge(self, value: Column, n: int, *, before: bool) -> Column:
        """Collect at least ``n`` values before or after a slice, nearest first, or as many as the group has."""
        adjacent_window = self._slices(reverse=before).rowsBetween(1, n)
        return flatten(
            collect_list(self._edge(value, n, start=not before)).over(adjacent_window)
        )

    def _edge(self, value: Column, n: int, *, start: bool) -> Column:
        """Collect up to ``n`` values at the start or end of a slice, ordered by distance from that boundary."""
        position = self._from_edge(start=start).cast("int")
        entries = collect_list(
            when(position <= n, struct(position.alias("place"), value.alias("value")))
        )
        return self._total(
            array_sort(entries, lambda one, other: one["place"] - other["place"])[
                "value"
            ]
        )

    def _from_edge(self, *, start: bool) -> Column:
        return (
            self._local(_ROW_NUMBER)
            if start
            else self._local(_SIZE) - self._local(_ROW_NUMBER) + 1
        )

    def _earlier(self, *, tied: bool = False, reverse: bool = False) -> WindowSpec:
        return self._slices(tied=tied, reverse=reverse).rowsBetween(FIRST, -1)

    def _slices(self, *, tied: bool = False, reverse: bool = False) -> WindowSpec:
        """Return a window over a group's slice summaries or, if ``tied``, over those that share a run of ties."""
        window_spec = Window.partitionBy(
            *self._keys, *([self._lowest()] if tied else [])
        )
        return window_spec.orderBy(desc(self._slice) if reverse else asc(self._slice))

    def _lowest(self) -> Column:
        name = f"{self._own}lowest"
        self._totals[name] = F.min(struct(expr(self._cuts.order[0]).alias("value")))
        return col(name)

    def _local(self, function: WindowFunction) -> Column:
        return col(
            self._locals.setdefault(function, f"{self._own}local_{len(self._locals)}")
        )

    def _total(self, aggregate: Column) -> Column:
        self._totals[name := f"{self._own}total_{len(self._totals)}"] = aggregate
        return col(name)

    def _carry(self, column: Column) -> Column:
        """Register a summary column to join back to each slice's rows. It is null for unsliced groups."""
        self._carried[name := f"{self._own}carried_{len(self._carried)}"] = column
        return col(name)

    def _type(self, function: WindowFunction) -> DataType:
        return (
            self._rows.select(
                unsliced_window_column(function, self._cuts.keys, self._cuts.order)
            )
            .schema[0]
            .dataType
        )


def unsliced_window_column(
    function: WindowFunction, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Apply the window function to whole groups. Ranks are bigint, as a sliced group may overflow Spark's 32-bit rank."""
    column = function.over(keys, order_by)
    return (
        column.cast("bigint")
        if function.function in ("row_number", "rank", "dense_rank")
        else column
    )


def _coalesce_zero(column: Column) -> Column:
    return coalesce(column, lit(0))


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
