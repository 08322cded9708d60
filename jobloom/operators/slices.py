"""Split oversized window groups into contiguous slices of their sort order.

A window function processes an entire group in one task. Partitioning by slice instead bounds the rows per task, and
:mod:`jobloom.operators.sliced_windows` propagates the required state between slices. Slice boundaries are sampled
and only affect load balancing: results are exact for any choice of boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from jobloom.operators.keys import helper_prefix
from jobloom.session import (
    max_skew_splits,
    min_task_rows,
    shuffle_partitions,
    window_task_count,
)
from jobloom.workspace import collect_bounded, materialize_counted, temporary_folder

SLICE = "_slice"

_SAMPLES_PER_SLICE = 32
_STEPS_PER_METHOD = 4
_SIDES = _BEFORE_TIES, _AMONG_TIES, _AFTER_TIES = range(3)


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries for oversized groups.

    ``keys`` and ``order`` are SQL expressions. ``order`` is a sort key followed by its tie-breakers, all ascending with
    nulls first. A slice contains either complete runs of tied values or part of a single run, so a group can be split
    even if all its rows are tied.
    """

    keys: Sequence[str]
    order: Sequence[str]
    _positions: DataFrame
    _groups: DataFrame
    _most_per_group: int

    @classmethod
    def choose(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Cuts | None":
        """Compute slice boundaries from a single-pass sample of ``df``. Return None if no group needs splitting."""
        return cls.choose_and_count(df, keys, order_by)[0]

    @classmethod
    def choose_and_count(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "tuple[Cuts | None, int]":
        """Like :meth:`choose`, but also return a row count estimated from the same sample."""
        spark = df.sparkSession
        stride = min(_SAMPLES_PER_SLICE, min_task_rows(spark))
        sample_df = df.select(
            _group_key(keys).alias("key"), _position(order_by).alias("position")
        )
        with temporary_folder(spark) as temp_dir:
            sample_df = sample_df.sample(stride / min_task_rows(spark), seed=1)
            sample_df, metrics = materialize_counted(
                sample_df, "sample", temp_dir, n=count("*")
            )
            n_rows = metrics["n"] * min_task_rows(spark) // stride
            if metrics["n"] < stride:
                return None, n_rows
            # Downsample so that slice size grows with the data and the slice count stays within the limit.
            max_splits = max_skew_splits(spark, window_task_count(spark, n_rows))
            downsampled_df = sample_df.sample(
                min(1.0, stride * max_splits / metrics["n"]), seed=2
            )
            window = Window.partitionBy("key").orderBy("position")
            splits_df = downsampled_df.withColumn(
                "number", F.row_number().over(window)
            ).filter(f"number % {stride} = 0")
            tie_bounds = explode(
                array(
                    *(col("position").withField("side", lit(side)) for side in _SIDES)
                )
            )
            bounds_df = splits_df.select(
                "key", tie_bounds.alias("position")
            ).withColumn("number", F.row_number().over(window))
            table = collect_bounded(
                bounds_df.orderBy("key", "number"), max_splits * len(_SIDES)
            )
        if not table.num_rows:
            return None, n_rows

        starts = [
            index
            for index, row_number in enumerate(table["number"].to_pylist())
            if row_number == 1
        ]
        ends = [*starts[1:], table.num_rows]
        groups = pa.table(
            {"key": table["key"].take(starts), "first": starts, "end": ends}
        )
        positions = pa.ListArray.from_arrays(
            [0, table.num_rows], table["position"].combine_chunks()
        )
        positions_schema = StructType().add(
            "cuts", ArrayType(bounds_df.schema["position"].dataType)
        )
        groups_schema = (
            StructType([bounds_df.schema["key"]])
            .add("first", "integer")
            .add("end", "integer")
        )
        boundaries = cls(
            keys,
            order_by,
            spark.createDataFrame(pa.table({"cuts": positions}), positions_schema),
            spark.createDataFrame(groups, groups_schema),
            max(end - start for start, end in zip(starts, ends, strict=True)),
        )
        return boundaries, n_rows

    def number(self, df: DataFrame, slice_col: str = SLICE) -> DataFrame:
        """Add a slice ID column. Slices of a split group get increasing, non-negative IDs unique to that group.

        Rows of an unsplit group skip the boundary search and share one negative ID, a hash of the group key.
        """
        prefix = helper_prefix(df.columns)
        helper_cols = key_col, start_col, end_col, position_col = [
            f"{prefix}{suffix}" for suffix in ("key", "from", "to", "at")
        ]
        if self.keys:
            groups_df = broadcast(self._groups.toDF(key_col, start_col, end_col))
            sliced_df = df.join(
                groups_df, _group_key(self.keys) == col(key_col), "left"
            )
        else:
            sliced_df = df.withColumns(
                {start_col: lit(0), end_col: lit(self._most_per_group)}
            )
        is_split = col(start_col).isNotNull()
        sliced_df = sliced_df.withColumns(
            {
                slice_col: col(start_col),
                position_col: when(is_split, _position(self.order)),
            }
        )

        # Binary search. The boundaries are a scalar subquery because a column would copy them into every row.
        for bit in reversed(range(self._most_per_group.bit_length())):
            probe = col(slice_col) + (1 << bit)
            should_advance = (probe <= col(end_col)) & (
                try_element_at(self._positions.scalar(), probe) <= col(position_col)
            )
            next_index = call_function("if", should_advance, probe, col(slice_col))
            # explode starts a new codegen method and blocks pushdown of filters, which would double in size per step.
            sliced_df = sliced_df.withColumn(
                slice_col,
                next_index if bit % _STEPS_PER_METHOD else explode(array(next_index)),
            )
        unsplit_id = xxhash64(_group_key(self.keys)).bitwiseOR(-1 << 63)
        return sliced_df.withColumn(
            slice_col, coalesce(col(start_col) + col(slice_col), unsplit_id)
        ).drop(*helper_cols)


def needs_more_tasks(df: DataFrame, n_rows: int) -> bool:
    """Return whether Spark's default partitioning could overload tasks in a window over about ``n_rows`` rows.

    Spark coalesces shuffle partitions by compressed size, down to one per core, and never adds any. Hashing and
    sorting the rows takes many times their compressed size.
    """
    spark = df.sparkSession
    return window_task_count(spark, n_rows) > min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )


def repartition_for_window(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions for a window over about ``n_rows`` rows."""
    if not needs_more_tasks(df, n_rows):
        return df.repartition(*keys)
    return df.repartition(window_task_count(df.sparkSession, n_rows), *keys)


def _group_key(keys: Sequence[str]) -> Column:
    return struct(
        *(expr(key).alias(f"key_{index}") for index, key in enumerate(keys or ["0"]))
    )


def _position(order_by: Sequence[str]) -> Column:
    sort_key, *tie_breakers = (
        expr(sql).alias(f"order_{index}") for index, sql in enumerate(order_by)
    )
    return struct(sort_key, lit(_AMONG_TIES).alias("side"), *tie_breakers)
