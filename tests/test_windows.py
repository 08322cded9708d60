"""Compare sliced windows, sessions and percentiles with native Spark results across different slice boundaries."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_distinct,
    cume_dist,
    dense_rank,
    expr,
    first,
    lag,
    last,
    lead,
    median,
    mode,
    nth_value,
    ntile,
    percent_rank,
    percentile,
    rank,
    row_number,
    session_window,
    sort_array,
    spark_partition_id,
    struct,
)

from jobloom import Flow, Lists, Percentiles, Reduce, Sessions, WindowFunction
from jobloom.errors import InvalidDocument
from jobloom.operators.percentiles import order_statistics
from jobloom.operators.sessions import sessionize
from jobloom.operators.slices import SLICE, Cuts
from jobloom.operators.window_functions import AGGREGATES
from jobloom.operators.windows import collect_ordered_lists, with_windows
from jobloom.session import MIN_TASK_ROWS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings_applied,
    create_local_df,
)

FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing

parametrize_grouping = pytest.mark.parametrize(
    "keys", [["key"], []], ids=["per key", "overall"]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two hot keys (one null) and several small groups. A third of the values are equal."""
    choice = random.Random(3).choice
    data = [
        (
            choice(["busy"] * 6 + [None] * 3 + [f"quiet {row_id % 9}"]),
            choice([None, 5, 5, 5, 5, 5, 1, 2, 8, 9, 9, *range(row_id, row_id + 4)]),
            row_id,
            choice([None, None, -3, 0, 4, 10]),
            datetime(2025, 1, 1)
            + timedelta(minutes=choice([0] * 20 + list(range(0, 2000, 15)))),
        )
        for row_id in range(300)
    ]
    return create_local_df(
        spark, data, "key string, value int, id int, amount int, at timestamp_ntz"
    )


@pytest.fixture(
    params=[(1, 64), (40, 8), (10_000, 8)],
    ids=["one-row slices", "few slices", "no slices"],
)
def any_cuts(spark, request):
    with settings_applied(
        spark,
        dict(
            zip(
                (MIN_TASK_ROWS, "spark.sql.shuffle.partitions"), map(str, request.param)
            )
        ),
    ):
        yield


@parametrize_grouping
def test_ranking_functions_match_spark(rows, any_cuts, keys):
    by_row = Window.partitionBy(*keys).orderBy("value", "id")
    by_value = Window.partitionBy(*keys).orderBy("value")
    expected_cols = {
        "position": row_number().over(by_row),
        "place": rank().over(by_value),
        "dense_place": dense_rank().over(by_value),
        "last_tied": count("*").over(by_value),
        "group_size": count("*").over(Window.partitionBy(*keys)),
        "seventh": ntile(7).over(by_row),
        "relative": percent_rank().over(by_value),
        "share": cume_dist().over(by_value),
    }
    functions = {
        "position": WindowFunction("row_number"),
        "place": WindowFunction("rank"),
        "dense_place": WindowFunction("dense_rank"),
        "last_tied": WindowFunction("count", through="ties"),
        "group_size": WindowFunction("count", through="end"),
        "seventh": WindowFunction("ntile", n=7),
        "relative": WindowFunction("percent_rank"),
        "share": WindowFunction("cume_dist"),
    }
    assert_same_rows(
        with_windows(rows, keys, ["value", "id"], functions),
        rows.withColumns(expected_cols),
    )


@parametrize_grouping
def test_window_aggregates_match_spark(rows, any_cuts, keys):
    window = Window.partitionBy(*keys)
    frames = {
        "row": window.orderBy("value", "id"),
        "ties": window.orderBy("value"),
        "end": window,
    }
    cases = [(function, frame_end) for function in AGGREGATES for frame_end in frames]
    functions = {
        agg + end: WindowFunction(agg, "amount", through=end) for agg, end in cases
    }
    result = with_windows(rows, keys, ["value", "id"], functions)
    expected = rows.withColumns(
        {agg + end: expr(f"{agg}(amount)").over(frames[end]) for agg, end in cases}
    )
    assert result.dtypes == expected.dtypes
    assert_same_rows(result, expected)


@parametrize_grouping
def test_offset_functions_and_rolling_aggregates_on_deduplicated_rows(
    rows, any_cuts, keys
):
    window = Window.partitionBy(*keys).orderBy("value", "id")
    price = "CAST(amount + id / 100 AS DECIMAL(9, 2))"
    unbounded = window.rowsBetween(FIRST, LAST)
    rolling = window.rowsBetween(-3, 0)
    cases = {
        "before": (WindowFunction("lag", "id", 3), lag("id", 3).over(window)),
        "after": (WindowFunction("lead", "amount"), lead("amount").over(window)),
        "far_after": (
            WindowFunction("lead", "array(id)", 50),
            lead(array("id"), 50).over(window),
        ),
        "opening": (
            WindowFunction("first_value", "amount"),
            first("amount").over(unbounded),
        ),
        "third": (
            WindowFunction("nth_value", "id", 3),
            nth_value("id", 3).over(unbounded),
        ),
        "final": (WindowFunction("last_value", "id"), last("id").over(unbounded)),
        "total": (WindowFunction("sum", "amount"), F.sum("amount").over(window)),
        **{
            f: (
                WindowFunction(f, price, last_rows=4),
                expr(f"{f}({price})").over(rolling),
            )
            for f in AGGREGATES
        },
    }
    functions, expected_cols = (
        {name: pair[i] for name, pair in cases.items()} for i in (0, 1)
    )
    result = with_windows(
        rows.union(rows.filter("id % 3 = 0")),
        keys,
        ["value", "id"],
        functions,
        distinct=True,
    )
    assert result.dtypes == rows.withColumns(expected_cols).dtypes
    assert_same_rows(result, rows.withColumns(expected_cols))


def test_ordered_lists_match_spark(rows, any_cuts):
    sorted_structs = sort_array(collect_list(struct("value", "id", "amount")))
    expected = rows.groupBy("key").agg(array_compact(sorted_structs["amount"]))
    assert_same_rows(
        collect_ordered_lists(rows, ["key"], ["value", "id"], {"amounts": "amount"}),
        expected,
    )


def test_time_range_aggregates_match_spark(rows, any_cuts):
    functions = {
        "recent": WindowFunction("sum", "amount", last_seconds=1800),
        "all": WindowFunction("sum", "amount", through="ties"),
        "n": WindowFunction("count", "amount", last_seconds=3600),
    }
    frames = [
        ("sum", "INTERVAL 30 MINUTES"),
        ("sum", "UNBOUNDED"),
        ("count", "INTERVAL 1 HOUR"),
    ]
    sql_exprs = (
        f"{agg}(amount) OVER (PARTITION BY key ORDER BY at RANGE {bound} PRECEDING)"
        for agg, bound in frames
    )
    assert_same_rows(
        with_windows(rows, ["key"], ["at", "id"], functions),
        rows.selectExpr("*", *sql_exprs),
    )


def test_user_columns_do_not_collide_with_internal_columns(rows, any_cuts):
    renamed_df = rows.toDF("_key", "_position", "_slice", "_local_0", "_span")
    functions = {
        "_carried_0": WindowFunction("sum", "_local_0"),
        "_local_0": WindowFunction("lag", "_slice"),
    }
    window = Window.partitionBy("_key").orderBy("_position", "_slice")
    expected_cols = {
        "_carried_0": F.sum("_local_0").over(window),
        "_local_0": lag("_slice").over(window),
    }
    expected = renamed_df.withColumns(expected_cols)
    result = with_windows(renamed_df, ["_key"], ["_position", "_slice"], functions)
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_reduce_combines_aggregates_percentiles_and_lists(rows, any_cuts):
    clauses = {
        "percentiles": Percentiles("amount", {"half": 0.5}),
        "lists": Lists(("-id",), {"ids": "id"}),
    }
    step = Reduce(
        input="rows",
        output="out",
        group_by=("key", "value"),
        aggregation={"n": "count(*)"},
        **clauses,
    )
    expected_aggs = (
        count("*"),
        median("amount"),
        sort_array(collect_list("id"), asc=False),
    )
    assert step.apply(rows).columns == ["key", "value", "n", "half", "ids"]
    assert_same_rows(step.apply(rows), rows.groupBy("key", "value").agg(*expected_aggs))


@pytest.mark.parametrize(
    "fields",
    [
        *(
            {"function": "median"},
            {"function": "sum", "through": "all"},
            {"function": "lag", "n": 0},
        ),
        *({"function": "rank", "last_rows": 2}, {"function": "max", "last_seconds": 5}),
        {"function": "sum", "through": "end", "last_rows": 2},
    ],
)
def test_rejects_invalid_window_function(fields):
    with pytest.raises(InvalidDocument):
        WindowFunction.from_dict(fields)


@parametrize_grouping
def test_order_statistics_match_spark(rows, any_cuts, keys):
    fractions = {
        "least": 0.0,
        "low": 0.07,
        "median": 0.5,
        "high": 0.93,
        "greatest": 1.0,
    }
    percentiles = (percentile("value", fraction) for fraction in fractions.values())
    expected_aggs = count("value"), *percentiles, mode("value", deterministic=True)
    expected = rows.filter("value IS NOT NULL").groupBy(*keys).agg(*expected_aggs)
    assert_same_rows(order_statistics(rows, keys, "value", fractions), expected)


def test_sessions_match_spark_session_window(rows):
    expected = rows.groupBy("key", session_window("at", "30 minutes")).agg(
        F.sum("amount").alias("total")
    )
    result = sessionize(
        rows, ["key"], "at", timedelta(minutes=30), {"total": col("amount")}
    )
    assert_same_rows(result, expected.select("key", "session_window.*", "total"))
    flow_result = (
        Flow("rows")
        .summarise(["key"], Sessions("at", 1800, {"total": "amount"}))
        .apply({"rows": rows})
    )
    assert flow_result.columns == result.columns
    assert_same_rows(flow_result, result)


@pytest.mark.parametrize("value", ["id", "7"], ids=["distinct values", "one value"])
def test_hot_key_is_split_evenly_across_slices(spark, value):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", f"{value} AS value", "id"
    )
    sliced_df = Cuts.choose(df, ["key"], ["value", "id"]).number(df)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 900_000 / 16
    )
    split_keys_df = (
        sliced_df.groupBy("key")
        .agg(count_distinct(SLICE).alias("slices"))
        .filter("slices > 1")
    )
    assert_same_rows(split_keys_df.select("key"), [(-1,)])


@pytest.mark.parametrize("distinct", [True, False], ids=["distinct", "all rows"])
@pytest.mark.parametrize(
    "key",
    ["if(id % 3 = 0, -1, id % 5000)", "id % 5000"],
    ids=["a hot key", "even keys"],
)
def test_partition_count_scales_to_limit_rows_per_task(spark, key, distinct):
    df = spark.range(30_000).selectExpr(
        f"{key} AS key", "timestamp_seconds(id) AS at", "id"
    )
    functions = {"recent": WindowFunction("sum", "id", last_seconds=60)}
    with settings_applied(
        spark, {MIN_TASK_ROWS: "200", "spark.jobloom.windowTaskRows": "2000"}
    ):
        result = with_windows(df, ["key"], ["at", "id"], functions, distinct=distinct)
        result_rows = result.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in result_rows).values()) <= 2000
    expected = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key ORDER BY at RANGE INTERVAL 1 MINUTE PRECEDING)",
    )
    assert_same_rows([row[:-1] for row in result_rows], expected)


def test_filtered_plan_stays_small_with_many_slice_boundaries(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS key", "id")
    with settings_applied(
        spark, {MIN_TASK_ROWS: "10", "spark.sql.shuffle.partitions": "2000"}
    ):
        sliced_df = (
            Cuts.choose(df, ["key"], ["id"]).number(df).filter(f"{SLICE} > 6000")
        )
    assert len(get_physical_plan(sliced_df)) < 10_000 and not sliced_df.isEmpty()


def test_slice_boundaries_are_not_copied_per_row_without_whole_stage_codegen(spark):
    """Copying the slice boundaries into every row would move hundreds of gigabytes in this test."""
    df = spark.range(200_000)
    many_slices_conf = {MIN_TASK_ROWS: "10", "spark.sql.shuffle.partitions": "2000"}
    with settings_applied(
        spark, many_slices_conf | {"spark.sql.codegen.wholeStage": "false"}
    ):
        slice_ids = Cuts.choose(df, [], ["id"]).number(df).toArrow()[SLICE].to_pylist()
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 20_000
