"""Tests for the results and validation errors of each step type on small DataFrames."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException

from jobloom import Filter, Flow, Map, Reduce, Select, apply_steps
from jobloom.errors import InvalidDocument, UnknownDataset
from jobloom.jobs.sets import union_name_lists
from tests.support import assert_same_rows, create_local_df

A, B = Flow("a"), Flow("b")


@pytest.fixture(scope="module")
def frames(spark):
    return {
        "a": spark.sql(
            "FROM VALUES ('a', 1, 10), ('b', 2, 20), ('b', 2, 20), ('n', NULL, NULL) AS a(v, k, x)"
        ),
        "b": spark.sql("FROM VALUES (2, 'B'), (3, 'C'), (NULL, 'N') AS b(k, w)"),
    }


def test_apply_steps_returns_all_datasets_without_mutating_input(spark):
    inputs = {
        "source": spark.sql("FROM VALUES ('A', 1), ('B', 2), ('C', 3) AS t(name, age)")
    }
    steps = [
        Filter(input="source", condition="age > 1", output="older"),
        Map(input="older", new_column="is_two", expression="age == 2", output="marked"),
    ]
    datasets = apply_steps(steps, inputs)
    assert list(inputs) == ["source"] and list(datasets) == [
        "source",
        "older",
        "marked",
    ]
    assert_same_rows(datasets["older"], [("B", 2), ("C", 3)])
    assert_same_rows(datasets["marked"], [("B", 2, True), ("C", 3, False)])


@pytest.mark.parametrize(
    ("name", "enabled"), [("later", True), ("A", True), ("nowhere", False)]
)
def test_rejects_undefined_input_dataset(frames, name, enabled):
    steps = [
        Filter(input=name, condition="true", output="first", enabled=enabled),
        Filter(input="a", condition="true", output="later"),
    ]
    with pytest.raises(UnknownDataset, match=name):
        apply_steps(steps, frames)


@pytest.mark.parametrize(
    ("kind", "fields"),
    [
        (Select, {"columns": ("missing",)}),
        (Filter, {"condition": "and ("}),
        (Map, {"new_column": "y", "expression": "and ("}),
        (Reduce, {"group_by": ("missing",), "aggregation": {}}),
    ],
)
def test_disabled_step_passes_input_through_without_validation(frames, kind, fields):
    assert (
        apply_steps([kind(input="a", output="same", enabled=False, **fields)], frames)[
            "same"
        ]
        is frames["a"]
    )


@pytest.mark.parametrize(
    ("flow", "columns", "rows"),
    [
        (A.filter("k = 1").select("X", "v", "v"), ["X", "v", "v"], [(10, "a", "a")]),
        (A.filter("k = 1").select(), [], [()]),
        (A.filter("k NOT IN (1, NULL)"), ["v", "k", "x"], []),
        (A.select("v").filter("x > 10"), ["v"], [("b",), ("b",)]),
        (A.filter("k = 1").map(K="k + 1 AS ignored"), ["v", "K", "x"], [("a", 2, 10)]),
        (B.map(m="map('key', k)").select("m.key"), ["key"], [(2,), (3,), (None,)]),
        (B.map(**{"a.b": "k"}).select("`a.b`"), ["a.b"], [(2,), (3,), (None,)]),
        (A.derive(r="rank() OVER (ORDER BY x DESC)"), ["r"], [(1,), (1,), (3,), (4,)]),
        (B.derive(p="lag(w) OVER (ORDER BY k)"), ["p"], [(None,), ("N",), ("B",)]),
        (
            A.derive(s="sum(x) OVER (ORDER BY k ROWS 1 PRECEDING)"),
            ["s"],
            [(None,), (10,), (30,), (40,)],
        ),
        (
            A.derive(s="sum(x) OVER (ORDER BY k RANGE 1 PRECEDING)"),
            ["s"],
            [(None,), (10,), (50,), (50,)],
        ),
        (
            A.reduce("v", r="rank() OVER (ORDER BY sum(x) DESC)"),
            ["v", "r"],
            [("b", 1), ("a", 2), ("n", 3)],
        ),
        (
            A.reduce("k", z="count(*)", y="max(v)"),
            ["k", "z", "y"],
            [(1, 1, "a"), (2, 2, "b"), (None, 1, "n")],
        ),
        (
            A.filter("false").reduce(n="count(*)", total="sum(x)"),
            ["n", "total"],
            [(0, None)],
        ),
        (
            A.reduce(m="median(x)", s="sort_array(collect_set(v))"),
            ["m", "s"],
            [(20.0, ["a", "b", "n"])],
        ),
        (B.merge(B.select("w", "k")).filter("k = 3"), ["k", "w"], [(3, "C")] * 2),
        (A.intersect(B, "k"), ["k"], [(2,), (None,)]),
        (A.subtract(B, "k"), ["k"], [(1,)]),
    ],
)
def test_steps_return_expected_columns_and_rows(frames, flow, columns, rows):
    result_df = flow.apply(frames)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


MATCHED = [(2, "b", 20, "B")] * 2
LEFT_ONLY = [(1, "a", 10, None), (None, "n", None, None)]
RIGHT_ONLY = [(3, None, None, "C"), (None, None, None, "N")]


@pytest.mark.parametrize(
    ("spellings", "rows"),
    [
        (["inner", "INNER", "cross"], MATCHED),
        (["left", "left_outer", "LeftOuter"], MATCHED + LEFT_ONLY),
        (["right", "right_outer"], MATCHED + RIGHT_ONLY),
        (["full", "outer", "FULL_OUTER"], MATCHED + LEFT_ONLY + RIGHT_ONLY),
        (["semi", "left_semi"], [row[:3] for row in MATCHED]),
        (["anti", "LEFT_ANTI"], [row[:3] for row in LEFT_ONLY]),
    ],
)
def test_join_types_and_aliases(frames, spellings, rows):
    for how in spellings:
        result_df = A.join(B, "K", how).apply(frames)
        assert [name.lower() for name in result_df.columns] == ["k", "v", "x", "w"][
            : len(rows[0])
        ]
        assert_same_rows(result_df, rows)


def test_self_join(frames):
    assert A.join(A, "k").apply(frames).columns == ["k", "v", "x", "v", "x"]
    assert [
        A.join(A, "k", how).apply(frames).count() for how in ("inner", "semi", "anti")
    ] == [5, 3, 1]


@pytest.mark.parametrize(
    "flow",
    [
        *(
            A.select("missing"),
            A.select("x + 1"),
            A.filter("x"),
            A.filter("sum(x) > 1"),
            A.select("v").map(y="x"),
        ),
        *(
            A.map(y="posexplode(array(1))"),
            A.reduce("k + 1", n="count(*)"),
            A.merge(B),
            A.join(A, "k").select("v"),
        ),
        *(
            A.join(B, key, how)
            for key in ("x = k", "k,v", "v", "w")
            for how in ("inner", "semi")
        ),
    ],
)
def test_invalid_columns_fail_at_analysis_time(frames, flow):
    with pytest.raises(AnalysisException):
        flow.apply(frames)


@pytest.mark.parametrize(
    "flow",
    [A.reduce("k"), *(A.join(B, "k", how) for how in ("left outer", "right_semi", ""))],
)
def test_rejects_empty_aggregations_and_invalid_join_types(frames, flow):
    with pytest.raises(InvalidDocument):
        flow.apply(frames)


@pytest.mark.parametrize(
    ("sql", "error"),
    [("x / 0", "DIVIDE_BY_ZERO"), ("CAST(v AS INT)", "CAST_INVALID_INPUT")],
)
def test_invalid_values_fail_at_runtime(frames, sql, error):
    with pytest.raises(PySparkException, match=error):
        A.map(y=sql).apply(frames).collect()


def test_union_widens_numeric_types_and_aligns_struct_fields(spark):
    def create_person_df(person_id: str, age: str, name_fields: str):
        return spark.sql(
            f"SELECT {person_id} AS person_id, {age} AS age, named_struct({name_fields}) AS full_name"
        )

    left_df = create_person_df("1L", "30", "'first_name', 'A', 'last_name', 'B'")
    swapped_fields = "'last_name', 'D', 'first_name', 'C'"
    union_df = union_name_lists(
        left_df, create_person_df("'2'", "17.5D", swapped_fields)
    )
    assert_same_rows(union_df, [(1, 30.0, "A", "B"), (2, 17.5, "C", "D")])
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        union_name_lists(
            left_df, create_person_df("'two'", "17.5D", swapped_fields)
        ).collect()


def test_sessionization_with_map_and_reduce(spark):
    events_df = create_local_df(
        spark,
        [(1, datetime(2025, 1, 1, 0, m)) for m in (0, 9, 30)],
        "k int, t timestamp_ntz",
    )
    sessions_flow = (
        Flow("times")
        .map(s="session_window(t, '10 minutes')")
        .reduce("k", "s", n="count(*)")
    )
    expected = [(datetime(2025, 1, 1, 0, 0), 2), (datetime(2025, 1, 1, 0, 30), 1)]
    assert_same_rows(
        sessions_flow.select("s.start", "n").apply({"times": events_df}), expected
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("get_json_object(json, '$.a[1]')", "2"),
        ("variant_get(parse_json(json), '$.a[0]', 'int')", 1),
        ("parse_url('http://a.test/?q=' || n, 'QUERY', 'q')", "7"),
        ("from_csv(n || ',x', 'a int, b string').b", "x"),
        ("xpath_string('<a><b>' || n || '</b></a>', 'a/b')", "7"),
        ("str_to_map('k:' || n)['k']", "7"),
        ("zip_with(array(n), array(1), (a, b) -> a + b)[0]", 8),
        ("to_number('$' || n, '$9')", 7),
    ],
)
def test_steps_support_spark_builtin_functions(spark, expression, expected):
    df = create_local_df(spark, [(7, '{"a":[1,2]}')] * 2, "n int, json string")
    aggregations = {
        "listed": "listagg(string(n), '+')",
        "kinds": "approx_count_distinct(n)",
    }
    steps = [
        Map(input="rows", output="rows", new_column="value", expression=expression),
        Reduce(
            input="rows", output="out", group_by=("value",), aggregation=aggregations
        ),
    ]
    assert_same_rows(apply_steps(steps, {"rows": df})["out"], [(expected, "7+7", 1)])
