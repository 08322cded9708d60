"""Test applying a template to each input file independently."""

import pytest

from jobloom import Flow, WindowFunction, template_of
from jobloom.errors import InvalidDocument
from jobloom.plans.per_file import run_on_each_file
from jobloom.session import MIN_TASK_ROWS
from tests.support import assert_same_rows, settings_applied, create_local_df

DATA = Flow("data")
FILES = [
    ("a", b"city,age\nX,1\nX,2\nY,\n"),
    ("b", b"AGE,note,City\n4,,X\n"),
    ("c", b"city,age\nX,1.5\n"),
    ("d", b"city\n"),
    ("large", b"city,age\n" + b'"Z\nZ",1\n' * 101),
    ("large, bad at the end", b"city,age\n" + b"X,1\n" * 200 + b"X,ten"),
    ("large, no text", b"city,age\n" + b"X,1\n" * 200 + b"\xff"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_flow(flow: Flow):
        files_df = create_local_df(spark, FILES, "filename string, content binary")
        output_path = str(tmp_path / "out")
        failures_path = str(tmp_path / "failed")
        run_on_each_file(
            files_df,
            template_of(flow),
            "city string, age int",
            output_path,
            failures_path,
        )
        return spark.read.parquet(output_path), spark.read.json(failures_path)

    return run_flow


@pytest.mark.parametrize("batch_rows", ["4", "10000"])
def test_aggregations_and_failures_are_isolated_per_file(spark, run, batch_rows):
    with settings_applied(spark, {MIN_TASK_ROWS: batch_rows}):
        totals_df, failures_df = run(
            DATA.select("age", "city").reduce("city", total="sum(age)")
        )
    assert_same_rows(
        totals_df,
        [("a", "X", 3), ("a", "Y", None), ("b", "X", 4), ("large", "Z\nZ", 101)],
    )
    expected_failures = {
        "c": "a value of age is no int",
        "d": "the header does not have age exactly once",
        "large, bad at the end": "a value of age is no int",
        "large, no text": "not valid UTF-8",
    }
    assert_same_rows(failures_df, expected_failures.items())


def test_over_in_string_literal_is_not_treated_as_window(run):
    labelled_df, _ = run(
        DATA.filter("age = 4").derive(label="if(age > 1, 'over (limit)', 'ok')")
    )
    assert_same_rows(labelled_df, [("b", "over (limit)")])


@pytest.mark.parametrize(
    "flow",
    [
        *(
            DATA.join(DATA, "city"),
            DATA.merge(Flow("second source")),
            DATA.map(n="count(*) Over ()"),
        ),
        *(
            DATA.map(n="sum(age) OVER /* all */ ()"),
            DATA.window([], ["age"], n=WindowFunction("rank")),
        ),
    ],
)
def test_rejects_templates_with_cross_file_operations(run, flow):
    with pytest.raises(InvalidDocument):
        run(flow)
