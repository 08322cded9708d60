"""Test helpers for comparing rows regardless of order and inspecting query plans."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType


def get_sample_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(base_dir) / scale_factor)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with its rows embedded in the plan, so actions avoid a round trip through Python."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(directory.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as nested tuples, sorted deterministically by value."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_to_nested_tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, allowing a small floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = create_duckdb_connection(data_dir).sql(sql).to_arrow_table()
    types = [
        (field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True))
        for field in expected.schema
    ]
    assert actual.dtypes == [
        (name, data_type.simpleString()) for name, data_type in types
    ]
    assert_same_rows(actual.toArrow().to_pylist(), expected.to_pylist())


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect()``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
