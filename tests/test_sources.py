"""Tests for reading declared sources, stored files and database tables."""

import os
from datetime import date

import pytest

from jobloom import Source
from jobloom.errors import InvalidDocument
from jobloom.operators.column_types import infer_types
from jobloom.sources.file_store import read_files, extract_text_lines
from jobloom.sources.readers import read_source
from tests.support import assert_same_rows, get_physical_plan, create_local_df


@pytest.fixture
def read(spark, tmp_path):
    def read_text(
        text: str,
        file_format: str,
        options: dict[str, str] | None = None,
        schema: str | None = None,
    ):
        (tmp_path / "file").write_text(text, encoding="utf-8")
        return read_source(
            spark,
            Source("data", file_format, str(tmp_path / "file"), options or {}, schema),
        )

    return read_text


@pytest.mark.parametrize(
    ("text", "name", "options", "columns", "rows"),
    [
        (
            "a,b\n007,\n",
            "csv",
            {"header": "true", "inferSchema": "true"},
            "a int, b string",
            [(7, None)],
        ),
        (
            '007;NA;"x\ny"\n',
            "CSV",
            {"sep": ";", "nullValue": "NA", "multiLine": "true"},
            None,
            [("007", None, "x\ny")],
        ),
        (
            '{"b":1,"a":{"c":[true]}}\n',
            "json",
            {},
            "a struct<c:array<boolean>>, b bigint",
            [(([True],), 1)],
        ),
        (
            '<r><p id="1"><n>&amp;</n></p></r>',
            "xml",
            {"rowTag": "p"},
            "_id bigint, n string",
            [(1, "&")],
        ),
        ("a\n\nb", "text", {}, "value string", [("a",), ("",), ("b",)]),
    ],
)
def test_passes_format_and_options_to_spark(read, text, name, options, columns, rows):
    result_df = read(text, name, options)
    assert columns in (None, ", ".join(map(" ".join, result_df.dtypes)))
    assert_same_rows(result_df, rows)


def test_strict_json_lines_reads_type_mismatches_as_null(read):
    lines = [
        '{"x":1,"ok":true,"tags":["a",1],"parts":[{"n":1},{"n":"2"}],"by":{"a":1}}',
        '{"x":"1.5","ok":"true","tags":"a","parts":{},"by":[]}',
    ]
    schema = "x double, ok boolean, tags array<string>, parts array<struct<n: int>>, by map<string, int>"
    expected = [(1.0, True, ["a", None], [(1,), (None,)], {"a": 1}, None), (None,) * 6]
    assert_same_rows(read("\n".join(lines), "json_lines", schema=schema), expected)


@pytest.mark.parametrize(
    ("name", "schema"), [("json_lines", None), ("xml_lines", "a int")]
)
def test_line_formats_reject_missing_required_settings(read, name, schema):
    with pytest.raises(InvalidDocument, match="needs"):
        read("", name, schema=schema)


def test_partition_discovery_and_pruning(spark, tmp_path):
    spark.range(6).selectExpr("id", "id % 3 AS office").write.partitionBy("office").csv(
        str(tmp_path / "tree")
    )
    office_df = read_source(
        spark, Source("data", "csv", str(tmp_path / "tree"), schema="id int")
    ).filter("office = 1")
    assert_same_rows(office_df, [(1, 1), (4, 1)])
    assert "PartitionFilters: [isnotnull(office" in get_physical_plan(office_df)


def test_reads_directory_as_file_store(spark, tmp_path):
    (tmp_path / "in [1]" / "deep").mkdir(parents=True)
    (tmp_path / "in [1]" / "deep" / "a é.txt").write_bytes(b"one\r\ntwo")
    (tmp_path / "in [1]" / "b.bin").write_bytes(b"\xff")
    files_df = read_files(spark, str(tmp_path / "in [1]"))
    assert_same_rows(
        extract_text_lines(files_df), [("deep/a é.txt", "one"), ("deep/a é.txt", "two")]
    )


def test_infers_column_types_from_all_values(spark):
    cases = {
        ("007", "-2147483648", None): ("int", 7),
        ("1", "2147483648", "+3"): ("bigint", 1),
        ("1", "1e3", ".5"): ("double", 1.0),
        ("2024-02-29", None, None): ("date", date(2024, 2, 29)),
        ("TRUE", "false", None): ("boolean", True),
        ("2025-02-29", None, None): ("string", "2025-02-29"),
        ("1", "true", None): ("string", "1"),
        ("1", "1d", None): ("string", "1"),
        (None, None, None): ("string", None),
    }
    schema = ", ".join(f"`column.{i}` string" for i in range(len(cases)))
    typed_df = infer_types(create_local_df(spark, zip(*cases), schema))
    assert list(zip(dict(typed_df.dtypes).values(), typed_df.first())) == list(
        cases.values()
    )
