"""Compare the strict JSON and XML expressions with Python's parsers on deliberately malformed input."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql.types import IntegerType, StringType, StructType

from jobloom.functions import json_text, xml_text
from jobloom.functions.sql_text import identifier, literal
from tests import plain_python as plain
from tests.support import assert_same_rows, create_local_df


def generate_mutations(original: str, fragments: list[str]) -> list[str]:
    """Return distinct variants of the text, each with up to two short substrings replaced by a random fragment."""
    rng, mutations = random.Random(9), set()
    for _ in range(6000):
        text = original
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(fragments)
                + text[start + rng.choice([0, 0, 1, 3]) :]
            )
        mutations.add(text)
    return sorted(mutations)


def test_malformed_json_matches_python_parser(spark):
    def expected_row(text: str) -> tuple:
        record = plain.json_object(text)
        if record is None:
            return text, False, None, None
        inner = plain.value_if_type(record.get("o"), dict) or {}
        return (
            text,
            True,
            plain.int_if_in_range(record.get("n"), 32),
            plain.value_if_type(inner.get("s"), str),
        )

    texts = generate_mutations(
        '{"n":12,"o":{"s":"a\\n"},"x":[true,null,{}]}',
        ["", *"{}[]\":,\\ \t'0-.eN/", '"n":1,'],
    )
    members_expr = json_text.members(
        "text", StructType.fromDDL("n int, o struct<s: string>")
    )
    parsed_df = create_local_df(spark, zip(texts), "text string").selectExpr(
        "text", f"{members_expr} AS m"
    )
    number_expr = json_text.member("m", "n")
    string_expr = json_text.member("m", "o", "s")
    value_exprs = json_text.cast_json_value(
        number_expr, IntegerType()
    ), json_text.cast_json_value(string_expr, StringType())
    assert_same_rows(
        parsed_df.selectExpr("text", "m IS NOT NULL", *value_exprs),
        map(expected_row, texts),
    )


def test_json_cast_returns_null_on_type_mismatch(spark):
    schema = StructType.fromDDL(
        "b boolean, x double, d decimal(30,2), day date, m map<string, int>, n bigint"
    )
    texts = [
        '{"b":true,"x":1e2,"d":12345678901234567890.12,"day":"2025-01-05","m":{"a":1,"a":1,"b":"2"},"n":-7}',
        '{"b":"true","x":"1","d":"1","day":2025,"m":[1],"n":1e2}',
    ]
    parsed_df = create_local_df(spark, zip(texts), "text string").selectExpr(
        f"{json_text.members('text', schema)} AS record"
    )
    valid_row, mistyped_row = (
        tuple(row[0])
        for row in parsed_df.selectExpr(
            json_text.cast_json_value("record", schema)
        ).collect()
    )
    assert valid_row == (
        True,
        100.0,
        Decimal("12345678901234567890.12"),
        date(2025, 1, 5),
        {"a": 1, "b": None},
        -7,
    )
    assert mistyped_row == (None,) * 6


def test_malformed_xml_matches_python_parser(spark):
    def expected_row(text: str) -> tuple:
        element = plain.parse_xml_element(text, "p")
        return (
            (text, False, None, None)
            if element is None
            else (text, True, element.get("id"), element.findtext("a"))
        )

    texts = generate_mutations(
        '<p id="1"><a>x &amp; y</a><b k="2"><a>z</a></b><a/></p>',
        ["", *"<>/&;\"'= Aa", "</p>"],
    )
    element_expr = xml_text.parse_element(
        "text", "p", StructType.fromDDL("_id string, a string")
    )
    parsed_df = create_local_df(spark, zip(texts), "text string").selectExpr(
        "text", f"{element_expr} AS e"
    )
    value_exprs = (xml_text.extract_field_text("e", name) for name in ("_id", "a"))
    assert_same_rows(
        parsed_df.selectExpr("text", "e IS NOT NULL", *value_exprs),
        map(expected_row, texts),
    )


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    text = "a`b'c\\d\n${spark.master}"
    assert spark.range(1).selectExpr(
        f"{literal(text)} AS {identifier('a`b.c')}"
    ).first().asDict() == {"a`b.c": text}
