"""Tests for CSV-to-JSON conversion, using Python's csv module as the reference. The fuzzed input is synthetic."""

import csv
import io
import json
import random

import pytest

from jobloom.errors import InvalidDocument, InvalidPath, JobFailed
from jobloom.plans.runner import running_as
from jobloom.sources.conversion import (
    convert_csv_file,
    convert_stored_files,
    read_converted_records,
)
from tests.support import (
    assert_same_rows,
    json_lines,
    settings_applied,
    create_local_df,
)


def random_text(rng: random.Random, length: int, *extra_tokens: str) -> str:
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        *extra_tokens,
    ]
    return "".join(rng.choices(tokens, k=length))


def parse_csv_records(text: str) -> list[dict]:
    return json.loads(json.dumps(list(csv.DictReader(io.StringIO(text)))))


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(content: bytes, **options) -> list[dict]:
        (tmp_path / "in.csv").write_bytes(content)
        with running_as(spark, "convert"):
            convert_csv_file(
                spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), **options
            )
        return json_lines(tmp_path / "out")

    return run_conversion


@pytest.mark.parametrize(
    "text",
    [
        *("", "a,b\r\n", "\n1,2\n", "a,b,a\r\n007, x\\,\r\n\r\n1\r\n1,2,3,4"),
        'id,"the\nname",note\n007,Ann,\n2,"B, ""x""","l1\r\n\nl2"\n\n3,Cy\n4,Di,n,extra\n',
    ],
)
def test_converts_single_file(convert, text):
    assert convert(text.encode()) == parse_csv_records(text)


@pytest.mark.parametrize("seed", range(2))
def test_handles_partition_boundaries_inside_quoted_fields(
    spark, as_if_large, convert, tmp_path, seed
):
    # The last line closes any open quote; otherwise it is parsed as plain text.
    text = random_text(random.Random(seed), 8000) + '\nend"\n'
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert convert(text.encode()) == parse_csv_records(text)


def test_converts_non_utf8_file(convert):
    assert convert("é\nü\n".encode("iso-8859-1"), encoding="ISO-8859-1") == [{"é": "ü"}]


@pytest.mark.parametrize("content", [b"a\n\xff\n", b"a\n1\r2\n"])
def test_malformed_file_fails_without_writing_output(convert, tmp_path, content):
    with pytest.raises(JobFailed):
        convert(content)
    assert not (tmp_path / "out").exists()


def test_column_named_null_does_not_collide_with_extra_fields(convert):
    expected = [
        {"null": "1", "null_": "2"},
        {"null_": "1", "null__": "2", "null": ["3"]},
    ]
    assert convert(b"null,null_\n1,2\n1,2,3\n") == expected


@pytest.mark.parametrize(
    ("encoding", "letters", "undecodable"),
    [
        ("UTF-16", "\u0a05\u0100😀\u0d0a\ufeff", b"\xff\xfea\x00\x00\xd8"),
        ("UTF-16BE", "\u0100\u0a05😀", b"\x00"),
        ("ISO-8859-1", "é\x85ÿ", None),
        ("windows-1252", "é€œ", b"a\n\x81"),
        ("koi8-r", "жя", None),
    ],
)
def test_stored_file_conversion_preserves_encoding(
    spark, tmp_path, encoding, letters, undecodable
):
    text = f'{letters[0]},null\r\n"{letters}\n",2\n\n1,,{letters}\n3'
    file_rows = [
        ("a", text.encode(encoding)),
        ("b", text.encode(encoding)),
        ("bad", undecodable or b""),
    ]
    files_df = create_local_df(spark, file_rows, "filename string, content binary")
    convert_stored_files(
        files_df, str(tmp_path / "out"), str(tmp_path / "rejected"), encoding=encoding
    )

    parts = (
        part.read_bytes().decode(encoding) for part in (tmp_path / "out").glob("part-*")
    )
    lines = [json.loads(line) for part in parts for line in part.split("\n")[:-1]]
    assert [
        line["record"] for line in lines if line["record_no"] == 1
    ] == parse_csv_records(text)[:1] * 2
    records = [
        (1, [letters + "\n", "2"], None),
        (2, ["1", ""], [letters]),
        (3, ["3", None], None),
    ]
    expected = [
        (name, record_no, [letters[0], "null"], *cells)
        for name in "ab"
        for record_no, *cells in records
    ]
    assert_same_rows(
        read_converted_records(spark, str(tmp_path / "out"), encoding=encoding),
        expected,
    )
    rejected = (
        [{"filename": "bad", "reason": f"not valid {encoding}"}] if undecodable else []
    )
    assert json_lines(tmp_path / "rejected") == rejected


@pytest.mark.parametrize("encoding", ["shift_jis", "cp037", "unheard-of"])
def test_rejects_encoding_that_cannot_be_validated(spark, tmp_path, encoding):
    with pytest.raises(InvalidDocument):
        convert_stored_files(
            spark.range(0),
            str(tmp_path / "out"),
            str(tmp_path / "rejected"),
            encoding=encoding,
        )


def test_missing_file_raises_invalid_path(spark, tmp_path):
    with pytest.raises(InvalidPath):
        convert_csv_file(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))


def test_fuzzed_small_and_multi_batch_files_match_csv_module(
    spark, as_if_large, tmp_path
):
    rng = random.Random(4)
    texts = {str(i): random_text(rng, i % 25, "\r", "\\") for i in range(3000)}
    texts |= {f"large {i}": random_text(rng, 600) for i in range(40)}
    expected, rejected = {}, set()
    for name, text in texts.items():
        try:
            expected |= {
                (name, record_no): record
                for record_no, record in enumerate(parse_csv_records(text), 1)
            }
        except csv.Error:
            rejected.add(name)

    file_rows = [(name, text.encode()) for name, text in texts.items()]
    files_df = create_local_df(spark, file_rows, "filename string, content binary")
    convert_stored_files(files_df, str(tmp_path / "out"), str(tmp_path / "rejected"))
    assert {
        (line["filename"], line["record_no"]): line["record"]
        for line in json_lines(tmp_path / "out")
    } == expected
    assert {line["filename"] for line in json_lines(tmp_path / "rejected")} == rejected
