"""Tests for the text feed ingestion jobs, compared against plain Python reference implementations."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from pathlib import Path

import pytest

from jobloom.jobs import feeds
from tests import plain_python as plain
from tests.support import assert_same_rows, read_table_rows

LinesByPath = dict[str, list[str]]


def group_lines_by_path(feed_lines: list[dict]) -> LinesByPath:
    files = defaultdict(list)
    for row in sorted(feed_lines, key=lambda row: row["line_id"]):
        files[row["path"]].append(row["line"])
    return files


def get_lines_matching_path(files: LinesByPath, pattern: str) -> list[str]:
    return [
        line
        for path, lines in files.items()
        if re.fullmatch(pattern, path)
        for line in lines
        if line.strip()
    ]


def parse_date_strict(text: str, date_format: str) -> date | None:
    try:
        parsed = datetime.strptime(text, date_format)
    except ValueError:
        return None
    return parsed.date() if parsed.strftime(date_format) == text else None


def expected_legacy_records(files: LinesByPath) -> Iterator[tuple]:
    for line in get_lines_matching_path(files, r".*\.txt"):
        cells = [
            None if cell in ("", "NA") else cell for cell in plain.csv_cells(line, ";")
        ]
        if len(cells) == 5 and not line.startswith("#"):
            person_id = plain.parse_integer(cells[0], 64)
            age = plain.parse_integer(cells[3], 32)
            values = (
                person_id,
                cells[1],
                cells[2],
                age,
                parse_date_strict(cells[4] or "", "%d.%m.%Y"),
            )
            if values.count(None) == cells.count(None):
                yield values


def expected_json_records(files: LinesByPath) -> Iterator[tuple]:
    for line in get_lines_matching_path(files, r".*\.json"):
        if (record := plain.json_object(line)) is None:
            yield *[None] * 6, line
        else:
            person_id, age = (
                plain.int_if_in_range(record.get(name), 64)
                for name in ("person_id", "age")
            )
            city_code = (record.get("address") or {}).get("city_code")
            yield person_id, record.get("first_name"), record.get(
                "last_name"
            ), age, city_code, record.get("tags"), None


def expected_xml_records(files: LinesByPath) -> Iterator[tuple]:
    for line in get_lines_matching_path(files, r".*\.xml"):
        if (person := plain.parse_xml_element(line, "person")) is not None:
            first_name, last_name, age = (
                person.findtext(tag, "").strip() or None
                for tag in ("first_name", "last_name", "age")
            )
            person_id = plain.parse_integer(person.get("id"), 64)
            yield person_id, first_name, last_name, plain.parse_integer(age, 32), len(
                person.findall("tag")
            )


def expected_csv_column_report(files: LinesByPath) -> Iterator[tuple]:
    parsers = {
        "int": lambda text: plain.parse_integer(text, 32),
        "bigint": lambda text: plain.parse_integer(text, 64),
        "double": lambda text: (
            float(text) if re.fullmatch(r"[+-]?[0-9.]+(e[0-9]+)?", text) else None
        ),
        "date": lambda text: parse_date_strict(text, "%Y-%m-%d"),
        "boolean": lambda text: {"true": True, "false": False}.get(text.lower()),
        "string": str,
    }
    records = [
        plain.csv_cells(line)
        for line in get_lines_matching_path(files, r".*\.csv")
        if line != ",".join(feeds.CSV_HEADER)
    ]
    for index, name in enumerate(feeds.CSV_HEADER):
        raw_values = [text for cells in records if (text := plain.cell(cells, index))]
        inferred_type = next(
            type_name
            for type_name, parse in parsers.items()
            if None not in map(parse, raw_values)
        )
        distinct_values = set(map(parsers[inferred_type], raw_values))
        min_max = (
            (float(min(distinct_values)), float(max(distinct_values)))
            if inferred_type in ("int", "bigint", "double")
            else (None, None)
        )
        yield index + 1, name, inferred_type, len(records) - len(raw_values), len(
            distinct_values
        ), *min_max


def expected_mixed_records(files: LinesByPath) -> Iterator[tuple]:
    for cells in map(plain.csv_cells, get_lines_matching_path(files, r"(?i).*\.csv")):
        if cells[0] != "person_id":
            age = plain.parse_integer(plain.cell(cells, 3), 32)
            yield "csv", plain.parse_integer(cells[0], 64), plain.cell(cells, 2), age
    for record in map(
        plain.json_object, get_lines_matching_path(files, r"(?i).*\.json")
    ):
        if record is not None:
            person_id = plain.int_if_in_range(record.get("person_id"), 64)
            age = plain.int_if_in_range(record.get("age"), 32)
            yield "json", person_id, record.get("last_name"), age


def expected_records_per_office_and_day(files: LinesByPath) -> list[tuple]:
    n_records, n_over_18 = Counter(), Counter()
    for path in files:
        match = re.fullmatch(r"feeds/office=([a-z]+)/day=([^/]+)/[^/]*\.csv", path)
        if match and (day := parse_date_strict(match[2], "%Y-%m-%d")):
            for cells in map(
                plain.csv_cells, get_lines_matching_path(files, re.escape(path))
            ):
                if cells[0] != "person_id":
                    age = plain.cell(cells, 3) or ""
                    n_records[match[1], day] += 1
                    n_over_18[match[1], day] += age.isdigit() and int(age) > 18
    return [(*key, n_records[key], n_over_18[key]) for key in n_records]


@pytest.fixture
def files(data_dir) -> LinesByPath:
    # Spark treats files whose names start with an underscore or a dot as hidden metadata files and skips them.
    all_files = group_lines_by_path(read_table_rows(data_dir, "feed_lines"))
    return {
        path: lines
        for path, lines in all_files.items()
        if not Path(path).name.startswith(("_", "."))
    }


@pytest.fixture
def root(files, tmp_path) -> str:
    for path, lines in files.items():
        file = tmp_path / "delivery" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(tmp_path / "delivery")


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (feeds.legacy_records, expected_legacy_records),
        (feeds.json_records, expected_json_records),
        (feeds.xml_records, expected_xml_records),
        (feeds.csv_column_report, expected_csv_column_report),
        (feeds.mixed_records, expected_mixed_records),
        (feeds.records_per_office_and_day, expected_records_per_office_and_day),
    ],
)
def test_job_matches_reference_implementation(spark, files, root, job, expected):
    result = job(spark, root)
    expected_rows = list(expected(files))
    assert_same_rows(result, expected_rows)
    assert result.count() == len(
        expected_rows
    ), "the rows must not depend on which columns are asked for"


def test_reports_files_with_unsupported_formats(spark, files, root, tmp_path):
    feeds.mixed_records(spark, root, str(tmp_path / "out"))
    skipped_files = [
        (path, path.split(".")[-1])
        for path in files
        if not path.lower().endswith((".csv", ".json"))
    ]
    report_df = spark.read.json(
        str(tmp_path / "out" / "unread_files"), "filename string, format string"
    )
    assert_same_rows(report_df, skipped_files)
