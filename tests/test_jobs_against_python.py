"""Check built-in jobs that have no SQL equivalent against Python reference implementations or error bounds."""

import base64
import bisect
import csv
import hashlib
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

from jobloom.jobs import (
    aggregates,
    expressions,
    marts,
    nested,
    networks,
    reports,
    uploads,
)
from tests import plain_python as plain
from tests.awkward_tables import JSON_TEXTS
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    json_lines,
    get_sample_data_dir,
    create_local_df,
    read_table_rows,
)


def test_device_attributes(spark, data_dir):
    def expected_row(row: dict) -> tuple:
        attrs = plain.json_object(row["attrs"])
        if attrs is None:
            return row["activity_id"], False, *[None] * 6
        device = plain.value_if_type(attrs.get("device"), dict) or {}
        labels = plain.value_if_type(attrs.get("labels"), list)
        int_fields = {
            "os_version": device.get("version"),
            "retries": attrs.get("retries"),
        }
        int_fields = {
            name: plain.int_if_in_range(value, 32) for name, value in int_fields.items()
        }
        summary = json.dumps(
            {name: value for name, value in int_fields.items() if value is not None}
        ).replace(" ", "")
        label_fields = (
            (None, None)
            if labels is None
            else (len(labels), plain.value_if_type(next(iter(labels), None), str))
        )
        return (
            row["activity_id"],
            True,
            plain.value_if_type(device.get("os"), str),
            *int_fields.values(),
            *label_fields,
            summary,
        )

    assert_same_rows(
        nested.device_attributes(spark, data_dir),
        map(expected_row, read_table_rows(data_dir, "activity")),
    )


def test_feed_fields(spark, data_dir):
    def expected_row(row: dict) -> tuple:
        if row["path"].endswith(".csv"):
            raw_values = [
                plain.cell(plain.csv_cells(row["line"]), index) for index in (2, 3)
            ]
        elif (person := plain.parse_xml_element(row["line"], "person")) is not None:
            raw_values = [person.findtext(tag) for tag in ("last_name", "age")]
        else:
            raw_values = [None, None]
        return row["line_id"], *(
            (value or "").strip(" ") or None for value in raw_values
        )

    lines = [
        row
        for row in read_table_rows(data_dir, "feed_lines")
        if row["path"].endswith((".csv", ".xml"))
    ]
    assert_same_rows(nested.feed_fields(spark, data_dir), map(expected_row, lines))


def test_fingerprints_and_flags(spark, data_dir):
    def expected_row(row: dict) -> tuple:
        digests = encodings = (None, None)
        bitwise_results = (None, None, None)
        if row["url"] is not None:
            digests = (
                hashlib.new(algorithm, row["url"].encode()).hexdigest()
                for algorithm in ("md5", "sha256")
            )
        if row["kind"] is not None:
            encodings = (
                base64.b64encode(row["kind"].encode()).decode(),
                row["kind"].encode().hex().upper(),
            )
        if row["flags"] is not None:
            low_byte = row["flags"] % 256
            bitwise_results = bool(low_byte & 4), low_byte.bit_count(), low_byte * 2 ^ 5
        return row["activity_id"], *digests, *encodings, *bitwise_results

    result_df = expressions.fingerprints_and_flags(spark, data_dir)
    assert_same_rows(
        result_df.drop("url_bucket"),
        map(expected_row, read_table_rows(data_dir, "activity")),
    )


def test_url_buckets_depend_only_on_url_and_are_evenly_distributed(spark):
    result_df = expressions.fingerprints_and_flags(spark, get_sample_data_dir("sf0.01"))
    pairs = result_df.select("url_md5", "url_bucket").distinct().collect()
    buckets = dict(pairs)
    assert len(buckets) == len(pairs) and buckets.pop(None) is None
    bucket_sizes = Counter(buckets.values())
    assert (
        set(bucket_sizes) == set(range(64))
        and max(bucket_sizes.values()) < 1.3 * len(buckets) / 64
    )


def test_campaign_attribution(spark, data_dir):
    def extract_campaign(row: dict) -> str:
        query_params = (row["url"] or "").partition("#")[0].partition("?")[2].split("&")
        return next(
            (param[4:] for param in query_params if param.startswith("ref=")), ""
        )

    activity_by_id = {
        row["activity_id"]: row for row in read_table_rows(data_dir, "activity")
    }
    touches_by_person = defaultdict(list)
    for row in activity_by_id.values():
        if (
            row["kind"] == "view"
            and extract_campaign(row)
            and " " not in row["url"]
            and row["occurred_at"]
        ):
            touches_by_person[row["person_id"]].append(
                (row["occurred_at"], row["activity_id"])
            )
    touches_by_person.pop(None, None)

    def expected_row(order: dict) -> tuple:
        order_fields = (order["activity_id"], order["person_id"], order["amount"])
        ordered_at = order["occurred_at"]
        recent_touches = [
            touch
            for touch in touches_by_person[order["person_id"]]
            if ordered_at and ordered_at - timedelta(days=7) <= touch[0] <= ordered_at
        ]
        if not recent_touches:
            return *order_fields, 0, None, None, None
        last_touch = activity_by_id[max(recent_touches)[1]]
        device = (
            plain.value_if_type(
                (plain.json_object(last_touch["attrs"]) or {}).get("device"), dict
            )
            or {}
        )
        return (
            *order_fields,
            len(recent_touches),
            last_touch["activity_id"],
            extract_campaign(last_touch),
            plain.value_if_type(device.get("os"), str),
        )

    orders = (row for row in activity_by_id.values() if row["kind"] == "order")
    assert_same_rows(
        marts.campaign_attribution(spark, data_dir), map(expected_row, orders)
    )


def test_campaign_attribution_handles_json_edge_cases(spark, tmp_path):
    schema = (
        "activity_id bigint, person_id bigint, kind string, url string, attrs string"
    )
    rows = [
        (n, n // 2, ("view", "order")[n % 2], "?ref=a", JSON_TEXTS[n // 2])
        for n in range(2 * len(JSON_TEXTS))
    ]
    constant_exprs = "TIMESTAMP_NTZ '2025-01-01' AS occurred_at", "1 AS amount"
    activity_df = create_local_df(spark, rows, schema).selectExpr("*", *constant_exprs)
    activity_df.write.parquet(str(tmp_path / "activity.parquet"))
    devices = (
        plain.value_if_type((plain.json_object(text) or {}).get("device"), dict) or {}
        for text in JSON_TEXTS
    )
    expected = [
        (n, plain.value_if_type(device.get("os"), str))
        for n, device in enumerate(devices)
    ]
    assert_same_rows(
        marts.campaign_attribution(spark, str(tmp_path)).select("person_id", "os"),
        expected,
    )


def test_upload_lines(spark, data_dir):
    expected = [
        (row["filename"], line.decode())
        for row in read_table_rows(data_dir, "uploads")
        if plain.decoded(row["content"]) is not None
        for line in row["content"].removeprefix(b"\xef\xbb\xbf").splitlines()
    ]
    assert_same_rows(uploads.upload_lines(spark, data_dir), expected)


def test_uploads_as_json_matches_csv_dictreader(spark, data_dir, tmp_path):
    expected_records = {}
    expected_rows = []
    rejected_files = set()
    for filename, _, content in map(dict.values, read_table_rows(data_dir, "uploads")):
        try:
            records = list(csv.DictReader(io.StringIO(content.decode())))
        except (UnicodeDecodeError, csv.Error):
            rejected_files.add(filename)
            continue
        for record_no, record in enumerate(records, 1):
            collision_renames = {"null": "null_"} if None in record else {}
            members = {
                collision_renames.get(field, field): value
                for field, value in record.items()
            }
            expected_records[filename, record_no] = json.loads(json.dumps(members))
            expected_rows += [
                (filename, record_no, "null", position, value)
                for position, value in enumerate(record.pop(None, []), 1)
            ]
            expected_rows += [
                (filename, record_no, field, 0, value)
                for field, value in record.items()
            ]

    assert_same_rows(
        uploads.uploads_as_json(spark, data_dir, str(tmp_path)), expected_rows
    )
    written_records = {
        (line["filename"], line["record_no"]): line["record"]
        for line in json_lines(tmp_path / "records")
    }
    assert written_records == expected_records
    assert all(
        list(written_records[key]) == list(expected_records[key])
        for key in expected_records
    )
    assert {
        line["filename"] for line in json_lines(tmp_path / "rejected")
    } == rejected_files


def test_full_names_per_upload(spark, data_dir, tmp_path):
    def parse_people(content: bytes) -> list[list] | None:
        header, *records = plain.parse_csv_records(
            (plain.decoded(content) or "").removeprefix("\N{BOM}")
        ) or [[]]
        header, required_columns = [name.lower() for name in header], (
            "first_name",
            "last_name",
            "age",
        )
        if any(header.count(name) != 1 for name in required_columns):
            return None
        people = [
            [plain.cell(cells, header.index(name)) for name in required_columns]
            for cells in records
        ]
        return (
            people
            if all(
                re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", age or "0") for _, _, age in people
            )
            else None
        )

    people_by_file = {
        row["filename"]: parse_people(row["content"])
        for row in read_table_rows(data_dir, "uploads")
    }
    expected = [
        (
            filename,
            first,
            last,
            float(age),
            full_name := first and last and f"{first} {last}",
            full_name and full_name.upper(),
        )
        for filename, people in people_by_file.items()
        for first, last, age in people or ()
        if float(age or 0) > 18
    ]
    assert_same_rows(
        uploads.full_names_per_upload(spark, data_dir, str(tmp_path)), expected
    )
    failures = json_lines(tmp_path / "failures")
    assert sorted(line["filename"] for line in failures) == sorted(
        filename for filename in people_by_file if people_by_file[filename] is None
    )
    assert all(line["reason"] for line in failures)
    assert_same_rows(uploads.unusable_uploads(spark, data_dir), failures)


def test_referral_roots(spark, data_dir):
    edges = [
        (row["person_id"], row["referrer_id"])
        for row in read_table_rows(data_dir, "people")
    ]
    assert_same_rows(networks.referral_roots(spark, data_dir), plain.chain_roots(edges))


def test_linked_profiles(spark, data_dir):
    person_contacts = [
        (
            row["person_id"],
            ((contact or {}).get("value") or "").strip(" ").lower() or None,
        )
        for row in read_table_rows(data_dir, "profiles")
        for contact in row["contacts"] or [None]
    ]
    assert_same_rows(
        networks.linked_profiles(spark, data_dir),
        plain.connected_components(person_contacts),
    )


def assert_within_tolerance(estimate: int, exact: int, rel_tol: float) -> None:
    assert abs(estimate - exact) <= (max(2, rel_tol * exact) if exact else 0)


def test_estimated_reach_per_kind(spark, data_dir):
    sql = "SELECT kind, count(*), count(DISTINCT person_id), count(DISTINCT url) FROM activity GROUP BY kind"
    exact_counts = {
        kind: counts
        for kind, *counts in create_duckdb_connection(data_dir).sql(sql).fetchall()
    }
    for row in aggregates.estimated_reach_per_kind(spark, data_dir).collect():
        n_rows, n_persons, n_urls = exact_counts.pop(row.kind)
        assert row.n_rows == n_rows
        assert_within_tolerance(row.approx_persons, n_persons, 0.06)
        assert_within_tolerance(row.approx_urls, n_urls, 0.06)
    assert not exact_counts


def test_reach_from_daily_sketches(spark, data_dir):
    sql = """
        SELECT channel, coalesce(month, 'all'), count(DISTINCT occurred_at::DATE), count(DISTINCT person_id)
        FROM (SELECT *, strftime(occurred_at, '%Y-%m') AS month FROM activity)
        WHERE person_id IS NOT NULL AND month IS NOT NULL GROUP BY channel, ROLLUP (month)
    """
    exact_counts = {
        (channel, period): counts
        for channel, period, *counts in create_duckdb_connection(data_dir)
        .sql(sql)
        .fetchall()
    }
    for row in reports.reach_from_daily_sketches(spark, data_dir).collect():
        n_days, n_persons = exact_counts.pop((row.channel, row.period))
        assert row.n_days == n_days
        assert_within_tolerance(row.approx_persons, n_persons, 0.03)
    assert not exact_counts


def test_estimated_durations_are_within_rank_error_bound(spark, awkward_tables):
    for data_dir in (awkward_tables, get_sample_data_dir("sf0.1")):
        durations_by_city = defaultdict(list)
        for city, duration in (
            create_duckdb_connection(data_dir)
            .sql("SELECT city_code, duration_s FROM activity")
            .fetchall()
        ):
            if duration is not None and math.isfinite(duration):
                durations_by_city[city].append(duration)
        for row in aggregates.estimated_durations(spark, data_dir).collect():
            values = sorted(durations_by_city.pop(row.city_code))
            assert row.n == len(values)
            for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                min_rank = bisect.bisect_left(values, estimate) + 1
                max_rank = bisect.bisect_right(values, estimate)
                tolerance = 0.001 * row.n + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
                )
        assert not durations_by_city


def test_jobs_return_no_rows_on_empty_tables(spark, empty_tables):
    jobs = [
        *(
            nested.device_attributes,
            nested.feed_fields,
            expressions.fingerprints_and_flags,
            uploads.upload_lines,
        ),
        *(
            uploads.uploads_as_json,
            uploads.full_names_per_upload,
            networks.referral_roots,
            networks.linked_profiles,
        ),
        *(
            aggregates.estimated_reach_per_kind,
            aggregates.estimated_durations,
            reports.reach_from_daily_sketches,
        ),
    ]
    assert [job(spark, empty_tables).count() for job in jobs] == [0] * len(jobs)
