"""Tests for running templates from file bindings, a request queue and the command line."""

import itertools
import json
import os

import pytest

from jobloom import (
    FileBinding,
    Flow,
    RunRequest,
    Template,
    TemplateStore,
    run_queued_requests,
    run_request,
    template_of,
)
from jobloom.cli import main
from jobloom.errors import (
    InvalidDocument,
    InvalidPath,
    JobFailed,
    MissingSink,
    TemplateNotFound,
)
from jobloom.jobs import templates
from jobloom.jobs.tables import document
from jobloom.session import run_concurrently
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_sample_data_dir,
)

PEOPLE_CSV = 'person_id,first_name,last_name,age\n1,Ada,"Groß, Jr.",036\n2,Bo,Lund,18\n3,Cy,,19\n4,Di,Roy,\n'
ADULTS_CSV = """\
person_id,first_name,last_name,age,name,name_upper
1,Ada,"Groß, Jr.",36,"Ada Groß, Jr.","ADA GROSS, JR."
3,Cy,,19,,
"""


@pytest.fixture
def root(tmp_path):
    (tmp_path / "storage").mkdir()
    (tmp_path / "storage" / "data.csv").write_text(PEOPLE_CSV, encoding="utf-8")
    return tmp_path / "storage"


def test_full_names_template_publishes_single_file(spark, root):
    for _ in range(2):
        result_df = templates.publish_full_names(spark, str(root))
        assert (root / "output.csv").read_text(encoding="utf-8") == ADULTS_CSV
        assert (
            sorted(os.listdir(root)) == ["data.csv", "output.csv"]
            and result_df.count() == 2
        )


def test_template_can_overwrite_source_file(spark, root):
    templates.publish_full_names(spark, str(root), sink="data.csv")
    assert (root / "data.csv").read_text(encoding="utf-8") == ADULTS_CSV


@pytest.mark.parametrize(
    ("sink", "error"),
    [
        (FileBinding("out.csv", "Output_data"), MissingSink),
        (FileBinding("../out.csv", "output_data"), InvalidPath),
        (FileBinding("out.sheet", "output_data"), InvalidPath),
    ],
)
def test_rejects_invalid_binding_before_writing(spark, root, sink, error):
    request = RunRequest((FileBinding("data.csv", "input_data"),), (sink,))
    with pytest.raises(error):
        run_request(spark, document("full_names"), request, str(root))
    assert [path.name for path in root.parent.rglob("*")] == ["storage", "data.csv"]


def test_city_ages_template_runs_all_six_steps(spark, awkward_tables, tmp_path):
    (tmp_path / "people.csv").write_text(
        "person_id,age,city_code\n1,22,AA-1\n2,30,AA-1\n3,21,AA-1\n4,40,aa-1\n5,40,\n"
    )
    result_df = templates.city_ages(spark, awkward_tables, str(tmp_path / "people.csv"))
    expected_extra = create_duckdb_connection(awkward_tables).sql(
        """SELECT 'people_extra', city_code, true, count(*), avg(age), city_name
           FROM people_extra JOIN cities USING (city_code) WHERE age > 21 AND isfinite(age) GROUP BY ALL"""
    )
    assert_same_rows(
        result_df, [("people", "AA-1", True, 2, 26.0, "Aa"), *expected_extra.fetchall()]
    )


def test_queued_requests_report_first_applicable_status(spark, root, tmp_path):
    store = TemplateStore(spark, str(tmp_path / "templates"))
    copy_id = store.add(template_of(Flow("data"), name="copy"))
    division_id = store.add(
        template_of(Flow("data").map(x="1 / (age - 18)").named("out"), name="dividing")
    )
    (tmp_path / "templates" / "9.json").write_text(
        '{"sources": [], "sinks": [], "transformations": [{"input": "a"}]}'
    )
    sources = [("data.csv", "data")]
    sinks = [("out.json", "data")]
    cases = [
        (
            "ok",
            copy_id,
            [("x.csv", "data"), *sources, None, (None, "data"), ("../x", "spare")],
            [("x.csv", "data"), *sinks],
        ),
        ("not_found", 8, [], []),
        ("failed", 9, [], []),
        ("missing_source", copy_id, [("data.csv", "Data"), ("data.csv", None)], []),
        ("missing_sink", copy_id, [("absent.sheet", "data")], []),
        ("failed", copy_id, [("absent.csv", "data")], sinks),
        ("failed", copy_id, sources, [("out.tsv", "data")]),
        ("failed", division_id, sources, [("out.csv", "out")]),
    ]
    bindings_type = "array<struct<path: string, dataset: string>>"
    requests_df = spark.createDataFrame(
        [(request_id, *request) for request_id, (_, *request) in enumerate(cases)],
        f"request_id bigint, template_id bigint, source_files {bindings_type}, sink_files {bindings_type}",
    )
    report_df = run_queued_requests(
        requests_df, store.table(), str(root), str(tmp_path / "out")
    )

    failures = [
        (i, status, None, None, None, None) for i, (status, *_) in enumerate(cases) if i
    ]
    assert_same_rows(
        report_df.drop("error"),
        [(0, "ok", "data", "out.json", PEOPLE_CSV.split()[0], 4), *failures],
    )
    assert report_df.filter("(status = 'ok') <> (error IS NULL)").isEmpty()
    assert [path for path in (tmp_path / "out").rglob("*") if path.is_file()] == [
        tmp_path / "out" / "0" / "out.json"
    ]


def run_requests(
    spark, root, output_dir, steps: list[dict], sources: list[str], **options
):
    """Run one request per source file, using a template built from ``steps``."""
    definition = json.dumps(
        {
            "sources": [{"name": "data"}],
            "sinks": [{"name": "data"}],
            "transformations": steps,
        }
    )
    bindings_type = "array<struct<path: string, dataset: string>>"
    requests_df = spark.createDataFrame(
        [
            (request_id, 1, [(source, "data")], [("out.json", "data")])
            for request_id, source in enumerate(sources)
        ],
        f"request_id bigint, template_id bigint, source_files {bindings_type}, sink_files {bindings_type}",
    )
    templates_df = spark.createDataFrame(
        [(1, definition)], "id bigint, json_definition string"
    )
    report_df = run_queued_requests(
        requests_df, templates_df, str(root), str(output_dir), **options
    )
    return report_df.select("request_id", "status", "n_rows")


def test_bound_paths_are_not_expanded_as_globs(spark, root, tmp_path):
    for path, text in [
        ("../outside.csv", "a\n1\n"),
        ("data1.csv", "a\n1\n"),
        ("data[1].csv", "a\n1\n2\n"),
    ]:
        (root / path).write_text(text)

    def count_output_rows(path: str) -> int:
        request = RunRequest(
            (FileBinding(path, "data"),), (FileBinding("out.json", "data"),)
        )
        return (
            run_request(spark, template_of(Flow("data")), request, str(root))
            .outputs[0]
            .n_rows
        )

    assert count_output_rows("data[1].csv") == 2
    with pytest.raises(JobFailed, match="PATH_NOT_FOUND"):
        count_output_rows("{../outside,none}.csv")
    report_df = run_requests(
        spark,
        root,
        tmp_path / "out",
        [],
        ["data[1].csv", "{../outside,none}.csv", "*.csv"],
    )
    assert_same_rows(
        report_df, [(0, "ok", 2), (1, "failed", None), (2, "failed", None)]
    )


@pytest.mark.parametrize(
    "step",
    [
        {
            "left": "data",
            "right": "data",
            "output": "data",
            "on": "person_id",
            "how": "semi",
            "skewed": False,
        },
        {
            "input": "data",
            "output": "data",
            "window": {"order_by": ["age"], "columns": {"n": {"function": "rank"}}},
        },
    ],
)
def test_queued_templates_require_opt_in_for_extended_steps(
    spark, root, tmp_path, step
):
    assert_same_rows(
        run_requests(spark, root, tmp_path, [step], ["data.csv"]), [(0, "failed", None)]
    )
    assert_same_rows(
        run_requests(spark, root, tmp_path, [step], ["data.csv"], extended_steps=True),
        [(0, "ok", 4)],
    )


def test_paginated_queue_can_write_directories(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr("jobloom.plans.requests.REQUESTS_PER_PAGE", 2)
    report_df = run_requests(
        spark, root, tmp_path / "out", [], ["data.csv"] * 5, single_files=False
    )
    assert_same_rows(report_df, [(request_id, "ok", 4) for request_id in range(5)])
    assert (
        len(report_df.inputFiles()) == 3
        and (tmp_path / "out" / "4" / "out.json").is_dir()
    )


def test_run_concurrently_limits_prefetch_from_unbounded_queue(spark):
    queue = itertools.count()
    assert list(
        itertools.islice(run_concurrently(spark, abs, queue, at_once=2), 50)
    ) == list(range(50))
    assert next(queue) < 60


def test_only_potential_cluster_failures_are_logged_as_errors(
    spark, root, tmp_path, caplog
):
    division_step = {
        "input": "data",
        "output": "data",
        "new_column": "x",
        "expression": "1 / (age - 18)",
    }
    run_requests(
        spark, root, tmp_path / "out", [division_step], ["absent.csv", "data.csv"]
    )
    errors = [
        record
        for record in caplog.records
        if record.name.startswith("jobloom") and record.levelname == "ERROR"
    ]
    assert [record.args for record in errors] == [(1,)]


def test_sample_requests_report_expected_statuses_and_row_counts(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    spenders_sql = "SELECT person_id FROM activity WHERE kind = 'order' GROUP BY 1 HAVING sum(amount) >= 166"
    elders_sql = "SELECT 1 FROM {} WHERE age BETWEEN 64 AND 120 GROUP BY city_code HAVING count(*) > 1"
    all_people_sql = "FROM people UNION BY NAME FROM people_extra"
    sql_by_output = {
        (2, "elders.csv"): elders_sql.format("people"),
        (3, "elders.v2.json"): elders_sql.format("people_extra"),
        (4, "cities_copy.json"): "FROM cities",
        (
            9,
            "spenders.parquet",
        ): f"FROM people SEMI JOIN ({spenders_sql}) USING (person_id)",
        (9, "others.orc"): f"FROM people ANTI JOIN ({spenders_sql}) USING (person_id)",
        (
            11,
            "pairs.parquet",
        ): f"SELECT DISTINCT person_id, city_code FROM ({all_people_sql})",
        (
            12,
            "leaders.csv",
        ): """FROM people LEFT JOIN cities USING (city_code)
                                QUALIFY rank() OVER (PARTITION BY region_name ORDER BY balance DESC NULLS LAST) <= 2""",
        (14, "tags.json"): "SELECT DISTINCT unnest(tags) FROM profiles",
    }
    report_rows = templates.request_outcomes(
        spark, data_dir, str(tmp_path), single_files=True
    ).collect()

    row_counts = {
        (row.request_id, row.path): row.n_rows
        for row in report_rows
        if row.status == "ok"
    }
    assert row_counts == {
        key: len(create_duckdb_connection(data_dir).sql(sql).fetchall())
        for key, sql in sql_by_output.items()
    }
    assert {
        (int(path.parent.name), path.name)
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == set(row_counts)
    error_statuses = {
        row.request_id: row.status for row in report_rows if row.status != "ok"
    }
    expected_failed = dict.fromkeys((1, 5, 6, 8, 10), "failed")
    assert error_statuses == expected_failed | {
        7: "not_found",
        13: "missing_sink",
        15: "missing_source",
    }


def test_queued_outputs_default_to_part_files_with_same_report(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    parts_dir = tmp_path / "parts"
    report_df = templates.request_outcomes(spark, data_dir, str(parts_dir))
    output_paths = [
        parts_dir / str(row.request_id) / row.path
        for row in report_df.filter("status = 'ok'").collect()
    ]
    assert output_paths and all(
        path.is_dir() and any(path.glob("part-*")) for path in output_paths
    )
    assert_same_rows(
        report_df,
        templates.request_outcomes(
            spark, data_dir, str(tmp_path / "files"), single_files=True
        ),
    )


def test_template_store_assigns_ids_and_requires_unique_names(spark, tmp_path):
    store = TemplateStore(spark, str(tmp_path / "new"))
    template = Template.from_json(document("full_names"))
    assert (store.ids(), store.add(template), store.get(1), store.ids()) == (
        [],
        1,
        template,
        [1],
    )
    for invalid_template in (template, template_of(Flow("nameless"))):
        with pytest.raises(InvalidDocument):
            store.add(invalid_template)
    with pytest.raises(TemplateNotFound):
        store.get(2)


class TestCommandLine:
    @pytest.fixture
    def jobloom(self, spark, tmp_path, capsys):
        """Return a CLI runner that passes a dictionary argument as a JSON file."""

        def run_cli(*args) -> dict | str:
            json_path = tmp_path / "document.json"
            for arg in args:
                if isinstance(arg, dict):
                    json_path.write_text(json.dumps(arg))
            exit_code = main(
                [str(json_path if isinstance(arg, dict) else arg) for arg in args],
                spark,
            )
            captured = capsys.readouterr()
            return json.loads(captured.out) if exit_code == 0 else captured.err

        return run_cli

    def test_template_workflow_end_to_end(self, jobloom, root, tmp_path):
        store_args = ("--store", tmp_path / "templates")
        assert jobloom(
            "add-template", json.loads(document("full_names")), *store_args
        ) == {"id": 1, "name": "full_names"}
        assert len(jobloom("show-template", 1, *store_args)["transformations"]) == 3
        assert "no template 2" in jobloom("show-template", 2, *store_args)

        request = {
            "template_id": 1,
            "source_files": [{"path": "data.csv", "dataset": "input_data"}],
            "sink_files": [{"path": "adults.csv", "dataset": "output_data"}],
        }
        assert (
            jobloom("request", request, "--root", root, *store_args)["outputs"][0][
                "n_rows"
            ]
            == 2
        )
        assert (root / "adults.csv").read_text(encoding="utf-8") == ADULTS_CSV
        assert (
            jobloom("to-json", root / "adults.csv", root / "adults.json")["n_rows"] == 2
        )
        assert "no file" in jobloom(
            "to-json", root / "absent.csv", root / "absent.json"
        )

    def test_check_and_run_job(self, jobloom, root):
        job = {
            "sources": [
                {
                    "name": "a",
                    "format": "csv",
                    "path": "${root}/data.csv",
                    "options": {"header": "true"},
                }
            ],
            "transformations": [
                {
                    "input": "a",
                    "output": "b",
                    "group_by": [],
                    "aggregation": {"n": "count(age)"},
                }
            ],
            "sinks": [
                {
                    "input": "b",
                    "format": "json",
                    "path": "${root}/count.json",
                    "options": {},
                }
            ],
        }
        assert jobloom("check", job, "--set", f"root={root}") == {"b": ["n bigint"]}
        assert "PATH_NOT_FOUND" in jobloom("check", job, "--set", f"root={root}/absent")
        assert os.listdir(root) == ["data.csv"]
        assert (
            jobloom(
                "run", job, "--set", f"root={root}", "--single-files", "--job-id", "a,b"
            )["job_id"]
            == "a,b"
        )
        assert (root / "count.json").read_text() == '{"n":3}\n'
