"""Tests for parsing, serializing and binding job documents. No Spark session is required."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobloom import (
    Filter,
    Flow,
    Job,
    Join,
    Map,
    Merge,
    Reduce,
    Select,
    Sink,
    Source,
    Step,
    Template,
    template_of,
)
from jobloom.errors import (
    InvalidDocument,
    InvalidPath,
    MissingSink,
    MissingSource,
    UnknownDataset,
)
from jobloom.jobs.tables import document
from jobloom.sources.formats import infer_format, resolve_under_root

texts = st.text(max_size=6)
lists = st.lists(texts, max_size=3).map(tuple)
mappings = st.dictionaries(texts, texts, max_size=3)
single_input_fields = {"input": texts, "output": texts, "enabled": st.booleans()}
two_input_fields = {"left": texts, "right": texts, "output": texts}
steps = st.one_of(
    st.builds(Select, columns=lists, **single_input_fields),
    st.builds(Filter, condition=texts, **single_input_fields),
    st.builds(Map, new_column=texts, expression=texts, **single_input_fields),
    st.builds(Reduce, group_by=lists, aggregation=mappings, **single_input_fields),
    st.builds(Join, on=texts, how=texts, skewed=st.booleans(), **two_input_fields),
    st.builds(Merge, **two_input_fields),
)
sources = st.builds(Source, texts, texts, texts, mappings, st.none() | texts)
sinks = st.builds(Sink, texts, texts, texts, mappings, st.booleans(), lists)

FILTER = {"input": "a", "output": "b", "condition": "true"}
MERGE = {"left": "a", "right": "b", "output": "c"}


@given(
    st.builds(
        Job,
        *(
            st.lists(strategy, max_size=4).map(tuple)
            for strategy in (sources, steps, sinks)
        ),
    )
)
def test_job_round_trips_through_json(job):
    assert Job.from_json(job.to_json()) == job


@given(steps)
def test_infers_step_type_from_fields(step):
    fields = step.to_dict()
    del fields["operation"]
    assert Step.from_dict(fields) == step


def test_parses_all_six_step_types_in_order():
    job = Job.from_json(document("city_ages"))
    assert {type(step) for step in job.transformations} == {
        Select,
        Filter,
        Map,
        Reduce,
        Join,
        Merge,
    }
    assert [step.enabled for step in job.transformations[:2]] == [False, True]
    assert list(job.transformations[3].aggregation) == ["count", "avg_age", "origin"]


@pytest.mark.parametrize(
    ("step", "message"),
    [
        ({"operation": "Filter", **FILTER, "limit": 1}, r"unknown fields \['limit'\]"),
        ({"operation": "Map", **FILTER}, "missing fields"),
        ({"operation": "filter", **FILTER}, "unknown operation"),
        ({**FILTER, "columns": []}, "no kind of step"),
        ({**FILTER, "condition": True}, "condition: expected text"),
        ({**FILTER, "enabled": None}, "enabled: expected true or false"),
        ({"input": "a", "output": "b", "columns": "x"}, "columns: expected a list"),
        ({"operation": "Merge", **MERGE, "enabled": True}, "unknown fields"),
        (
            {"operation": "Join", **MERGE, "on": "k", "how": "inner", "enabled": False},
            "unknown fields",
        ),
        ({"operation": "Join", **MERGE, "on": "k"}, r"missing fields \['how'\]"),
        (
            {"operation": "Join", **MERGE, "on": ["k"], "how": "inner"},
            "on: expected text",
        ),
        ("Filter", "expected an object"),
    ],
)
def test_malformed_step_error_includes_location(step, message):
    with pytest.raises(InvalidDocument, match=rf"transformations\[1\].*{message}"):
        Job.from_dict({"sources": [], "transformations": [FILTER, step], "sinks": []})


@pytest.mark.parametrize("text", ["", "{", "[]", '{"sources": [], "sinks": []}'])
def test_rejects_invalid_job_document(text):
    with pytest.raises(InvalidDocument):
        Job.from_json(text)


def test_source_requires_string_options_and_ignores_unknown_fields():
    source = {
        "name": "a",
        "format": "csv",
        "path": "p",
        "note": "kept by the sales team",
    }
    assert Source.from_dict(source) == Source("a", "csv", "p")
    with pytest.raises(InvalidDocument, match="options.header"):
        Source.from_dict({**source, "options": {"header": True}})


@pytest.mark.parametrize(
    ("word", "meaning"),
    [("false", False), (0, False), ("Off", False), ("yes", True), (1, True)],
)
def test_coerces_enabled_to_boolean(word, meaning):
    assert Step.from_dict({**FILTER, "enabled": word}).enabled is meaning


def test_job_with_unknown_datasets_parses_but_fails_validation():
    job = Job.from_dict({"sources": [], "transformations": [FILTER], "sinks": []})
    with pytest.raises(UnknownDataset, match=r"\['a'\]"):
        job.check()


def test_substitutes_path_placeholders():
    job = Job(
        (Source("a", "csv", "${home}/a.csv"),), (), (Sink("a", "csv", "${home}/b$$"),)
    )
    resolved = job.with_paths(home="s3a://bucket")
    assert (resolved.sources[0].path, resolved.sinks[0].path) == (
        "s3a://bucket/a.csv",
        "s3a://bucket/b$",
    )
    with pytest.raises(InvalidDocument, match="home"):
        job.with_paths(away="x")


class TestBinding:
    template = Template.from_dict(
        {
            "sources": [{"name": "a"}],
            "transformations": [FILTER],
            "sinks": [{"name": n} for n in ("b", "a", "b")],
        }
    )

    def test_uses_last_binding_drops_unused_and_preserves_sink_order(self):
        job = self.template.bind(
            [
                Source("a", "csv", "first"),
                Source("spare", "csv", "x"),
                Source("a", "csv", "last"),
            ],
            [
                Sink("a", "csv", "copy"),
                Sink("b", "csv", "first"),
                Sink("b", "csv", "last"),
            ],
        )
        assert [source.path for source in job.sources] == ["last"]
        assert [(sink.input, sink.path) for sink in job.sinks] == [
            ("b", "last"),
            ("a", "copy"),
        ]

    def test_reports_missing_sources_before_sinks_and_is_case_sensitive(self):
        with pytest.raises(MissingSource, match=r"\['a'\]"):
            self.template.bind([Source("A", "csv", "x")], [])
        with pytest.raises(MissingSink, match=r"\['b', 'a'\]"):
            self.template.bind([Source("a", "csv", "x")], [])


class TestFlows:
    def test_branches_share_common_steps_and_round_trip_through_json(self):
        adults = Flow("people").filter("age > 18")
        template = template_of(
            adults.select("name").named("names"),
            adults.reduce(n="count(*)").named("count"),
        )
        assert [type(step) for step in template.transformations] == [
            Filter,
            Select,
            Reduce,
        ]
        assert [slot.name for slot in (*template.sources, *template.sinks)] == [
            "people",
            "names",
            "count",
        ]
        assert Template.from_json(template.to_json()) == template

    def test_rejects_duplicate_dataset_names(self):
        people = Flow("people")
        with pytest.raises(InvalidDocument):
            people.filter("active").named("people").merge(people)
        with pytest.raises(InvalidDocument):
            template_of(
                people.filter("active").named("x"), people.select("age").named("x")
            )


@pytest.mark.parametrize(
    ("path", "name", "options"),
    [
        ("a.v2.CSV", "csv", {"header": "true", "inferSchema": "true"}),
        ("a.tsv", "csv", {"header": "true", "inferSchema": "true", "sep": "\t"}),
        ("x.csv/a.jsonl.gz", "json", {"compression": "gzip"}),
        ("a.parquet/", "parquet", {}),
        ("a.txt", "text", {}),
    ],
)
def test_infers_format_from_extension(path, name, options):
    assert (infer_format(path).name, infer_format(path).options) == (name, options)


@pytest.mark.parametrize("path", ["a", ".csv", "a.csv.bak", "a.gz", "a.csv/b"])
def test_rejects_unknown_extensions(path):
    with pytest.raises(InvalidPath):
        infer_format(path)


def test_resolved_paths_stay_under_root():
    assert (
        resolve_under_root("s3a://bucket/root/", "/a/../b/c.csv")
        == "s3a://bucket/root/b/c.csv"
    )
    for path in ("../x.csv", "a/../../x.csv", "/../x.csv", "", "a/.."):
        with pytest.raises(InvalidPath):
            resolve_under_root("/root", path)
