"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from jobloom import Flow, Job, Sink, Template, apply_steps, template_of
from jobloom.errors import JobError
from jobloom.estimates import fits_broadcast
from jobloom.jobs import (
    aggregates,
    joins,
    nested,
    networks,
    projections,
    reports,
    sets,
    uploads,
    windows,
)
from jobloom.jobs.tables import read_table
from jobloom.plans.sharing import shared_datasets
from jobloom.workspace import (
    collect_bounded,
    materialize,
    shared_folder,
    temporary_folder,
)
from tests.support import get_physical_plan, get_sample_data_dir


@pytest.fixture
def plan(spark, as_if_large):
    return lambda job: get_physical_plan(job(spark, get_sample_data_dir("sf0.001")))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(kind,order)" in plan(joins.people_who_ordered)
    assert "GreaterThan(age,1)" in plan(projections.people_past_one)
    assert "ReadSchema: struct<c_custkey:bigint,c_mktsegment:string>" in plan(
        reports.segment_revenue
    )
    pruned_nested_schema = (
        "ReadSchema: struct<person_id:bigint,address:struct<postal_code:string>>"
    )
    assert pruned_nested_schema in plan(joins.activity_with_profiles)


@pytest.mark.parametrize(
    "job",
    [
        *(
            joins.membership_pairs,
            joins.people_in_age_bands,
            joins.memberships_in_force,
            joins.latest_membership,
        ),
        *(
            projections.wealthy_buyers,
            windows.buyer_ranking,
            reports.predicted_amounts,
            aggregates.exact_durations,
        ),
        *(
            nested.device_attributes,
            nested.feed_fields,
            uploads.upload_lines,
            uploads.unusable_uploads,
        ),
    ],
)
def test_jobs_avoid_cartesian_joins_and_python_udfs(plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|InArrow", plan(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        *(
            windows.amount_ranks,
            windows.buyer_ranking,
            windows.neighbouring_activity,
            windows.running_amounts,
        ),
        *(windows.last_day_activity, joins.latest_membership),
    ],
)
def test_ordered_jobs_partition_by_slice(plan, job):
    assert "_slice" in re.search(r"Exchange hashpartitioning\(.*", plan(job))[0]


@pytest.mark.parametrize(
    ("job", "divided_by"),
    [
        *(
            (job, "_slice")
            for job in (
                windows.amount_ranks,
                windows.buyer_ranking,
                windows.neighbouring_activity,
            )
        ),
        *(
            (job, "_slice")
            for job in (
                windows.running_amounts,
                windows.last_day_activity,
                joins.latest_membership,
            )
        ),
        *(
            (job, "_slice")
            for job in (aggregates.exact_durations, aggregates.tier_histories)
        ),
        *(
            (job, "_bucket")
            for job in (joins.people_in_age_bands, joins.memberships_in_force)
        ),
        (windows.person_sessions, "window"),
    ],
)
def test_skew_handling_survives_json_round_trip(plan, monkeypatch, job, divided_by):
    def run_flow_via_json(spark, data_dir, flow):
        steps = Template.from_json(template_of(flow).to_json()).transformations
        assert steps == flow.steps
        return apply_steps(
            steps, {table: read_table(spark, data_dir, table) for table in flow.inputs}
        )[flow.name]

    monkeypatch.setitem(job.__globals__, "run_flow", run_flow_via_json)
    assert re.search(rf"Exchange hashpartitioning\(.*{divided_by}", plan(job))


def test_sliced_window_and_summary_reuse_scan_and_shuffle(spark, as_if_large):
    result_df = windows.running_amounts(spark, get_sample_data_dir("sf0.001"))
    result_df.collect()
    assert get_physical_plan(result_df).count(
        "FileScan"
    ) == 1 and "ReusedExchange" in get_physical_plan(result_df)


def test_json_attributes_are_parsed_once(plan):
    assert plan(nested.device_attributes).count("from_json") == 1


def test_referral_roots_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    networks.referral_roots(spark, get_sample_data_dir("sf0.001"))
    assert [
        path.name.split("-")[0] for path in set(checkpoint_dir.iterdir()) - paths_before
    ] == ["roots"]


def test_collect_bounded_limits_rows_and_bytes(spark):
    keys_df = spark.range(100).selectExpr(
        "repeat('x', if(id % 2 = 0, 100000, 10)) AS key"
    )
    assert collect_bounded(keys_df, 20)["key"].to_pylist() == ["x" * 10] * 20


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(windows.largest_orders_per_person)
    )
    assert "TakeOrderedAndProject(limit=100" in plan(windows.largest_orders)


@pytest.mark.parametrize(
    "job",
    [sets.people_in_both, sets.people_only_delivered, aggregates.person_highlights],
)
def test_job_uses_single_shuffle(plan, job):
    assert plan(job).count("Exchange") == 1


def test_caches_only_expensive_or_nondeterministic_datasets_shared_by_sinks(spark):
    log_df = spark.range(1 << 40).selectExpr("id AS person", "id % 2 AS kind")
    sources = {"log": log_df, "kinds": spark.range(2).toDF("kind")}

    def get_cached_names(*flows: Flow) -> list[str]:
        job = Job(
            (),
            template_of(*flows).transformations,
            tuple(Sink(flow.name, "csv", "path") for flow in flows),
        )
        with shared_datasets(job, sources) as datasets:
            return [name for name, df in datasets.items() if df.is_cached]

    orders = Flow("log").filter("kind = 1")
    totals = orders.reduce("person", n="count(*)").map(twice="2 * n")
    lookup_join = orders.join(Flow("kinds"), "kind")
    semi_join = orders.join(Flow("log"), "person", "semi")
    assert (
        get_cached_names(orders, totals)
        == get_cached_names(totals.filter("n > 1").merge(totals))
        == []
    )
    assert get_cached_names(orders, totals, totals.filter("n > 1")) == [totals.name]
    assert get_cached_names(
        lookup_join, lookup_join.select("kind"), semi_join, semi_join.select("kind")
    ) == [lookup_join.name, semi_join.name]
    nondeterministic = orders.map(lot="rand()")
    assert get_cached_names(nondeterministic, nondeterministic.select("lot")) == [
        nondeterministic.name
    ]


def test_fits_broadcast_requires_known_small_size(spark):
    huge_df = spark.range(1 << 60)
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")
    dfs = (spark.range(1000), huge_df, huge_df.join(huge_df, "id"), unknown_size_df)
    assert list(map(fits_broadcast, dfs)) == [True, False, False, False]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_temporary_folder_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_folder(spark) as temp_dir:
        assert (
            materialize(spark.range(3), "test", temp_dir).count() == 3
            and set(checkpoint_dir.iterdir()) > paths_before
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
