"""Tests that sinks publish only complete outputs, overwrite previous ones and clean up temporary files."""

import gzip
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest

from jobloom import Flow, Job, Sink, Source, cancel_job, run_job, template_of
from jobloom.errors import (
    InvalidDocument,
    InvalidPath,
    JobFailed,
    PublishFailed,
    UnknownDataset,
)
from jobloom.jobs.exports import archive_inactive_people
from jobloom.jobs.tables import read_sink
from jobloom.plans.runner import running_as
from jobloom.sources.formats import LOSSLESS_CSV
from jobloom.sources.writers import WriteResult, write_sink, write_sinks
from jobloom.storage import StagingFolder, StoragePath
from tests.support import assert_same_rows, settings_applied, create_local_df

SCHEMA = "id bigint, name string"
FORMATS = {
    "csv": {"header": "true"},
    "json": {},
    "parquet": {},
    "orc": {},
    "xml": {"rowTag": "row"},
}

parametrize_layout = pytest.mark.parametrize(
    "single_file", [False, True], ids=["folder", "file"]
)


@pytest.fixture
def rows(spark):
    return spark.range(0, 40, 1, 4).selectExpr(
        "id", "if(id = 3, NULL, 'é, ' || id) AS name"
    )


@pytest.fixture
def job_of(rows, tmp_path):
    """Return a factory that builds a job over ``rows`` from (flow, sink) pairs."""
    rows.write.parquet(str(tmp_path / "rows"))

    def build_job(*outputs: tuple[Flow, Sink]) -> Job:
        template = template_of(*(flow.named(sink.input) for flow, sink in outputs))
        return template.bind(
            [Source("rows", "parquet", str(tmp_path / "rows"))],
            [sink for _, sink in outputs],
        )

    return build_job


ROWS = Flow("rows")
FAILING_FLOW = ROWS.map(name="if(id = 39, raise_error('made to fail'), name)")


def read_files_recursively(folder: Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file() and "staging" not in str(path)
    }


def entries(folder: Path, *outputs: WriteResult) -> list[str]:
    """List the entries in ``folder``, excluding the backups reported by ``outputs``."""
    backup_dirs = {
        Path(output.earlier_version).parent.name
        for output in outputs
        if output.earlier_version
    }
    return sorted(set(os.listdir(folder)) - backup_dirs)


@parametrize_layout
@pytest.mark.parametrize("name", FORMATS)
def test_overwrites_previous_output(spark, rows, tmp_path, name, single_file):
    sink = Sink("out", name, str(tmp_path / "new" / "out"), FORMATS[name], single_file)
    for df in (rows, rows.filter("id % 7 = 3"), rows.filter("id < 0")):
        result = write_sink(df, sink)
        assert (result.columns, result.n_rows) == (("id", "name"), df.count())
        assert_same_rows(read_sink(spark, sink, SCHEMA), df)
        assert (
            entries(tmp_path / "new", result) == ["out"]
            and Path(sink.path).is_file() == single_file
        )


@parametrize_layout
def test_lossless_csv_round_trips_arbitrary_text(spark, tmp_path, single_file):
    # The test strings are deliberately random combinations of special characters.
    rng, tokens = random.Random(1), [
        *'"\\,\n\r\t #a\0\x1a\x85😀',
        "\r\n",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
    ]
    text_rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in "ab"]
        for _ in range(5000)
    ]
    sink = Sink("out", "csv", str(tmp_path / "out"), LOSSLESS_CSV, single_file)
    write_sink(create_local_df(spark, text_rows, "a string, b string"), sink)
    assert_same_rows(read_sink(spark, sink), text_rows)


def test_single_csv_file_has_one_header_even_when_empty(rows, tmp_path):
    sink = Sink(
        "out",
        "CSV",
        str(tmp_path / "out [1].csv"),
        {"HEADER": "true", "sep": ";"},
        single_file=True,
    )
    write_sink(rows.filter("id IN (3, 25)"), sink)
    assert Path(sink.path).read_text(encoding="utf-8") == "id;name\n3;\n25;é, 25\n"
    write_sink(rows.limit(0), sink)
    assert Path(sink.path).read_text(encoding="utf-8") == "id;name\n"


def test_single_files_are_readable_without_spark(rows, tmp_path):
    def write_and_read_bytes(file_format: str, options: dict[str, str]) -> bytes:
        write_sink(
            rows.selectExpr("string(id) AS id"),
            Sink("out", file_format, str(tmp_path / "out"), options, True),
        )
        return (tmp_path / "out").read_bytes()

    ids = [str(i) for i in range(40)]
    assert gzip.decompress(
        write_and_read_bytes("csv", {"header": "true", "compression": "gzip"})
    ).decode().split() == ["id", *ids]
    assert write_and_read_bytes("text", {}).decode().split() == ids
    assert sorted(
        write_and_read_bytes("csv", {"encoding": "UTF-16"}).decode("utf-16").split()
    ) == sorted(ids)
    assert (
        len(
            ElementTree.fromstring(
                write_and_read_bytes("xml", {"rowTag": "row"})
            ).findall("row")
        )
        == 40
    )


def test_merges_part_files_with_filesystem_concat_when_supported(spark, rows, tmp_path):
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings_applied(spark, raw_fs_conf):
        for df in (rows.limit(1), rows):
            write_sink(
                df,
                sink := Sink(
                    "out", "csv", str(tmp_path / "out.csv"), FORMATS["csv"], True
                ),
            )
    assert_same_rows(read_sink(spark, sink, SCHEMA), rows)


def test_overwrites_file_with_existing_checksum(spark, rows, tmp_path):
    sink = Sink("out", "json", str(tmp_path / "out.json"), single_file=True)
    StoragePath(spark, sink.path).write_text("{}")
    write_sink(rows, sink)
    assert_same_rows(read_sink(spark, sink, SCHEMA), rows)


def test_dynamic_partition_overwrite_requires_sink_option(spark, rows, tmp_path):
    sink = Sink("out", "parquet", str(tmp_path / "out"), partition_by=("odd",))
    df = rows.selectExpr("id", "id % 2 AS odd")
    write_sink(df, sink)
    write_sink(
        df.filter("id = 1"),
        replace(sink, options={"partitionOverwriteMode": "dynamic"}),
    )
    assert_same_rows(read_sink(spark, sink), df.filter("odd = 0 OR id = 1"))
    with settings_applied(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_sink(df.filter("id = 3"), sink)
    assert_same_rows(read_sink(spark, sink), [(3, 1)])


def test_csv_accepts_duplicate_column_names_from_join(spark, rows, tmp_path):
    sink = Sink("out", "csv", str(tmp_path / "out"))
    for _ in range(2):
        write_sink(rows.join(rows, "id").filter("id = 1"), sink)
        assert_same_rows(read_sink(spark, sink), [("1", "é, 1", "é, 1")])


@parametrize_layout
def test_later_sink_overwrites_earlier_sink_at_same_path(
    spark, rows, tmp_path, single_file
):
    sink = Sink("out", "json", str(tmp_path / "out"), single_file=single_file)
    write_sinks([(rows, sink), (rows.filter("id = 3"), sink)])
    assert_same_rows(read_sink(spark, sink, SCHEMA), [(3, None)])


@parametrize_layout
def test_failed_run_preserves_outputs_and_rerun_leaves_no_staging_files(
    spark, job_of, tmp_path, single_file
):
    output_dir = tmp_path / "out"
    sink_a, sink_b = (
        Sink(name, "json", str(output_dir / name), single_file=single_file)
        for name in ("one", "other")
    )
    run_job(
        spark, job_of((ROWS.filter("id < 5"), sink_a), (ROWS.filter("id < 5"), sink_b))
    )
    files_before = read_files_recursively(output_dir)

    with pytest.raises(JobFailed, match="job nightly failed.*made to fail"):
        run_job(spark, job_of((ROWS, sink_a), (FAILING_FLOW, sink_b)), "nightly")
    assert read_files_recursively(output_dir) == files_before

    result = run_job(spark, job_of((ROWS, sink_a), (ROWS, sink_b)), "nightly")
    assert result.job_id == "nightly" and [
        output.n_rows for output in result.outputs
    ] == [40, 40]
    assert (
        entries(output_dir, *result.outputs) == ["one", "other"]
        and read_sink(spark, sink_b).count() == 40
    )


@parametrize_layout
def test_rerun_overwrites_staging_files_from_killed_run(
    spark, job_of, tmp_path, monkeypatch, single_file
):
    sink = Sink(
        "out", "csv", str(tmp_path / "out" / "result"), FORMATS["csv"], single_file
    )
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(StagingFolder, "remove", lambda folder: None)
        run_job(spark, job_of((FAILING_FLOW, sink)), "nightly")
    assert os.listdir(tmp_path / "out") not in ([], ["result"])
    run_job(spark, job_of((ROWS, sink)), "nightly")
    assert (
        os.listdir(tmp_path / "out") == ["result"]
        and read_sink(spark, sink).count() == 40
    )


def test_cancels_job_by_id(spark, job_of, tmp_path):
    slow_flow = ROWS.map(pause="reflect('java.lang.Thread', 'sleep', 2000L)")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_job,
            spark,
            job_of((slow_flow, Sink("out", "json", str(tmp_path / "out")))),
            "slow",
        )
        while not wait([future], timeout=0.2).done:
            cancel_job(spark, "slow")
    assert isinstance(future.exception(), JobFailed) and not (tmp_path / "out").exists()


def test_publish_failure_preserves_staged_output(spark, rows, tmp_path, monkeypatch):
    def fail_move(path, target):
        raise OSError("made to fail")

    monkeypatch.setattr(StoragePath, "move_to", fail_move)
    with pytest.raises(PublishFailed) as exc_info:
        write_sink(rows, Sink("out", "parquet", str(tmp_path / "out")))
    assert_same_rows(spark.read.parquet(str(exc_info.value).split(" in ")[-1]), rows)


def test_publish_failure_preserves_existing_output(spark, rows, tmp_path, monkeypatch):
    def fail_move(path, target):
        raise OSError("made to fail")

    sink = Sink("out", "json", str(tmp_path / "out"))
    write_sink(rows.filter("id = 3"), sink)
    with monkeypatch.context() as patch, pytest.raises(PublishFailed) as exc_info:
        patch.setattr(StagingFolder, "move_to", fail_move)
        write_sink(rows, sink, "nightly")
    assert_same_rows(read_sink(spark, sink, SCHEMA), [(3, None)])
    assert_same_rows(
        spark.read.json(str(exc_info.value).split(" in ")[-1], SCHEMA), rows
    )
    assert entries(tmp_path, write_sink(rows, sink, "nightly")) == ["out"]


def test_overwritten_directory_is_backed_up(spark, rows, tmp_path):
    sink = Sink("out", "parquet", str(tmp_path / "out[1]"))
    assert write_sink(rows, sink).earlier_version is None
    backup_path = write_sink(rows.filter("id = 3"), sink).earlier_version
    assert_same_rows(read_sink(spark, replace(sink, path=backup_path)), rows)
    assert_same_rows(read_sink(spark, sink), [(3, None)])


def test_serialization_failure_preserves_existing_output(rows, tmp_path):
    sink = Sink("out", "xml", str(tmp_path / "out"), FORMATS["xml"])
    write_sink(rows, sink)
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(JobFailed), running_as(rows.sparkSession, "nul"):
        write_sink(rows.selectExpr("id", "if(id = 39, chr(0), name) AS name"), sink)
    assert read_files_recursively(tmp_path) == files_before and os.listdir(
        tmp_path
    ) == ["out"]


def test_dynamic_partition_overwrite_with_multiple_sinks(spark, rows, tmp_path):
    sink = Sink(
        "out",
        "parquet",
        str(tmp_path / "out"),
        {"partitionOverwriteMode": "dynamic"},
        partition_by=("a", "b"),
    )
    df = rows.selectExpr("id", "id % 2 AS a", "id % 3 AS b")
    write_sink(df.filter("b < 2"), sink)
    write_sinks(
        [
            (df.filter("id IN (1, 2)"), sink),
            (rows, Sink("other", "json", str(tmp_path / "other"))),
        ]
    )
    assert_same_rows(
        read_sink(spark, sink), df.filter("id IN (1, 2) OR b = 0 OR (a = 0 AND b = 1)")
    )


@pytest.mark.parametrize("options", [{}, {"partitionOverwriteMode": "dynamic"}])
@pytest.mark.parametrize(
    "name", ["office=a/day=1/orig.csv", "part-numbers.xlsx", "_notes.txt", "a=b.csv"]
)
def test_does_not_overwrite_unrelated_files_named_like_spark_output(
    rows, tmp_path, name, options
):
    (tmp_path / "out" / name).parent.mkdir(parents=True)
    (tmp_path / "out" / name).write_text("kept")
    with pytest.raises(InvalidPath):
        sink = Sink(
            "out", "csv", str(tmp_path / "out"), options, partition_by=("office",)
        )
        write_sink(rows.selectExpr("id", "'a' AS office"), sink)
    assert read_files_recursively(tmp_path) == {tmp_path / "out" / name: b"kept"}


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_current_timestamp_is_consistent_across_sinks(
    spark, job_of, tmp_path, broadcast_bytes
):
    timestamp_flow = ROWS.join(ROWS.select("id"), "id").derive(
        at="current_timestamp()", text="'now()'"
    )
    flows = [
        timestamp_flow,
        timestamp_flow.filter("true"),
        ROWS.derive(at="/* ' */ CURRENT_TIMESTAMP", text='"now()"'),
    ]
    flows.append(
        ROWS.map(current_date="'now()'").derive(at="now ( )", text="`current_date`")
    )
    sinks = [Sink(str(i), "parquet", str(tmp_path / str(i))) for i in range(len(flows))]
    with settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        run_job(spark, job_of(*zip(flows, sinks)))
    ((run_time, text),) = {
        tuple(row) for sink in sinks for row in read_sink(spark, sink).collect()
    }
    assert text == "now()" and abs(run_time.timestamp() - time.time()) < 600


def test_job_can_overwrite_its_source(spark, tmp_path):
    register_path = str(tmp_path / "register")
    spark.sql(
        "FROM VALUES (1, true), (1, true), (2, false), (3, NULL) t(id, active)"
    ).write.parquet(register_path)
    result_df = archive_inactive_people(spark, register_path, str(tmp_path / "archive"))
    assert_same_rows(
        result_df,
        [("kept", 1, True)] * 2 + [("archive", 2, False), ("archive", 3, None)],
    )
    assert sorted(os.listdir(tmp_path)) == [".register.earlier", "archive", "register"]


@pytest.mark.parametrize(
    ("flow", "name"), [(FAILING_FLOW, "parquet"), (ROWS.map(nested="array(id)"), "csv")]
)
def test_failed_overwrite_preserves_source(spark, job_of, tmp_path, flow, name):
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(JobFailed):
        run_job(spark, job_of((flow, Sink("out", name, str(tmp_path / "rows")))))
    assert read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize(
    ("changes", "error"),
    [
        ({"input": "unknown"}, UnknownDataset),
        ({"format": "xml"}, InvalidDocument),
        ({"format": "jdbc"}, InvalidDocument),
        ({"format": "sheet"}, JobFailed),
        ({"single_file": True, "partition_by": ("id",)}, InvalidDocument),
    ],
)
def test_invalid_sink_prevents_all_writes(spark, job_of, tmp_path, changes, error):
    job = job_of((ROWS, valid_sink := Sink("out", "json", str(tmp_path / "good"))))
    with pytest.raises(error):
        run_job(
            spark,
            replace(
                job,
                sinks=(
                    valid_sink,
                    replace(valid_sink, path=str(tmp_path / "bad"), **changes),
                ),
            ),
        )
    assert os.listdir(tmp_path) == ["rows"]


@parametrize_layout
def test_does_not_overwrite_directory_containing_unrelated_files(
    rows, tmp_path, single_file
):
    (tmp_path / "accounts.csv").write_text("kept")
    with pytest.raises(InvalidPath):
        write_sink(rows, Sink("out", "csv", str(tmp_path), single_file=single_file))
    assert read_files_recursively(tmp_path) == {tmp_path / "accounts.csv": b"kept"}


def test_shared_result_is_computed_once_and_unpersisted(spark, job_of, tmp_path):
    shared_flow = ROWS.reduce("id", n="count(*)").map(
        label="reflect('java.util.UUID', 'randomUUID')"
    )
    sinks = [Sink(name, "parquet", str(tmp_path / name)) for name in ("one", "other")]
    run_job(
        spark, job_of(*((shared_flow.select("id", "label"), sink) for sink in sinks))
    )
    assert_same_rows(*(read_sink(spark, sink) for sink in sinks))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_sinks_sharing_lambda_expression_do_not_interfere(spark, tmp_path):
    expected = [(i, [i] * 20) for i in range(5000)]
    arrays_df = create_local_df(spark, expected, "id int, list array<int>")
    shared_df = arrays_df.selectExpr("id", "transform(list, x -> x + 0) AS list")
    sinks = [Sink("out", "parquet", str(tmp_path / str(i))) for i in range(4)]
    write_sinks([(shared_df, sink) for sink in sinks])
    for sink in sinks:
        assert_same_rows(read_sink(spark, sink), expected)
