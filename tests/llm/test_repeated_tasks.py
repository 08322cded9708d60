"""A lost executor's tasks are run again. Here every task that maps batches does all its work and then fails once.

A local session's number of attempts is fixed when it starts, so the failing runs take place in a process of their own.
"""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

import corpus_pipeline
from jobloom import build_session
from jobloom.llm import queries
from tests.support import assert_same_rows, get_sample_data_dir

JOBS = [
    *(
        queries.rule_verdicts,
        queries.shared_line_removal,
        queries.text_likelihoods,
        queries.token_round_trips,
    ),
    *(
        queries.toxicity_scores,
        queries.exact_copy_groups,
        queries.archived_pages,
        corpus_pipeline.run,
    ),
]


def run_with_failures(tables: str, folder: str) -> None:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    spark = build_session("failing tasks", "local[4, 2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow

    def failing_once(work, marker: Path):
        def attempt(batches):
            yield from work(batches)
            if TaskContext.get().attemptNumber() == 0:
                marker.touch()
                raise ConnectionError("a failure made up for the test")

        return attempt

    for job in JOBS:
        failed = Path(folder, f"{job.__name__}.failed")
        frame.mapInArrow = lambda rows, work, schema: map_in_arrow(
            rows, failing_once(work, failed), schema
        )
        job(spark, tables).write.parquet(f"{folder}/{job.__name__}")
    spark.stop()


@pytest.fixture(scope="module")
def results_after_failures(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("repeated")
    repository = Path(corpus_pipeline.__file__).parent
    command = [sys.executable, "-m", __name__, get_sample_data_dir("sf0.001"), folder]
    subprocess.run(command, cwd=repository, check=True, timeout=600)
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_repeated_tasks_change_no_result(spark, results_after_failures, job):
    assert (results_after_failures / f"{job.__name__}.failed").exists()
    results = spark.read.parquet(str(results_after_failures / job.__name__)), job(
        spark, get_sample_data_dir("sf0.001")
    )
    # Pieces of equal length may swap places, as the two sessions have different numbers of tasks.
    assert_same_rows(*(rows.drop("sequence_id", "offset") for rows in results))


if __name__ == "__main__":
    run_with_failures(*sys.argv[1:])
