"""Run a job: read its sources, apply its steps and write its sinks."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import JobFailed
from jobloom.plans.job import Job
from jobloom.plans.sharing import shared_datasets
from jobloom.plans.steps import apply_steps
from jobloom.sources.readers import read_source
from jobloom.sources.writers import WriteResult, write_sinks

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    job_id: str
    outputs: tuple[WriteResult, ...]


def build_datasets(spark: SparkSession, job: Job) -> dict[str, DataFrame]:
    """Return all of a job's datasets, keyed by name, without writing any output."""
    return apply_steps(job.transformations, _read_sources(spark, job))


def run_job(
    spark: SparkSession, job: Job | str, job_id: str | None = None
) -> JobResult:
    """Run a job, given as an object or as a JSON string.

    Names and expressions are validated before anything is written, and no output is published until all are
    complete. The run's Spark jobs are tagged with ``job_id``, which is generated if omitted. To restart an
    interrupted run, rerun it with the same id.
    """
    job = Job.from_json(job) if isinstance(job, str) else job
    job_id = job_id or str(uuid.uuid4())
    with running_as(spark, job_id), shared_datasets(
        job, _read_sources(spark, job)
    ) as datasets:
        outputs = write_sinks(
            [(datasets[sink.input], sink) for sink in job.sinks], job_id
        )
    for output in outputs:
        _log.info("job %s wrote %d rows to %s", job_id, output.n_rows, output.sink.path)
        if output.earlier_version:
            _log.info(
                "what %s held before is kept at %s",
                output.sink.path,
                output.earlier_version,
            )
    return JobResult(job_id, tuple(outputs))


def cancel_job(spark: SparkSession, job_id: str) -> None:
    """Cancel the Spark jobs that another thread is running under ``job_id``."""
    spark.sparkContext.cancelJobsWithTag(_job_tag(job_id))


def _read_sources(spark: SparkSession, job: Job) -> dict[str, DataFrame]:
    job.check()
    return {source.name: read_source(spark, source) for source in job.sources}


def _job_tag(job_id: str) -> str:
    return "jobloom-" + job_id.replace(",", "_")


@contextmanager
def running_as(spark: SparkSession, job_id: str) -> Iterator[None]:
    """Tag Spark jobs started in this context with ``job_id`` and re-raise Spark errors as ``JobFailed``."""
    spark.sparkContext.addJobTag(_job_tag(job_id))
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise JobFailed(job_id, message.strip().partition("\n")[0]) from error
    finally:
        spark.sparkContext.removeJobTag(_job_tag(job_id))
