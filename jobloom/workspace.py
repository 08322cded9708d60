"""Storage for intermediate results that is shared by all executors and survives executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, octet_length, struct

from jobloom.errors import JobError
from jobloom.estimates import fits_one_task, has_operator
from jobloom.storage import StagingFolder, StoragePath

SHARED_FOLDER = "spark.checkpoint.dir"

_MAX_FETCHED_ROW_BYTES = 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise JobError(f"set {SHARED_FOLDER} to a folder that all executors share")
    return _local_session_folder()


@functools.cache
def _local_session_folder() -> str:
    folder = tempfile.mkdtemp(prefix="jobloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def unique_folder_path(
    spark: SparkSession, purpose: str, within: str | None = None
) -> str:
    """Return a unique path under ``within``, which defaults to the shared directory."""
    return (
        f"{(within or shared_folder(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage. It is deleted on exit, so read its tables inside the block."""
    folder = StagingFolder(StoragePath(spark, shared_folder(spark)), uuid.uuid4().hex)
    try:
        yield str(folder)
    finally:
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    rows: DataFrame,
    purpose: str,
    within: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet under ``within`` (the shared directory by default) and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the optimizer
    accurate size statistics, whereas estimates would compound with every join in a loop.
    """
    spark = rows.sparkSession
    path = unique_folder_path(spark, purpose, within)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(StoragePath(spark, path).as_pattern())


def materialize_counted(
    rows: DataFrame, purpose: str, within: str | None = None, **totals: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`materialize`, but also return the aggregates in ``totals``, observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in totals.items())
    )
    return materialize(observed_df, purpose, within), observation.get


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if it is large and recomputing it would repeat a shuffle; otherwise return it unchanged."""
    if not has_operator(
        rows, "JOIN", "AGGREGATE", "WINDOW", "DISTINCT_LIKE"
    ) or fits_one_task(rows):
        return rows
    # Parquet supports neither these types nor duplicate column names.
    if any(
        re.search(r"\bvoid\b|\binterval\b|struct<>", data_type)
        for _, data_type in rows.dtypes
    ):
        return rows
    return materialize(
        rows.toDF(*(f"column_{i}" for i in range(len(rows.columns)))), "input"
    ).toDF(*rows.columns)


def collect_bounded(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows as an Arrow table, skipping rows over about 1 KB to bound the total size.

    Use only for data that guides how work is partitioned, where omitted rows cannot change the final result.
    """
    is_within_size_limit = (
        octet_length(struct("*").cast("string")) <= _MAX_FETCHED_ROW_BYTES
    )
    return rows.filter(is_within_size_limit).limit(max_rows).toArrow()


def collect_and_broadcast(rows: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return the :func:`collect_bounded` result as a DataFrame with a broadcast hint, along with its row count.

    Collecting first ensures that every branch of the query plan sees the same rows.
    """
    table = collect_bounded(rows, max_rows)
    return (
        broadcast(rows.sparkSession.createDataFrame(table, rows.schema)),
        table.num_rows,
    )
