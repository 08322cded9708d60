"""SparkSession configuration. Library functions use the caller's session and never stop it."""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_TASK_ROWS = "spark.jobloom.minTaskRows"
WINDOW_TASK_ROWS = "spark.jobloom.windowTaskRows"
_DEFAULT_MIN_TASK_ROWS = 25_000
_DEFAULT_WINDOW_TASK_ROWS = 500_000
_SPLITS_PER_PARTITION = 16
_MAX_SKEW_SPLITS = 50_000
_MAX_PENDING_PER_THREAD = 4

RECOMMENDED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize a skewed Join even if that adds a shuffle for a subsequent Reduce on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column operation slows planning and would only point into this library.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "jobloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_task_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is never split."""
    return int(spark.conf.get(MIN_TASK_ROWS, str(_DEFAULT_MIN_TASK_ROWS)))


def window_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks a window over ``n_rows`` needs to keep per-task memory bounded."""
    return math.ceil(
        n_rows / int(spark.conf.get(WINDOW_TASK_ROWS, str(_DEFAULT_WINDOW_TASK_ROWS)))
    )


def join_fanout_threshold(spark: SparkSession) -> int:
    """Return the row count a join key must exceed on both sides for its output to be worth splitting."""
    return math.isqrt(min_task_rows(spark))


def max_skew_splits(spark: SparkSession, min_partitions: int = 1) -> int:
    """Return the maximum number of splits for skewed groups, sized so that hashing fills all partitions evenly."""
    return min(
        _SPLITS_PER_PARTITION * max(shuffle_partitions(spark), min_partitions),
        _MAX_SKEW_SPLITS,
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> Iterator[Result]:
    """Run one Spark action per item concurrently to keep the cluster utilized.

    Results are yielded in input order. ``items`` is consumed with bounded lookahead, so it can be arbitrarily long.
    An error is raised only after all started actions have finished.

    Each action must build its own DataFrames. Spark's optimizer evaluates stateful expressions, so DataFrames
    with shared lineage can return incorrect rows when they are planned concurrently.
    """
    pending: deque[Future] = deque()
    with ThreadPoolExecutor(at_once) as pool:
        for item in items:
            # Wrap each action separately so that it gets its own copy of the caller's job group and tags.
            pending.append(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(pending) >= _MAX_PENDING_PER_THREAD * at_once:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)
