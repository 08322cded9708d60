"""Size estimates and query plan inspection, used to choose between equivalent plans before execution."""

from pyspark.sql import DataFrame

from jobloom.session import max_skew_splits, min_task_rows

_BYTES_PER_STORED_ROW = 32
_BYTES_PER_TASK_ROW = 256


def estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size that Spark expects of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether ``rows`` is so small (a few MB by default) that hot key detection costs more than any skew."""
    return (
        _estimate_capped_size_bytes(rows)
        <= min_task_rows(rows.sparkSession) * _BYTES_PER_TASK_ROW
    )


def task_rows(*dfs: DataFrame) -> int:
    """Return the target row count for each split of a hot key. It scales with the rows per shuffle partition."""
    spark = dfs[0].sparkSession
    n_rows = sum(map(_estimate_capped_size_bytes, dfs)) // _BYTES_PER_STORED_ROW
    has_estimate = n_rows < 1 << 50
    return max(
        min_task_rows(spark), n_rows // max_skew_splits(spark) if has_estimate else 0
    )


def has_operator(rows: DataFrame, *patterns: str) -> bool:
    """Check whether the analyzed plan contains any given Catalyst tree pattern, such as ``JOIN`` or ``WINDOW``."""
    tree_pattern_enum = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    )
    plan = rows._jdf.queryExecution().analyzed()
    return any(
        plan.containsPattern(tree_pattern_enum.withName(pattern))
        for pattern in patterns
    )


def is_deterministic(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().analyzed().deterministic()


def _estimate_capped_size_bytes(rows: DataFrame) -> int:
    """Cap the size estimate at the total input size, because Spark multiplies the sizes of both sides of a join."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return min(
        estimate_size_bytes(rows),
        sum(
            leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
        ),
    )
