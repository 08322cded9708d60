"""Read database tables over JDBC."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.endpoints import Source

_RANGE_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound", "numpartitions")
_MAX_DEFAULT_CONNECTIONS = 32


def read_jdbc(spark: SparkSession, source: Source) -> DataFrame:
    """Read the table named in the source's options. The source's path is ignored.

    Spark uses a single connection unless given a partition column and its bounds. Here ``partitionColumn`` is
    enough: missing bounds are queried from the database. The bounds only control partitioning and never
    filter rows.
    """
    options = {name.lower(): value for name, value in source.options.items()}
    if (
        "partitioncolumn" not in options
        or "dbtable" not in options
        or set(_RANGE_OPTIONS) <= set(options)
    ):
        return _load(spark, options)

    unpartitioned_options = {
        name: value for name, value in options.items() if name not in _RANGE_OPTIONS
    }
    partition_column = options["partitioncolumn"]
    bounds_query = f"(SELECT MIN({partition_column}) AS smallest, MAX({partition_column}) AS largest FROM {options['dbtable']}) extremes"
    lower_bound, upper_bound = _load(
        spark, unpartitioned_options | {"dbtable": bounds_query}
    ).first()
    if lower_bound is None:
        return _load(spark, unpartitioned_options)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, _MAX_DEFAULT_CONNECTIONS
    )
    partition_defaults = {
        "lowerbound": _format_partition_bound(lower_bound),
        "upperbound": _format_partition_bound(upper_bound),
        "numpartitions": str(num_partitions),
    }
    return _load(spark, partition_defaults | options)


def _format_partition_bound(value) -> str:
    """Format a partition bound as an integer, date or timestamp, the types Spark accepts."""
    return str(value if hasattr(value, "isoformat") else int(value))


def _load(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()
