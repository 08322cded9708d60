"""Snapshot tables that store the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from jobloom.sources.endpoints import Sink
from jobloom.sources.writers import write_sink
from jobloom.storage import StoragePath

_PARTITION, _CURRENT = "snapshot", "current"


def get_latest_versions(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the latest row for each non-null key, ordering by the ``precedence`` columns descending, nulls last.

    The remaining columns break ties, so the result is deterministic across task retries. Spark keeps one row per key
    in each task before the shuffle, so keys with many versions do not cause skew.
    """
    sort_cols = dict.fromkeys(
        [*precedence, *(name for name in df.columns if name != key)]
    )
    window = Window.partitionBy(key).orderBy(*map(desc_nulls_last, sort_cols))
    ranked_df = df.filter(col(key).isNotNull()).withColumn(
        "_version", row_number().over(window)
    )
    return ranked_df.filter(col("_version") == 1).drop("_version")


class Snapshot:
    """A Parquet table with one row per ``key``.

    The row with the highest ``version`` is kept. Ties prefer incoming rows over existing ones, then the highest
    ``tie_breakers`` values.

    All part files are stored in a single partition directory. Spark overwrites a partition by staging it and swapping
    it in on commit, so the snapshot can be read and rewritten in one pass, and a failed pass leaves it unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        version: str,
        tie_breakers: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._parts = StoragePath(spark, f"{path}/{_PARTITION}={_CURRENT}")
        self._precedence = [version, "_is_delivered", *tie_breakers]

    def exists(self) -> bool:
        return self._parts.exists()

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._parts.as_pattern())

    def fold_in(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` into the snapshot, creating the snapshot if it does not exist."""
        incoming_df = updates_df.withColumn("_is_delivered", lit(True))
        if not self.exists():
            write_sink(
                self._latest(incoming_df), Sink("snapshot", "parquet", str(self._parts))
            )
            return
        merged_df = self._latest(
            self.read().withColumn("_is_delivered", lit(False)).unionByName(incoming_df)
        )
        options = {"partitionOverwriteMode": "dynamic"}
        sink = Sink(
            "snapshot", "parquet", self._path, options, partition_by=(_PARTITION,)
        )
        write_sink(merged_df.withColumn(_PARTITION, lit(_CURRENT)), sink)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self._key, self._precedence).drop(
            "_is_delivered"
        )
