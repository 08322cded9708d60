"""An append-only table that deduplicates by key, no matter how late duplicates arrive.

Spark's streaming ``dropDuplicates`` would keep every key in executor state indefinitely, and it shuffles all
duplicates of a row to one task. Here rows are deduplicated map-side before the shuffle, and the table is the state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from jobloom.storage import StoragePath
from jobloom.streaming.periods import PERIOD, truncate_to_period, read_table

_BATCH = "batch"


@dataclass(frozen=True)
class DeduplicationStore:
    """A deduplicated Parquet table under ``folder``, partitioned by the ``period`` of ``time`` and by batch ID.

    Rows with the same ``key`` must be exact duplicates, and ``time`` must not be null. Duplicates therefore always
    share a period, so each batch only looks up keys in the periods it contains.
    """

    folder: str
    key: str
    time: str
    period: str = "month"

    def read(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """Read all stored rows. ``like`` is any DataFrame with the input schema."""
        return read_table(
            spark, StoragePath(spark, self.folder), self._placed(like, 0).schema
        ).drop(PERIOD, _BATCH)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append rows with new keys. Replaying a batch overwrites only that batch's partitions."""
        spark = batch_df.sparkSession
        incoming_df = self._placed(batch_df, batch_id)
        table_path = StoragePath(spark, self.folder)
        new_df = incoming_df.distinct()
        if table_path.exists():
            periods, min_key, max_key = incoming_df.agg(
                collect_set(PERIOD), F.min(self.key), F.max(self.key)
            ).first()
            existing_df = read_table(
                spark, table_path, incoming_df.schema, periods
            ).filter(col(_BATCH) < batch_id)
            # When keys increase over time, the key range filter lets the scan skip most existing files.
            new_df = new_df.join(
                existing_df.filter(col(self.key).between(min_key, max_key)),
                self.key,
                "anti",
            )
        writer = new_df.write.partitionBy(PERIOD, _BATCH).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(table_path), mode="overwrite")

    def _placed(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {
                PERIOD: truncate_to_period(col(self.time), self.period),
                _BATCH: lit(batch_id),
            }
        )
