"""An incrementally updated session table that accepts arbitrarily late data.

Spark's streaming session windows either drop rows behind the watermark or retain and rewrite all sessions
indefinitely, and they shuffle all rows for a key to one task. Here the stored table is the only state, and each
batch rewrites only the period partitions it can affect.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from jobloom.operators.sessions import (
    END,
    START,
    merge_sessions,
    build_partial_sessions,
)
from jobloom.storage import StoragePath
from jobloom.streaming.periods import PERIOD, partition, truncate_to_period, read_table


@dataclass(frozen=True)
class SessionStore:
    """Sessions stored under ``folder``, with the semantics of :func:`jobloom.operators.sessions.sessionize`.

    ``sessions/`` is partitioned by the ``period`` (day, week or month) in which each session ends. ``pending/``
    stages the latest batch's merged result, which makes that batch safe to replay.
    """

    folder: str
    keys: Sequence[str]
    time: str
    gap: datetime.timedelta
    sums: Mapping[str, Column]
    period: str = "week"

    def read(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """Read the current sessions. ``like`` is any DataFrame with the input schema."""
        return read_table(
            spark, StoragePath(spark, self.folder) / "sessions", self._schema(like)
        ).drop(PERIOD)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the stored sessions. Replaying the latest batch is idempotent."""
        spark = batch_df.sparkSession
        schema = self._schema(batch_df)
        root = StoragePath(spark, self.folder)
        sessions_path = root / "sessions"
        pending_path = root / "pending"
        merge_marker = pending_path / f"_merged-batch-{batch_id}"
        if not merge_marker.exists():
            merged_df = self._merged(
                batch_df,
                (
                    read_table(spark, sessions_path, schema)
                    if sessions_path.exists()
                    else None
                ),
            )
            merged_df.write.parquet(str(pending_path), mode="overwrite")
            merge_marker.write_text("")
        self._publish(read_table(spark, pending_path, schema), sessions_path)

    def _merged(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Return the updated contents of every partition the batch can affect.

        Each affected existing partition also gets a placeholder row with null timestamps, so it is tracked even if
        it ends up empty.
        """
        partial_sessions_df = build_partial_sessions(
            batch_df, self.keys, self.time, self.gap, self.sums
        )
        if existing_df is None:
            return self._with_period(merge_sessions(partial_sessions_df, self.keys))
        affected_df = existing_df.filter(
            col(PERIOD).isin(self._reachable_periods(batch_df, existing_df))
        )
        merged_df = self._with_period(
            merge_sessions(
                partial_sessions_df.unionByName(affected_df.drop(PERIOD)), self.keys
            )
        )
        return merged_df.unionByName(
            affected_df.select(PERIOD).distinct(), allowMissingColumns=True
        )

    def _reachable_periods(
        self, batch_df: DataFrame, existing_df: DataFrame
    ) -> list[datetime.date]:
        """Return the partition dates of stored sessions that overlap the periods covered by the batch."""

        def collect_period_ranges(
            df: DataFrame, start: Column, end: Column
        ) -> list[Row]:
            periods_df = df.select(
                truncate_to_period(start, self.period),
                truncate_to_period(end, self.period),
            )
            return periods_df.dropna().distinct().collect()

        batch_ranges = collect_period_ranges(
            batch_df, col(self.time), col(self.time) + lit(self.gap)
        )
        if not batch_ranges:
            return []
        existing_ranges = collect_period_ranges(
            existing_df.filter(
                col(PERIOD) >= min(batch_start for batch_start, _ in batch_ranges)
            ),
            col(START),
            col(END),
        )
        return [
            end
            for start, end in existing_ranges
            if any(
                start <= batch_end and batch_start <= end
                for batch_start, batch_end in batch_ranges
            )
        ]

    def _publish(self, pending_df: DataFrame, sessions_path: StoragePath) -> None:
        sessions_df = pending_df.filter(col(START).isNotNull())
        writer = sessions_df.hint("rebalance", PERIOD).write.partitionBy(PERIOD)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(sessions_path), mode="overwrite"
        )
        # A partition becomes empty when all its sessions have been extended into a later period.
        empty_periods_df = (
            pending_df.groupBy(PERIOD)
            .agg(count(START).alias("n_sessions"))
            .filter("n_sessions = 0")
        )
        for period, _ in empty_periods_df.collect():
            sessions_df.drop(PERIOD).limit(0).write.parquet(
                str(partition(sessions_path, period)), mode="overwrite"
            )

    def _schema(self, df: DataFrame) -> StructType:
        return self._with_period(
            build_partial_sessions(df, self.keys, self.time, self.gap, self.sums)
        ).schema

    def _with_period(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.withColumn(PERIOD, truncate_to_period(col(END), self.period))
