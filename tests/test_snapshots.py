"""Tests for upserting batches into a stored snapshot."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from jobloom.jobs import reports
from jobloom.operators.snapshots import Snapshot
from tests.support import assert_same_rows, create_local_df

SCHEMA = "id int, version int, note string"
EXISTING_ROWS = [
    (1, 5, "kept"),
    (2, 5, "outdated"),
    (3, 5, "tied"),
    (4, None, "untouched"),
]


@pytest.fixture
def snapshot(spark, tmp_path):
    initial_snapshot = Snapshot(
        spark, str(tmp_path / "snapshot"), "id", "version", ["note"]
    )
    initial_snapshot.fold_in(create_local_df(spark, EXISTING_ROWS, SCHEMA))
    return initial_snapshot


def test_upsert_applies_newer_and_equal_versions_idempotently(spark, snapshot):
    updates = [
        (1, 4, "older"),
        (1, None, "z"),
        (2, 6, None),
        (3, 5, "a"),
        (3, 5, "b"),
        (5, 1, "new"),
        (None, 9, "x"),
    ]
    for _ in range(2):
        snapshot.fold_in(create_local_df(spark, updates, SCHEMA))
        assert_same_rows(
            snapshot.read(),
            [
                EXISTING_ROWS[0],
                (2, 6, None),
                (3, 5, "b"),
                EXISTING_ROWS[3],
                (5, 1, "new"),
            ],
        )


def test_failed_upsert_preserves_existing_snapshot(spark, snapshot):
    updates_df = spark.range(9).selectExpr("int(id) AS id", "9 AS version")
    with pytest.raises(PySparkException, match="made to fail"):
        snapshot.fold_in(
            updates_df.withColumn(
                "note", expr("if(id = 8, raise_error('made to fail'), 'x')")
            )
        )
    assert_same_rows(snapshot.read(), EXISTING_ROWS)


def test_upsert_register_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_rows = reports.upsert_register(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    assert_same_rows(
        reports.upsert_register(spark, awkward_tables, str(tmp_path)), first_run_rows
    )
