"""Compare salted, range and as-of joins with their unoptimized equivalents."""

import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from jobloom.operators import range_joins
from jobloom.operators.joins import equi_join
from jobloom.operators.range_joins import asof_join, latest_range_join, range_join
from jobloom.session import MIN_TASK_ROWS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings_applied,
    create_local_df,
)

# Evaluates to zero for every row, but prevents Spark from applying constant folding.
CONSTANT_KEY_EXPR = "id DIV 1000000000 AS key"


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
@pytest.mark.parametrize("task_rows", ["1", "4"])
def test_salted_join_matches_standard_join(spark, as_if_large, how, task_rows):
    hot_key_counts = {
        1: (40, 30),
        2: (50, 1),
        3: (1, 50),
        4: (50, 0),
        5: (0, 50),
        None: (30, 30),
    }
    key_counts = hot_key_counts | {6: (1, 1), 7: (1, 0), 8: (3, 3)}

    def create_join_input(side: int, key_type: str):
        # Half of each key's rows are duplicates, and both sides have a non-key column with the same name.
        rows = [
            (i % 2 * i, key, [("a", side)])
            for key, counts in key_counts.items()
            for i in range(counts[side])
        ]
        return create_local_df(
            spark,
            rows,
            f"value int, `the key` {key_type}, settings{side} map<string, int>",
        )

    left_df = create_join_input(0, "int")
    right_df = create_join_input(1, "bigint")
    with settings_applied(spark, {MIN_TASK_ROWS: task_rows}):
        salted_df = equi_join(left_df, right_df, "the key", how, skewed=True)
        baseline_df = left_df.join(right_df, "the key", how)
    assert (
        "_cell" in get_physical_plan(salted_df)
        and salted_df.dtypes == baseline_df.dtypes
    )
    assert_same_rows(salted_df, baseline_df)


@pytest.mark.parametrize(
    ("left_key", "n_right"), [("0", 1), ("NULL", 1), ("if(id < 1500, 0, id)", 500)]
)
def test_salted_join_distributes_hot_keys_across_partitions(spark, left_key, n_right):
    left_df = spark.range(1, 300_000).selectExpr(
        f"if(id % 3 = 0, {left_key}, id) AS key", "id AS a"
    )
    right_df = spark.range(n_right).selectExpr(CONSTANT_KEY_EXPR, "id AS b")
    with settings_applied(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert max_partition_fraction(left_df.join(right_df, "key", "full")) > 0.33
        assert (
            max_partition_fraction(
                equi_join(left_df, right_df, "key", "full", skewed=True)
            )
            < 0.15
        )


@pytest.mark.parametrize("how", ["inner", "full", "anti"])
def test_salted_join_distributes_duplicates_when_sample_misses_matching_row(spark, how):
    left_df = spark.range(0, 300_000, 1, 32).selectExpr(
        "if(id % 3 = 0, -1, if(id % 3 = 1, -2, id)) AS key"
    )
    right_df = spark.range(-1, 300_000).toDF("key").filter("key % 2 <> 0")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "32"}
    ):
        salted_df = equi_join(left_df, right_df, "key", how, skewed=True)
        baseline_df = left_df.join(right_df, "key", how)
        assert (
            max_partition_fraction(salted_df) < max_partition_fraction(baseline_df) / 2
        )
        assert (
            salted_df.exceptAll(baseline_df).isEmpty()
            and salted_df.count() == baseline_df.count()
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_aqe_splits_skewed_left_partition(spark, as_if_large, how):
    left_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = equi_join(
        left_df, spark.range(50_000).selectExpr("id DIV 2 AS key"), "key", how
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings_applied(spark, low_threshold_conf):
        joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def points_and_ranges(spark):
    """Return points and ranges with skewed keys and range widths from zero to nearly the full bigint domain."""
    rng = random.Random(5)

    def random_key():
        return rng.choice([None, 1, 1, 1, 1, 2, 2, 2, rng.randrange(3, 12)])

    def random_bigint():
        typical_values = [
            rng.randint(-(9**power), 9**power) for power in (1, 1, 1, 2, 2, 3, 9)
        ]
        return rng.choice([None, -(2**63), 2**63 - 1, *typical_values])

    point_rows = [(random_key(), random_bigint(), i // 2) for i in range(150)]
    range_rows = [
        (random_key(), random_bigint(), random_bigint(), i) for i in range(300)
    ]
    return (
        create_local_df(spark, point_rows, "key int, at bigint, point int"),
        create_local_df(spark, range_rows, "key int, low bigint, high bigint, id int"),
    )


@pytest.fixture
def some_keys_crowded(spark):
    """Set the task size so that keys with more than 32 ranges are bucketed."""
    with settings_applied(spark, {MIN_TASK_ROWS: "1024"}):
        yield


@pytest.mark.usefixtures("some_keys_crowded")
@pytest.mark.parametrize("include_high", [False, True])
@pytest.mark.parametrize(
    ("keys", "broadcast_limit"), [([], 9), (["key"], 9), (["key"], 1)]
)
def test_range_join_matches_filtered_cross_join(
    points_and_ranges, monkeypatch, keys, broadcast_limit, include_high
):
    monkeypatch.setattr(range_joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    points_df, ranges_df = points_and_ranges
    result_df = range_join(
        points_df,
        ranges_df,
        at="at",
        low="low",
        high="high",
        keys=keys,
        include_high=include_high,
    )
    intervals = ranges_df.collect()
    expected = [
        (point.point, point.at, interval.id)
        for point in points_df.filter("at IS NOT NULL").collect()
        for interval in intervals
        if not keys or point.key == interval.key is not None
        if (interval.low is None or interval.low <= point.at)
        and (interval.high is None or point.at < interval.high + include_high)
    ]
    assert_same_rows(result_df.select("point", "at", "id"), expected)


@pytest.mark.usefixtures("some_keys_crowded")
@pytest.mark.parametrize(
    "converted",
    ["{} / 7", "date_from_unix_date(int({}))", "timestamp_millis({} * 300)"],
)
def test_range_join_supports_doubles_dates_and_timestamps(points_and_ranges, converted):
    def convert_columns(df, *columns):
        return df.withColumns(
            {name: expr(converted.format(f"{name} % 1000")) for name in columns}
        )

    points_df = convert_columns(points_and_ranges[0], "at")
    ranges_df = convert_columns(points_and_ranges[1], "low", "high").dropna()
    result_df = range_join(
        points_df, ranges_df, at="at", low="low", high="high", keys=["key"]
    )
    assert_same_rows(
        result_df, points_df.join(ranges_df, "key").filter("low <= at AND at < high")
    )


def test_range_join_avoids_cross_product_for_hot_key_with_short_ranges(spark):
    """A cross product would require 100 billion comparisons."""
    points_df = spark.range(1_000_000).selectExpr(CONSTANT_KEY_EXPR, "id AS at")
    ranges_df = spark.range(100_000).selectExpr(
        CONSTANT_KEY_EXPR, "id * 10 AS low", "id * 10 + 9 AS high"
    )
    assert (
        range_join(
            points_df, ranges_df, at="at", low="low", high="high", keys=["key"]
        ).count()
        == 900_000
    )


def test_asof_join_matches_latest_event_at_or_before_point(
    points_and_ranges, as_if_large
):
    points_df, events_df = points_and_ranges
    result_df = asof_join(
        points_df, events_df, keys=["key"], at="at", since="low", tie_breaker="id"
    )
    valid_events = events_df.dropna(subset=["key", "low"]).collect()
    expected = []
    for point in points_df.dropna().collect():
        candidates = [
            (low, event_id, high)
            for key, low, high, event_id in valid_events
            if key == point.key and low <= point.at
        ]
        expected += [(*point, *max(candidates))] if candidates else []
    assert result_df.columns == ["key", "at", "point", "low", "id", "high"]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("until", [None, "high"])
def test_asof_and_latest_range_joins_can_keep_unmatched_rows(
    points_and_ranges, as_if_large, until
):
    points_df, ranges_df = points_and_ranges
    join_kwargs = {
        "keys": ["key"],
        "at": "at",
        "since": "low",
        "tie_breaker": "id",
        "keep_unmatched": True,
    }
    result_df = (
        latest_range_join(points_df, ranges_df, until=until, **join_kwargs)
        if until
        else asof_join(points_df, ranges_df, **join_kwargs)
    )
    intervals = ranges_df.dropna(subset=["key", "low"]).collect()
    expected = []
    for point in points_df.collect():
        key_intervals = [
            interval
            for interval in intervals
            if interval.key == point.key and point.at is not None
        ]
        candidates = [
            (interval.low, interval.id, interval.high)
            for interval in key_intervals
            if interval.low <= point.at
        ]
        matches = [
            candidate
            for candidate in candidates
            if not until or candidate[2] is None or point.at < candidate[2]
        ]
        expected.append((*point, *max(matches, default=[None] * 3)))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_joins_preserve_input_columns_that_collide_with_internal_names(
    spark, points_and_ranges, broadcast_bytes
):
    points_df, ranges_df = points_and_ranges
    points_df = points_df.withColumns(
        {
            name: col("point")
            for name in ("_salt", "_line", "_cell", "_scale", "_position")
        }
    )
    ranges_df = ranges_df.dropna().withColumns(
        {name: col("id") for name in ("_width", "_height", "_bucket", "__scales")}
    )
    with settings_applied(
        spark,
        {MIN_TASK_ROWS: "400", "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes},
    ):
        salted_df = equi_join(points_df, ranges_df, "key", "inner", skewed=True)
        range_joined_df = range_join(
            points_df, ranges_df, keys=["key"], at="at", low="low", high="high"
        )
        baseline_df = points_df.join(ranges_df, "key")
        assert salted_df.columns == range_joined_df.columns == baseline_df.columns
        assert_same_rows(salted_df, baseline_df)
        assert_same_rows(range_joined_df, baseline_df.filter("low <= at AND at < high"))


@pytest.mark.parametrize(("partners", "is_spread"), [(3, False), (3000, True)])
def test_small_lookup_is_broadcast_unless_fan_out_is_high(spark, partners, is_spread):
    joined_df = equi_join(
        *(spark.range(n).selectExpr(CONSTANT_KEY_EXPR) for n in (500_000, partners)),
        "key",
        "left",
        skewed=True,
    )
    assert (
        ("SortMergeJoin" in get_physical_plan(joined_df))
        == ("_cell" in get_physical_plan(joined_df))
        == is_spread
    )
