"""Range joins and as-of joins that avoid a Cartesian product per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from jobloom.estimates import fits_broadcast
from jobloom.functions.sql_text import identifier
from jobloom.functions.times import epoch_seconds
from jobloom.operators.keys import all_not_null, helper_prefix, row_hash, salt
from jobloom.operators.spread import skew_join, skew_lookup_join
from jobloom.operators.window_functions import WindowFunction
from jobloom.operators.windows import with_windows
from jobloom.session import join_fanout_threshold, shuffle_partitions
from jobloom.workspace import materialize_if_expensive, collect_bounded

MAX_BROADCAST_KEYS = 100_000

_BITS_PER_SCALE = 3
_UNBUCKETED_SCALE = -1
_SCALES = [_UNBUCKETED_SCALE, *range(0, 64, _BITS_PER_SCALE)]


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    *,
    at: str,
    low: str,
    high: str,
    keys: Sequence[str] = (),
    include_high: bool = False,
) -> DataFrame:
    """Join each point to every range with the same keys where ``low <= at < high``.

    A null bound means unbounded, while a null key or ``at`` never matches. The result has the columns of both inputs.

    Implemented as an equi-join on buckets. Each range is assigned a scale at which it spans at most nine buckets, so
    both very long and very short ranges are efficient. Each point probes one bucket per scale used by its key. Keys
    with few ranges use a single bucket, so their rows are not replicated. Hot buckets are split across tasks.
    """
    keys = list(keys)
    prefix = helper_prefix(points.columns, ranges.columns)
    scale_col = f"{prefix}scale"
    scales_col = f"{prefix}scales"
    bucket_col = f"{prefix}bucket"
    lower, upper, value = (col(identifier(name)) for name in (low, high, at))

    def is_within_upper_bound(column: Column) -> Column:
        return upper.isNull() | (column <= upper if include_high else column < upper)

    def to_bucket(ordinal: Column) -> Column:
        return when(col(scale_col) == _UNBUCKETED_SCALE, 0).otherwise(
            call_function("shiftright", ordinal, col(scale_col))
        )

    points = points.filter(all_not_null([*keys, at]))
    ranges = materialize_if_expensive(
        ranges.filter(
            all_not_null(keys) & (lower.isNull() | is_within_upper_bound(lower))
        )
    )
    can_broadcast = fits_broadcast(ranges)
    start = _to_ordinal(ranges, low)
    end = _to_ordinal(ranges, high)
    shift_bits = (
        floor(log2(greatest(end.cast("double") - start, lit(1))) / _BITS_PER_SCALE)
        * _BITS_PER_SCALE
    )
    range_scale = when(lower.isNull() | upper.isNull(), _UNBUCKETED_SCALE).otherwise(
        shift_bits.cast("int")
    )

    join_keys = keys
    hot_keys = _find_hot_keys(
        ranges.coalesce(1) if can_broadcast else ranges, keys, range_scale, scales_col
    )
    if hot_keys is not None:
        join_keys = [*keys, scale_col, bucket_col]
        if keys:
            points, ranges = points.join(hot_keys, keys, "left"), ranges.join(
                hot_keys, keys, "left"
            )
        else:
            points, ranges = (
                df.withColumn(scales_col, hot_keys.scalar()) for df in (points, ranges)
            )
        points = points.withColumn(
            scale_col, explode(coalesce(scales_col, array(lit(_UNBUCKETED_SCALE))))
        ).drop(scales_col)
        points = points.withColumn(bucket_col, to_bucket(_to_ordinal(points, at)))
        ranges = ranges.withColumn(
            scale_col,
            when(col(scales_col).isNull(), _UNBUCKETED_SCALE).otherwise(range_scale),
        ).drop(scales_col)
        ranges = ranges.withColumn(
            bucket_col, explode(sequence(to_bucket(start), to_bucket(end)))
        )

    if not can_broadcast:
        candidates = skew_join(points, ranges, join_keys)
    elif hot_keys is not None and keys:
        # Points with a hot key may fan out in the join, so salt and repartition them first.
        salted = points.withColumn(scales_col, salt(points)).repartition(
            shuffle_partitions(points.sparkSession), scales_col
        )
        candidates = salted.drop(scales_col).join(broadcast(ranges), join_keys)
    else:
        candidates = points.join(broadcast(ranges), join_keys)
    return candidates.filter(
        (lower.isNull() | (lower <= value)) & is_within_upper_bound(value)
    ).drop(scale_col, bucket_col)


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    at: str,
    since: str,
    tie_breaker: str,
    keep_unmatched: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same keys where ``since <= at``.

    Ties on time resolve to the greatest ``tie_breaker``. Unmatched rows are dropped, or kept with null event columns
    if ``keep_unmatched`` is set. If ``distinct`` is set, rows are deduplicated.

    Both inputs are unioned into one timeline and the latest event is forward-filled, which avoids join fanout.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    row_cols = _non_key_columns(rows, keys)
    event_cols = _non_key_columns(events, keys, first=[since, tie_breaker])

    def to_timeline(
        df: DataFrame, time_col: str, payload_cols: Sequence[str], kind: str
    ) -> DataFrame:
        # The hash is only there so that many rows with the same time can be split across tasks.
        window_cols = (
            *map(identifier, [*keys, time_col]),
            lit(kind == "row"),
            row_hash(df),
        )
        tagged = df.select(*window_cols, struct(*map(identifier, payload_cols)))
        return tagged.toDF(*key_aliases, "moment", "is_row", "spread", kind)

    timeline = DataFrame.unionByName(
        to_timeline(
            rows if keep_unmatched else rows.filter(all_not_null([*keys, at])),
            at,
            row_cols,
            "row",
        ),
        to_timeline(
            events.filter(all_not_null([*keys, since])), since, event_cols, "event"
        ),
        allowMissingColumns=True,
    )
    window_functions = {"latest": WindowFunction("max", "event")}
    forward_filled = with_windows(
        timeline,
        key_aliases,
        ["moment", "is_row", "spread"],
        window_functions,
        distinct=distinct,
    )
    matched = forward_filled.filter(
        col("is_row") & (lit(keep_unmatched) | col("latest").isNotNull())
    )
    return matched.select(*key_aliases, "row.*", "latest.*").toDF(
        *keys, *row_cols, *event_cols
    )


def latest_range_join(
    rows: DataFrame,
    ranges: DataFrame,
    *,
    keys: Sequence[str],
    at: str,
    since: str,
    until: str,
    tie_breaker: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Like :func:`asof_join`, but match only active ranges: ``since <= at < until``. A null ``until`` is unbounded.

    Only bounded ranges are range-joined to the distinct ``at`` values. Open-ended ranges use an as-of join, since
    they would match every later value and fan out.
    """
    range_cols = _non_key_columns(ranges, keys, first=[since, tie_breaker])
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    quoted_keys = [identifier(key) for key in keys]
    rows, match_col = (
        materialize_if_expensive(rows),
        f"{helper_prefix(rows.columns)}best",
    )
    points = materialize_if_expensive(
        rows.select(*quoted_keys, identifier(at)).toDF(*key_aliases, "at").distinct()
    )
    intervals = ranges.select(
        *quoted_keys,
        identifier(since),
        identifier(until),
        struct(*map(identifier, range_cols)),
    )
    intervals = intervals.toDF(*key_aliases, "since", "until", "details").filter(
        "since IS NOT NULL"
    )
    bounded_matches = range_join(
        points,
        intervals.filter("until IS NOT NULL"),
        keys=key_aliases,
        at="at",
        low="since",
        high="until",
    )
    unbounded_intervals = intervals.filter("until IS NULL")
    unbounded_matches = asof_join(
        points,
        unbounded_intervals,
        keys=key_aliases,
        at="at",
        since="since",
        tie_breaker="details",
    )
    latest_matches = (
        bounded_matches.unionByName(unbounded_matches)
        .groupBy(*key_aliases, "at")
        .agg(F.max("details"))
        .toDF(*keys, at, match_col)
    )
    matched = skew_lookup_join(
        rows, latest_matches, [*keys, at], "left" if keep_unmatched else "inner"
    )
    return matched.select(
        *quoted_keys, *map(identifier, _non_key_columns(rows, keys)), f"{match_col}.*"
    )


def _non_key_columns(
    rows: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> list[str]:
    names = {name.lower(): name for name in (*first, *rows.columns)}
    return [
        name
        for lowercase_name, name in names.items()
        if lowercase_name not in map(str.lower, keys)
    ]


def _find_hot_keys(
    ranges: DataFrame, keys: Sequence[str], scale: Column, name: str
) -> DataFrame | None:
    """Return the keys that need bucketing and the scales their ranges use. With no keys, bucketing always applies."""
    spark = ranges.sparkSession
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    range_scales = ranges.select(*map(identifier, keys), scale).toDF(
        *key_aliases, "scale"
    )
    # Collecting a set would make Spark sort the ranges. A bitmask of scales works with its codegen hash aggregate.
    all_scales_sql = f"array({', '.join(map(str, _SCALES))})"
    scale_mask = expr(
        f"bit_or(shiftleft(1, int(array_position({all_scales_sql}, scale)) - 1)) AS bits"
    )
    key_stats = range_scales.groupBy(key_aliases).agg(scale_mask, count("*").alias("n"))
    hot_key_stats = key_stats.filter(
        col("n") > (join_fanout_threshold(spark) if keys else -1)
    )
    hot_keys = hot_key_stats.selectExpr(
        *key_aliases, f"filter({all_scales_sql}, (scale, i) -> getbit(bits, i) = 1)"
    ).toDF(*keys, name)
    table = collect_bounded(hot_keys, MAX_BROADCAST_KEYS + 1)
    if table.num_rows > MAX_BROADCAST_KEYS:
        return hot_keys
    return (
        broadcast(spark.createDataFrame(table, hot_keys.schema))
        if table.num_rows
        else None
    )


def _to_ordinal(rows: DataFrame, name: str) -> Column:
    """Map a column to an integer that is monotonically non-decreasing in the column's value."""
    column = identifier(name)
    data_type = rows.select(column).schema[0].dataType
    if isinstance(data_type, TimestampNTZType | DateType):
        return expr(epoch_seconds(f"CAST({column} AS TIMESTAMP_NTZ)"))
    if isinstance(data_type, TimestampType):
        return unix_seconds(column)
    limit = float(1 << 62)
    return floor(greatest(least(col(column).cast("double"), lit(limit)), lit(-limit)))
