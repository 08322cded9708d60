"""Split one large CSV file into records in parallel.

In multiline mode, Spark reads the whole file in one task, because a task cannot tell whether its input split starts
inside a quoted field. Here, a first pass computes each split's final quote state for both possible initial states.
Chaining the results identifies the splits that start mid-record, and their leading lines are then reassigned to
the split where that record starts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    decode,
    expr,
    lag,
    last,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from jobloom.functions import csv_text
from jobloom.storage import StoragePath
from jobloom.workspace import materialize

_OPEN_IF_BEGUN_OUTSIDE = csv_text.ends_inside_quotes("text")
_OPEN_IF_BEGUN_INSIDE = f"""(NOT contains(text, '"') OR {csv_text.ends_inside_quotes("concat(chr(34), text)")})"""

_SPLIT_CONTINUATION_SCHEMA = pa.schema(
    {"split": pa.int32(), "last_position": pa.int64(), "owner": pa.int32()}
)


def read_records(
    spark: SparkSession, file: StoragePath, encoding: str, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return two ``text`` DataFrames: the first record, and the rest in file order, including empty records.

    Only the trailing LF is stripped from a record. The encoding must be ASCII-compatible; invalid bytes fail the job.
    The returned DataFrames may read from ``temp_dir``.
    """
    lines_df = spark.read.text(file.as_pattern(), lineSep="\n").select(
        spark_partition_id().alias("split"),
        monotonically_increasing_id().alias("position"),
        decode(col("value").cast("binary"), encoding).alias("text"),
    )
    first_unclosed_line = (
        lines_df.filter(_OPEN_IF_BEGUN_OUTSIDE).select("position").first()
    )
    records_df = (
        _merge_multiline_records(lines_df, temp_dir)
        if first_unclosed_line
        else lines_df
    )
    header_source_df = (
        records_df
        if first_unclosed_line and first_unclosed_line.position == 0
        else lines_df
    )
    return header_source_df.filter("position = 0").select("text"), records_df.filter(
        "position > 0"
    ).select("text")


def _merge_multiline_records(numbered_lines_df: DataFrame, temp_dir: str) -> DataFrame:
    """Merge physical lines into CSV records and return each record's ``position`` and ``text``."""
    transitions = (
        f"int({_OPEN_IF_BEGUN_OUTSIDE}) AS from_outside",
        f"int({_OPEN_IF_BEGUN_INSIDE}) AS from_inside",
    )
    # Materialize to pin the splits: Spark would split the file differently on a rescan if the executor count changed.
    lines_df = materialize(
        numbered_lines_df.selectExpr("*", *transitions), "lines", temp_dir
    )
    n_splits = lines_df.agg(F.max("split")).first()[0] + 1
    joined_df = lines_df.join(
        broadcast(_find_split_continuations(lines_df, n_splits)), "split", "left"
    )
    aligned_df = joined_df.withColumn(
        "split", expr("if(position <= last_position, owner, split)")
    ).select(lines_df.columns)

    # Every split now starts outside quotes, so a record starts wherever the previous line left no quote open.
    states_df = _with_quote_states(aligned_df.repartitionById(n_splits, "split"))
    record_start = when(
        ~lag("open_from_outside", 1, False).over(_split_window_spec()), col("position")
    )
    tagged_df = states_df.withColumn("begins", record_start).withColumn(
        "start", F.max("begins").over(_split_window_spec())
    )
    record_text = array_join(
        sort_array(collect_list(struct("position", "text")))["text"], "\n"
    )
    records_df = (
        tagged_df.groupBy("split", "start")
        .agg(record_text.alias("text"))
        .sortWithinPartitions("start")
    )
    return records_df.selectExpr("start AS position", "text")


def _find_split_continuations(lines_df: DataFrame, n_splits: int) -> DataFrame:
    """Return one row per split that starts mid-record. Its lines up to ``last_position`` belong to split ``owner``."""
    transitions_df = lines_df.filter("from_outside >= from_inside").drop("text")
    summaries_df = (
        _with_quote_states(transitions_df)
        .groupBy("split")
        .agg(
            max_by(array("open_from_outside", "open_from_inside"), "position").alias(
                "ends_open"
            ),
            F.min(when(~col("open_from_inside"), col("position"))).alias("first_close"),
        )
    )
    summary_by_split = {split: summary for split, *summary in summaries_df.collect()}
    continuations, in_quotes, owner = [], False, 0
    for split in range(n_splits):
        ends_in_quotes, first_close = summary_by_split.get(split, ([False, True], None))
        if in_quotes:
            last_position = (1 << 63) - 1 if first_close is None else first_close
            continuations.append(
                {"split": split, "last_position": last_position, "owner": owner}
            )
        if not in_quotes or first_close is not None:
            owner = split
        in_quotes = ends_in_quotes[in_quotes]
    return lines_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(continuations, _SPLIT_CONTINUATION_SCHEMA)
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Flag whether a quote is open after each line, for both initial states of a split (outside or inside quotes).

    Each line preserves the state, toggles it, or resets it to a fixed value. The state is therefore the parity of
    the running toggle count, offset by the most recent reset, or by the initial state if there was none.
    """
    toggle_count = count_if(expr("from_outside > from_inside")).over(
        _split_window_spec()
    )
    reset_offset = expr(
        "CASE WHEN from_outside = from_inside THEN flips + from_outside END"
    )
    parity_df = lines_df.withColumn("flips", toggle_count).withColumn(
        "correction", last(reset_offset, True).over(_split_window_spec())
    )
    return parity_df.selectExpr(
        "*",
        "(flips + coalesce(correction, 0)) % 2 = 1 AS open_from_outside",
        "(flips + coalesce(correction, 1)) % 2 = 1 AS open_from_inside",
    )


def _split_window_spec() -> WindowSpec:
    return Window.partitionBy("split").orderBy("position")
