"""Run Structured Streaming queries over file sources.

Each function starts a query that processes the available files in micro-batches and then stops. If ``every`` is
set, the query keeps polling at that trigger interval. Progress is recorded in ``checkpoint_dir``, so restarting
with the same directories resumes after a stop or failure without losing or duplicating rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.plans.job import Template
from jobloom.plans.steps import apply_steps, validate_dataset_references
from jobloom.sources.endpoints import Sink, Source
from jobloom.sources.readers import stream_source
from jobloom.sources.writers import write_sink


def stream_template(
    spark: SparkSession,
    template: Template,
    source: Source,
    sink: Sink,
    checkpoint_dir: str,
    *,
    lookups: Mapping[str, DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a template to the file stream from ``source`` and append the results to ``sink``.

    ``lookups`` supplies the template's other sources as static DataFrames. Spark rejects a Reduce in append mode
    because later batches would update its rows; use :func:`start_complete_stream` for aggregations.
    """
    datasets = {**(lookups or {}), source.name: stream_source(spark, source)}
    template.choose(datasets, {sink.input: sink})
    validate_dataset_references(datasets, template.transformations, [sink.input])
    return start_append_stream(
        apply_steps(template.transformations, datasets)[sink.input],
        sink,
        checkpoint_dir,
        every=every,
    )


def start_append_stream(
    stream_df: DataFrame, sink: Sink, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics."""
    writer = (
        stream_df.writeStream.format(sink.format)
        .options(**sink.options)
        .option("path", sink.path)
    )
    return _start_query(writer.partitionBy(*sink.partition_by), checkpoint_dir, every)


def start_complete_stream(
    aggregated_df: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite ``sink`` with the complete result of a streaming aggregation after each micro-batch.

    There is no watermark, so late rows are never dropped. Use this for low-cardinality grouping keys, such as
    dates or reference codes, where the result size does not grow with the input row count.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_sink(batch_df, sink, job_id=checkpoint_dir)

    return _start_query(
        aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        checkpoint_dir,
        every,
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a failure."""
    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir, every
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
