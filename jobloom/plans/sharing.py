"""Cache expensive intermediate results that feed multiple sinks of a job."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from jobloom.estimates import has_operator, is_deterministic
from jobloom.plans.clock import freeze_time
from jobloom.plans.job import Job
from jobloom.plans.steps import apply_steps


@contextmanager
def shared_datasets(
    job: Job, sources: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Yield all of a job's datasets, keeping them consistent across sinks regardless of input size.

    - Current date and time expressions are frozen at the time the context is entered.
    - A dataset at a branch point is cached until the context exits if its plan has a join, aggregate, window or
      nondeterministic expression. Others are cheaper to rescan with per-sink filter pushdown and column pruning.

    If an executor is lost, Spark recomputes its cached partitions, which may change nondeterministic values.
    """
    fork_indices, datasets, now = forks(job), dict(sources), datetime.now(UTC)
    with ExitStack() as stack:
        for step_index, step in enumerate(job.transformations):
            columns = (
                column for name in step.inputs for column in datasets[name].columns
            )
            datasets = apply_steps([freeze_time(step, now, columns)], datasets)
            if step_index in fork_indices and _should_materialize(
                datasets[step.output]
            ):
                stack.callback(datasets[step.output].persist().unpersist)
        yield datasets


def forks(job: Job) -> set[int]:
    """Return the indices of the steps after which the lineage branches to different sinks."""
    # Traverse the steps in reverse, mapping each dataset name to the downstream sinks of each of its consumers.
    sink_sets_by_dataset: dict[str, set[frozenset[int]]] = defaultdict(set)
    for sink_index, sink in enumerate(job.sinks):
        sink_sets_by_dataset[sink.input].add(frozenset([sink_index]))
    fork_indices = set()
    for step_index, step in reversed(list(enumerate(job.transformations))):
        sink_sets = sink_sets_by_dataset.pop(step.output, set())
        if len(sink_sets) > 1:
            fork_indices.add(step_index)
        for name in step.inputs if sink_sets else ():
            sink_sets_by_dataset[name].add(frozenset().union(*sink_sets))
    return fork_indices


def _should_materialize(df: DataFrame) -> bool:
    return has_operator(df, "JOIN", "AGGREGATE", "WINDOW") or not is_deterministic(df)
