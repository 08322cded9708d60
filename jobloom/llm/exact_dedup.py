"""Find exact duplicates by merging sorted runs of digests along binomial trees.

Each partition sorts its digests into runs. Tasks are numbered in base ``fan_in``, and in each shuffle a task exchanges
data with the peers whose number differs in one digit: it splits its run into digest ranges, sends one to each peer and
merges the runs it receives. Each range is therefore reduced along its own binomial tree. The trees have different roots,
so no task holds more than its share of the digests, and a duplicate group of any size takes only one entry per run.
"""

import functools
import heapq
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from jobloom.llm.arrays import WHITESPACE
from jobloom.llm.corpus import Columns, map_batches, text_hash, select_texts
from jobloom.operators.spread import skew_lookup_join
from jobloom.session import shuffle_partitions
from jobloom.workspace import materialize

# An entry aggregates all duplicates seen so far. Entries sort by these fields, so the record to keep comes first.
_ENTRY_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("witness", pa.binary()),
        ("rank", pa.int64()),
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
    ]
)
_ENTRY_SCHEMA = "digest binary, witness binary, rank bigint, doc_id bigint, n bigint"
_RUN_SCHEMA = f"node bigint, run array<struct<{_ENTRY_SCHEMA}>>"
_MAX_RUN_ENTRIES = 50_000
_READ_AHEAD = 1024

Entry = tuple[bytes, bytes, int, int, int]


def without_whitespace(text: Column) -> Column:
    return functools.reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_copies(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] | None = None,
    keep_longest: bool = False,
    digest: Callable[[Column], Column] = sha256,
    verify_texts: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Rows are duplicates if their texts are equal after ``normalize``. The smallest ``doc_id`` is kept, or with
    ``keep_longest`` the smallest among those whose original text has the most code points.

    Every merge checks for digest collisions using the text length and a second, independent hash. With
    ``verify_texts`` the full texts are shuffled and compared instead, which is useful with a short ``digest``.

    Null and empty texts are duplicates of each other. Repeated rows each count toward ``group_size`` and get the same
    result. A row with a null ``doc_id`` forms its own group: it is kept, and its ``keep_id`` is null.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized = select_texts(docs, text_hash()).select(
        "doc_id",
        "text_hash",
        (-length("text") if keep_longest else lit(0)).cast("bigint").alias("rank"),
        (normalize(col("text")) if normalize else col("text")).alias("text"),
    )
    verification_key = (
        col("text")
        if verify_texts
        else concat_ws(":", octet_length("text"), F.hex(xxhash64("text")))
    )
    hashed = normalized.withColumns(
        {"digest": digest(col("text")), "witness": verification_key.cast("binary")}
    )
    digests = materialize(hashed.drop("text"), "digests")

    entries = digests.filter("doc_id IS NOT NULL").selectExpr(
        "digest", "witness", "rank", "doc_id", "1L AS n"
    )
    duplicate_groups = (
        _tree_merge(entries, fan_in)
        .filter("n > 1")
        .selectExpr("digest", "witness", "doc_id AS best_id", "n")
    )
    return skew_lookup_join(
        digests, materialize(duplicate_groups, "copies"), ["digest", "witness"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "digest",
        "if(doc_id IS NULL, NULL, coalesce(best_id, doc_id)) AS keep_id",
        "if(doc_id IS NULL, 1, coalesce(n, 1)) AS group_size",
        "coalesce(best_id = doc_id, true) AS kept",
    )


@dataclass(frozen=True)
class MergeTrees:
    """The topology for routing digests among ``radix ** levels`` nodes."""

    radix: int
    levels: int

    @classmethod
    def spanning(cls, n_nodes: int, fan_in: int) -> "MergeTrees":
        levels = next(
            levels for levels in itertools.count(1) if fan_in**levels >= n_nodes
        )
        return cls(
            next(radix for radix in itertools.count(2) if radix**levels >= n_nodes),
            levels,
        )

    def receiver(self, sender: int, level: int, digest: bytes) -> int:
        """Return the target node: ``sender`` with digit ``level`` taken from the digest, read as a fraction."""
        digit = (
            int.from_bytes(digest[:8].ljust(8, b"\0")) * self.radix ** (level + 1) >> 64
        ) % self.radix
        place_value = self.radix**level
        return sender + (digit - sender // place_value % self.radix) * place_value


def _tree_merge(entries: DataFrame, fan_in: int) -> DataFrame:
    n_partitions = entries.rdd.getNumPartitions()
    trees = MergeTrees.spanning(
        max(n_partitions, shuffle_partitions(entries.sparkSession)), fan_in
    )
    runs = map_batches(
        entries, functools.partial(_sort_runs, trees, n_partitions), _RUN_SCHEMA
    )
    for level in range(1, trees.levels + 1):
        shuffled = runs.repartition("node").sortWithinPartitions("node")
        runs = map_batches(
            shuffled, functools.partial(_merge_runs, trees, level), _RUN_SCHEMA
        )
    return runs.select(inline("run"))


def _sort_runs(
    trees: MergeTrees, n_partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch_index, batch in enumerate(batches):
        leaf = (
            TaskContext.get().partitionId() + batch_index * n_partitions
        ) % trees.radix**trees.levels
        yield from _emit_runs(
            trees,
            0,
            leaf,
            _combine_duplicates(sorted(_iter_entries(batch.to_struct_array()))),
        )


def _merge_runs(
    trees: MergeTrees, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    node_runs = (
        pair
        for batch in batches
        for pair in zip(batch["node"].to_pylist(), batch["run"], strict=True)
    )
    for node, runs in itertools.groupby(node_runs, operator.itemgetter(0)):
        merged = heapq.merge(*(_iter_entries(run.values) for _, run in runs))
        yield from _emit_runs(trees, level, node, _combine_duplicates(merged))


def _combine_duplicates(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Yield the first entry per ``(digest, witness)`` with the group's total count. ``entries`` must be sorted."""
    for _, duplicates in itertools.groupby(entries, operator.itemgetter(0, 1)):
        *best_fields, count = next(duplicates)
        yield (*best_fields, count + sum(entry[-1] for entry in duplicates))


def _emit_runs(
    trees: MergeTrees, level: int, node: int, entries: Iterable[Entry]
) -> Iterator[Columns]:
    def get_target_node(entry: Entry) -> int:
        return trees.receiver(node, level, entry[0]) if level < trees.levels else node

    for target_node, group in itertools.groupby(entries, get_target_node):
        for run in itertools.batched(group, _MAX_RUN_ENTRIES):
            yield {"node": [target_node], "run": pa.array([run], pa.list_(_ENTRY_TYPE))}


def _iter_entries(run: pa.StructArray) -> Iterator[Entry]:
    for start in range(0, len(run), _READ_AHEAD):
        yield from zip(
            *(field.to_pylist() for field in run.slice(start, _READ_AHEAD).flatten()),
            strict=True,
        )
