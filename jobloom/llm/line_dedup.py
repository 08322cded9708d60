"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. It is stored as a 128-bit
BLAKE2b digest in the columns ``high`` and ``low``. The index has three tables:

- ``references``: the line numbers at which each key occurs in each document;
- ``counts``: per key, the exact document count and the owner, which is the largest ``doc_id``;
- ``filters``: per shard, a cuckoo filter of the keys that meet the document count threshold.

Lines are prefiltered with their shard's cuckoo filter, and only the hits are joined with the exact counts. The index
never modifies texts, so after documents are deleted, lines that are no longer duplicates are kept in the remaining ones.
"""

import dataclasses
import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    lit,
    pmod,
    sort_array,
    split,
)

from jobloom.llm.arrays import (
    list_array,
    dictionary_encode,
    offsets_to_segment_ids,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, map_batches, text_hash, select_texts
from jobloom.llm.cuckoo import CuckooFilter
from jobloom.operators.spread import skew_lookup_join
from jobloom.session import shuffle_partitions
from jobloom.storage import StoragePath
from jobloom.workspace import materialize, collect_and_broadcast

_KEY_COLUMNS = ["high", "low"]
_TABLES = ("references", "counts", "filters")
_REFERENCE_DDL = (
    "high bigint, low bigint, doc_id bigint, text_hash bigint, lines array<int>"
)
_FILTER_DDL = "shard int, fingerprints binary"
_FILTER_SCHEMA = pa.schema([("shard", pa.int32()), ("fingerprints", pa.binary())])
# Salt buckets (lanes) are hash-partitioned across tasks, so each task needs several to balance the load.
_LANES_PER_TASK = 4
_FEWEST_PROBES = 200
_MOST_PROBES = 200_000


@dataclass(frozen=True)
class LineRule:
    """A key is a duplicate if it has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents."""

    min_chars: int = 20
    min_docs: int = 3


def deduplicate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Index ``docs`` and remove their duplicate lines. See :meth:`LineIndex.clean` for the output columns."""
    index = LineIndex.build(docs, rule)
    return index.clean(docs, index.references)


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. :meth:`insert` and :meth:`delete` return a new snapshot and leave this one usable.

    Rows that share a ``doc_id`` count as one document. Rows with a null ``doc_id`` are neither indexed nor changed.
    """

    rule: LineRule
    n_shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, rule: LineRule = LineRule(), n_shards: int | None = None
    ) -> "LineIndex":
        """Index ``docs``, using one shard per shuffle partition by default.

        A task holds one shard's filter in memory, at 4 to 8 bytes per duplicate key.
        """
        n_shards = n_shards or shuffle_partitions(docs.sparkSession)
        references = materialize(_build_line_references(docs, rule), "line-references")
        counts = materialize(_count_docs_per_key(references), "line-counts")
        return cls(
            rule,
            n_shards,
            references,
            counts,
            materialize(_build_filters(counts, rule, n_shards), "filters"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        path = StoragePath(spark, folder)
        settings = json.loads((path / "index.json").read_text())
        tables = [spark.read.parquet((path / name).as_pattern()) for name in _TABLES]
        return cls(LineRule(**settings["rule"]), settings["n_shards"], *tables)

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. Settings are written last, so a partial write cannot be loaded."""
        path = StoragePath(self.counts.sparkSession, folder)
        for name in _TABLES:
            getattr(self, name).write.parquet(str(path / name))
        (path / "index.json").write_text(
            json.dumps(
                {"rule": dataclasses.asdict(self.rule), "n_shards": self.n_shards}
            )
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents without rereading indexed texts. Existing ids are skipped; to replace one, delete it first."""
        new_references = _build_line_references(docs, self.rule).join(
            self.references.select("doc_id").distinct(), "doc_id", "anti"
        )
        added = materialize(new_references, "line-references")
        changes = self._with_earlier_counts(_count_docs_per_key(added)).selectExpr(
            *_KEY_COLUMNS,
            "n_before",
            "n_before + n_docs AS n_docs",
            "greatest(owner, owner_before) AS owner",
        )
        return self._changed(self.references.unionByName(added), changes)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id`` and recompute the affected counts and owners. Unknown ids are ignored."""
        ids = doc_ids.select("doc_id").distinct()
        remaining = materialize(
            self.references.join(ids, "doc_id", "anti"), "line-references"
        )
        affected_keys = materialize(
            self.references.join(ids, "doc_id", "semi")
            .select(*_KEY_COLUMNS)
            .distinct(),
            "line-keys",
        )
        new_counts = affected_keys.join(
            _count_docs_per_key(
                skew_lookup_join(remaining, affected_keys, _KEY_COLUMNS, "semi")
            ),
            _KEY_COLUMNS,
            "left",
        )
        changes = self._with_earlier_counts(new_counts.fillna({"n_docs": 0}))
        return self._changed(remaining, changes.drop("owner_before"))

    def clean(self, docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
        """Drop every line with a duplicate key, except in the document that owns the key.

        Each output row has ``doc_id``, the cleaned ``text``, the original ``n_lines`` and ``dropped``, which lists the
        ``line_no`` and ``line`` of each removed line for :func:`restore_lines`. Texts are split on line feeds, and a
        null or empty text is one empty line. Pass the ``references`` of ``docs``, if available, to avoid recomputing them.
        """
        if references is None:
            references = materialize(
                _build_line_references(docs, self.rule), "line-references"
            )
        candidates = materialize(self._screened(references), "suspect-lines")
        duplicate_keys = self.counts.filter(col("n_docs") >= self.rule.min_docs)
        duplicates = skew_lookup_join(candidates, duplicate_keys, _KEY_COLUMNS).filter(
            "doc_id <> owner"
        )
        line_numbers = sort_array(flatten(collect_set("lines")))
        lines_to_drop = materialize(
            duplicates.groupBy("doc_id", "text_hash").agg(
                line_numbers.alias("numbers")
            ),
            "dropped-lines",
        )

        doc_lines = (
            select_texts(docs, text_hash())
            .join(lines_to_drop, ["doc_id", "text_hash"], "left")
            .select(
                "doc_id",
                split("text", "\n").alias("lines"),
                coalesce("numbers", array()).alias("numbers"),
            )
        )
        return doc_lines.selectExpr(
            "doc_id",
            r"array_join(transform(array_except(sequence(0, size(lines) - 1), numbers), i -> lines[i]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "transform(numbers, i -> named_struct('line_no', i, 'line', lines[i])) AS dropped",
        )

    def _screened(self, references: DataFrame) -> DataFrame:
        """Return references that match their shard's filter. Skewed shards are salted and their filters replicated."""
        probes = _assign_shards(references, self.n_shards)
        target_probes = references.count() // (
            _LANES_PER_TASK * shuffle_partitions(references.sparkSession)
        )
        probes_per_salt = max(_FEWEST_PROBES, min(target_probes, _MOST_PROBES))
        salt_counts = probes.groupBy("shard").agg(
            ceil(count("*") / probes_per_salt).alias("n_lanes")
        )
        (broadcast_salt_counts, _), columns = (
            collect_and_broadcast(salt_counts, self.n_shards),
            references.columns,
        )
        probes = probes.join(broadcast_salt_counts, "shard").selectExpr(
            "shard", "pmod(xxhash64(doc_id), n_lanes) AS lane", *columns
        )
        filters = self.filters.join(broadcast_salt_counts, "shard").selectExpr(
            "shard", "explode(sequence(0L, n_lanes - 1)) AS lane", "fingerprints"
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )

        def apply_filter(rows: pa.Table, filter_table: pa.Table) -> pa.Table:
            if not filter_table.num_rows:
                return rows.select(columns).slice(0, 0)
            return rows.select(columns).filter(
                _read_filter(filter_table).contains(rows["low"].to_numpy())
            )

        return cogrouped.applyInArrow(apply_filter, references.schema)

    def _with_earlier_counts(self, keys: DataFrame) -> DataFrame:
        previous_counts = self.counts.selectExpr(
            *_KEY_COLUMNS, "n_docs AS n_before", "owner AS owner_before"
        )
        return keys.join(previous_counts, _KEY_COLUMNS, "left").fillna({"n_before": 0})

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Return a new snapshot with ``changes`` applied.

        Keys that cross the threshold are added to or removed from their filter, which is rebuilt from the counts on overflow.
        """
        changes = materialize(changes, "line-changes")
        min_docs = self.rule.min_docs
        counts = self.counts.join(changes, _KEY_COLUMNS, "anti").unionByName(
            changes.filter("n_docs > 0").drop("n_before")
        )
        counts = materialize(counts, "line-counts")
        threshold_crossings = changes.filter(
            f"(n_before >= {min_docs}) <> (n_docs >= {min_docs})"
        )
        filter_updates = _assign_shards(
            threshold_crossings.selectExpr(
                *_KEY_COLUMNS, "n_docs > n_before AS enters"
            ),
            self.n_shards,
        )
        patched = (
            filter_updates.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_shard_filter, _FILTER_DDL)
        )
        patched = materialize(patched, "filters")
        counts_without_filter = _assign_shards(counts, self.n_shards).join(
            patched.select("shard"), "shard", "anti"
        )
        filters = patched.unionByName(
            materialize(
                _build_filters(counts_without_filter, self.rule, self.n_shards),
                "filters",
            )
        )
        return dataclasses.replace(
            self, references=references, counts=counts, filters=filters
        )


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the reconstructed original ``text`` for each row from :meth:`LineIndex.clean`."""
    kept_line_numbers = "array_except(sequence(0, int(n_lines) - 1), dropped.line_no)"
    kept_lines = rf"zip_with({kept_line_numbers}, split(text, '\n'), (line_no, line) -> named_struct('line_no', line_no, 'line', line))"
    sorted_lines = f"sort_array(concat(filter({kept_lines}, entry -> entry.line_no IS NOT NULL), dropped))"
    return cleaned.selectExpr(
        "doc_id", rf"array_join({sorted_lines}.line, '\n') AS text"
    )


def _build_line_references(docs: DataFrame, rule: LineRule) -> DataFrame:
    texts = select_texts(docs, text_hash()).filter("doc_id IS NOT NULL")
    return map_batches(
        texts, functools.partial(_extract_line_keys, rule.min_chars), _REFERENCE_DDL
    )


def _extract_line_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        doc_lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(doc_lines.flatten())
        offsets = doc_lines.offsets.to_numpy()
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_ids, distinct_keys = dictionary_encode(
            keys.take(line_indices).cast(pa.binary())
        )
        digests = b"".join(
            hashlib.blake2b(text, digest_size=16).digest()
            for text in distinct_keys.to_pylist()
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T

        rows = offsets_to_segment_ids(offsets)[line_indices]
        order = np.lexsort((key_ids, rows))
        rows, key_ids, line_numbers = (
            rows[order],
            key_ids[order],
            (line_indices - offsets[rows])[order],
        )
        group_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(key_ids, prepend=-1)
        )
        yield {
            "high": high[key_ids[group_starts]],
            "low": low[key_ids[group_starts]],
            "doc_id": batch["doc_id"].take(rows[group_starts]),
            "text_hash": batch["text_hash"].take(rows[group_starts]),
            "lines": list_array(line_numbers, np.append(group_starts, len(order))),
        }


def _count_docs_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy(*_KEY_COLUMNS).agg(
        count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("owner")
    )


def _assign_shards(keys: DataFrame, n_shards: int) -> DataFrame:
    return keys.withColumn("shard", pmod("high", lit(n_shards)).cast("int"))


def _build_filters(counts: DataFrame, rule: LineRule, n_shards: int) -> DataFrame:
    duplicate_keys = _assign_shards(
        counts.filter(col("n_docs") >= rule.min_docs), n_shards
    ).select("shard", "low")
    return duplicate_keys.groupBy("shard").applyInArrow(
        _build_shard_filter, _FILTER_DDL
    )


def _build_shard_filter(keys: pa.Table) -> pa.Table:
    return _serialize_filter(
        keys["shard"][0], CuckooFilter.holding(np.sort(keys["low"].to_numpy()))
    )


def _update_shard_filter(moves: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply the inserts and deletes in ``moves`` to a shard's filter. Return no rows if it is missing or overflows."""
    if stored.num_rows:
        shard_filter = _read_filter(stored)
        hashes = moves["low"].to_numpy()
        is_insert = moves["enters"].to_numpy()
        shard_filter.remove(hashes[~is_insert])
        if shard_filter.add(np.sort(hashes[is_insert])):
            return _serialize_filter(stored["shard"][0], shard_filter)
    return _FILTER_SCHEMA.empty_table()


def _read_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["fingerprints"][0].as_py())


def _serialize_filter(shard: pa.Scalar, shard_filter: CuckooFilter) -> pa.Table:
    return pa.table([[shard.as_py()], [shard_filter.to_bytes()]], schema=_FILTER_SCHEMA)
