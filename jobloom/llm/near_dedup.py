"""Near-duplicate detection: circulant MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Candidate pairs are never materialized as rows, and bucket sizes are not capped:

1. Texts with the same word sequence are deduplicated to one representative.
2. LSH buckets with the same minimum document ID (the pivot) form a neighbourhood. Every candidate pair is in one.
3. Each neighbourhood is compared within a task. Large ones are split into blocks that each include the pivot, so a
   cluster of near duplicates of any size is connected in one pass.
4. A large neighbourhood may still have outsiders: documents outside its largest component. Those that share too few
   shingles with other components to reach the threshold are pruned, which handles shared boilerplate. Blocks of the
   remaining outsiders are then compared pairwise with all other blocks.
"""

import functools
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from jobloom.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    segment_sums,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, map_batches, text_hash, select_texts
from jobloom.llm.shingles import CirculantMinHash, Shingles, cluster_similar_texts
from jobloom.operators.graphs import connected_components
from jobloom.operators.spread import skew_lookup_join
from jobloom.workspace import materialize, materialize_counted, temporary_folder

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, wording binary, buckets array<bigint>"
_SHINGLE_SCHEMA = "low bigint, high bigint, is_private boolean, text_hash bigint, size bigint, shingle bigint"
# A document takes one position in a block, plus one for every this many shingles.
_SHINGLES_PER_POSITION = 2000
_SHINGLES_PER_SHARD = 250_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash | None = None,
    block_docs: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents match if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``. Each
    connected component is identified by its minimum ``doc_id``, and that document is kept. There are no false
    positives. The default ``minhash`` misses fewer than one match in 100,000 at the threshold, and far fewer above it.

    A text without words has no shingles and no matches. Rows that share a ``doc_id`` count as one document with all of
    their matches. Rows with a null ID are kept, with a null ``component_id``. ``block_docs`` only affects task size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    map_fn = functools.partial(
        _compute_signatures,
        shingle_words,
        minhash or CirculantMinHash.for_threshold(threshold),
    )
    signatures = materialize(
        map_batches(select_texts(docs, text_hash()), map_fn, _SIGNATURE_SCHEMA),
        "signatures",
    )
    with temporary_folder(docs.sparkSession) as scratch:
        search = _NearDuplicateSearch(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            block_docs,
            scratch,
        )
        labels = materialize(
            search.components(signatures, select_texts(docs)), "components"
        )
    return signatures.join(labels, "doc_id", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(label, doc_id) AS component_id",
        "coalesce(label = doc_id, true) AS kept",
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    shingle_words: int
    threshold: Fraction
    block_docs: int
    scratch: str

    def components(self, signatures: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and component ``label`` of each document that has a match."""
        representatives, duplicate_edges = self._fold_copies(
            signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        )
        members = self._neighbourhoods(representatives)
        candidate_ids = self._store(members.select("doc_id").distinct())
        texts = self._store(
            texts.join(candidate_ids.hint("shuffle_hash"), "doc_id", "semi").distinct()
        )

        sizes = members.groupBy("pivot").agg(ceil(F.sum("blocks")).alias("n_blocks"))
        oversized, totals = materialize_counted(
            sizes.where("n_blocks > 1"), "large", self.scratch, n=count("*")
        )
        labels = self._connect(
            duplicate_edges.union(
                self._compare(self._blocks(members, oversized), texts)
            )
        )
        if not totals["n"]:
            return labels
        labeled = skew_lookup_join(
            members, oversized.select("pivot"), "pivot", "semi"
        ).join(labels, "doc_id", "left")
        unresolved = self._undecided(
            self._store(labeled.withColumn("label", coalesce("label", "doc_id"))), texts
        )
        if unresolved.where("is_outsider").isEmpty():
            return labels
        return self._connect(
            labels.union(self._compare(self._block_pairs(unresolved), texts))
        )

    def _fold_copies(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by word sequence. Return the lowest-ID representatives and the edges from their duplicates."""
        representatives = signatures.groupBy("wording", "n_shingles", "buckets").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
        )
        representatives = self._store(representatives)
        duplicated = representatives.where("doc_id < last_id").selectExpr(
            "wording", "doc_id AS label"
        )
        return representatives, skew_lookup_join(
            signatures.select("wording", "doc_id"), duplicated, "wording"
        ).select("doc_id", "label")

    def _neighbourhoods(self, representatives: DataFrame) -> DataFrame:
        """Return the members of each ``pivot``'s neighbourhood, with the fraction of a block that each occupies."""
        entries = representatives.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last_id")
        )
        shared_buckets = self._store(
            buckets.where(col("pivot") < col("last_id")).drop("last_id")
        )
        members = (
            skew_lookup_join(entries, shared_buckets, "bucket")
            .drop("bucket")
            .distinct()
        )
        weight = 1 + col("n_shingles") / _SHINGLES_PER_POSITION
        return self._store(
            members.withColumn("blocks", least(weight / self.block_docs, lit(1.0)))
        )

    def _blocks(self, members: DataFrame, oversized: DataFrame) -> DataFrame:
        with_counts = skew_lookup_join(members, oversized, "pivot", "left").fillna(
            {"n_blocks": 1}
        )
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        assigned_block = array(_assign_block("n_blocks"))
        block = explode(
            when(col("doc_id") == col("pivot"), all_blocks).otherwise(assigned_block)
        )
        return with_counts.select(
            "pivot", block.alias("tile"), "doc_id", col("doc_id").alias("label")
        )

    def _undecided(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """For each multi-component neighbourhood, return its largest component and outsiders that may still match."""
        components = members.groupBy("pivot", "label").agg(
            F.sum("blocks").alias("blocks")
        )
        stats = components.groupBy("pivot").agg(
            max_by("label", "blocks").alias("largest"), count("*").alias("n")
        )
        members = skew_lookup_join(
            members, self._store(stats.where("n > 1").drop("n")), "pivot"
        )
        members = members.withColumn("is_outsider", col("label") != col("largest"))
        members, totals = materialize_counted(
            members, "mixed", self.scratch, shingles=F.sum("n_shingles")
        )
        if not totals["shingles"]:
            return members
        doc_flags = members.groupBy("doc_id", "label").agg(
            bool_or("is_outsider").alias("is_outsider")
        )
        texts = texts.select("*", text_hash())
        pruned = self._hopeless(
            texts.join(doc_flags, "doc_id"),
            math.ceil(totals["shingles"] / _SHINGLES_PER_SHARD),
        )
        candidates = members.where("is_outsider").join(
            texts.join(pruned, "text_hash", "anti"), "doc_id", "semi"
        )
        return self._store(candidates).unionByName(members.where("NOT is_outsider"))

    def _hopeless(self, texts: DataFrame, n_shards: int) -> DataFrame:
        """Find outsiders sharing too few shingles to match another component. Hash collisions only reduce pruning."""
        map_fn = functools.partial(_emit_shingles, self.shingle_words, n_shards)
        shards = map_batches(
            texts, map_fn, f"shard bigint, held array<struct<{_SHINGLE_SCHEMA}>>"
        ).groupBy("shard")
        counts = shards.applyInArrow(
            _count_exclusive_shingles, "text_hash bigint, size bigint, count bigint"
        )
        shared_counts = counts.groupBy("text_hash", "size").agg(
            (col("size") - F.sum("count")).alias("n_shared")
        )
        below_threshold = (
            col("n_shared") * self.threshold.denominator
            < col("size") * self.threshold.numerator
        )
        return self._store(shared_counts.where(below_threshold).select("text_hash"))

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each block of outsiders with every block in its neighbourhood, producing one tile per pair."""
        block_counts = members.groupBy("pivot").agg(
            expr("ceil(sum(blocks) FILTER (WHERE is_outsider)) AS n_outer"),
            expr("ceil(sum(blocks) FILTER (WHERE NOT is_outsider)) AS n_inner"),
        )
        with_counts = skew_lookup_join(
            members, self._store(block_counts.where("n_outer > 0")), "pivot"
        )
        is_outsider = col("is_outsider")
        n_outer = col("n_outer")
        block = when(is_outsider, _assign_block("n_outer")).otherwise(
            n_outer + _assign_block("n_inner")
        )
        n_partners = when(is_outsider, n_outer + col("n_inner")).otherwise(n_outer)
        paired = with_counts.withColumns(
            {"block": block, "partner": explode(sequence(lit(0), n_partners - 1))}
        )
        return paired.select(
            "pivot",
            sort_array(array("block", "partner")).alias("tile"),
            "doc_id",
            "label",
        )

    def _compare(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Cluster the texts in each tile and return edges from each ``label`` to the minimum label in its cluster."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            new_labels = cluster_similar_texts(
                Shingles(tile["text"].combine_chunks(), shingle_words),
                labels,
                threshold,
            )
            return pa.table({"doc_id": labels, "label": new_labels}).filter(
                labels != new_labels
            )

        tiles_with_text = skew_lookup_join(self._store(tiles), texts, "doc_id")
        return tiles_with_text.groupBy("pivot", "tile").applyInArrow(
            find_edges, "doc_id bigint, label bigint"
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        return connected_components(edges, self.scratch).toDF("doc_id", "label")

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, "step", self.scratch)


def _assign_block(n_blocks_col: str) -> Column:
    """Hash a member to a block, salted by pivot so that blocks of different neighbourhoods overlap and connect."""
    return pmod(xxhash64("pivot", "doc_id"), n_blocks_col)


def _compute_signatures(
    shingle_words: int, minhash: CirculantMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        shingles = Shingles(batch["text"], shingle_words)
        normalized_texts = pc.binary_join(
            list_array(shingles.words.cast(pa.binary()), shingles.word_offsets), b" "
        )
        buckets = minhash.buckets(
            minhash.signatures(shingles.hashes(), shingles.offsets)
        )
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": segment_sums(shingles.is_first(), shingles.offsets),
            "wording": [
                hashlib.sha256(text).digest() for text in normalized_texts.to_pylist()
            ],
            "buckets": list_array(
                buckets.ravel(), np.arange(batch.num_rows + 1) * minhash.n_bands
            ),
        }


def _emit_shingles(
    shingle_words: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        shingles = Shingles(batch["text"], shingle_words)
        is_first = shingles.is_first()
        doc_columns = {
            "low": batch["label"],
            "high": batch["label"],
            "is_private": batch["is_outsider"],
            "text_hash": batch["text_hash"],
            "size": segment_sums(is_first, shingles.offsets),
        }
        entries = (
            pa.table(doc_columns)
            .take(offsets_to_segment_ids(shingles.offsets)[is_first])
            .to_pandas()
        )
        entries = _merge_shingle_entries(
            entries.assign(shingle=shingles.hashes()[is_first].view(np.int64))
        )
        for shard, shard_entries in entries.groupby(entries["shingle"] % n_shards):
            structs = pa.RecordBatch.from_pandas(
                shard_entries, preserve_index=False
            ).to_struct_array()
            yield {"shard": [shard], "held": list_array(structs, [0, len(structs)])}


def _count_exclusive_shingles(shard: pa.Table) -> pa.Table:
    entries = _merge_shingle_entries(
        pa.Table.from_struct_array(pc.list_flatten(shard["held"])).to_pandas()
    )
    counts = (
        entries[entries["is_private"]].value_counts(["text_hash", "size"]).reset_index()
    )
    return pa.Table.from_pandas(counts, preserve_index=False)


def _merge_shingle_entries(entries: pd.DataFrame) -> pd.DataFrame:
    """Deduplicate by shingle, tracking min and max labels. Keep all outsider entries that may still be exclusive."""
    by_shingle = entries.groupby("shingle")
    entries = entries.assign(
        low=by_shingle["low"].transform("min"), high=by_shingle["high"].transform("max")
    )
    entries["is_private"] &= entries["low"] == entries["high"]
    return entries[entries["is_private"] | ~entries.duplicated("shingle")]
