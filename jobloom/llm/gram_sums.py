"""Sum the weights of each text's word n-grams, using a weight table of any size.

The most frequent n-grams are cached in each task. The rest are joined on their text: the table and the lookup requests
are hash-partitioned into the same shards as compressed packets. A text's n-grams are several times its size, and more
are rare as the corpus grows. Texts are therefore processed in passes, with one pass's shuffle data on disk at a time.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from jobloom.estimates import fits_one_task
from jobloom.llm.arrays import (
    list_array,
    mixed,
    dictionary_encode,
    lengths_to_offsets,
    slice_text_batches,
)
from jobloom.llm.corpus import Columns, batch_to_columns, map_batches, select_texts
from jobloom.llm.ngrams import GramFilter, Tokens, hash_ngrams, choose_shard_count
from jobloom.llm.packets import (
    argsort_hashes,
    pack_values,
    pack_lines,
    assign_shards,
    find_shard_offsets,
    unpack_values,
    unpack_lines,
)
from jobloom.storage import StoragePath
from jobloom.workspace import (
    materialize,
    unique_folder_path,
    shuffles_released,
    temporary_folder,
)

WEIGHT_COLUMNS = ("n_known", "log_count", "gain")

_NUM_PASSES = 6
_UNPACKED_BYTES, _FOUND_BYTES = 8 << 20, 16 << 20
_SUMS_SCHEMA = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_count double, gain double"
# In a table message, ``payload`` holds the weights of ``grams``. In a request, it holds the row ids for each n-gram, with
# their counts in ``uses``. Locally computed sums (``_HELD``) are passed through so that texts are read only once.
_TABLE, _REQUEST, _HELD, _FOUND = range(4)
_PARTIAL_SUM_DTYPE = np.dtype(
    [("row", np.int64), *((name, np.float64) for name in WEIGHT_COLUMNS)]
)
_MESSAGE_SCHEMA = (
    "shard bigint, kind bigint, n_bytes bigint, grams binary, payload binary"
)


def sum_ngram_weights(
    docs: DataFrame,
    ngrams: DataFrame,
    ngram_count: int,
    max_length: int,
    is_hot: Column,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and each of ``WEIGHT_COLUMNS`` summed over the n-grams of each row of ``docs``.

    ``ngrams`` has ``ngram_count`` rows, one per ``gram``, with its ``length`` and weights. Each task caches the hot ones.
    """
    spark = docs.sparkSession
    n_shards = choose_shard_count(spark, ngram_count)
    n_passes = 1 if fits_one_task(docs) else _NUM_PASSES
    with shuffles_released(spark), temporary_folder(spark) as temp_folder:
        hot = ngrams.filter(is_hot).select(_line(), "length", *WEIGHT_COLUMNS).toArrow()
        hot = {
            length: hot.filter(pc.equal(hot["length"], length))
            for length in range(1, max_length + 1)
        }
        scan = functools.partial(
            _scan_ngrams,
            hot,
            GramFilter.of(ngrams.filter("length > 1"), ngram_count),
            n_shards,
        )
        table = materialize(
            _pack_ngram_table(ngrams.filter(~is_hot), n_shards), "table", temp_folder
        )

        def compute_partial_sums(texts: DataFrame) -> DataFrame:
            scanned = map_batches(
                texts, scan, f"{_MESSAGE_SCHEMA}, uses array<int>, {_SUMS_SCHEMA}"
            )
            messages = scanned.unionByName(table, allowMissingColumns=True)
            responses = map_batches(
                _repartition_by_shard(messages),
                functools.partial(_look_up_ngrams, n_shards),
                f"{_MESSAGE_SCHEMA}, {_SUMS_SCHEMA}",
            )
            return materialize(
                map_batches(
                    _repartition_by_shard(responses), _merge_partial_sums, _SUMS_SCHEMA
                ),
                "sums",
            )

        partial_sums = functools.reduce(
            DataFrame.union,
            map(compute_partial_sums, _split_into_passes(docs, n_passes, temp_folder)),
        )
    totals = (F.sum(name).alias(name) for name in ("n_tokens", *WEIGHT_COLUMNS))
    return (
        partial_sums.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *totals)
        .drop("row")
    )


def _split_into_passes(
    docs: DataFrame, n_passes: int, temp_folder: str
) -> list[DataFrame]:
    """Assign ``row`` ids and split the texts evenly into passes, materialized so that task retries see the same rows."""
    spark = docs.sparkSession
    path = unique_folder_path(docs.sparkSession, "texts", temp_folder)
    texts = select_texts(docs).withColumn("row", monotonically_increasing_id())
    texts = texts.withColumn("wave", pmod(xxhash64("row"), lit(n_passes)))
    texts.write.parquet(path, partitionBy="wave", compression="zstd")
    materialized = spark.read.schema(texts.schema).parquet(
        StoragePath(spark, path).as_pattern()
    )
    return [
        materialized.filter(col("wave") == pass_index).drop("wave")
        for pass_index in range(n_passes)
    ]


def _line() -> Column:
    return concat("gram", lit("\n")).alias("text")


def _repartition_by_shard(packets: DataFrame) -> DataFrame:
    return packets.repartition("shard").sortWithinPartitions("shard", "kind")


def _pack_ngram_table(ngrams: DataFrame, n_shards: int) -> DataFrame:
    def add_shard_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "shard": assign_shards(
                    hash_ngrams(pc.ascii_rtrim(batch["text"], "\n")), n_shards
                ),
                **batch_to_columns(batch),
            }

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        packets = []
        for batch in slice_text_batches(shard.combine_chunks().to_batches()):
            weights = np.column_stack([batch[name] for name in WEIGHT_COLUMNS])
            offsets = np.int64([0, batch.num_rows])
            content = {
                "grams": pack_lines(batch["text"], offsets),
                "payload": pack_values(weights, offsets),
            }
            packets.append(
                pa.table(
                    {
                        "shard": [key[0]],
                        "kind": [_TABLE],
                        "n_bytes": [batch.nbytes],
                        **content,
                    }
                )
            )
        return pa.concat_tables(packets)

    schema_ddl = "shard bigint, text string" + "".join(
        f", {name} double" for name in WEIGHT_COLUMNS
    )
    sharded = map_batches(
        ngrams.select(_line(), *WEIGHT_COLUMNS), add_shard_column, schema_ddl
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _MESSAGE_SCHEMA)


def _scan_ngrams(
    hot: Mapping[int, pa.Table],
    weighted: GramFilter,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each text's weight sums over the ``hot`` n-grams of every length, and lookup requests for rare n-grams."""
    for batch in slice_text_batches(batches):
        tokens = Tokens(batch["text"])
        sums = {name: np.zeros(batch.num_rows) for name in WEIGHT_COLUMNS}
        row_ids = batch["row"].to_numpy()
        for length, table in hot.items():
            hashes = tokens.hashes(length)
            is_candidate = tokens.has_gram(length)
            if length > 1:
                is_candidate &= weighted.passes(hashes)
            positions, group_offsets, lines = tokens.grouped(
                np.flatnonzero(is_candidate), length
            )
            rows = tokens.row[positions]
            counts = np.diff(group_offsets)
            hot_indices = _places(lines, table["text"].combine_chunks())
            is_rare = hot_indices < 0
            hot_indices = np.repeat(hot_indices, counts)
            shards, offsets = find_shard_offsets(
                hashes[positions[group_offsets[:-1][is_rare]]], n_shards
            )
            yield _build_lookup_requests(
                shards,
                offsets,
                lines.filter(is_rare),
                counts[is_rare],
                row_ids[rows[hot_indices < 0]],
            )
            rows = rows[hot_indices >= 0]
            hot_indices = hot_indices[hot_indices >= 0]
            for name in WEIGHT_COLUMNS:
                sums[name] += np.bincount(
                    rows, table[name].to_numpy()[hot_indices], batch.num_rows
                )
        yield _build_messages(
            _HELD,
            row_ids % n_shards,
            row=row_ids,
            doc_id=batch["doc_id"],
            n_tokens=np.diff(tokens.offsets),
            **sums,
        )


def _build_lookup_requests(
    shards: np.ndarray,
    offsets: np.ndarray,
    ngrams: pa.Array,
    counts: np.ndarray,
    row_ids: np.ndarray,
) -> Columns:
    return _build_messages(
        _REQUEST,
        shards,
        n_bytes=np.diff(
            lengths_to_offsets(
                pc.binary_length(ngrams).to_numpy() + counts * row_ids.itemsize
            )[offsets]
        ),
        grams=pack_lines(ngrams, offsets),
        uses=list_array(counts.astype(np.int32), offsets),
        payload=pack_values(row_ids, lengths_to_offsets(counts)[offsets]),
    )


def _build_messages(
    kind: int, shards: np.ndarray | pa.Array, **columns: np.ndarray | pa.Array
) -> Columns:
    """Build messages of one ``kind``. Columns specific to other kinds default to null."""
    return defaultdict(
        lambda: pa.nulls(len(shards)),
        shard=shards,
        kind=np.full(len(shards), kind),
        **columns,
    )


def _places(lines: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each line in ``value_set``, or -1 if it is missing."""
    return pc.index_in(lines, value_set).fill_null(-1).to_numpy()


def _look_up_ngrams(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield partial sums sharded by row. Each shard's table data arrives first, then requests are streamed against it."""
    ngrams, weights, current_shard, matches = [], [], None, []
    for shard, kind, run in _iter_shard_runs(batches):
        if shard != current_shard:
            ngrams, weights, current_shard = [], [], shard
        if kind == _HELD:
            yield batch_to_columns(run)
        elif kind == _TABLE:
            ngrams.append(unpack_lines(run["grams"]))
            weights.append(
                unpack_values(run["payload"], np.float64).reshape(
                    -1, len(WEIGHT_COLUMNS)
                )
            )
        elif ngrams:
            indices = _places(unpack_lines(run["grams"]), pa.concat_arrays(ngrams))
            indices = np.repeat(indices, run["uses"].flatten().to_numpy())
            row_ids = unpack_values(run["payload"], np.int64)[indices >= 0]
            indices = indices[indices >= 0]
            matches.append(
                np.rec.fromarrays(
                    [row_ids, *np.concatenate(weights).take(indices, axis=0).T],
                    _PARTIAL_SUM_DTYPE,
                )
            )
            if sum(chunk.nbytes for chunk in matches) >= _FOUND_BYTES:
                yield _build_lookup_responses(np.concatenate(matches), n_shards)
                matches = []
    if matches:
        yield _build_lookup_responses(np.concatenate(matches), n_shards)


def _build_lookup_responses(matches: np.ndarray, n_shards: int) -> Columns:
    sums = np.rec.fromarrays(
        list(_sum_by_row(matches).values()), _PARTIAL_SUM_DTYPE
    ).view(np.ndarray)
    hashes = mixed(sums["row"], sums["row"])
    order = argsort_hashes(hashes)
    shards, offsets = find_shard_offsets(hashes[order], n_shards)
    payload = pack_values(sums.take(order).view(np.uint8), offsets * sums.itemsize)
    return _build_messages(
        _FOUND, shards, n_bytes=np.diff(offsets) * sums.itemsize, payload=payload
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, kind, run in _iter_shard_runs(batches):
        if kind == _HELD:
            yield batch_to_columns(run)
        else:
            sums = _sum_by_row(unpack_values(run["payload"], _PARTIAL_SUM_DTYPE))
            yield {
                **sums,
                **dict.fromkeys(("doc_id", "n_tokens"), pa.nulls(len(sums["row"]))),
            }


def _sum_by_row(partial_sums: np.ndarray) -> dict[str, np.ndarray]:
    indices, row_ids = dictionary_encode(partial_sums["row"])
    return {
        "row": row_ids.to_numpy(),
        **{name: np.bincount(indices, partial_sums[name]) for name in WEIGHT_COLUMNS},
    }


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield runs of rows with the same shard and kind, split so that only a few megabytes are unpacked at once."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["n_bytes"].fill_null(0).to_numpy()) // _UNPACKED_BYTES
        )
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        starts = np.flatnonzero(
            np.diff([shards, kinds, chunk_ids], prepend=-1).any(axis=0)
        )
        for start, stop in itertools.pairwise([*starts, batch.num_rows]):
            yield shards[start], kinds[start], batch.slice(start, stop - start)
