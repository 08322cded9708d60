"""Compress many small values into one binary packet, for shuffles where per-row overhead would exceed the data size."""

import itertools

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import get_string_buffers

LINE_FEED = ord("\n")

_CODEC = "zstd"
_HALF_HASH_BITS = np.uint64(32)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map 64-bit hashes to shard IDs that increase monotonically with the upper 32 bits."""
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(n_shards) >> _HALF_HASH_BITS).view(
        np.int64
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``hashes`` by their upper 32 bits, making shards contiguous for any shard count."""
    return np.sort(
        hashes >> _HALF_HASH_BITS << _HALF_HASH_BITS
        | np.arange(len(hashes), dtype=np.uint64)
    ).astype(np.uint32)


def find_shard_offsets(
    sorted_hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and their offsets in ``sorted_hashes``."""
    shards = assign_shards(sorted_hashes, n_shards)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(shards))


def pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress ``values[offsets[i]:offsets[i + 1]]`` into the i-th packet."""
    codec = pa.Codec(_CODEC)
    segments = (
        values[start:stop] for start, stop in itertools.pairwise(offsets.tolist())
    )
    return pa.array(
        [codec.compress(segment, asbytes=True) for segment in segments], pa.binary()
    )


def unpack_values(packets: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Decompress all packets into one concatenated array."""
    with pa.CompressedInputStream(
        pa.BufferReader(get_string_buffers(packets)[0]), _CODEC
    ) as stream:
        return np.frombuffer(stream.read(), dtype)


def pack_lines(lines: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress strings like :func:`pack_values`. Each must end with a line feed and contain no others."""
    data, starts = get_string_buffers(lines)
    return pack_values(data, starts[offsets])


def unpack_lines(packets: pa.Array) -> pa.LargeStringArray:
    data = unpack_values(packets, np.uint8)
    return strings_from_buffers(
        data, np.append(0, np.flatnonzero(data == LINE_FEED) + 1)
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
