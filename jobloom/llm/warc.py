"""Read and write WARC archives (ISO 28500) as DataFrames of payload chunks.

A record's payload is stored as rows of ``record_id``, ``chunk_no`` and ``data``. The writer compresses chunks
incrementally and the reader streams them with a running digest, so no record has to fit in memory or in a single row.

Tasks access the archives through PyArrow, which supports local and shared mounts, HDFS, S3, GCS and Azure storage.
"""

import base64
import functools
import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)

from jobloom.errors import InvalidPath
from jobloom.llm.corpus import Columns, map_batches
from jobloom.storage import StoragePath

CHUNK_BYTES = 64 << 10

_CHUNK_COLUMNS = """path string, record_id string, headers map<string, string>, chunk_no int, is_last boolean,
    data binary, bytes_so_far bigint, digest_so_far string"""
_HEADER_CHUNK_NO = -1
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2000
_MAX_HEADER_BYTES = 1 << 20
_GZIP_LEVEL = 3
_GZIP_FORMAT = 31
_GZIP_MAGIC = b"\x1f\x8b"


class _RecordPart(NamedTuple):
    """A record's header row or one of its payload chunks."""

    record_id: str
    chunk_no: int
    data: bytes
    headers: list[tuple[str, str | None]] | None
    payload_bytes: int | None


def split_into_chunks(payload: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Explode a binary column into ``chunk_no`` and ``data``. An empty payload produces one empty chunk."""

    def to_chunks(content: Column) -> Column:
        offsets = sequence(lit(1), greatest(length(content), lit(1)), lit(chunk_bytes))
        return transform(
            offsets, lambda offset: substring(content, offset, lit(chunk_bytes))
        )

    # Bind the payload to a lambda variable so it is read once per row. A column reference would copy it for every chunk.
    return posexplode(transform(array(payload), to_chunks)[0]).alias("chunk_no", "data")


def write_archives(headers_df: DataFrame, chunks_df: DataFrame, folder: str) -> int:
    """Write one ``.warc.gz`` file per task to a new or empty folder and return the number of records.

    ``headers_df`` has ``record_id``, the ``headers`` map, ``preamble`` (the bytes before the payload, such as HTTP
    headers) and ``payload_bytes``. ``chunks_df`` has ``record_id``, ``chunk_no`` and ``data``; a record's chunk sizes
    must sum to ``payload_bytes``. Rows are deduplicated. Null headers are skipped, as are chunks of records with no
    header row or no payload. Line breaks in a header are percent-encoded.

    Each file is written to a temporary path and renamed when complete. A retried task rewrites the same file.
    """
    target = StoragePath(headers_df.sparkSession, folder)
    if target.exists() and target.sizes():
        raise InvalidPath(f"{target} is not empty")
    target.make_folder()
    header_parts = headers_df.selectExpr(
        "record_id",
        f"{_HEADER_CHUNK_NO} AS chunk_no",
        "preamble AS data",
        "headers",
        "payload_bytes",
    )
    parts = header_parts.unionByName(
        chunks_df.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_parts = parts.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    record_counts = map_batches(
        sorted_parts, functools.partial(_write_file, str(target)), "n_records bigint"
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the record payloads of the plain or gzip archives in ``folder``, with at least one chunk per record.

    Returns ``path``, ``record_id``, ``headers`` (lowercase names), ``chunk_no``, ``is_last``, ``data``, and the
    payload's cumulative length and base32 SHA-1 at the end of the chunk: ``bytes_so_far`` and ``digest_so_far``. The
    payload of an HTTP message is its raw body. A corrupt or truncated archive fails the job.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    paths = reader.load(StoragePath(spark, folder).as_pattern()).select("path")
    return map_batches(
        paths, functools.partial(_read_files, chunk_bytes), _CHUNK_COLUMNS
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _write_file(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    slices = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, batch.num_rows, 64)
    )
    parts = (
        _RecordPart(**row) for batch_slice in slices for row in batch_slice.to_pylist()
    )
    if (first := next(parts, None)) is None:
        return
    (fs, folder), n_records = _resolve_filesystem(folder), 0
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            for _, record in itertools.groupby(
                itertools.chain([first], parts), lambda part: part.record_id
            ):
                unique_parts = (
                    next(group)
                    for _, group in itertools.groupby(
                        record, lambda part: part.chunk_no
                    )
                )
                if (header := next(unique_parts)).chunk_no == _HEADER_CHUNK_NO:
                    _write_record(
                        stream,
                        header,
                        (chunk.data for chunk in unique_parts if header.payload_bytes),
                    )
                    n_records += 1
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz")
    yield {"n_records": [n_records]}


def _write_record(
    stream: BinaryIO, header: _RecordPart, payload: Iterable[bytes]
) -> None:
    """Write a record as its own gzip member, so a reader can seek to any record."""
    required_headers = [
        ("WARC-Record-ID", header.record_id),
        ("Content-Length", str(len(header.data) + header.payload_bytes)),
    ]
    fields = (
        f"{name}: {value}"
        for name, value in header.headers + required_headers
        if value is not None
    )
    lines = "".join(
        field.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for field in fields
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    n_bytes = 0
    stream.write(compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + header.data))
    for data in payload:
        stream.write(compressor.compress(data))
        n_bytes += len(data)
    if n_bytes != header.payload_bytes:
        raise ValueError(
            f"the chunks of {header.record_id} have {n_bytes} bytes, not {header.payload_bytes}"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_files(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffer, n_bytes = [], 0
    for chunk in itertools.chain.from_iterable(
        _read_file(path, chunk_bytes) for path in paths
    ):
        buffer.append(chunk)
        n_bytes += len(chunk["data"])
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield _rows_to_columns(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, path, chunk_bytes)
            elif line.strip():
                raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")


def _read_record(stream: BinaryIO, path: str, chunk_bytes: int) -> Iterator[dict]:
    unfolded = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header(stream, _MAX_HEADER_BYTES).decode(errors="replace"),
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    headers = {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"{path}: a record has no valid Content-Length")
    payload_bytes = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        payload_bytes -= len(
            _read_header(stream, min(payload_bytes, _MAX_HEADER_BYTES))
        )

    digest = hashlib.sha1(usedforsecurity=False)
    n_bytes = 0
    for chunk_no in range(max(1, -(-payload_bytes // chunk_bytes))):
        read_size = min(chunk_bytes, payload_bytes - n_bytes)
        if len(data := stream.read(read_size)) < read_size:
            raise ValueError(f"{path}: the archive ends inside a record")
        digest.update(data)
        n_bytes += read_size
        yield {
            "path": path,
            "record_id": headers.get("warc-record-id"),
            "headers": headers,
            "chunk_no": chunk_no,
            "is_last": n_bytes == payload_bytes,
            "data": data,
            "bytes_so_far": n_bytes,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
