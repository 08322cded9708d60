"""Write sinks through a staging directory so that only complete outputs become visible.

Each sink is first written to a hidden directory next to its target path. Outputs are published only after all writes
succeed, so a staging failure leaves existing outputs intact and a sink can overwrite one of the run's sources.

Data is written once and published by renaming. A replaced directory is never deleted: it is kept as a backup
version in the hidden sibling directory ``.<name>.earlier``.
"""

import hashlib
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from jobloom.errors import InvalidDocument, InvalidPath, PublishFailed
from jobloom.sources.endpoints import Sink
from jobloom.storage import StagingFolder, StoragePath

_OVERWRITE_MODE = "partitionOverwriteMode"

# Entries that Spark creates in an output directory: output files, their checksums and temporary directories.
_OUTPUT_FILE = r"part-\d{5,}-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-._][\w.-]+|_SUCCESS|_(common_)?metadata"
_OUTPUT_ENTRY = re.compile(
    rf"{_OUTPUT_FILE}|\.({_OUTPUT_FILE})\.crc|_temporary|\.spark-staging-[0-9a-f-]+"
)


@dataclass(frozen=True)
class WriteResult:
    """The columns and row count written to a sink, and the backup path of any replaced directory."""

    sink: Sink
    columns: tuple[str, ...]
    n_rows: int
    earlier_version: str | None = None


def write_sink(rows: DataFrame, sink: Sink, job_id: str | None = None) -> WriteResult:
    return write_sinks([(rows, sink)], job_id)[0]


def write_sinks(
    results: Sequence[tuple[DataFrame, Sink]], job_id: str | None = None
) -> list[WriteResult]:
    """Stage all results sequentially, then publish them.

    Staging directory names are derived from ``job_id``, so a rerun with the same ID overwrites any data left by a
    run that was killed during staging.
    """
    job_id = job_id or uuid.uuid4().hex
    outputs = []
    for rows, sink in results:
        outputs.append(
            _plan_output(
                rows, sink, f"{job_id}/{len(outputs)}", alone=len(results) == 1
            )
        )
    with ExitStack() as on_failure:
        for output in outputs:
            # This run owns a killed run's staging directory only after Spark has overwritten it.
            if not output.staging.exists():
                on_failure.callback(output.staging.remove)
            output.stage()
        on_failure.pop_all()
    # Publish new paths first, so any archive the job writes exists before one of its inputs is overwritten.
    _publish(sorted(outputs, key=lambda output: output.target.exists()))
    return [output.written() for output in outputs]


def _publish(outputs: Sequence["_Output"]) -> None:
    for index, output in enumerate(outputs):
        try:
            output.publish()
        except Exception as error:
            staged_locations = ", ".join(
                f"{pending.sink.input} in {pending.staging}"
                for pending in outputs[index:]
            )
            raise PublishFailed(
                f"could not publish {output.target}; complete results are kept: {staged_locations}"
            ) from error
        output.staging.remove()


def _plan_output(rows: DataFrame, sink: Sink, output_id: str, alone: bool) -> "_Output":
    if sink.is_format("jdbc"):
        raise InvalidDocument(
            f"sink {sink.input!r}: sinks write files, not database tables"
        )
    if sink.is_format("xml") and not sink.option("rowTag"):
        raise InvalidDocument(f"sink {sink.input!r} needs the option rowTag")
    if sink.single_file and sink.partition_by:
        raise InvalidDocument(
            f"sink {sink.input!r}: a single file cannot be partitioned"
        )

    target = StoragePath(rows.sparkSession, sink.path)
    if sink.single_file:
        if target.is_folder():
            raise InvalidPath(
                f"{target} is a folder and cannot be replaced by a single file"
            )
        output_class = _SingleFileOutput
    elif not target.exists():
        output_class = _FolderOutput
    else:
        _validate_overwrite_target(target)
        is_dynamic = (
            sink.partition_by and sink.option(_OVERWRITE_MODE, "").lower() == "dynamic"
        )
        output_class = (
            _FolderOutput
            if not is_dynamic
            else _DynamicOverwriteOutput if alone else _StagedPartitionOutput
        )
    token = hashlib.sha256(f"{output_id}/{target.name}".encode()).hexdigest()[:24]
    return output_class(rows, sink, target, StagingFolder(target.parent, token))


def _validate_overwrite_target(folder: StoragePath) -> None:
    """Check that the directory contains only Spark output, so a wrong path cannot replace unrelated files."""
    entries = folder.sizes() if folder.is_folder() else {}
    for name in entries:
        if "=" in name and (folder / name).is_folder():
            if "_SUCCESS" not in entries:
                _validate_overwrite_target(folder / name)
        elif not _OUTPUT_ENTRY.fullmatch(name):
            raise InvalidPath(
                f"{folder} is not replaced, because {name} in it is no part of an earlier output"
            )


class _Output(ABC):
    """Base class for staging and publishing one sink's output."""

    def __init__(
        self, rows: DataFrame, sink: Sink, target: StoragePath, staging: StagingFolder
    ):
        self.rows = rows
        self.sink = sink
        self.target = target
        self.staging = staging
        self._counter = Observation()
        self._earlier_version: str | None = None

    @abstractmethod
    def stage(self) -> None:
        """Stage the output, including all work that can fail because of the data."""

    @abstractmethod
    def publish(self) -> None:
        """Move the staged output to the sink's path."""

    def written(self) -> WriteResult:
        return WriteResult(
            self.sink,
            tuple(self.rows.columns),
            self._counter.get["n_rows"],
            self._earlier_version,
        )

    def _counted(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._counter, count("*").alias("n_rows"))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that uses static overwrite regardless of the session default, unless the sink overrides it."""
        writer = (
            rows.write.format(self.sink.format)
            .mode("overwrite")
            .option(_OVERWRITE_MODE, "static")
        )
        writer = writer.options(**self.sink.options)
        return (
            writer.partitionBy(*self.sink.partition_by)
            if self.sink.partition_by
            else writer
        )

    def _staging_writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._writer(rows).option(_OVERWRITE_MODE, "static")


class _FolderOutput(_Output):
    """A directory output, written in parallel and published by renaming."""

    def stage(self) -> None:
        self._staging_writer(self._counted(self.rows)).save(str(self.staging))

    def publish(self) -> None:
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z"
        backup = self.target.parent / f".{self.target.name}.earlier" / version
        self._put_in_place(backup)
        self._earlier_version = str(backup) if backup.exists() else None

    def _put_in_place(self, backup: StoragePath) -> None:
        _swap(self.staging, self.target, backup)


class _StagedPartitionOutput(_FolderOutput):
    """Dynamic partition overwrite for a multi-sink run. Only partitions present in the new data are replaced."""

    def _put_in_place(self, backup: StoragePath) -> None:
        partition_paths = ["."]
        for _ in self.sink.partition_by:
            partition_paths = [
                f"{path}/{name}"
                for path in partition_paths
                for name in (self.staging / path).sizes()
                if "=" in name
            ]
        for path in partition_paths:
            _swap(self.staging / path, self.target / path, backup / path)


def _swap(staged: StoragePath, target: StoragePath, backup: StoragePath) -> None:
    """Replace ``target`` with ``staged``, rolling back on failure.

    A rename cannot overwrite a non-empty directory, so an existing target is moved to ``backup`` first.
    """
    with ExitStack() as on_failure:
        target.parent.make_folder()
        if target.exists():
            backup.parent.make_folder()
            target.move_to(backup)
            on_failure.callback(backup.move_to, target)
        staged.move_to(target)
        on_failure.pop_all()


class _DynamicOverwriteOutput(_Output):
    """Dynamic partition overwrite for a single-sink run. Spark stages the partitions and swaps them on commit."""

    def stage(self) -> None:
        self._writer(self._counted(self.rows)).save(str(self.target))

    def publish(self) -> None:
        """Do nothing, since Spark's commit has already published the partitions."""


class _SingleFileOutput(_Output):
    """A single-file output. Parts are computed, encoded and compressed in parallel, then merged without decoding."""

    _JOINED = "joined"

    def stage(self) -> None:
        merge_parts, header_parts = self._way_to_join(), []
        # If part files cannot be merged, shuffle to one partition so everything before encoding stays parallel.
        body_writer = self._staging_writer(
            self._counted(self.rows if merge_parts else self.rows.repartition(1))
        )
        if (
            merge_parts
            and self.sink.is_format("csv")
            and self.sink.option("header", "false").lower() == "true"
        ):
            self._staging_writer(self.rows.limit(0)).save(str(self.staging))
            body_writer, header_parts = (
                body_writer.option("header", "false").mode("append"),
                self._parts(),
            )
        body_writer.option("maxRecordsPerFile", "0").save(str(self.staging))

        parts = header_parts + [
            name for name in self._parts() if name not in header_parts
        ]
        merged_path = self.staging / self._JOINED
        if len(parts) == 1:
            (self.staging / parts[0]).move_to(merged_path)
        else:
            (merge_parts or StoragePath.join_bytes)(merged_path, parts)

    def publish(self) -> None:
        (self.staging / self._JOINED).replace(self.target)

    def _way_to_join(self) -> Callable[[StoragePath, Sequence[str]], None] | None:
        """Return the function that merges part files, or None if merging is unsupported.

        Files with an enclosing structure (such as XML) or a byte-order mark (such as UTF-16) cannot be concatenated.
        """
        sink = self.sink
        encoding = sink.option("encoding") or sink.option("charset", "utf-8")
        if (
            sink.is_format("csv", "json", "text")
            and encoding.lower() in ("utf-8", "us-ascii", "iso-8859-1")
            and sink.option("compression", "none").lower()
            in ("none", "uncompressed", "gzip")
        ):
            return StoragePath.join_bytes
        return {"parquet": StoragePath.join_parquet, "orc": StoragePath.join_orc}.get(
            sink.format.lower()
        )

    def _parts(self) -> list[str]:
        return [
            name
            for name, size in self.staging.sizes().items()
            if name.startswith("part-") and size
        ]
