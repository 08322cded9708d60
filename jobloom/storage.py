"""Path operations for any file system that Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


class StoragePath:
    """A Hadoop path wrapper with file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        unqualified = self._java("hadoop.fs.Path")(path)
        self._files = unqualified.getFileSystem(self._configuration)
        self._path = self._files.makeQualified(unqualified)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "StoragePath":
        return StoragePath(self._spark, self._path.getParent().toString())

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped so that Spark readers match it literally."""
        return escape_wildcards(self._text)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each directory entry, keyed and sorted by name."""
        entries = self._files.listStatus(self._path)
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as a job document."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if the path already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode("utf-8"))

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def replace(self, target: "StoragePath") -> None:
        """Replace ``target`` by renaming this file, atomically if the file system supports it."""
        if not self._java("hadoop.fs.ChecksumFileSystem")._java_lang_class.isInstance(
            self._files
        ):
            rename_enum = self._java("hadoop.fs.Options$Rename")
            context = self._java("hadoop.fs.FileContext").getFileContext(
                self._files.getUri(), self._configuration
            )
            context.rename(
                self._path,
                target._path,
                self._java_array(rename_enum, [rename_enum.OVERWRITE]),
            )
            return
        # On a local file system, skip the checksum file: it would make the output unreadable to Spark as soon as
        # another tool edits it. Move it only if the target already had a checksum, which is now stale.
        raw_fs = self._files.getRawFileSystem()
        if not raw_fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")
        if raw_fs.exists(checksum_path := self._files.getChecksumFile(target._path)):
            raw_fs.rename(self._files.getChecksumFile(self._path), checksum_path)

    def join_bytes(self, part_names: Sequence[str]) -> None:
        """Create this file by concatenating the named sibling files in order.

        HDFS relinks their blocks without copying data. Other stores stream the bytes through a fixed-size buffer.
        """
        parts = self._siblings(part_names)
        supports_concat = self._files.hasPathCapability(self._path, _CONCAT_CAPABILITY)
        with closing(self._files.create(self._path, False)) as output_stream:
            for part in () if supports_concat else parts:
                with closing(self._files.open(part)) as input_stream:
                    self._java("hadoop.io.IOUtils").copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
        if supports_concat and parts:
            self._files.concat(
                self._path, self._java_array(self._java("hadoop.fs.Path"), parts)
            )

    def join_parquet(self, part_names: Sequence[str]) -> None:
        """Create this file by merging the row groups of the named sibling Parquet files without decoding them."""
        builder = self._java("parquet.hadoop.rewrite.RewriteOptions$Builder")
        options = builder(
            self._configuration, self._siblings(part_names), self._path
        ).build()
        with closing(
            self._java("parquet.hadoop.rewrite.ParquetRewriter")(options)
        ) as rewriter:
            rewriter.processBlocks()

    def join_orc(self, part_names: Sequence[str]) -> None:
        """Create this file by merging the stripes of the named sibling ORC files without decoding them."""
        orc = self._java("orc.OrcFile")
        if len(
            orc.mergeFiles(
                self._path,
                orc.writerOptions(self._configuration),
                self._siblings(part_names),
            )
        ) < len(part_names):
            raise OSError(f"the parts of {self} do not fit together")

    def _siblings(self, names: Sequence[str]) -> list:
        path_class = self._java("hadoop.fs.Path")
        parent = self._path.getParent()
        return [path_class(parent, name) for name in names]

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.{class_name}")

    def _java_array(self, element_class, items: Sequence):
        array = self._spark.sparkContext._gateway.new_array(element_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


class StagingFolder(StoragePath):
    """A run's hidden staging directory under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, parent: StoragePath, token: str):
        super().__init__(parent._spark, f"{parent}/.jobloom-staging-{token}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


def escape_wildcards(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
