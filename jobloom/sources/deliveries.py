"""Read directory trees that contain mixed file formats."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from jobloom.functions.text import file_extension, file_name
from jobloom.sources.endpoints import Source
from jobloom.sources.file_store import read_files
from jobloom.sources.readers import read_source
from jobloom.storage import StoragePath, escape_wildcards


def filter_by_extension(
    source: Source, extension: str, *, any_case: bool = False
) -> Source:
    """Return a copy of the source that recursively reads only the files with this final extension."""
    extension_glob = (
        "".join(f"[{char.lower()}{char.upper()}]" for char in extension)
        if any_case
        else extension
    )
    return replace(
        source,
        options=source.options
        | {"recursiveFileLookup": "true", "pathGlobFilter": f"*.{extension_glob}"},
    )


def read_partitioned_files(
    spark: SparkSession, source: Source, pattern: str
) -> DataFrame:
    """Read files matching ``pattern`` under the source path, with ``key=value`` directories as partition columns.

    The source schema must include the partition columns. Returns an empty DataFrame if the path exists but no
    files match.
    """
    path = f"{escape_wildcards(source.path)}/{pattern}"
    try:
        return read_source(
            spark,
            replace(
                source, path=path, options=source.options | {"basePath": source.path}
            ),
        )
    except AnalysisException as error:
        if (
            error.getCondition() != "PATH_NOT_FOUND"
            or not StoragePath(spark, source.path).exists()
        ):
            raise
        return spark.read.format(source.format).schema(source.schema).load([])


def list_unmatched_files(
    spark: SparkSession, root: str, extensions: Iterable[str]
) -> DataFrame:
    """List ``filename`` and ``format`` of files under ``root`` with none of the extensions, without opening them."""
    files_df = read_files(spark, root).selectExpr(
        "filename", f"{file_extension(file_name('filename'))} AS format"
    )
    return files_df.filter(
        ~lower("format").isin([extension.lower() for extension in extensions])
    )
