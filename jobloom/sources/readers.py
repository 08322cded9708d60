"""Load configured sources as batch or streaming DataFrames."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import InvalidDocument
from jobloom.sources.endpoints import Source
from jobloom.sources.jdbc import read_jdbc
from jobloom.sources.line_records import parse_json_records, parse_xml_records

JSON_LINES = "json_lines"
XML_LINES = "xml_lines"

# By default, a file stream silently skips files modified more than a week before the newest file it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source in any format the session supports, or in one of the two strict line-delimited formats.

    ``json_lines`` and ``xml_lines`` parse one record per line using the source's ``schema``. A malformed line
    never affects other lines, and large files are split across tasks.
    """
    if source.is_format("jdbc"):
        return read_jdbc(spark, source)
    return _load(spark.read, source)


def stream_source(spark: SparkSession, source: Source) -> DataFrame:
    """Stream files from a directory as they arrive. The source must declare its schema."""
    _require(source.schema, source, "a schema")
    return _load(
        spark.readStream,
        replace(source, options=_UNLIMITED_FILE_AGE_OPTIONS | source.options),
    )


def _load(reader, source: Source) -> DataFrame:
    if source.is_format(JSON_LINES, XML_LINES):
        schema = StructType.fromDDL(_require(source.schema, source, "a schema"))
        lines_df = _load(reader, replace(source, format="text", schema=None))
        if source.is_format(JSON_LINES):
            return parse_json_records(lines_df, schema)
        return parse_xml_records(
            lines_df,
            _require(source.option("rowTag"), source, "the option rowTag"),
            schema,
        )
    reader = reader.format(source.format).options(**source.options)
    return (reader.schema(source.schema) if source.schema else reader).load(source.path)


def _require(value: str | None, source: Source, description: str) -> str:
    if not value:
        raise InvalidDocument(f"source {source.name!r} needs {description}")
    return value
