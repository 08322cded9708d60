"""Convert CSV to JSON Lines, preserving all values as strings.

Each record becomes an object keyed by its file's header. Empty cells become empty strings and missing cells become
null. For duplicate header names, the last column is used. Extra cells beyond the header are stored in an array
under the key ``null``. In records with extra cells, the header names ``null``, ``null_`` and so on are escaped with
a trailing underscore to avoid duplicate keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    posexplode_outer,
    size,
)

from jobloom.errors import InvalidPath
from jobloom.functions import csv_text
from jobloom.functions.encodings import Encoding, get_encoding
from jobloom.functions.sql_text import bind_variable, literal, matches_fully
from jobloom.sources.csv_records import read_records
from jobloom.sources.endpoints import Sink
from jobloom.sources.file_store import TEXT, split_into_batches
from jobloom.sources.writers import WriteResult, write_sink, write_sinks
from jobloom.storage import StoragePath, escape_wildcards
from jobloom.workspace import temporary_folder

_IS_NON_EMPTY = r"text RLIKE '[^\\r]'"
_UNQUOTED_CR_ERROR = "'unquoted carriage return inside a line'"
_CONVERTED_LINE_SCHEMA = (
    "filename string, record_no bigint, record map<string, variant>"
)
_SURPLUS_CELLS = "try_cast(record['null'] AS array<string>)"
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} = 0"


def convert_csv_file(
    spark: SparkSession, csv_path: str, json_path: str, *, encoding: str = "UTF-8"
) -> WriteResult:
    """Convert one CSV file of any size to a directory of JSON Lines files, preserving record order."""
    file = StoragePath(spark, csv_path)
    if not file.exists() or file.is_folder():
        raise InvalidPath(f"there is no file {csv_path}")
    validated_expr = f"if({csv_text.has_stray_carriage_return('text')}, raise_error({_UNQUOTED_CR_ERROR}), text)"
    text_expr = rf"trim(TRAILING '\r' FROM {validated_expr}) AS text"
    with temporary_folder(spark) as temp_dir:
        raw_dfs = read_records(spark, file, encoding, temp_dir)
        header_df, body_df = (
            df.filter(_IS_NON_EMPTY).selectExpr(text_expr) for df in raw_dfs
        )
        (header_names,) = header_df.selectExpr(csv_text.cells("text")).first() or ([],)
        records_df = _with_header_columns(
            body_df.withColumn("header", lit(header_names).cast("array<string>"))
        )
        return write_sink(
            _with_json_objects(records_df).select("object"),
            Sink("records", "text", json_path),
        )


def convert_stored_files(
    files: DataFrame, json_path: str, rejected_path: str, *, encoding: str = "UTF-8"
) -> list[WriteResult]:
    """Convert CSV files, given as ``filename`` and ``content``, and report unreadable ones at ``rejected_path``.

    Each output line is ``{"filename": ..., "record_no": ..., "record": {...}}``. ``encoding`` applies to both the
    input files and the output lines, and must be UTF-8, UTF-16 or a single-byte code page.
    """
    codec = get_encoding(encoding)
    text_expr = codec.decode("content")
    rejection_reason = f"""CASE WHEN NOT {codec.is_valid("content")} THEN {literal(f"not valid {encoding}")}
        WHEN {csv_text.has_stray_carriage_return(text_expr)} THEN {_UNQUOTED_CR_ERROR} END"""
    rejected_df = files.selectExpr("filename", f"{rejection_reason} AS reason").filter(
        "reason IS NOT NULL"
    )
    utf8_content = f"CASE WHEN {codec.is_valid('content')} THEN CAST({text_expr} AS BINARY) END AS content"
    valid_df = files.filter(f"{rejection_reason} IS NULL")
    if codec != Encoding():
        valid_df = valid_df.selectExpr("filename", utf8_content)
    json_df = _with_json_objects(_number_records(valid_df))

    # The text writer passes bytes through unchanged, so prepend the encoding's byte order mark (BOM) to each file.
    line = codec.encode(
        _append_json_member("to_json(struct(filename, record_no))", "record", "object")
    )
    line = (
        f"concat(if({_IS_FIRST_IN_PARTITION}, X'{codec.mark.hex()}', X''), {line})"
        if codec.mark
        else line
    )
    sink = Sink(
        "records",
        "text",
        json_path,
        {"encoding": codec.charset, "lineSep": "\n", "maxRecordsPerFile": "0"},
    )
    lines_df = json_df.selectExpr(f"CAST({line} AS STRING) AS line")
    return write_sinks(
        [(lines_df, sink), (rejected_df, Sink("rejected", "json", rejected_path))]
    )


def read_converted_records(
    spark: SparkSession, json_path: str, *, encoding: str = "UTF-8"
) -> DataFrame:
    """Read :func:`convert_stored_files` output as ``filename``, ``record_no``, ``names``, ``cells`` and ``surplus``."""
    codec = get_encoding(encoding)
    # In UTF-16, bytes from adjacent characters can look like a line feed, so include the brace in the separator.
    lines_df = spark.read.options(encoding=codec.charset, lineSep="}\n").text(
        escape_wildcards(json_path)
    )
    line = f"{codec.decode('CAST(value AS BINARY)')} || '}}'"
    records_df = lines_df.select(
        inline(array(from_json(expr(line), _CONVERTED_LINE_SCHEMA)))
    )
    records_df = records_df.withColumn("surplus", expr(_SURPLUS_CELLS))
    named_entries = (
        "filter(map_entries(record), entry -> surplus IS NULL OR entry.key <> 'null')"
    )
    return records_df.selectExpr(
        "filename",
        "record_no",
        f"transform({named_entries}, entry -> {_restore_header_name('entry.key', 'surplus')}) AS names",
        f"transform({named_entries}, entry -> CAST(entry.value AS STRING)) AS cells",
        "surplus",
    )


def read_converted_values(spark: SparkSession, json_path: str) -> DataFrame:
    """Read :func:`convert_stored_files` output in long format (one row per value), as file schemas may differ.

    ``item`` is 0 for a named cell, or the 1-based index of an extra cell within its record.
    """
    records_df = spark.read.schema(_CONVERTED_LINE_SCHEMA).json(
        escape_wildcards(json_path)
    )
    with_counts_df = records_df.withColumn(
        "n_surplus", array_size(expr(_SURPLUS_CELLS))
    )
    entries_df = with_counts_df.selectExpr(
        "filename", "record_no", "n_surplus", "explode(record) AS (member, content)"
    )
    with_surplus_df = entries_df.withColumn(
        "surplus", col("content").try_cast("array<string>")
    )
    values = coalesce("surplus", array(col("content").cast("string")))
    item_index = col("index") + col("surplus").isNotNull().cast("int")
    exploded_df = with_surplus_df.select(
        "*", posexplode_outer(values).alias("index", "value")
    )
    field = expr(_restore_header_name("member", "n_surplus")).alias("field")
    return exploded_df.select(
        "filename", "record_no", field, item_index.alias("item"), "value"
    )


def _number_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with ``filename``, ``record_no``, ``text`` and the file's header columns."""
    batches_df = _with_header_columns(
        DataFrame.unionByName(*split_into_batches(files, _split_header_and_body))
    )
    # With a non-outer explode, Spark would push down an empty-array filter that parses each file a second time.
    records_df = batches_df.select(
        "*", posexplode_outer("body").alias("index", "text")
    ).filter("text IS NOT NULL")
    return records_df.withColumn("record_no", col("offset") + col("index") + 1)


def _split_header_and_body(files: DataFrame) -> DataFrame:
    # An empty first line is a header with no columns, so all later cells are treated as extra cells.
    has_names = "substr(content, 1, 1) NOT IN (X'0A', X'0D') AS has_names"
    parsed_df = files.selectExpr(
        "filename",
        f"{csv_text.records(TEXT, csv_text.LENIENT_LINE_END)} AS records",
        has_names,
    )
    return parsed_df.selectExpr(
        "filename",
        f"if(has_names, {csv_text.cells('get(records, 0)')}, array()) AS header",
        "slice(records, if(has_names, 2, 1), size(records)) AS body",
    )


def _with_header_columns(df: DataFrame) -> DataFrame:
    """Add the header's ``width``, its distinct ``names``, and ``columns``, the last index of each name."""
    last_index = "int(width - array_position(reverse(header), name))"
    with_names_df = df.withColumns(
        {"width": size("header"), "names": array_distinct("header")}
    )
    return with_names_df.withColumn(
        "columns", expr(f"transform(names, name -> {last_index})")
    )


def _with_json_objects(records_df: DataFrame) -> DataFrame:
    """Add an ``object`` column with each record serialized as JSON."""
    cells = "transform(columns, place -> get(cells, place))"
    escaped_names = f"transform(names, name -> if({matches_fully('name', 'null_*')}, name || '_', name))"
    plain_json, escaped_json = (
        f"to_json(map_from_arrays({names}, {cells}))"
        for names in ("names", escaped_names)
    )
    json_with_surplus = _append_json_member(
        escaped_json, "null", "to_json(slice(cells, width + 1, size(cells)))"
    )
    parsed_df = records_df.withColumn("cells", expr(csv_text.cells("text")))
    return parsed_df.withColumn(
        "object", expr(f"if(size(cells) > width, {json_with_surplus}, {plain_json})")
    )


def _restore_header_name(key: str, surplus: str) -> str:
    """Build SQL that strips the escape underscore from ``key`` when ``surplus`` is not null."""
    return f"if({surplus} IS NOT NULL AND {matches_fully(key, 'null_+')}, left({key}, length({key}) - 1), {key})"


def _append_json_member(json_object: str, key: str, json_value: str) -> str:
    """Build SQL that appends a member to a JSON object string. A map won't work, as its values must share a type."""
    prefix_args = "left(closed, length(closed) - 1), if(closed = '{}', '', ',')"
    return bind_variable(
        "closed",
        json_object,
        f"""concat({prefix_args}, '"{key}":', {json_value}, '}}')""",
    )
