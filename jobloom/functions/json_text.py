"""Strictly typed parsing of JSON with inconsistent schemas.

Spark's parser coerces any value read as a string, making ``"7"`` and ``7`` indistinguishable. Here every string is
prefixed with a marker before parsing, and a field is accepted only if it has the expected JSON type. A type mismatch
or duplicate key in one field does not affect the others.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from jobloom.functions.sql_text import identifier, bind_variable, literal, matches_fully

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_STRING_MARKER = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STANDARD_QUOTING = r"""(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+"""


def members(text: str, schema: StructType) -> str:
    """Parse ``schema``'s fields for :func:`cast_json_value`; null unless ``text`` is exactly one well-formed object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    with a sentinel, which is the second element only if nothing follows the object. The sentinel's key has no marker,
    so the input cannot spoof it. The parser also continues after errors, so the rare corrupt record is revalidated.
    """
    marked = (
        f"""regexp_replace({text}, {literal(_STRING_PATTERN)}, '"{_STRING_MARKER}$1')"""
    )
    wrapped = f"""concat('{{"list":[', {marked}, ',{{"seal":1}}]}}')"""
    ddl = f"list array<struct<seal: int, {_build_marked_fields_ddl(schema)}>>, error string"
    parsed = f"from_json(sealed, {literal(ddl)}, map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'error'))"
    has_sentinel = "size(parsed.list) = 2 AND get(parsed.list, 1).seal = 1"
    is_well_formed = f"get_json_object(sealed, '$.list[1].seal') = '1' AND {matches_fully('sealed', _STANDARD_QUOTING)}"
    record = f"CASE WHEN {has_sentinel} AND (parsed.error IS NULL OR {is_well_formed}) THEN parsed.list[0] END"
    return bind_variable("sealed", wrapped, bind_variable("parsed", parsed, record))


def member(record: str, *path: str) -> str:
    """Extract a top-level or nested field from the result of :func:`members`."""
    return ".".join([record, *(identifier(_STRING_MARKER + name) for name in path)])


def cast_json_value(value: str, data_type: DataType) -> str:
    """Cast a :func:`member` value to ``data_type``; null if it is missing or has a different JSON type."""
    match data_type:
        case StructType():
            fields = (
                f"{literal(f.name)}, {cast_json_value(member(value, f.name), f.dataType)}"
                for f in data_type
            )
            return f"CASE WHEN {value} IS NOT NULL THEN named_struct({', '.join(fields)}) END"
        case ArrayType():
            return f"transform({value}, item -> {cast_json_value('item', data_type.elementType)})"
        case MapType():
            entry = f"struct(substr(name, 2), {cast_json_value('entries[name]', data_type.valueType)})"
            entries = bind_variable(
                "entries",
                value,
                f"transform(array_distinct(map_keys(entries)), name -> {entry})",
            )
            return (
                f"try_cast(map_from_entries({entries}) AS {data_type.simpleString()})"
            )
        case DecimalType():
            return value
        case IntegralType():
            return f"CASE WHEN NOT contains({value}, '.') THEN try_cast({value} AS {data_type.simpleString()}) END"
        case NumericType():
            return f"try_cast({value} AS {data_type.simpleString()})"
        case BooleanType():
            return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    unmarked = f"try_cast(substr({value}, 2) AS {data_type.simpleString()})"
    return f"CASE WHEN startswith({value}, '{_STRING_MARKER}') THEN {unmarked} END"


def _build_marked_fields_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{identifier(_STRING_MARKER + field.name)}: {_get_parse_type(field.dataType)}"
        for field in schema
    )


def _get_parse_type(data_type: DataType) -> str:
    """Return the DDL type used for parsing. Scalars use string, except decimals, which would lose precision."""
    match data_type:
        case StructType():
            return f"struct<{_build_marked_fields_ddl(data_type)}>"
        case ArrayType():
            return f"array<{_get_parse_type(data_type.elementType)}>"
        case MapType():
            return f"map<string, {_get_parse_type(data_type.valueType)}>"
    return data_type.simpleString() if isinstance(data_type, DecimalType) else "string"
