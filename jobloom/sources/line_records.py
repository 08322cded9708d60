"""Parse text with one JSON object or XML element per line into typed records.

Spark's JSON reader accepts lines with a top-level array or trailing text, and its XML reader drops valid records
after a malformed one and cannot split files. Here each line is parsed independently: type mismatches become null,
and a malformed line yields its raw text in ``broken_line`` with null schema fields. Blank lines are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructField, StructType

from jobloom.functions import casts, json_text, xml_text
from jobloom.functions.sql_text import identifier
from jobloom.functions.text import trim_to_null

BROKEN_LINE = "broken_line"

_WHITE_SPACE = " \t\r\n"


def parse_json_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``value`` column as JSON, preserving other columns such as partition columns."""
    field_exprs = {
        field.name: json_text.cast_json_value(
            json_text.member("_record", field.name), field.dataType
        )
        for field in schema
    }
    return _select_parsed_records(
        lines_df, json_text.members("value", schema), field_exprs
    )


def parse_xml_records(
    lines_df: DataFrame, row_tag: str, schema: StructType
) -> DataFrame:
    """Parse the ``value`` column as XML.

    A field named ``_id`` maps to the attribute ``id``, and array fields collect repeated child elements.
    Text values are trimmed, and empty strings become null.
    """

    def cast_text(text_sql: str, data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            return casts.parse_integer(
                trim_to_null(text_sql, _WHITE_SPACE), data_type.simpleString()
            )
        return f"try_cast({trim_to_null(text_sql, _WHITE_SPACE)} AS {data_type.simpleString()})"

    def build_field_expr(field: StructField) -> str:
        if isinstance(field.dataType, ArrayType):
            return f"transform(_record.{identifier(field.name)}, t -> {cast_text('t', field.dataType.elementType)})"
        return cast_text(
            xml_text.extract_field_text("_record", field.name), field.dataType
        )

    return _select_parsed_records(
        lines_df,
        xml_text.parse_element("value", row_tag, schema),
        {field.name: build_field_expr(field) for field in schema},
    )


def _select_parsed_records(
    lines_df: DataFrame, parse_sql: str, field_exprs: dict[str, str]
) -> DataFrame:
    # Use a generator so each line is parsed once; predicate pushdown would otherwise duplicate the parse expression.
    records_df = lines_df.filter(col("value").rlike(r"\S")).withColumn(
        "_record", expr(f"explode(array({parse_sql}))")
    )
    return records_df.select(
        *(expr(sql).alias(name) for name, sql in field_exprs.items()),
        when(col("_record").isNull(), col("value")).alias(BROKEN_LINE),
        *(identifier(name) for name in lines_df.columns if name != "value"),
    )
