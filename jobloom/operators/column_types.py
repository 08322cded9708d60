"""Full-scan type inference for string columns, and profiling of typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from jobloom.functions import casts
from jobloom.functions.sql_text import identifier, matches_fully

# Candidate types, narrowest first. A set of candidates is encoded as a bitmask.
_TYPES = ("int", "bigint", "double", "date", "boolean")
_INT, _BIGINT, _DOUBLE, _DATE, _BOOLEAN = (
    1 << position for position in range(len(_TYPES))
)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of int, bigint, double, date and boolean that fits all its values.

    Columns with no compatible type, or with only nulls, remain strings. Unlike the CSV reader's schema inference, this
    works on any DataFrame, so stray header rows can be filtered out first, and it does not parse ``1d`` or ``2025-1``.
    """
    type_masks = df.selectExpr(
        *(f"bit_and({_compatible_types_sql(identifier(name))})" for name in df.columns)
    ).first()
    inferred_types = {
        name: next(
            candidate
            for position, candidate in enumerate(_TYPES)
            if mask >> position & 1
        )
        for name, mask in zip(df.columns, type_masks, strict=True)
        if mask
    }
    return df.withColumns(
        {
            name: col(identifier(name)).cast(data_type)
            for name, data_type in inferred_types.items()
        }
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: its position, name and type, its nulls and distinct values, and its numeric extremes."""

    def build_column_stats(position: int, field: StructField) -> Column:
        column = col(identifier(field.name))
        numeric_column = (
            column if isinstance(field.dataType, NumericType) else lit(None)
        ).cast("double")
        return struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("column_type"),
            count_if(column.isNull()).alias("n_null"),
            count_distinct(column).alias("n_distinct"),
            F.min(numeric_column).alias("smallest"),
            F.max(numeric_column).alias("largest"),
        )

    stats = array(
        *(
            build_column_stats(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )
    return df.agg(stats.alias("columns")).select(inline_outer("columns"))


def _compatible_types_sql(expr: str) -> str:
    integer_mask_sql = f"""CASE try_cast({expr} AS BIGINT) BETWEEN {-(1 << 31)} AND {(1 << 31) - 1}
        WHEN true THEN {_INT | _BIGINT | _DOUBLE} WHEN false THEN {_BIGINT | _DOUBLE} ELSE {_DOUBLE} END"""
    return f"""CASE
        WHEN {matches_fully(expr, casts.INTEGER_PATTERN)} THEN {integer_mask_sql}
        WHEN {matches_fully(expr, casts.FLOAT_PATTERN)} THEN {_DOUBLE}
        WHEN {casts.parse_iso_date(expr)} IS NOT NULL THEN {_DATE}
        WHEN {matches_fully(expr, "(?i)true|false")} THEN {_BOOLEAN}
        WHEN {expr} IS NOT NULL THEN 0 END"""
