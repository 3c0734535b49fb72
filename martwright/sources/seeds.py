"""Read and parse tables from CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.arguments import all_of, named, quoted
from martwright.operators.columns import require_columns

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers avoid backtracking regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required format for each data type. Spark's casts alone also accept padding and many other formats.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = (
    (IntegralType, r"-?[0-9]+"),
    (FractionalType, r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"),
    (BooleanType, r"(?i:true|false)"),
    (DateType, _DATE_PATTERN),
    (
        TimestampNTZType | TimestampType,
        _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    ),
)

# Candidate types for schema inference, in priority order, and the patterns their values must match.
_TYPE_INFERENCE_PATTERNS = {
    "bigint": r"[-+]?[0-9]+",
    "double": r"[-+]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?|Infinity)|NaN",
    "boolean": r"(?i:true|false)",
}


def read_seed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read well-formed CSV files with identical headers. Empty fields become null and whitespace is preserved.

    Columns not in `column_types` are inferred as bigint, double or boolean if all values in all files
    match, and as string otherwise. Inference costs an extra scan unless every type is specified. With
    `multi_line=False`, fields cannot contain line breaks, but large files can be split across tasks.
    A malformed line or a value that cannot be cast to its specified type fails the job; use
    `parse_lines` for untrusted files.
    """
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    raw_df = spark.read.options(**options).csv(path)
    overrides = column_types or {}
    types = dict(zip(require_columns(raw_df, list(overrides)), overrides.values()))
    if untyped_columns := [name for name in raw_df.columns if name not in types]:
        types |= zip(
            untyped_columns,
            raw_df.agg(
                *(_infer_field_type(named(name)) for name in untyped_columns)
            ).first(),
        )
    return raw_df.select(
        *(_cast_or_raise(name, types[name]) for name in raw_df.columns)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name` and `line_text` columns for `parse_lines`."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name"), F.col("value").alias("line_text")
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType | str, text_column: str = "line_text"
) -> DataFrame:
    """Add `is_valid` and the schema's typed columns to CSV lines, and drop the header lines.

    A line is valid if its field count matches the schema and each field is correctly quoted and either
    empty (parsed as null) or a valid value of its type. Invalid lines have null in every typed column.
    Spark's CSV reader is not used because it repairs stray quotes instead of reporting them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    line = named(text_column)
    header = ",".join(schema.names)
    # Each match consumes a field and its comma, anchored to the previous match, so a malformed field stops matching.
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_well_formed = (F.size("_fields") == len(schema)) & (
        F.array_join("_fields", ",") == line
    )
    raw_cols = {
        f"_text_{position}": _unquote_field(F.get("_fields", position))
        for position in range(len(schema))
    }
    typed_cols = {
        field.name: _parse_field(F.col(name), field.dataType)
        for name, field in zip(raw_cols, schema)
    }
    has_valid_types = all_of(
        F.col(raw).isNull() | named(typed).isNotNull()
        for raw, typed in zip(raw_cols, typed_cols)
    )
    return (
        lines_df.where(line.isNull() | ~line.isin(header, BYTE_ORDER_MARK + header))
        .withColumn("_fields", fields)
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(
            "is_valid", F.coalesce(is_well_formed & has_valid_types, F.lit(False))
        )
        .select(
            *map(named, lines_df.columns),
            "is_valid",
            *(
                F.when(F.col("is_valid"), named(name)).alias(name)
                for name in schema.names
            ),
        )
    )


def _infer_field_type(field: Column) -> Column:
    def try_type(data_type: str, pattern: str) -> Column:
        matches_type = (
            field.rlike(rf"\A({pattern})\z") & field.try_cast(data_type).isNotNull()
        )
        return F.when(F.bool_and(F.when(field.isNotNull(), matches_type)), data_type)

    return F.coalesce(
        *(try_type(*candidate) for candidate in _TYPE_INFERENCE_PATTERNS.items()),
        F.lit("string"),
    )


def _cast_or_raise(name: str, data_type: str) -> Column:
    field = named(name)
    cast_error = F.raise_error(F.concat(F.lit(f"{name} is not a {data_type}: "), field))
    return F.when(
        field.isNotNull(), F.coalesce(field.try_cast(data_type), cast_error)
    ).alias(name)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return field
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))
    raise ValueError(f"a CSV field cannot have the type {data_type.simpleString()}")
