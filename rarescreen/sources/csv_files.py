"""Typed reads, schema inference and malformed line detection for CSV files with a header."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampType,
)

from rarescreen.functions.columns import named, quoted

# One record per line, so an unclosed quote cannot consume the following lines. Fields are read as
# strings and cast by ``parse_literal``, because Spark's own casts are too lenient: they parse "30d"
# as 30.0 and "12:30" as a timestamp on the current date.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "mode": "PERMISSIVE",
}

# Candidate types for schema inference, narrowest first, mapped to their bit flags.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}
_INTEGER_PATTERN = r"^[+-]?\d+$"
_NUMBER_PATTERN = (
    r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Inf|[+-]?Infinity)$"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?$"
)
# Defaults for optional timestamp components: time of day, seconds and time zone.
_TIME_DEFAULTS = [
    (r"^.{10}$", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.\d]*$", "$0Z"),
]
_QUOTED_FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+(?:"|$))++'


class InferredColumn(NamedTuple):
    column_no: int
    column_name: str
    inferred_type: str
    filled_count: int


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read all files under ``path``, cast to ``schema`` if given and as strings otherwise.

    Validates headers eagerly and raises ``ValueError`` if any does not match ``schema``.
    """
    reader = spark.read.options(header=True, recursiveFileLookup=True, **CSV_DIALECT)
    if schema is None:
        return reader.csv(path)
    _validate_headers(spark, path, StructType.fromDDL(schema).names)
    return cast_to_schema(reader.csv(path, schema=to_string_schema(schema)), schema)


def to_string_schema(schema: str) -> str:
    """Return the DDL schema with every column type changed to string."""
    return ", ".join(
        f"{quoted(name)} string" for name in StructType.fromDDL(schema).names
    )


def cast_to_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    """Cast the string columns listed in ``schema``, in a batch or streaming DataFrame."""
    dtypes = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    cols = (
        parse_literal(named(c), dtypes[c]) if c in dtypes else named(c)
        for c in raw_df.columns
    )
    return raw_df.select(*cols).toDF(*raw_df.columns)


def parse_literal(field: Column, dtype: DataType) -> Column:
    """Parse a string column as ``dtype``, giving null if invalid. Timestamps default to UTC."""
    if isinstance(dtype, IntegralType):
        field = F.when(field.rlike(_INTEGER_PATTERN), field)
    elif isinstance(dtype, FractionalType):
        field = F.when(field.rlike(_NUMBER_PATTERN), field)
    elif isinstance(dtype, TimestampType):
        field = F.when(field.rlike(_ISO_TIMESTAMP_PATTERN), field)
        for pattern, replacement in _TIME_DEFAULTS:
            field = F.regexp_replace(field, pattern, replacement)
    return field.try_cast(dtype)


def infer_column_types(raw_df: DataFrame) -> list[InferredColumn]:
    """Infer the narrowest type that fits all non-empty values of each string column."""
    fields_df = raw_df.select(
        F.posexplode(F.array(*map(named, raw_df.columns))).alias("place", "field")
    )
    summary_df = (
        fields_df.filter(F.col("field") != "")
        .groupBy("place")
        .agg(F.bit_and(_compatible_type_mask(F.col("field"))), F.count("*"))
    )
    stats_by_index = {
        index: (mask, count) for index, mask, count in summary_df.collect()
    }
    columns = []
    for index, name in enumerate(raw_df.columns):
        mask, count = stats_by_index.get(index, (0, 0))
        inferred_type = next(
            (dtype for dtype, bit in _TYPE_BITS.items() if mask & bit), "string"
        )
        columns.append(InferredColumn(index + 1, name, inferred_type, count))
    return columns


def infer_schema(spark: SparkSession, path: str) -> str:
    """Infer a DDL schema with which ``read_csv`` can parse every field under ``path``."""
    columns = infer_column_types(read_csv(spark, path))
    return ", ".join(
        f"{quoted(column.column_name)} {column.inferred_type}" for column in columns
    )


def find_malformed_lines(
    lines_df: DataFrame, schema: str, text_col: str = "line_text"
) -> DataFrame:
    """Return the data lines with the wrong number of fields or with unparseable values.

    Adds ``field_count`` and ``bad_columns``, the non-empty fields that are invalid for their type.
    Uses the same parser as ``read_csv``.
    """
    fields = StructType.fromDDL(schema)
    line = named(text_col)
    raw_row = F.col("_text")
    # Wrap in a generator so that each line is parsed once, not once per field in the filter.
    parsed = F.explode_outer(
        F.array(F.from_csv(line, to_string_schema(schema), CSV_DIALECT))
    )
    bad_columns = [
        F.when(
            (raw_row[f.name] != "")
            & parse_literal(raw_row[f.name], f.dataType).isNull(),
            f.name,
        )
        for f in fields
    ]
    field_count = F.size(
        F.split(F.regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), ",")
    )
    return (
        lines_df.filter(F.trim(line) != "")
        .withColumn("_text", parsed)
        .withColumns(
            {
                "field_count": field_count,
                "bad_columns": F.array_compact(F.array(*bad_columns)),
            }
        )
        .filter((F.col("field_count") != len(fields)) | (F.size("bad_columns") > 0))
        .drop("_text")
    )


def _validate_headers(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Check that each file's first non-blank line lists ``columns``, ignoring case and quotes."""
    header_pattern = (
        "(?i)^\ufeff?" + ",".join(f'"?{re.escape(name)}"?' for name in columns) + "$"
    )
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    mismatch = (
        lines_df.filter(F.trim("value") != "")
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.min_by(F.col("value").rlike(header_pattern), "place").alias("fits"))
        .filter("not fits")
        .first()
    )
    if mismatch:
        raise ValueError(
            f"the header of {mismatch.file_path} is not {','.join(columns)}"
        )


def _compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types that the string value can be parsed as."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = _TYPE_BITS["bigint"] | double_mask
    integer_mask = (
        F.when(F.length(field) < 10, _TYPE_BITS["int"] | bigint_mask)
        .when(
            field.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _TYPE_BITS["int"] | bigint_mask,
        )
        .when(field.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    is_timestamp = parse_literal(field, TimestampType()).isNotNull()
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_mask)
        .when(field.rlike(_NUMBER_PATTERN), double_mask)
        .when(is_timestamp, _TYPE_BITS["timestamp"])
        .otherwise(0)
    )
