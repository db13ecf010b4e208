"""Column expressions for SQL quoting, missing values and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.expr(quoted(name))


def finite_or_null_sql(name: str, data_type: DataType | None = None) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinities with null."""
    double_sql = f"double({quoted(name)})"
    if isinstance(data_type, IntegralType):
        return double_sql
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return f"if(abs({double_sql}) < double('Infinity'), {double_sql}, null)"


def finite_or_null(name: str) -> Column:
    """Return ``finite_or_null_sql`` as a Column."""
    return F.expr(finite_or_null_sql(name))


def double_literal_sql(value: float | None) -> str:
    """Return SQL for an exact double literal, including null, NaN and infinities."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def text_sql(value: str) -> str:
    """Return SQL for a string literal, hex-encoded to preserve quotes and escape characters."""
    return f"string(X'{value.encode().hex()}')"


def present_sql(field: StructField) -> str:
    """Return SQL that normalizes NaN to null and -0.0 to 0.0, preserving the column's type."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)} + 0, null)"
    return quoted(field.name)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
