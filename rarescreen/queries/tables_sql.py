"""Common table expressions shared by the DuckDB reference queries."""

from rarescreen.layout import CODED_FEATURES, CONTINUOUS_FEATURES, TEXT_FEATURES

NUMERIC_COLUMNS = [*CODED_FEATURES, *CONTINUOUS_FEATURES]
TEXT_COLUMNS = list(TEXT_FEATURES)


def cells(columns: list[str], value_type: str, table: str = "applications") -> str:
    """Build SQL to unpivot ``columns`` into ``place`` (0-based), ``feature`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT *, {index} AS place, '{name}' AS feature, {name}::{value_type} AS value"
        f" FROM {table}"
        for index, name in enumerate(columns)
    )


TEXT_CELLS_CTE = f"text_cells AS ({cells(TEXT_COLUMNS, 'VARCHAR')})"

NUMERIC_CELLS_CTES = f"""
number_cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM ({cells(NUMERIC_COLUMNS, "DOUBLE")})
),
continuous AS (
    SELECT feature FROM number_cells GROUP BY feature HAVING count(DISTINCT value) >= 10
),
class_values AS (
    SELECT feature, fraud_bool, value
    FROM number_cells JOIN continuous USING (feature)
    WHERE fraud_bool IN (0, 1) AND value IS NOT NULL
)"""
