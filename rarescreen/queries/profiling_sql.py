"""DuckDB reference SQL for the profiling queries."""

from rarescreen.layout import APPLICATION_CSV_SCHEMA, APPLICATION_FEATURES
from rarescreen.queries.tables_sql import (
    NUMERIC_CELLS_CTES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    TEXT_CELLS_CTE,
    cells,
)

_TYPES = dict(field.split() for field in APPLICATION_CSV_SCHEMA.split(", ")) | {
    "paperless": "boolean",
    "monthly_fee": "decimal(8,2)",
    "id_documents": "array<string>",
}
_INTEGER_COLUMNS = [
    name for name, dtype in APPLICATION_FEATURES.items() if dtype == "int"
]


def _nan_to_null_sql(column: str) -> str:
    # DuckDB evaluates isnan using Parquet min/max statistics, which exclude NaN,
    # so match on the string representation instead.
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


COLUMN_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {i} AS column_no, '{dtype}' AS data_type,
           count(*) AS row_count, {len(_TYPES)} AS column_count, count(value) AS present_count,
           count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count
    FROM (SELECT {_nan_to_null_sql(name) if dtype == "double" else name} AS value
          FROM applications)"""
    for i, (name, dtype) in enumerate(_TYPES.items(), start=1)
)

PREVIEW_ROWS = "SELECT * FROM applications ORDER BY transaction_id LIMIT 5"

COLUMN_ROLES = f"""
SELECT column_name,
       CASE WHEN column_name = 'fraud_bool' THEN 'label'
            WHEN column_name IN ('transaction_id', 'account_id', 'submitted_at') THEN 'excluded'
            WHEN data_type = 'string' THEN 'categorical'
            WHEN data_type IN ('int', 'bigint', 'double') THEN 'numeric'
            ELSE 'skipped' END AS type_role,
       CASE WHEN type_role NOT IN ('categorical', 'numeric') THEN NULL
            WHEN distinct_count = 0 THEN 'empty'
            WHEN distinct_count = 1 THEN 'constant'
            WHEN distinct_count < 10 THEN 'categorical'
            ELSE 'continuous' END AS cardinality_role
FROM ({COLUMN_OVERVIEW})"""

CLASS_DISTRIBUTION = """
SELECT fraud_bool, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM applications GROUP BY fraud_bool"""

RANKED_VALUES = f"""
WITH counts AS (
    SELECT feature, value, count(*) AS row_count
    FROM ({cells(TEXT_COLUMNS + _INTEGER_COLUMNS, "VARCHAR")})
    WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT feature, value AS value_text, row_count,
       row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, value)::INT AS rank_no
FROM counts
QUALIFY feature IN {tuple(TEXT_COLUMNS)} OR count(*) OVER (PARTITION BY feature) < 10"""

NUMERIC_SUMMARY = f"""
SELECT feature AS column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS x
      FROM ({cells(["fraud_bool", *NUMERIC_COLUMNS], "DOUBLE")}))
GROUP BY feature"""

CATEGORY_SUMMARY = f"""
WITH counts AS (
    SELECT feature, value, count(value) AS copies
    FROM ({cells([*TEXT_COLUMNS, "paperless"], "VARCHAR")}) GROUP BY feature, value
)
SELECT feature AS column_name, sum(copies)::BIGINT AS value_count, count(value) AS distinct_count,
       first(value ORDER BY copies DESC, value) AS top_value, nullif(max(copies), 0) AS top_count
FROM counts GROUP BY feature"""

MISSING_VALUES_BY_CLASS = f"""
WITH {TEXT_CELLS_CTE},
flags AS (
    SELECT feature, fraud_bool, value IS NULL AS missing, false AS negative FROM text_cells
    UNION ALL
    SELECT feature, fraud_bool, value IS NULL OR isnan(value), value < 0
    FROM ({cells(NUMERIC_COLUMNS, "DOUBLE")})
)
SELECT feature, fraud_bool, count(*) AS row_count,
       count(*) FILTER (missing) AS missing_count, count(*) FILTER (negative) AS negative_count,
       missing_count / row_count AS missing_rate, negative_count / row_count AS negative_rate
FROM flags GROUP BY feature, fraud_bool"""

HISTOGRAMS = f"""
WITH {NUMERIC_CELLS_CTES},
spans AS (
    SELECT *, min(value) OVER both_classes AS low, max(value) OVER both_classes AS high,
           count(*) OVER (PARTITION BY feature, fraud_bool) AS class_size
    FROM class_values WINDOW both_classes AS (PARTITION BY feature)
)
SELECT feature, fraud_bool, least(floor((value - low) * 50 / (high - low)), 49)::INT AS bin_no,
       low AS range_min, (high - low) / 50 AS bin_width, count(*) AS row_count,
       row_count / (class_size * bin_width) AS density
FROM spans WHERE high > low
GROUP BY feature, fraud_bool, bin_no, low, high, class_size"""

BOX_PLOTS = f"""
WITH {NUMERIC_CELLS_CTES},
boxes AS (
    SELECT feature, fraud_bool, count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM class_values GROUP BY feature, fraud_bool
),
judged AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
        value > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM class_values JOIN boxes USING (feature, fraud_bool)
)
SELECT feature, fraud_bool, value_count, q1, median, q3,
       least(q1, min(value) FILTER (NOT low AND NOT high)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT low AND NOT high)) AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM judged GROUP BY feature, fraud_bool, value_count, q1, median, q3"""
