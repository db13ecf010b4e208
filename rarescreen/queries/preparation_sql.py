"""DuckDB reference SQL for the feature preparation queries."""

from rarescreen.layout import CODED_FEATURES, CONTINUOUS_FEATURES
from rarescreen.queries.tables_sql import (
    NUMERIC_CELLS_CTES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    TEXT_CELLS_CTE,
    cells,
)

_MIN_MAX = (
    "CASE WHEN high > low THEN (value - low) / (high - low) WHEN high = low THEN {} END"
)
_STANDARD = (
    "CASE WHEN high > low THEN (value - mean) / deviation WHEN high = low THEN 0 END"
)

_ENCODER_CTES = f"""{TEXT_CELLS_CTE}, {NUMERIC_CELLS_CTES},
categories AS (
    SELECT feature, value AS category, count(*) AS copies
    FROM text_cells WHERE value IS NOT NULL GROUP BY feature, value
),
stats AS (
    SELECT feature, min(value) AS low, max(value) AS high, avg(value) AS mean,
           stddev_samp(value) AS deviation
    FROM number_cells GROUP BY feature
)"""


def _vectors_sql(source_table: str, passthrough_cols: str, scale_expr: str) -> str:
    return f"""
    WITH {_ENCODER_CTES},
    source AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source_table}),
    slots AS (
        SELECT row_no, 0 AS part, place, copies, category,
               (value IS NOT DISTINCT FROM category)::DOUBLE AS slot
        FROM ({cells(TEXT_COLUMNS, "VARCHAR", "source")}) JOIN categories USING (feature)
        UNION ALL
        SELECT row_no, 1, place, 0, '',
               coalesce(CASE WHEN isfinite(value) THEN {scale_expr} END, 'NaN'::DOUBLE)
        FROM ({cells(NUMERIC_COLUMNS, "DOUBLE", "source")}) JOIN stats USING (feature)
    ),
    vectors AS (
        SELECT row_no, list(slot ORDER BY part, place, copies DESC, category) AS features
        FROM slots GROUP BY row_no
    )
    SELECT {passthrough_cols}, features FROM source JOIN vectors USING (row_no)"""


def _scaled_columns_sql(scale_expr: str) -> str:
    scaled_cols = ", ".join(
        f"max({scale_expr}) FILTER (feature = '{name}' AND value IS NOT NULL) AS scaled__{name}"
        for name in CONTINUOUS_FEATURES
    )
    return f"""
    WITH {_ENCODER_CTES}
    SELECT transaction_id, fraud_bool, {scaled_cols}, {", ".join([*TEXT_COLUMNS, *CODED_FEATURES])}
    FROM number_cells JOIN stats USING (feature) GROUP BY ALL"""


MIN_MAX_VECTORS = _vectors_sql(
    "applications", "transaction_id, fraud_bool", _MIN_MAX.format(0.5)
)
STANDARD_VECTORS = _vectors_sql("applications", "transaction_id, fraud_bool", _STANDARD)
INCOMING_VECTORS = _vectors_sql(
    "incoming_applications", "transaction_id", _MIN_MAX.format(0.5)
)
MIN_MAX_COLUMNS = _scaled_columns_sql(_MIN_MAX.format(0))
STANDARD_COLUMNS = _scaled_columns_sql(_STANDARD)

UNPACKED_VECTORS = f"""
SELECT transaction_id, fraud_bool, len(features)::INT AS slot_count,
       {", ".join(f"features[{i + 1}] AS f{i:02d}" for i in range(20))}
FROM feature_vectors"""

ROWS_WITHOUT_SENTINEL = (
    "SELECT * FROM applications WHERE coalesce(device_distinct_emails_8w, 0) >= 0"
)

CATEGORY_INDEXES = f"""
WITH {_ENCODER_CTES}
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY copies DESC, category) - 1)::INT
           AS index_no,
       category, copies AS row_count
FROM categories
UNION ALL
SELECT feature, count(DISTINCT value)::INT, NULL, count(*) - count(value)
FROM text_cells GROUP BY feature"""

DUMMIES = f"""
WITH {_ENCODER_CTES}
SELECT transaction_id,
       list((value IS NOT DISTINCT FROM category)::INT ORDER BY place, category) AS dummies,
       coalesce(list(feature || '_' || category ORDER BY place) FILTER (value = category), [])
           AS set_names
FROM text_cells JOIN categories USING (feature) GROUP BY transaction_id"""
