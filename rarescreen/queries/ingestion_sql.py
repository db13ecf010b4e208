"""DuckDB reference SQL for the CSV ingestion queries."""

from rarescreen.layout import APPLICATION_CSV_SCHEMA

_COLUMNS = [field.split() for field in APPLICATION_CSV_SCHEMA.split(", ")]

_LINE_CTES = """
all_lines AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM application_csv WHERE trim(line_text) <> ''
),
lines AS (SELECT * FROM all_lines WHERE line_no <> 1)"""

_LITERAL_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?[0-9.]+([eE][+-]?[0-9]+)?|NaN|-?Inf|[+-]?Infinity",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.Z+-]+)?",
}


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype in _LITERAL_PATTERNS:
        expr = f"CASE WHEN regexp_full_match({expr}, '{_LITERAL_PATTERNS[dtype]}') THEN {expr} END"
    return f"try_cast({expr} AS {'timestamptz' if dtype == 'timestamp' else dtype})"


_TYPED_FIELDS = ", ".join(
    f"{_try_cast_sql(f'fields[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in enumerate(_COLUMNS, 1)
)
_INVALID_FIELDS = ", ".join(
    f"CASE WHEN fields[{i}] IS NOT NULL AND {_try_cast_sql(f'fields[{i}]', dtype)} IS NULL"
    f" THEN '{name}' END"
    for i, (name, dtype) in enumerate(_COLUMNS, 1)
)

TYPED_LINES = f"WITH {_LINE_CTES} SELECT {_TYPED_FIELDS} FROM lines"

TYPED_LINES_WITH_FILE = (
    f"WITH {_LINE_CTES} SELECT {_TYPED_FIELDS}, file_name FROM lines"
)

INFERRED_TYPES = f"""
WITH {_LINE_CTES},
header AS (
    SELECT DISTINCT generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM all_lines WHERE line_no = 1
),
filled AS (
    SELECT * FROM (
        SELECT generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field FROM lines
    ) WHERE field IS NOT NULL
)
SELECT column_no::INT AS column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(field) = count({_try_cast_sql("field", "int")}) THEN 'int'
            WHEN count(field) = count({_try_cast_sql("field", "bigint")}) THEN 'bigint'
            WHEN count(field) = count({_try_cast_sql("field", "double")}) THEN 'double'
            WHEN count(field) = count(try_cast(field AS timestamp)) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(field) AS filled_count
FROM header LEFT JOIN filled USING (column_no)
GROUP BY header.column_no, column_name"""

MALFORMED_LINES = f"""
WITH {_LINE_CTES}
SELECT file_name, line_no, len(fields)::INT AS field_count,
       [name FOR name IN [{_INVALID_FIELDS}] IF name IS NOT NULL] AS bad_columns
FROM lines
WHERE field_count <> {len(_COLUMNS)} OR len(bad_columns) > 0"""
