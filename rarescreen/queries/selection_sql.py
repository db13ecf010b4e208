"""DuckDB reference SQL for the feature selection queries."""

from rarescreen.queries.tables_sql import NUMERIC_CELLS_CTES, TEXT_CELLS_CTE

_ENCODED_CTES = f"""{TEXT_CELLS_CTE}, {NUMERIC_CELLS_CTES},
encoded AS (
    SELECT fraud_bool, device_distinct_emails_8w AS marker, feature, value FROM number_cells
    UNION ALL
    SELECT fraud_bool, device_distinct_emails_8w, feature || '_' || category,
           (value IS NOT DISTINCT FROM category)::DOUBLE
    FROM text_cells
    JOIN (SELECT DISTINCT feature, value AS category FROM text_cells WHERE value IS NOT NULL)
         USING (feature)
)"""

# Upper-tail probability: integrate the chi density from sqrt(chi2) upwards using Simpson's rule.
_CHI2_P_VALUE = """
list_sum([
    (CASE WHEN i = 0 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END) / 6000
    * pow(sqrt(chi2) + i / 2000, degrees - 1)
    * exp(-pow(sqrt(chi2) + i / 2000, 2) / 2 - (degrees / 2 - 1) * ln(2) - lgamma(degrees / 2))
    FOR i IN range(40000)
])"""


def _top_15_sql(score_col: str) -> str:
    order_by = f"round({score_col}, 9) DESC NULLS LAST, feature"
    return f"row_number() OVER (ORDER BY {order_by})::INT AS rank_no, rank_no <= 15 AS selected"


VARIANCES = f"""
WITH {_ENCODED_CTES}
SELECT feature, var_pop(value) AS variance, count(DISTINCT value) < 2 AS is_constant
FROM encoded GROUP BY feature"""

CORRELATIONS = f"""
WITH {NUMERIC_CELLS_CTES},
chosen AS (SELECT transaction_id, feature, value FROM number_cells JOIN continuous USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
       nullif(corr(a.value, b.value), 'NaN') AS r
FROM chosen a JOIN chosen b USING (transaction_id) GROUP BY a.feature, b.feature"""

HIGHLY_CORRELATED_PAIRS = f"""
SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature_a, feature_b)::INT AS rank_no
FROM ({CORRELATIONS}) WHERE feature_a < feature_b AND abs(r) >= 0.4"""

CHI2_FEATURE_SCORES = f"""
WITH {_ENCODED_CTES},
categorical AS (
    SELECT feature FROM encoded GROUP BY feature HAVING count(DISTINCT value) BETWEEN 2 AND 9
),
sums AS (
    SELECT feature, sum(value * fraud_bool) AS o1, sum(value * (1 - fraud_bool)) AS o0,
           nullif(sum(value) * avg(fraud_bool), 0) AS e1,
           nullif(sum(value) * avg(1 - fraud_bool), 0) AS e0
    FROM encoded WHERE fraud_bool IN (0, 1) AND value IS NOT NULL AND coalesce(marker, 0) >= 0
    GROUP BY feature HAVING min(value) >= 0
),
tests AS (
    SELECT feature, pow(o1 - e1, 2) / e1 + pow(o0 - e0, 2) / e0 AS chi2, 1 AS degrees
    FROM categorical LEFT JOIN sums USING (feature)
)
SELECT feature, chi2, {_CHI2_P_VALUE} AS p_value, {_top_15_sql("chi2")} FROM tests"""

CHI2_INDEPENDENCE_TEST = f"""
WITH {TEXT_CELLS_CTE},
used AS (SELECT * FROM text_cells WHERE fraud_bool IN (0, 1) AND value IS NOT NULL),
by_value AS (SELECT feature, value, count(*) AS value_total FROM used GROUP BY ALL),
by_class AS (SELECT feature, fraud_bool, count(*) AS class_total FROM used GROUP BY ALL),
by_both AS (SELECT feature, value, fraud_bool, count(*) AS seen FROM used GROUP BY ALL),
crossed AS (
    SELECT feature, value, fraud_bool, coalesce(seen, 0) AS observed,
           value_total * class_total / sum(seen) OVER (PARTITION BY feature) AS expected
    FROM by_value JOIN by_class USING (feature) LEFT JOIN by_both USING (feature, value, fraud_bool)
),
tests AS (
    SELECT feature, coalesce(sum(observed), 0)::BIGINT AS row_count,
           coalesce(sum(pow(observed - expected, 2) / expected), 0) AS chi2,
           (greatest(count(DISTINCT value) - 1, 0) * (count(DISTINCT fraud_bool) - 1))::INT
               AS degrees
    FROM (SELECT DISTINCT feature FROM text_cells) LEFT JOIN crossed USING (feature)
    GROUP BY feature
)
SELECT *, CASE WHEN degrees = 0 THEN 1 ELSE {_CHI2_P_VALUE} END AS p_value FROM tests"""

BINNED_MUTUAL_INFO = f"""
WITH {NUMERIC_CELLS_CTES},
sorted AS (SELECT feature, list(value ORDER BY value) AS xs FROM class_values GROUP BY feature),
cuts AS (
    SELECT feature, len(xs) AS n, [xs[(j * len(xs) + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM sorted
),
joint AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < value]) AS bin, fraud_bool, count(*) / n AS p
    FROM class_values JOIN cuts USING (feature) GROUP BY feature, bin, fraud_bool, n
),
terms AS (
    SELECT feature, bin, p * ln(p / sum(p) OVER (PARTITION BY feature, bin)
                                  / sum(p) OVER (PARTITION BY feature, fraud_bool)) AS term
    FROM joint
),
scores AS (
    SELECT feature, count(DISTINCT bin)::INT AS bin_count, sum(term) AS mutual_info
    FROM continuous LEFT JOIN terms USING (feature) GROUP BY feature
)
SELECT *, {_top_15_sql("mutual_info")} FROM scores"""
