"""DuckDB reference SQL for the output of the streaming jobs once all input is processed."""

from rarescreen.queries.preparation_sql import INCOMING_VECTORS
from rarescreen.queries.tables_sql import NUMERIC_COLUMNS, cells

FEED_VECTORS = f"SELECT DISTINCT * FROM ({INCOMING_VECTORS})"

DAILY_PROFILE = f"""
WITH once AS (SELECT DISTINCT * FROM incoming_applications),
melted AS (
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, feature,
           CASE WHEN isfinite(value) THEN value END AS x
    FROM ({cells(NUMERIC_COLUMNS, "DOUBLE", "once")})
)
SELECT submitted_day, feature, count(*) AS row_count, count(*) - count(x) AS missing_count,
       count(*) FILTER (x < 0) AS negative_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value
FROM melted GROUP BY submitted_day, feature"""

DAILY_CONFUSION = """
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
       count(*) FILTER (fraud_bool = 1 AND score > 0.5) AS tp,
       count(*) FILTER (fraud_bool = 0 AND score > 0.5) AS fp,
       count(*) FILTER (fraud_bool = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (fraud_bool = 0 AND score <= 0.5) AS tn,
       tp / greatest(tp + fn, 1) AS recall, fp / nullif(fp + tn, 0) AS fpr
FROM model_scores WHERE fraud_bool IN (0, 1) AND isfinite(score)
GROUP BY model_name, scored_day"""
