"""DuckDB reference SQL for the evaluation queries."""


def _metrics_ctes(table: str, keys: str) -> str:
    return f"""
    judged AS (SELECT * FROM {table} WHERE fraud_bool IN (0, 1) AND isfinite(score)),
    ranked AS (
        SELECT *,
            rank() OVER ascending + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS place,
               avg(fraud_bool) OVER (PARTITION BY {keys} ORDER BY score DESC) AS precision_here
        FROM judged WINDOW ascending AS (PARTITION BY {keys} ORDER BY score)
    ),
    metrics AS (
        SELECT {keys}, count(*) AS row_count,
               count(*) FILTER (fraud_bool = 0 AND score <= 0.5) AS tn,
               count(*) FILTER (fraud_bool = 0 AND score > 0.5) AS fp,
               count(*) FILTER (fraud_bool = 1 AND score <= 0.5) AS fn,
               count(*) FILTER (fraud_bool = 1 AND score > 0.5) AS tp,
               tp + fn AS frauds, tn + fp AS honest, (tp + tn) / row_count AS accuracy,
               tp / greatest(tp + fp, 1) AS "precision", tp / greatest(frauds, 1) AS recall,
               2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
               (sum(place * fraud_bool) - frauds * (frauds + 1) / 2) / nullif(frauds * honest, 0)
                   AS roc_auc,
               sum(precision_here * fraud_bool) / greatest(frauds, 1) AS average_precision
        FROM ranked GROUP BY {keys}
    )"""


def _class_report_cte(counts_table: str) -> str:
    return f"""
    class_lines AS (
        SELECT *, correct_count / greatest(predicted_count, 1) AS "precision",
               correct_count / greatest(support, 1) AS recall,
               2 * correct_count / greatest(support + predicted_count, 1) AS f1
        FROM (SELECT *, 0 AS fraud_bool, tn + fp AS support, tn + fn AS predicted_count,
                     tn AS correct_count FROM {counts_table}
              UNION ALL SELECT *, 1, tp + fn, tp + fp, tp FROM {counts_table})
    )"""


_MODEL_METRICS_CTES = _metrics_ctes("model_scores", "model_name")
_FOLD_METRICS_CTES = _metrics_ctes("fold_predictions", "trial_id, fold_no")

_CURVE_CTES = f"""{_MODEL_METRICS_CTES},
sizes AS (SELECT model_name, frauds, honest, roc_auc FROM metrics WHERE roc_auc IS NOT NULL),
steps AS (
    SELECT model_name, score, sum(fraud_bool) AS up, sum(1 - fraud_bool) AS across
    FROM judged GROUP BY model_name, score
),
corners AS (
    SELECT model_name, score AS threshold, (sum(up) OVER falling)::BIGINT AS tp,
           (sum(across) OVER falling)::BIGINT AS fp
    FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR [up, across] IS DISTINCT FROM lead([up, across]) OVER falling
    UNION ALL SELECT model_name, 'Infinity'::DOUBLE, 0, 0 FROM sizes
),
targets AS (
    SELECT * FROM corners JOIN sizes USING (model_name)
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY abs(20 * fp - honest), threshold DESC
    ) = 1
),
points AS (
    SELECT model_name, 'target' AS threshold_kind, threshold, honest - fp AS tn, fp,
           frauds - tp AS fn, tp FROM targets
    UNION ALL
    SELECT model_name, 'default', 0.5, tn, fp, fn, tp FROM metrics WHERE roc_auc IS NOT NULL
)"""

THRESHOLD_REPORT = f"""
WITH {_CURVE_CTES}, {_class_report_cte("points")}
SELECT model_name, threshold_kind, fraud_bool, threshold, support, predicted_count, correct_count,
       "precision", recall, f1, fp / (fp + tn) AS fpr
FROM class_lines"""

CONFUSION_MATRIX = f"""
WITH {_MODEL_METRICS_CTES} SELECT model_name, tn, fp, fn, tp, fp / nullif(honest, 0) AS fpr FROM metrics"""

CLASS_REPORT = f"""
WITH {_MODEL_METRICS_CTES}, {_class_report_cte("(SELECT model_name, accuracy, tn, fp, fn, tp FROM metrics)")}
SELECT model_name, ['no_fraud', 'fraud'][fraud_bool + 1] AS report_line, "precision", recall, f1,
       support, accuracy
FROM class_lines
UNION ALL
SELECT model_name, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
       accuracy
FROM class_lines GROUP BY model_name, accuracy
UNION ALL
SELECT model_name, 'weighted_avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT, accuracy
FROM class_lines GROUP BY model_name, accuracy"""

BASIC_METRICS = f"""
WITH {_MODEL_METRICS_CTES}
SELECT model_name, row_count, accuracy, "precision", recall, f1, roc_auc FROM metrics"""

ROC_POINTS = f"""
WITH {_CURVE_CTES}
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) - 1 AS point_no,
       threshold, tp, fp, tp / frauds AS tpr, fp / honest AS fpr, roc_auc
FROM corners JOIN sizes USING (model_name)"""

AVERAGE_PRECISION = f"""
WITH {_MODEL_METRICS_CTES}
SELECT model_name, row_count, frauds AS fraud_count, average_precision FROM metrics"""

TARGET_POINTS = f"""
WITH {_CURVE_CTES}
SELECT model_name, threshold, tp, fp, fp / honest AS fpr, tp / frauds AS recall FROM targets"""

THRESHOLD_PREDICTIONS = f"""
WITH {_CURVE_CTES}
SELECT transaction_id, model_name, score, threshold,
       CASE WHEN isfinite(score) THEN (score > 0.5)::INT END AS flag_default,
       CASE WHEN isfinite(score) THEN (score >= threshold)::INT END AS flag_target
FROM model_scores LEFT JOIN targets USING (model_name)"""

RECALL_RANKING = f"""
WITH {_CURVE_CTES},
ranking AS (
    SELECT model_name, row_number() OVER (ORDER BY tp / frauds DESC, model_name)::INT AS rank_no
    FROM targets
)
SELECT model_name, threshold_kind || '_recall' AS metric, tp / (tp + fn) AS recall, rank_no
FROM points JOIN ranking USING (model_name)"""

FOLD_SUMMARY = f"""
WITH {_FOLD_METRICS_CTES},
melted AS (
    SELECT trial_id, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
           unnest([accuracy, "precision", recall, f1, roc_auc]) AS value
    FROM metrics
)
SELECT trial_id, metric, sampler, model_name, count(value)::INT AS fold_count,
       avg(value) AS mean_value, stddev_pop(value) AS std_dev
FROM melted JOIN trials USING (trial_id) GROUP BY ALL"""

TRIAL_RANKING = f"""
WITH {_FOLD_METRICS_CTES}
SELECT trial_id, study, model_name, params.criterion, params.max_depth, params.max_features,
       params.n_estimators, params.learning_rate, coalesce(folds, 0)::INT AS fold_count, mean_score,
       row_number() OVER (
           PARTITION BY study ORDER BY round(mean_score, 9) DESC NULLS LAST, trial_id
       )::INT AS rank_no
FROM trials LEFT JOIN (
    SELECT trial_id, count(roc_auc) AS folds, avg(roc_auc) AS mean_score
    FROM metrics GROUP BY trial_id
) USING (trial_id)"""
