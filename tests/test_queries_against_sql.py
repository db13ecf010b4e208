"""Compare every query expressible in SQL against DuckDB, on typical and edge-case tables."""

import pytest

from rarescreen.queries import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    rebalancing,
    rebalancing_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingestion.csv_to_parquet_job: ingestion_sql.TYPED_LINES,
    ingestion.csv_schema_inference: ingestion_sql.INFERRED_TYPES,
    ingestion.csv_validation_report: ingestion_sql.MALFORMED_LINES,
    profiling.exploration_report: profiling_sql.COLUMN_OVERVIEW,
    profiling.preview: profiling_sql.PREVIEW_ROWS,
    profiling.column_roles: profiling_sql.COLUMN_ROLES,
    profiling.class_balance: profiling_sql.CLASS_DISTRIBUTION,
    profiling.value_counts: profiling_sql.RANKED_VALUES,
    profiling.describe_numeric: profiling_sql.NUMERIC_SUMMARY,
    profiling.describe_categorical: profiling_sql.CATEGORY_SUMMARY,
    profiling.missing_by_class: profiling_sql.MISSING_VALUES_BY_CLASS,
    profiling.class_histogram: profiling_sql.HISTOGRAMS,
    profiling.box_stats: profiling_sql.BOX_PLOTS,
    rebalancing.nearest_neighbours: rebalancing_sql.NEAREST_TO_FRAUD,
    rebalancing.near_miss: rebalancing_sql.NEAR_MISS_ROWS,
    rebalancing.tomek_links: rebalancing_sql.TOMEK_LINKS,
    preparation.feature_engineering_job: preparation_sql.MIN_MAX_VECTORS,
    preparation.feature_engineering_standard_job: preparation_sql.STANDARD_VECTORS,
    preparation.saved_encoder_transform: preparation_sql.INCOMING_VECTORS,
    preparation.vector_to_columns: preparation_sql.UNPACKED_VECTORS,
    preparation.drop_sentinel_rows: preparation_sql.ROWS_WITHOUT_SENTINEL,
    preparation.category_index: preparation_sql.CATEGORY_INDEXES,
    preparation.dummy_columns: preparation_sql.DUMMIES,
    preparation.minmax_scale_columns: preparation_sql.MIN_MAX_COLUMNS,
    preparation.standard_scale_columns: preparation_sql.STANDARD_COLUMNS,
    selection.constant_features: selection_sql.VARIANCES,
    selection.correlation_matrix: selection_sql.CORRELATIONS,
    selection.strong_correlations: selection_sql.HIGHLY_CORRELATED_PAIRS,
    selection.chi2_scores: selection_sql.CHI2_FEATURE_SCORES,
    selection.chi2_contingency: selection_sql.CHI2_INDEPENDENCE_TEST,
    selection.mutual_info_binned: selection_sql.BINNED_MUTUAL_INFO,
    evaluation.threshold_report: evaluation_sql.THRESHOLD_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.basic_metrics: evaluation_sql.BASIC_METRICS,
    evaluation.roc_curves: evaluation_sql.ROC_POINTS,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.recall_at_fpr: evaluation_sql.TARGET_POINTS,
    evaluation.apply_threshold: evaluation_sql.THRESHOLD_PREDICTIONS,
    evaluation.compare_model_recall: evaluation_sql.RECALL_RANKING,
    evaluation.fold_summary: evaluation_sql.FOLD_SUMMARY,
    evaluation.rank_search_results: evaluation_sql.TRIAL_RANKING,
    streams.stream_csv_ingest: ingestion_sql.TYPED_LINES_WITH_FILE,
    streams.stream_encode_applications: streams_sql.FEED_VECTORS,
    streams.stream_feature_profile: streams_sql.DAILY_PROFILE,
    streams.stream_daily_confusion: streams_sql.DAILY_CONFUSION,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_tables(spark, medium_tables, query):
    assert_same_rows(
        query(spark, medium_tables), run_sql(REFERENCE_SQL[query], medium_tables)
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables(scattered_spark, awkward_tables, query):
    expected = run_sql(REFERENCE_SQL[query], awkward_tables)
    assert_same_rows(query(scattered_spark, awkward_tables), expected)
