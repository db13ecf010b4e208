"""Feature preparation for applications: filtering, encoding, scaling and imputation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.layout import (
    CODED_FEATURES,
    CONTINUOUS_FEATURES,
    ID,
    LABEL,
    TEXT_FEATURES,
)
from rarescreen.operators import encoding, scaling
from rarescreen.operators.imputation import ChainedImputer
from rarescreen.operators.reshape import drop_marked_rows, union_all, unpack_vectors
from rarescreen.operators.roles import infer_type_roles
from rarescreen.plans.features import build_features, encode_with_saved_encoder
from rarescreen.plans.wide_table import write_wide_table
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path
from rarescreen.sources.model_store import save_model
from rarescreen.sources.tables import read_table, table_path


def feature_engineering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one-hot encoded, min-max scaled feature vectors, and save the encoders."""
    return _run_feature_job(spark, data_dir, "minmax")


def feature_engineering_standard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with numeric features scaled to zero mean and unit variance."""
    return _run_feature_job(spark, data_dir, "standard")


def saved_encoder_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming applications with encoders fitted on historical data, saved and reloaded."""
    return encode_with_saved_encoder(
        tables.read_incoming_applications(spark, data_dir),
        save_encoders(spark, data_dir),
    )


def vector_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the stored feature vectors into scalar columns for tools without vector support."""
    return unpack_vectors(
        read_table(spark, data_dir, "feature_vectors"), tables.STORED_VECTOR_SIZE
    )


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applications whose device email count is negative, the sentinel for unknown."""
    return drop_marked_rows(tables.scan_applications(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each string column's categories by frequency, reserving an extra index for null."""
    df = tables.read_applications(spark, data_dir)
    return encoding.index_categories(df, infer_type_roles(df).text)


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's 0/1 dummy variables and the names of those set to 1."""
    df = tables.read_applications(spark, data_dir)
    categories = encoding.dummy_categories(df, infer_type_roles(df).text)
    return encoding.pack_dummies(df, categories).select(ID, "dummies", "set_names")


def minmax_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale continuous features to [0, 1] as named columns, passing other features through."""
    return _scale_continuous(spark, data_dir, scaling.zero_based_scale)


def standard_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale continuous features to zero mean and unit variance, passing other features through."""
    return _scale_continuous(spark, data_dir, scaling.standard_scale)


def wide_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a named column per non-constant feature; return each row's values and active dummies."""
    df = tables.read_applications(spark, data_dir)
    output_dir = new_scratch_path(spark, "wide")
    return write_wide_table(df, output_dir, replace=True).packed()


def iterative_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed numeric values for historical and incoming applications.

    The imputer's regressions are fitted on the historical data only.
    """
    history_df = tables.read_applications(spark, data_dir)
    imputer = ChainedImputer(infer_type_roles(history_df).numbers).fit(history_df)
    incoming_df = tables.read_incoming_applications(spark, data_dir)
    imputed_by_table = {
        "applications": imputer.filled_cells(history_df, [ID]),
        "incoming_applications": imputer.filled_cells(incoming_df, [ID]).dropDuplicates(
            [ID, "feature"]
        ),
    }
    return union_all(
        df.select(
            F.lit(table_name).alias("source_table"),
            "*",
            F.lit(imputer.rounds).alias("rounds"),
        )
        for table_name, df in imputed_by_table.items()
    )


def save_encoders(spark: SparkSession, data_dir: str) -> str:
    """Fit encoders on historical applications, save them and return their path."""
    path = new_scratch_path(spark, "encoders")
    save_model(
        encoding.FeatureEncoder().fit(tables.read_applications(spark, data_dir)), path
    )
    return path


def _run_feature_job(spark: SparkSession, data_dir: str, scaler: str) -> DataFrame:
    output_dir = new_scratch_path(spark, "features")
    source_path = table_path(data_dir, "applications")
    return build_features(
        spark,
        source_path,
        f"{output_dir}/vectors",
        f"{output_dir}/encoders",
        scaler=scaler,
    )


def _scale_continuous(
    spark: SparkSession, data_dir: str, scaler: Callable
) -> DataFrame:
    df = tables.read_applications(spark, data_dir)
    scales = scaling.fit_scales(df, list(CONTINUOUS_FEATURES), scaler)
    scaled_cols = [scaling.SCALED_PREFIX + name for name in scales]
    return scaling.scale_columns(df, scales).select(
        ID, LABEL, *scaled_cols, *TEXT_FEATURES, *CODED_FEATURES
    )
