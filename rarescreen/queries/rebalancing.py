"""Nearest neighbour search and neighbour-based class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.layout import (
    CODED_FEATURES,
    CONTINUOUS_FEATURES,
    FEATURES,
    APPLICATION_FEATURES,
    ID,
    LABEL,
    TEXT_FEATURES,
)
from rarescreen.operators import oversampling, undersampling
from rarescreen.operators.neighbours import (
    APPROXIMATE_SLACK,
    NeighbourIndex,
    explode_neighbours,
)
from rarescreen.operators.rebalancing import mark_smote_tomek
from rarescreen.operators.reshape import drop_incomplete_rows
from rarescreen.queries import tables

_SMOTE_COLUMNS = (ID, LABEL, "synthetic", "parent_id", "neighbour_id", "gap", FEATURES)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each fraud case."""
    vectors = tables.read_valid_vectors(spark, data_dir)
    neighbours = NeighbourIndex(vectors, 5, [LABEL]).search(
        vectors.filter(F.col(LABEL) == 1)
    )
    return explode_neighbours(neighbours).selectExpr(
        ID,
        "rank_no",
        f"neighbour.{ID} as neighbour_id",
        f"neighbour.{LABEL} as neighbour_label",
        "neighbour.distance",
    )


def nearest_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each application, with near-exact recall."""
    vectors = tables.read_valid_vectors(spark, data_dir).drop(LABEL)
    neighbours = NeighbourIndex(vectors, 5).search(vectors, APPROXIMATE_SLACK)
    return explode_neighbours(neighbours).selectExpr(
        ID, "rank_no", f"neighbour.{ID} as neighbour_id", "neighbour.distance"
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample fraud vectors with SMOTE to a minority-to-majority ratio of 0.7."""
    return oversampling.smote(tables.read_valid_vectors(spark, data_dir), 0.7).select(
        *_SMOTE_COLUMNS
    )


def smote_nc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the complete applications with SMOTE-NC and return only the synthetic rows."""
    continuous_cols = list(CONTINUOUS_FEATURES)
    nominal_cols = [*TEXT_FEATURES, *CODED_FEATURES]
    complete_df = drop_incomplete_rows(
        tables.scan_applications(spark, data_dir), APPLICATION_FEATURES
    )
    synthetic_df = oversampling.smote_nc(
        complete_df, continuous_cols, nominal_cols
    ).filter("synthetic")
    return synthetic_df.select(
        LABEL, "parent_id", "neighbour_id", "gap", *APPLICATION_FEATURES
    )


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample fraud vectors with ADASYN to a minority-to-majority ratio of about 0.3.

    Synthetic rows are concentrated around the cases that are hardest to classify.
    """
    oversampled_df = oversampling.adasyn(
        tables.read_valid_vectors(spark, data_dir), 0.3
    )
    return oversampled_df.select(ID, "child_no", LABEL, "neighbour_id", "gap", FEATURES)


def near_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample with NearMiss, keeping all fraud and the closest non-fraud rows at a 1:10 ratio."""
    undersampled_df = undersampling.near_miss(
        tables.read_valid_vectors(spark, data_dir), 0.1
    )
    return undersampled_df.select(ID, LABEL, "mean_distance")


def near_miss_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows that NearMiss keeps when using approximate neighbour search."""
    flagged_df = undersampling.mark_near_miss(
        tables.read_valid_vectors(spark, data_dir), 0.1, slack=APPROXIMATE_SLACK
    )
    return flagged_df.select(ID, LABEL, "kept")


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of fraud and non-fraud applications that are mutual nearest neighbours."""
    return undersampling.tomek_links(tables.read_valid_vectors(spark, data_dir))


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of ``smote`` with both rows of each Tomek link flagged as removed."""
    return mark_smote_tomek(tables.read_valid_vectors(spark, data_dir), 0.7).select(
        *_SMOTE_COLUMNS, "removed"
    )
