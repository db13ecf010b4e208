"""Training, tuning and comparing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.layout import APPLICATION_FEATURES, ID, LABEL, SCORE
from rarescreen.models.learners import BoostedTrees
from rarescreen.models.scoring import load_screening_model, with_score
from rarescreen.plans.boosting import train_from_vectors
from rarescreen.plans.comparison import compare_families, compare_samplers, tune_family
from rarescreen.plans.deployment import build_final_model
from rarescreen.plans.holdout import BASELINES, train_and_test, train_model
from rarescreen.plans.study import run_study
from rarescreen.plans.validation import validate_table
from rarescreen.plans.workflow import Workflow
from rarescreen.queries import tables
from rarescreen.runtime import new_scratch_path
from rarescreen.sources.model_store import save_model
from rarescreen.sources.tables import table_path


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an interpretable baseline decision tree on 75% of the rows and return its scores."""
    return _run_baseline(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 75% of the rows and return its scores."""
    return _run_baseline(spark, data_dir, "random_forest")


def train_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train AdaBoost with decision stumps on 75% of the rows and return its scores."""
    return _run_baseline(spark, data_dir, "adaboost")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees without class rebalancing and return their scores."""
    return _run_baseline(spark, data_dir, "boosted_trees")


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with class weights instead of oversampling and return their scores."""
    applications_df = tables.read_applications(spark, data_dir)
    trained, scored_df = train_and_test(applications_df, BoostedTrees(), weighted=True)
    return scored_df.withColumn("fraud_weight", F.lit(trained.fraud_weight))


def train_on_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on features with at least mean importance and return their scores."""
    applications_df = tables.read_applications(spark, data_dir)
    trained, scored_df = train_and_test(applications_df, BoostedTrees(), select=True)
    return scored_df.withColumn("features_used", F.lit(len(trained.features)))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming application with a model that has been saved and reloaded."""
    model = load_screening_model(spark, save_screening_model(spark, data_dir))
    return model.transform(tables.read_incoming_applications(spark, data_dir)).select(
        ID, SCORE, "predicted"
    )


def adasyn_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the stored vectors, oversample, train, save and evaluate; return all scores."""
    paths = table_path(data_dir, "feature_vectors"), new_scratch_path(spark, "model")
    run = train_from_vectors(spark, *paths, width=tables.STORED_VECTOR_SIZE)
    return run.scored.select(ID, LABEL, "sampled", SCORE, "predicted")


def continue_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then resume training to double its rounds; return scores from both runs."""
    paths = table_path(data_dir, "feature_vectors"), new_scratch_path(spark, "model")
    initial_run = train_from_vectors(spark, *paths, width=tables.STORED_VECTOR_SIZE)
    resumed_run = train_from_vectors(
        spark, *paths, width=tables.STORED_VECTOR_SIZE, resume=True
    )
    return with_score(resumed_run.scored, initial_run.model, "score_before").select(
        ID,
        LABEL,
        "sampled",
        "score_before",
        F.col(SCORE).alias("score_after"),
        F.lit(initial_run.model.rounds).alias("rounds_before"),
        F.lit(resumed_run.model.rounds).alias("rounds_after"),
    )


def csv_to_model_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV files to Parquet, build vectors, train a model and return its scores."""
    csv_dir = tables.restore_csv_folder(spark, data_dir)
    output = new_scratch_path(spark, "workflow")
    return Workflow(spark, csv_dir, output).run().select(ID, LABEL, "sampled", SCORE)


def csv_to_verdict_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled CSV rows, then score incoming applications with the saved model."""
    csv_dir = tables.restore_csv_folder(spark, data_dir)
    output = new_scratch_path(spark, "workflow")
    train_count = F.lit(
        Workflow(spark, csv_dir, output, fraction=1.0).run().count()
    ).cast("bigint")
    model = load_screening_model(spark, f"{output}/model", f"{output}/encoders")
    scored_df = model.transform(tables.read_incoming_applications(spark, data_dir))
    return scored_df.select(ID, SCORE, "predicted", train_count.alias("train_rows"))


def table_without_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore, cross-validate and test using only label and features; return held-out scores."""
    applications_df = tables.read_applications(spark, data_dir).select(
        LABEL, *APPLICATION_FEATURES
    )
    return validate_table(applications_df, new_scratch_path(spark, "validation"))


def sampler_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five samplers across three model families by leakage-free 5-fold cross-validation."""
    return compare_samplers(
        tables.read_applications(spark, data_dir), new_scratch_path(spark, "samplers")
    )


def grid_search_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 20 decision tree hyperparameter combinations by cross-validation."""
    return _tune(spark, data_dir, "decision_tree").drop("candidate_no")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 100 random forest hyperparameter combinations by cross-validation."""
    return _tune(spark, data_dir, "random_forest").drop("candidate_no")


def random_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 of 3,600 boosted tree hyperparameter combinations and rank by cross-validation."""
    return _tune(spark, data_dir, "boosted_trees")


def tree_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree, a forest and boosted trees on one undersampled split; return test scores."""
    applications_df = tables.read_applications(spark, data_dir)
    comparison = compare_families(
        applications_df, new_scratch_path(spark, "comparison")
    )
    score_columns = {
        "decision_tree": "tree_score",
        "random_forest": "forest_score",
        "boosted_trees": "boosted_score",
    }
    return comparison.split.roster(
        comparison.assessment.scores.withColumnsRenamed(score_columns)
    )


def final_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the model for deployment, and return its test set predictions."""
    applications_df = tables.read_applications(spark, data_dir)
    output = new_scratch_path(spark, "final")
    test_table = tables.unique_table_name()
    return build_final_model(
        applications_df, f"{output}/model", test_table, f"{output}/test_rows"
    )


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return validation and test results for each family's best model."""
    applications_df = tables.read_applications(spark, data_dir)
    return run_study(
        applications_df, new_scratch_path(spark, "study"), tables.unique_table_name()
    )


def save_screening_model(spark: SparkSession, data_dir: str) -> str:
    """Train boosted trees on all labelled data, save them with their encoders, return the path."""
    model_path = new_scratch_path(spark, "model")
    save_model(
        train_model(tables.read_applications(spark, data_dir), BoostedTrees()).model,
        model_path,
    )
    return model_path


def _run_baseline(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    _, scored_df = train_and_test(
        tables.read_applications(spark, data_dir), BASELINES[family]
    )
    return scored_df


def _tune(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    applications_df = tables.read_applications(spark, data_dir)
    return tune_family(applications_df, family, new_scratch_path(spark, family)).ranking
