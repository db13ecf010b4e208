"""Tests for forests, model persistence and leakage-free validation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rarescreen.errors import ModelStoreError, WrongModelKind
from rarescreen.models.fitting import fit
from rarescreen.models.learners import AdaBoost, BoostedTrees, Forest, decision_tree
from rarescreen.models.scoring import (
    Verdict,
    load_screening_model,
    with_score,
    with_threshold,
)
from rarescreen.models.training_set import TrainingSet
from rarescreen.operators.encoding import FeatureEncoder
from rarescreen.plans.holdout import train_model
from rarescreen.sources.model_store import load_model, save_model
from tests.support import assert_same_rows, roc_auc, to_pandas, make_vector_df


@pytest.fixture(scope="module")
def cloud(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 9))
    return make_vector_df(
        spark, points, points[:, :3].sum(axis=1) > rng.normal(size=400)
    )


def test_forest_is_independent_of_parallelism(spark, cloud, monkeypatch):
    monkeypatch.setattr("rarescreen.models.training_set.FEWEST_ROWS_PER_TASK", 100)
    scored_dfs = []
    for num_cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        model = fit(
            Forest(3, max_depth=3), TrainingSet.of(cloud.repartition(num_cores))
        )
        scored_dfs.append(with_score(cloud, model))
    assert_same_rows(*scored_dfs)


def test_failed_save_preserves_previous_model(spark, tmp_path):
    save_model(Verdict(threshold=0.1), str(tmp_path))
    unserializable = Verdict(threshold=0.2)
    unserializable.state["threshold"] = object()
    with pytest.raises(TypeError):
        save_model(
            PipelineModel([Verdict(threshold=0.2), unserializable]), str(tmp_path)
        )
    assert load_model(spark, str(tmp_path), Verdict).state == {"threshold": 0.1}


def test_tree_ranks_rows_when_fraud_is_minority_in_every_leaf(spark):
    risk = np.arange(2000) % 4
    labels = np.random.default_rng(0).random(2000) < risk / 10
    df = make_vector_df(spark, risk[:, None], labels)
    scored = to_pandas(
        with_score(df, fit(decision_tree(max_depth=3), TrainingSet.of(df)))
    )
    assert roc_auc(scored.fraud_bool, scored.score) == pytest.approx(
        roc_auc(labels, risk)
    )


@pytest.mark.parametrize(
    "learner", [BoostedTrees(3), AdaBoost(3), Forest(3, "entropy", 4)], ids=type
)
def test_loaded_model_matches_original_on_edge_case_input(
    spark, applications, awkward_tables, tmp_path, learner
):
    model = with_threshold(train_model(applications, learner).model, 0.04)
    save_model(model, str(tmp_path))
    incoming_df = spark.read.parquet(f"{awkward_tables}/incoming_applications.parquet")
    scored = load_screening_model(spark, str(tmp_path)).transform(incoming_df).toArrow()
    assert scored.column_names == [
        *incoming_df.columns,
        "score",
        "predicted",
        "flagged",
    ]
    assert_same_rows(scored, model.transform(incoming_df))
    scored = scored.to_pandas()
    assert len(scored) == incoming_df.count() and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score > 0.5)).all()
    assert (scored.flagged == (scored.score >= 0.04)).all()


def test_load_rejects_missing_corrupt_or_wrong_type_model(
    spark, applications, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(ModelStoreError, match="missing or unreadable"):
        load_screening_model(spark, path)
    encoder = FeatureEncoder().fit(applications)
    save_model(encoder, path)
    with pytest.raises(WrongModelKind, match="holds a FeatureEncoderModel"):
        load_screening_model(spark, path)
    save_model(PipelineModel([encoder]), path)
    with pytest.raises(WrongModelKind, match="no fraud verdict"):
        load_screening_model(spark, path)

    metadata_dir = tmp_path / "damaged" / "metadata"
    metadata_dir.mkdir(parents=True)
    # Synthetic input: truncated metadata JSON.
    (metadata_dir / "part-0").write_text('{"class": "pysp')
    with pytest.raises(ModelStoreError, match="missing or unreadable"):
        load_screening_model(spark, str(metadata_dir.parent))


@pytest.fixture
def noise(applications):
    """Return applications with labels unrelated to any feature, learnable only through leakage."""
    return applications.withColumn(
        "fraud_bool", F.expr("int(pmod(hash(transaction_id), 7) = 0)")
    )
