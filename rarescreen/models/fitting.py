"""Fit learners to training sets, individually or concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.ml import Model

from rarescreen.models.boosting import BoostingJob, boost
from rarescreen.models.ensembles import BoostedTreesModel
from rarescreen.models.learners import BoostedTrees, Forest, Learner
from rarescreen.models.training_set import TrainingSet
from rarescreen.runtime import map_concurrently, run_concurrently

# Spark ML is several times slower than ``forests`` per row, tree and level.
MOST_SPARK_ML_ROWS = 250_000

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def fit(learner: Learner, training: TrainingSet) -> Model:
    """Fit a classifier for use with ``scoring.with_score``.

    Above ``MOST_SPARK_ML_ROWS`` rows, forests are always trained on the binned training set.
    """
    if isinstance(learner, Forest):
        if training.size > MOST_SPARK_ML_ROWS:
            learner = replace(learner, classify=True)
        return learner.estimator().fit(
            training if learner.classify else training.as_vectors()
        )
    return boost([BoostingJob(learner, training)])[0]


def continue_boosting(
    model: BoostedTreesModel, training: TrainingSet, n_estimators: int
) -> BoostedTreesModel:
    """Return a model with the existing trees plus ``n_estimators`` more, using the same settings."""
    settings = {
        field.name: model.state["settings"][field.name]
        for field in fields(BoostedTrees)
    }
    learner = replace(BoostedTrees(**settings), n_estimators=n_estimators)
    return boost([BoostingJob(learner, training, model)])[0]


def fit_models(
    jobs: Mapping[Key, tuple[Learner, TrainingSet]], use: Callable[[Key, Model], Result]
) -> dict[Key, Result]:
    """Fit every job and return the result of ``use(key, model)`` for each key.

    All boosted models share their passes over the data. Forests are fitted concurrently, a few at
    a time, and each is passed to ``use`` immediately to avoid holding them all in memory.
    """
    spark = next(iter(jobs.values()))[1].rows.sparkSession
    forest_keys = [
        key for key, (learner, _) in jobs.items() if isinstance(learner, Forest)
    ]
    boosted_keys = [key for key in jobs if key not in forest_keys]

    def fit_boosted() -> list[Result]:
        models = boost([BoostingJob(*jobs[key]) for key in boosted_keys])
        return map_concurrently(
            spark, lambda pair: use(*pair), zip(boosted_keys, models)
        )

    def fit_forests() -> list[Result]:
        return map_concurrently(
            spark, lambda key: use(key, fit(*jobs[key])), forest_keys
        )

    outputs = run_concurrently(spark, {"boosted": fit_boosted, "forests": fit_forests})
    results = dict(
        zip(
            boosted_keys + forest_keys,
            outputs["boosted"] + outputs["forests"],
            strict=True,
        )
    )
    return {key: results[key] for key in jobs}
