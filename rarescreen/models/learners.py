"""Learners and their hyperparameters. The ``fitting`` module trains models from them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor

from rarescreen.layout import SEED
from rarescreen.models.ensembles import AdaBoostModel, BoostedTreesModel
from rarescreen.models.forests import BinnedForest, TreeConfig
from rarescreen.models.training_set import WEIGHT, TrainingSet

_EPSILON = 1e-12


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss and Newton steps (Chen and Guestrin 2016).

    ``min_child_weight`` is the minimum sum of Hessians in a leaf, and ``penalty`` is the L2
    regularization on leaf values. Rows and columns are subsampled per tree.
    """

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_child_weight: float = 1
    row_share: float = 1.0
    column_share: float = 1.0
    penalty: float = 1.0
    seed: int = SEED

    model_class = BoostedTreesModel

    def __post_init__(self) -> None:
        if self.n_estimators < 0 or self.max_depth < 1:
            raise ValueError("n_estimators must be at least 0 and max_depth at least 1")
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError(
                "row_share and column_share must lie above 0 and at most at 1"
            )

    def base_margin(self, training: TrainingSet) -> float:
        """Return the log-odds of fraud, smoothed to stay finite when a class is absent."""
        return math.log(
            (training.class_weights[1] + 0.5) / (training.class_weights[0] + 0.5)
        )

    @staticmethod
    def derivatives(
        labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probability = 0.5 + 0.5 * np.tanh(margins / 2)
        return labels - probability, probability * (1 - probability)

    def leaf_values(
        self, neg_gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        return (
            self.learning_rate
            * neg_gradients
            / np.maximum(hessians + self.penalty, _EPSILON)
        )

    def ends_early(self, neg_gradients: np.ndarray, hessians: np.ndarray) -> bool:
        return False


@dataclass(frozen=True)
class AdaBoost:
    """Discrete AdaBoost with decision stumps (Freund and Schapire 1997).

    Each row is weighted by its exponential loss, so maximizing the booster's gain selects the stump
    with the lowest weighted Gini impurity. Boosting stops early at a weighted error of 0 or 0.5.
    """

    n_estimators: int = 50
    learning_rate: float = 1.0

    model_class = AdaBoostModel
    max_depth = 1
    min_child_weight = penalty = 0.0
    row_share = column_share = 1.0
    seed = SEED

    def base_margin(self, training: TrainingSet) -> float:
        return 0.0

    @staticmethod
    def derivatives(
        labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        signs = 2.0 * labels - 1
        weights = np.exp(-signs * margins)
        return signs * weights, weights

    def leaf_values(
        self, neg_gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        error = _weighted_error(neg_gradients, hessians)
        alpha = (
            self.learning_rate * math.log((1 - error) / error)
            if error > _EPSILON
            else 1.0
        )
        return np.where(neg_gradients > 0, alpha, -alpha) / 2

    def ends_early(self, neg_gradients: np.ndarray, hessians: np.ndarray) -> bool:
        return not _EPSILON < _weighted_error(neg_gradients, hessians) < 0.5 - _EPSILON


@dataclass(frozen=True)
class Forest:
    """A random forest (Breiman 2001); ``max_features`` is 'sqrt', 'log2' or 'all'.

    Spark's classification trees prune sibling leaves that predict the same class. With a rare
    class, this prunes nearly all leaves and the scores no longer rank rows. For 'gini', regression
    trees are used instead: the variance of a 0/1 label is half its Gini impurity, so they make the
    same splits and keep every leaf.

    Set ``classify`` to use the ``forests`` implementation instead of Spark ML. It is designed for
    comparing many fits: trees are unpruned under either criterion and share passes over the data.
    Large training sets always use it, with the same hyperparameters but its own random sampling.
    """

    n_estimators: int = 100
    criterion: str = "gini"
    max_depth: int = 10
    max_features: str = "sqrt"
    min_leaf_rows: int = 1
    bootstrap: bool = True
    classify: bool = False
    seed: int = SEED

    def estimator(self) -> Estimator | BinnedForest:
        if self.classify:
            tree_params = (
                self.criterion,
                self.max_features,
                self.min_leaf_rows,
                self.bootstrap,
            )
            configs = [
                TreeConfig(*tree_params, self.seed + i)
                for i in range(self.n_estimators)
            ]
            return BinnedForest(configs, self.max_depth)
        settings = {
            "weightCol": WEIGHT,
            "numTrees": self.n_estimators,
            "maxDepth": self.max_depth,
            "featureSubsetStrategy": self.max_features,
            "minInstancesPerNode": self.min_leaf_rows,
            "bootstrap": self.bootstrap,
            "seed": self.seed,
            # Avoid traversing every tree from the root for each row at each level.
            "cacheNodeIds": self.n_estimators > 1,
        }
        if self.criterion == "gini":
            return RandomForestRegressor(**settings)
        return RandomForestClassifier(impurity=self.criterion, **settings)


Booster = BoostedTrees | AdaBoost
Learner = Booster | Forest


def decision_tree(max_features: str = "all", **settings) -> Forest:
    """Return a single-tree forest with no bootstrapping and optional per-split feature sampling."""
    return Forest(
        n_estimators=1, bootstrap=False, max_features=max_features, **settings
    )


def _weighted_error(signed_weights: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted misclassification rate when each leaf predicts its majority class."""
    return float(1 - np.abs(signed_weights).sum() / weights.sum()) / 2
