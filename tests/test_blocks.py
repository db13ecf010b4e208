"""Tests for the block format used to transfer training rows between Spark and Python."""

import gc

import numpy as np
from pyspark import cloudpickle

from rarescreen.models import boosting, split_search
from rarescreen.models.bit_fields import BitFields
from rarescreen.models.fitting import fit
from rarescreen.models.learners import BoostedTrees
from rarescreen.models.training_set import TrainingSet
from tests.support import make_vector_df


def test_bit_packing_round_trips_mixed_width_columns():
    max_values = np.array([0, 1, 255, 31, 1, 2, 128, 7, 31, 1, 64, 15])[:, None]
    columns = (
        np.random.default_rng(0)
        .integers(0, max_values + 1, (12, 3000))
        .astype(np.uint8)
    )
    fields = BitFields.of(columns)
    np.testing.assert_array_equal(fields.columns(), columns)
    assert len(fields.packed) == 6


def test_training_pass_serializes_only_margins_and_packed_bits(spark, monkeypatch):
    rng, sizes = np.random.default_rng(0), []
    features = np.c_[rng.integers(0, 2, (10_000, 11)), rng.integers(0, 32, (10_000, 4))]

    def sum_leaves_spy(blocks, requests):
        sizes.append(blocks.rdd.map(lambda block: len(cloudpickle.dumps(block))).sum())
        return split_search.sum_leaves(blocks, requests)

    monkeypatch.setattr(boosting, "sum_leaves", sum_leaves_spy)
    fit(
        BoostedTrees(1, 1),
        TrainingSet.of(make_vector_df(spark, features, features[:, 0]), 2.5),
    )
    (size,) = sizes
    assert 8 + 4 < size / 10_000 < 14


def test_gc_freezes_modules_on_workers_but_not_on_driver(spark):
    class GcCheckingLearner(BoostedTrees):
        @staticmethod
        def derivatives(labels, margins):
            if any(obj is vars(np) for obj in gc.get_objects()):
                raise RuntimeError(
                    "the worker still walks through its modules after every task"
                )
            return BoostedTrees.derivatives(labels, margins)

    initial_freeze_count = gc.get_freeze_count()
    model = fit(
        GcCheckingLearner(2, 1),
        TrainingSet.of(make_vector_df(spark, [[0], [1]], [0, 1])),
    )
    assert model.rounds == 2 and gc.get_freeze_count() == initial_freeze_count
