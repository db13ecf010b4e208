import math

import numpy as np
import pytest

from rarescreen.errors import ModelStoreError
from rarescreen.models.scoring import ArrayToVector
from rarescreen.operators import encoding
from rarescreen.operators.encoding import FeatureEncoder
from rarescreen.operators.selection import drop_constant_features
from rarescreen.plans.features import build_features, encode_with_saved_encoder
from rarescreen.runtime import create_small_table
from tests.support import assert_same_rows

SCHEMA = "transaction_id bigint, kind string, fraud_bool int, size double, flat int, empty float"


@pytest.fixture
def rows(spark):
    data = [
        (1, "b", 0, 1.0, 7, None),
        (2, "b", 1, 5.0, 7, None),
        (3, "B", None, math.nan, None, None),
        (4, None, 0, 3.0, 7, math.inf),
    ]
    return create_small_table(spark, data, SCHEMA)


def collect_vectors(df):
    return np.array(
        [list(row.features) for row in df.orderBy("transaction_id").collect()]
    )


@pytest.fixture(
    params=[encoding.FEW_CATEGORIES, 0], ids=["few categories", "many categories"]
)
def either_form(request, monkeypatch):
    monkeypatch.setattr(encoding, "FEW_CATEGORIES", request.param)


def test_transform_applies_fitted_layout_and_scaling_to_new_rows(
    spark, rows, either_form
):
    encoder = FeatureEncoder().fit(rows)
    assert encoder.slot_names == ["kind_b", "kind_B", "size", "flat", "empty"]
    new_df = create_small_table(spark, [(5, "c", None, 9.0, 8, 1.0)], SCHEMA).drop(
        "fraud_bool"
    )
    for encoded_df in (
        encoder.transform(new_df),
        ArrayToVector().transform(encoder.transform(new_df)),
    ):
        np.testing.assert_array_equal(
            collect_vectors(encoded_df), [[0, 0, 2, 0.5, np.nan]]
        )


def test_imputes_mean_and_scales_only_selected_columns(rows, either_form):
    encoder = FeatureEncoder(
        "Standard", fill_gaps=True, scale_only=["size", "empty"]
    ).fit(rows)
    np.testing.assert_array_equal(
        collect_vectors(encoder.transform(rows)),
        [[1, 0, -1, 7, 0], [1, 0, 1, 7, 0], [0, 1, 0, 7, 0], [0, 0, 0, 7, 0]],
    )


def test_restricted_encoder_outputs_only_selected_features(rows):
    encoder = FeatureEncoder(scaler=None).fit(rows).restricted_to({"kind_B"})
    np.testing.assert_array_equal(
        collect_vectors(encoder.transform(rows)), [[0], [0], [1], [0]]
    )


def test_rejects_invalid_arguments(rows):
    with pytest.raises(ValueError, match="unknown scaler 'robust'"):
        FeatureEncoder("robust")
    with pytest.raises(ValueError, match="no string or numeric column"):
        FeatureEncoder().fit(rows.select("transaction_id", "fraud_bool"))
    with pytest.raises(ValueError, match="exclude columns such as 'kind'"):
        FeatureEncoder(most_categories=1).fit(rows)


def test_dummy_encoding_is_case_sensitive(rows):
    wide_df = encoding.with_dummies(rows, encoding.dummy_categories(rows, ["kind"]))
    assert wide_df.columns == [name for name in rows.columns if name != "kind"] + [
        "kind_B",
        "kind_b",
    ]
    assert [tuple(row)[-2:] for row in wide_df.collect()] == [
        (0, 1),
        (0, 1),
        (1, 0),
        (0, 0),
    ]


def test_constant_features_are_dropped(rows):
    reduced_df = drop_constant_features(rows.selectExpr("*", "'always' as same"))
    assert reduced_df.columns == [
        "transaction_id",
        "fraud_bool",
        "size",
        "kind_B",
        "kind_b",
    ]
    assert reduced_df.count() == 4


def test_feature_job_can_be_rerun_and_saved_encoder_reloaded(spark, rows, tmp_path):
    input_path, output_path, encoder_path = (
        str(tmp_path / name) for name in ("in", "out", "encoders")
    )
    rows.write.parquet(input_path)
    with pytest.raises(ModelStoreError, match="missing or unreadable"):
        encode_with_saved_encoder(rows, encoder_path)
    build_features(spark, input_path, output_path, encoder_path)
    exclude = ["transaction_id", "flat"]
    features_df = build_features(
        spark, input_path, output_path, encoder_path, exclude, scaler="STANDARD"
    )
    assert exclude == ["transaction_id", "flat"] and collect_vectors(
        features_df
    ).shape == (4, 4)
    assert_same_rows(encode_with_saved_encoder(rows, encoder_path), features_df)
