"""End-to-end tests of job output, logging and input validation, using small models."""

import logging

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rarescreen.errors import ModelStoreError, WrongModelKind
from rarescreen.models.learners import BoostedTrees
from rarescreen.models.scoring import Verdict
from rarescreen.operators import neighbours
from rarescreen.plans import workflow
from rarescreen.plans.boosting import train_from_vectors
from rarescreen.plans.conversion import convert_csv
from rarescreen.plans.holdout import train_and_test
from rarescreen.plans.wide_table import write_wide_table
from rarescreen.queries.tables import restore_csv_folder
from rarescreen.runtime import create_small_table
from rarescreen.sources.csv_files import find_malformed_lines
from rarescreen.sources.line_archive import restore_files
from rarescreen.sources.model_store import save_model
from tests.support import assert_same_rows, to_pandas, make_vector_df

SMALL_LEARNER = BoostedTrees(n_estimators=3, max_depth=2, learning_rate=0.3)


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, "rarescreen")
    return caplog


def test_conversion_supports_declared_inferred_and_text_schemas(spark, tmp_path):
    source = tmp_path / "in.csv"
    output = str(tmp_path / "out")
    # Synthetic input: text in a numeric field, and a truncated line.
    source.write_text("id,age,score\n1,30,0.5\n2,n/a,1\n3\n")
    declared_df = convert_csv(
        spark, str(source), output, schema="id long, age int, score double"
    )
    assert sorted(declared_df.collect()) == [
        (1, 30, 0.5),
        (2, None, 1.0),
        (3, None, None),
    ]
    inferred_df = convert_csv(spark, str(source), output, types="inferred")
    assert dict(inferred_df.dtypes) == {"id": "int", "age": "string", "score": "double"}
    text_df = convert_csv(spark, str(source), output, types="text")
    assert sorted(text_df.collect())[1] == ("2", "n/a", "1")


def test_conversion_parses_strictly_and_malformed_fields_are_reported(
    scattered_spark, tmp_path
):
    spark = scattered_spark
    schema = "at timestamp, size double"
    # Synthetic input: fields only a lenient parser accepts, then one timestamp in three formats.
    lines = ["12:30,30d", ",0x1p3"]
    lines += ["1970-01-02,1e1", "1970-01-02 01:00+01,", "1970-01-02T00:00:00,"]
    (tmp_path / "in.csv").write_text("\n".join(['"AT",size', *lines]))
    converted_df = convert_csv(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", schema=schema
    )
    expected = [(None, None)] * 2 + [(86_400, 10)] + [(86_400, None)] * 2
    assert converted_df.selectExpr("unix_seconds(at)", "size").collect() == expected
    malformed_df = find_malformed_lines(
        create_small_table(spark, zip(lines), "line_text string"), schema
    )
    assert malformed_df.collect() == [
        (lines[0], 2, ["at", "size"]),
        (lines[1], 2, ["size"]),
    ]


def test_conversion_rejects_mismatched_header_before_writing(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,age\n1,30\n")
    (tmp_path / "2.csv").write_text("age,id\n30,2\nid,age\n")
    with pytest.raises(ValueError, match="header of .*2.csv is not id,age"):
        convert_csv(spark, str(tmp_path), f"{tmp_path}/out", schema="id int, age int")
    assert not (tmp_path / "out").exists()


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    (tmp_path / "in.csv").write_text("fraud_bool\n" + "0\n" * 5000)
    convert_csv(
        spark,
        *(f"{tmp_path}/{name}" for name in ("in.csv", "out", "part")),
        types="text",
    )
    assert spark.read.parquet(f"{tmp_path}/part").count() == pytest.approx(
        500, rel=0.15
    )


def test_split_without_ids_is_independent_of_partitioning(applications):
    no_id_df = applications.drop("transaction_id")
    input_dfs = (no_id_df.union(no_id_df), no_id_df.union(no_id_df).repartition(5))
    first, second = (train_and_test(df, SMALL_LEARNER)[1].toArrow() for df in input_dfs)
    assert_same_rows(first, second)
    assert first.num_rows == 2 * no_id_df.where("fraud_bool in (0, 1)").count()


def test_wide_table_orders_columns_and_drops_source_features(spark, tmp_path):
    categories = ["a", "A", "a__2", "", None, "x, y.z"] * 2
    rows = [
        (n, None, [0, 1, np.inf][n % 3], category, "same", 5, n)
        for n, category in enumerate(categories)
    ]
    feature_schema = "few double, k string, s string, one int, many int"
    schema = f"transaction_id long, fraud_bool int, {feature_schema}"
    wide_table = write_wide_table(
        create_small_table(spark, rows, schema), str(tmp_path), replace=True
    )
    dummy_cols = ["k_", "k_A", "k_a__2", "k_a__2__2", "k_x, y.z"]
    assert wide_table.rows.columns == [
        "transaction_id",
        "fraud_bool",
        "scaled__many",
        "few",
        *dummy_cols,
    ]
    packed = sorted(wide_table.packed().collect())
    assert packed[4] == (4, None, [4 / 11, 1, 0, 0, 0, 0, 0], [])
    assert packed[11] == (11, None, [1, None, 0, 0, 0, 0, 1], ["k_x, y.z"])


def test_training_oversamples_separated_classes_and_logs_incomplete_rows(
    spark, tmp_path, reports
):
    labels = np.arange(210) < 10
    points = (np.arange(210) + 1000.0 * labels)[:, None]
    points[-3:] = np.nan
    paths = f"{tmp_path}/vectors", f"{tmp_path}/model"
    make_vector_df(spark, points, labels).write.parquet(paths[0])
    with pytest.raises(ValueError, match="ratio"):
        train_from_vectors(spark, *paths, ratio=-1)
    train_from_vectors(spark, *paths, fraction=1.0, learner=SMALL_LEARNER)
    assert "59 fraud and 197 other rows after" in reports.text
    assert "ignored 3 labelled rows" in reports.text


def test_conversion_validates_label_column_before_writing(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\n1\n")
    paths = (str(tmp_path / name) for name in ("in.csv", "out", "sample"))
    with pytest.raises(ValueError, match="label column 'fraud_bool'"):
        convert_csv(spark, *paths, types="text")
    assert [path.name for path in tmp_path.iterdir()] == ["in.csv"]


def test_conversion_is_deterministic_across_file_splits(spark, medium_tables, tmp_path):
    split_dir, output_dir, sample_dir = (
        str(tmp_path / name) for name in ("pieces", "out", "sample")
    )
    converted = convert_csv(
        spark, restore_csv_folder(spark, medium_tables), output_dir, sample_dir
    ).toArrow()
    sampled = spark.read.parquet(sample_dir).toArrow()
    assert sampled.num_rows == pytest.approx(0.1 * converted.num_rows, rel=0.2)
    restore_files(
        spark.read.parquet(f"{medium_tables}/application_csv.parquet"), split_dir, 200
    )
    assert_same_rows(convert_csv(spark, split_dir, output_dir, sample_dir), converted)
    assert_same_rows(spark.read.parquet(sample_dir), sampled)


def test_unsampled_rows_do_not_leak_into_training(
    spark, medium_tables, tmp_path, reports
):
    source_path = f"{medium_tables}/feature_vectors.parquet"
    relabelled_path = str(tmp_path / "changed")
    first = train_from_vectors(
        spark, source_path, str(tmp_path / "model"), learner=SMALL_LEARNER
    )
    for expected in ("ADASYN", "class report", "confusion matrix", "average_precision"):
        assert expected in reports.text
    assert {row.sampled for row in first.metrics.collect()} == {True, False}

    first.scored.select(
        "transaction_id",
        F.expr("if(sampled, fraud_bool, 1 - fraud_bool) as fraud_bool"),
        array_to_vector(F.col("features")).alias("features"),
    ).write.parquet(relabelled_path)
    second = train_from_vectors(
        spark, relabelled_path, str(tmp_path / "model"), learner=SMALL_LEARNER
    )
    assert_same_rows(
        *(run.scored.select("transaction_id", "score") for run in (first, second))
    )


def test_resume_requires_boosted_model_and_overwrites_it(
    spark, small_tables, tmp_path, reports
):
    source_path = f"{small_tables}/feature_vectors.parquet"
    model_path = str(tmp_path / "model")
    with pytest.raises(ModelStoreError, match="missing or unreadable"):
        train_from_vectors(spark, source_path, model_path, resume=True)
    save_model(Verdict(threshold=None), model_path)
    with pytest.raises(WrongModelKind, match="not a BoostedTreesModel"):
        train_from_vectors(spark, source_path, model_path, resume=True)

    train_from_vectors(
        spark, source_path, model_path, fraction=0.05, learner=SMALL_LEARNER
    )
    assert "training without oversampling" in reports.text
    resumed = train_from_vectors(
        spark,
        source_path,
        model_path,
        fraction=0.05,
        learner=SMALL_LEARNER,
        resume=True,
    )
    assert resumed.model.rounds == 6


def test_workflow_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch
):
    def raise_error(*args, **kwargs):
        raise OSError("stopped")

    pipeline = workflow.Workflow(
        spark, restore_csv_folder(spark, small_tables), str(tmp_path), SMALL_LEARNER
    )
    with pytest.raises(RuntimeError, match="needs stage 'convert'"):
        pipeline.run_stage("train")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(workflow, "train_from_vectors", raise_error)
        pipeline.run()
    assert pipeline.finished_stages() == 2

    with monkeypatch.context() as patch:
        patch.setattr(workflow, "convert_csv", raise_error)
        patch.setattr(workflow, "build_features", raise_error)
        scores_df = pipeline.run(resume=True)
    key_cols = ["transaction_id", "fraud_bool"]
    labelled_df = spark.read.parquet(f"{tmp_path}/applications").where(
        "fraud_bool in (0, 1)"
    )
    assert_same_rows(
        scores_df.where("score between 0 and 1").select(key_cols),
        labelled_df.select(key_cols),
    )

    pipeline.run_stage("convert")
    assert pipeline.finished_stages() == 1
