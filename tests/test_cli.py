import argparse
import inspect

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import DecisionTreeClassifier

from rarescreen.cli import build_parser, main
from rarescreen.errors import EncoderMismatchError
from rarescreen.queries import (
    evaluation_sql,
    preparation_sql,
    rebalancing_sql,
    streams_sql,
)
from rarescreen.queries.tables import restore_csv_folder
from rarescreen.sources.versions import read_current
from tests.support import assert_same_rows, read, run_sql, load_valid_vectors


def get_subcommands():
    (action,) = (
        a for a in build_parser()._actions if isinstance(a, argparse._SubParsersAction)
    )
    return action.choices


@pytest.mark.parametrize("name", get_subcommands())
def test_command_options_match_job_signature(name):
    parser = get_subcommands()[name]
    input_args = ["rows"] if parser.get_default("read") else ["spark", "path"]
    options = [
        a for a in parser._actions if a.dest not in ("help", "conf", "input_path")
    ]
    signature = inspect.signature(parser.get_default("job"))
    signature.bind(*input_args, **{action.dest: None for action in options})
    signature.bind(
        *input_args, **{action.dest: None for action in options if action.required}
    )
    assert name in parser.format_help() and name in build_parser().format_help()


def test_features_command_uses_specified_scaler(spark, small_tables, tmp_path):
    input_arg = f"--input={small_tables}/applications.parquet"
    output_args = [f"--output={tmp_path}/vectors", f"--encoder={tmp_path}/encoders"]
    main(
        [
            "features",
            input_arg,
            *output_args,
            "--scaler=Standard",
            "--conf=spark.sql.shuffle.partitions=8",
        ]
    )
    expected = run_sql(preparation_sql.STANDARD_VECTORS, small_tables)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/vectors"), expected)
    with pytest.raises(ValueError, match="unknown scaler"):
        main(["features", input_arg, *output_args, "--scaler=robust"])


def test_evaluate_command_writes_threshold_report(spark, small_tables, tmp_path):
    main(
        [
            "evaluate",
            f"--input={small_tables}/model_scores.parquet",
            f"--output={tmp_path}",
        ]
    )
    expected = run_sql(evaluation_sql.THRESHOLD_REPORT, small_tables)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/thresholds"), expected)


def test_does_not_overwrite_existing_output_directory(spark, small_tables, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        main(
            [
                "widen",
                f"--input={small_tables}/applications.parquet",
                f"--output={tmp_path}",
            ]
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_stream_command_exits_after_processing_available_data(
    spark, small_tables, tmp_path
):
    sink_args = [f"--output={tmp_path}/table", f"--checkpoint={tmp_path}/checkpoint"]
    main(["stream-confusion", f"--input={small_tables}/model_scores*", *sink_args])
    expected = run_sql(streams_sql.DAILY_CONFUSION, small_tables)
    assert_same_rows(read_current(spark, f"{tmp_path}/table"), expected)


@pytest.fixture
def written(spark, small_tables, tmp_path):
    """Return a helper that runs a CLI command on a test table and reads its output."""

    def run_command(command, table_name, *options):
        output_path = tmp_path / f"{command}-{table_name}"
        main(
            [
                command,
                f"--input={small_tables}/{table_name}.parquet",
                f"--output={output_path}",
                *options,
            ]
        )
        return pd.read_parquet(output_path).sort_values(
            "transaction_id", ignore_index=True
        )

    return run_command


def test_widen_command_adds_dummies_and_drops_constant_columns(
    spark, written, small_tables
):
    wide_pdf = written("widen", "applications")
    input_pdf = read(small_tables, "applications").sort_values(
        "transaction_id", ignore_index=True
    )
    dummies = pd.get_dummies(
        input_pdf.loc[:, "payment_type":"device_os"], dtype="int32"
    )
    assert wide_pdf.columns.str.lower().is_unique
    wide_pdf.columns = wide_pdf.columns.str.replace(r"__\d+$", "", regex=True)
    pd.testing.assert_frame_equal(wide_pdf.iloc[:, -dummies.shape[1] :], dummies)
    assert (
        "device_fraud_count" not in wide_pdf
        and wide_pdf.scaled__yearly_income.max() == 1
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_saved_imputer_fills_missing_values_in_new_applications(
    written, small_tables, tmp_path
):
    imputer_arg = f"--imputer={tmp_path}/imputer"
    for table_name, options in (
        ("applications", []),
        ("incoming_applications", ["--reuse"]),
    ):
        imputed = written("impute", table_name, imputer_arg, *options).yearly_income
        input_pdf = read(small_tables, table_name).sort_values(
            "transaction_id", ignore_index=True
        )
        assert (
            imputed.notna().all()
            and (imputed == input_pdf.yearly_income.fillna(imputed)).all()
        )


def test_split_and_rebalancing_commands_write_expected_rows(written, small_tables):
    split_counts = written(
        "split", "applications", "--test-share=0.5"
    ).split.value_counts()
    assert split_counts["test"] - split_counts["train"] in (0, 1)
    balanced_pdf = written(
        "rebalance", "feature_vectors", "--sampler=undersample", "--ratio=0.5"
    )
    assert len(balanced_pdf) == 3 * balanced_pdf.fraud_bool.sum()

    near_miss_ids = run_sql(rebalancing_sql.NEAR_MISS_ROWS, small_tables)[
        "transaction_id"
    ].to_pylist()
    assert list(written("thin", "feature_vectors").transaction_id) == sorted(
        near_miss_ids
    )
    tomek_links = run_sql(rebalancing_sql.TOMEK_LINKS, small_tables).to_pandas()
    unlinked_ids = set(load_valid_vectors(small_tables)[0]) - {
        *tomek_links.fraud_id,
        *tomek_links.other_id,
    }
    assert list(written("drop-links", "feature_vectors").transaction_id) == sorted(
        unlinked_ids
    )


def test_saved_baseline_scores_incoming_applications(written, small_tables, tmp_path):
    input_arg = f"--input={small_tables}/applications.parquet"
    model_arg = f"--model={tmp_path}/model"
    main(
        [
            "baseline",
            input_arg,
            model_arg,
            "--family=decision_tree",
            "--weighted",
            "--select",
        ]
    )
    scored_pdf = written("score", "incoming_applications", model_arg)
    assert len(scored_pdf) == len(read(small_tables, "incoming_applications"))
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.score.nunique() > 1


def test_exclude_option_keeps_id_columns_out_of_features(
    written, small_tables, tmp_path
):
    options = [f"--encoder={tmp_path}/encoders", "--exclude=velocity_6h"]
    vectors_pdf = written("features", "applications", *options)
    full_vectors = run_sql(preparation_sql.MIN_MAX_VECTORS, small_tables)["features"]
    assert len(vectors_pdf.features[0]) == len(full_vectors[0]) - 1


def test_workflow_model_supports_batch_and_streaming_scoring(
    spark, written, small_tables, tmp_path, few_trees
):
    work_dir = tmp_path / "work"
    artifact_args = [f"--model={tmp_path}/work/model"]
    main(
        [
            "workflow",
            f"--input={restore_csv_folder(spark, small_tables)}",
            f"--work={work_dir}",
        ]
    )
    vectors_df = spark.read.parquet(f"{work_dir}/vectors").where("fraud_bool in (0, 1)")
    assert (
        DecisionTreeClassifier(labelCol="fraud_bool", maxDepth=1)
        .fit(vectors_df)
        .numFeatures
        > 29
    )

    artifact_args.append(f"--encoder={work_dir}/encoders")
    batch_pdf = written(
        "score", "incoming_applications", *artifact_args
    ).drop_duplicates("transaction_id")
    sink_args = [f"--output={tmp_path}/table", f"--checkpoint={tmp_path}/checkpoint"]
    main(
        [
            "stream-score",
            f"--input={small_tables}/incoming_applications*",
            *artifact_args,
            *sink_args,
        ]
    )
    stream_pdf = pd.read_parquet(tmp_path / "table").sort_values("transaction_id")
    assert (
        list(stream_pdf.score) == list(batch_pdf.score)
        and batch_pdf.score.nunique() > 1
    )

    refit_args = [
        f"--input={work_dir}/applications",
        f"--output={tmp_path}/vectors",
        "--scaler=standard",
    ]
    main(["features", *refit_args, artifact_args[1]])
    with pytest.raises(EncoderMismatchError):
        written("score", "applications", *artifact_args)
