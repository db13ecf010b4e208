"""Tests that streaming queries match batch results after restarting with a missing last commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rarescreen.models.learners import BoostedTrees
from rarescreen.operators.encoding import FeatureEncoder
from rarescreen.plans.features import build_vector_table
from rarescreen.plans.holdout import train_model
from rarescreen.sources.model_store import save_model
from rarescreen.sources.versions import read_current
from rarescreen.streaming import intake, monitoring
from rarescreen.streaming.plumbing import read_feed, read_score_log
from tests.support import assert_same_rows


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a query after each of two input batches, simulating a crash before the first commit."""

    def run_with_restart(start_query, batch_writers):
        input_dir, output_dir, checkpoint_dir = (
            tmp_path / name for name in ("inbox", "out", "checkpoint")
        )
        input_dir.mkdir()
        for write_batch in batch_writers:
            for commit_file in checkpoint_dir.glob("commits/*"):
                commit_file.unlink()
            write_batch(input_dir)
            start_query(
                str(input_dir), str(output_dir), str(checkpoint_dir)
            ).awaitTermination()
        return read_current(spark, str(output_dir))

    return run_with_restart


def split_into_batches(path, *slices):
    """Return a Parquet writer for each slice of a table. Rows are not ordered by event time."""
    table = pq.read_table(path)
    return [
        lambda input_dir, idx=idx, row_slice=row_slice: pq.write_table(
            table[row_slice], input_dir / f"{idx}.parquet"
        )
        for idx, row_slice in enumerate(slices)
    ]


@pytest.fixture
def feed(spark, awkward_tables):
    """Return the deduplicated applications and writers for two overlapping input batches."""
    path = f"{awkward_tables}/incoming_applications.parquet"
    deduplicated_df = spark.read.parquet(path).dropDuplicates(["transaction_id"])
    return deduplicated_df, split_into_batches(path, slice(150), slice(80, None))


def test_csv_rows_are_ingested_exactly_once_with_source_filename(spark, interrupted):
    # Synthetic data: a duplicate line, a blank line, an unclosed quote and a non-numeric ID.
    files = {
        "week 1+2.csv": 'id,note\n1,a\n1,a\n\n2,"b\n3,c\n',
        "late.csv": "id,note\nn/a,d\n",
    }
    result_df = interrupted(
        lambda *paths: intake.ingest_csv(spark, *paths, schema="id int, note string"),
        [
            lambda input_dir, name=name: (input_dir / name).write_text(files[name])
            for name in files
        ],
    )
    first_batch = [
        (row_id, note, "week 1+2.csv") for row_id, note in zip([1, 1, 2, 3], "aabc")
    ]
    assert result_df.orderBy(F.asc_nulls_last("id")).collect() == [
        *first_batch,
        (None, "d", "late.csv"),
    ]


def test_applications_are_encoded_exactly_once(
    spark, applications, feed, interrupted, tmp_path
):
    deduplicated_df, batch_writers = feed
    encoder = FeatureEncoder().fit(applications)
    path = str(tmp_path / "encoders")
    save_model(encoder, path)
    result_df = interrupted(
        lambda input_dir, *sink: intake.encode_feed(
            read_feed(spark, input_dir), path, *sink
        ),
        batch_writers,
    )
    assert_same_rows(result_df, build_vector_table(deduplicated_df, encoder))


def test_streaming_scores_match_batch_scores(
    spark, applications, feed, interrupted, tmp_path
):
    deduplicated_df, batch_writers = feed
    model = train_model(applications, BoostedTrees(3)).model
    path = str(tmp_path / "model")
    save_model(model, path)
    result_df = interrupted(
        lambda input_dir, *sink: intake.score_feed(
            read_feed(spark, input_dir), path, *sink
        ),
        batch_writers,
    )
    output_columns = ["transaction_id", "submitted_at", "score", "predicted"]
    assert_same_rows(result_df, model.transform(deduplicated_df).select(output_columns))


def test_late_applications_update_daily_profile_exactly_once(spark, feed, interrupted):
    deduplicated_df, batch_writers = feed
    result_df = interrupted(
        lambda input_dir, *sink: monitoring.track_profile(
            read_feed(spark, input_dir), *sink
        ),
        batch_writers,
    )
    assert_same_rows(result_df, monitoring.daily_profile(deduplicated_df))


def test_late_scores_update_daily_confusion_matrix(spark, awkward_tables, interrupted):
    path = f"{awkward_tables}/model_scores.parquet"
    result_df = interrupted(
        lambda input_dir, *sink: monitoring.track_confusion(
            read_score_log(spark, input_dir), *sink
        ),
        split_into_batches(path, slice(500), slice(500, None)),
    )
    assert_same_rows(result_df, monitoring.daily_confusion(spark.read.parquet(path)))


def test_csv_stream_nulls_invalid_literals_and_rejects_mismatched_headers(
    spark, tmp_path
):
    paths = [str(tmp_path / name) for name in ("inbox", "out", "checkpoint")]
    (tmp_path / "inbox").mkdir()
    # Synthetic data: values only a lenient parser accepts, then a file with a mismatched header.
    (tmp_path / "inbox" / "1.csv").write_text("at,size\n12:30,30d\n,0x1p3\n")
    intake.ingest_csv(
        spark, *paths, schema="at timestamp, size double"
    ).awaitTermination()
    (tmp_path / "inbox" / "2.csv").write_text("size,age\n1,2\n")
    with pytest.raises(StreamingQueryException, match="2.csv"):
        intake.ingest_csv(
            spark, *paths, schema="at timestamp, size double"
        ).awaitTermination()
    assert spark.read.parquet(paths[1]).collect() == [(None, None, "1.csv")] * 2


def test_stream_prunes_unused_columns(spark, small_tables, tmp_path, capsys):
    stream_df = read_feed(spark, f"{small_tables}/incoming_applications*")
    query = monitoring.track_profile(
        stream_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    query.explain()
    (scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    )
    assert (
        "customer_age" in scan
        and "account_id" not in scan
        and "payment_type" not in scan
    )
