"""Check physical plans for scan pushdown and shuffles, which small-table results cannot reveal."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rarescreen.queries import evaluation, preparation, sampling
from rarescreen.sources.tables import SPREAD_TASKS_KEY, read_spread
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(evaluation.confusion_matrix(spark, small_tables))
    assert "ReadSchema: struct<model_name:string,fraud_bool:int,score:double>" in plan
    assert "In(fraud_bool, [0,1])" in plan and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        sampling.stratified_sample,
        sampling.stratified_folds,
        sampling.random_undersample,
        preparation.saved_encoder_transform,
        preparation.minmax_scale_columns,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_shuffles_joins_or_python_udfs(spark, small_tables, plan_of, query):
    plan = plan_of(query(spark, small_tables))
    assert not [
        operator
        for operator in ("Exchange", "Join", "Python", "Arrow")
        if operator in plan
    ]


def test_table_is_repartitioned_only_when_configured(spark, tmp_path, plan_of):
    table = pa.table({"transaction_id": [7] * 4000, "value": range(4000)})
    pq.write_table(table, tmp_path / "table.parquet")
    assert "Exchange" not in plan_of(read_spread(spark, str(tmp_path)))
    configured_spark = spark.newSession()
    configured_spark.conf.set(SPREAD_TASKS_KEY, "5")
    df = read_spread(configured_spark, str(tmp_path))
    assert df.selectExpr("spark_partition_id()").distinct().count() == 5
    assert_same_rows(df, table)
