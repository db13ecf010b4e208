import logging
from types import SimpleNamespace

import pytest

from rarescreen import runtime
from rarescreen.operators.lookup import join_lookup
from rarescreen.reporting import report_table


def fake_session(master, checkpoint_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    session = fake_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_falls_back_to_temp_dir_only_in_local_mode():
    local_session = fake_session("local[2]", None)
    assert runtime.get_checkpoint_root(local_session) == runtime.get_checkpoint_root(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(fake_session("yarn", None))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    counts = runtime.map_concurrently(
        spark, lambda size: spark.range(size).count(), range(12)
    )
    assert counts == list(range(12))
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_materialize_partitioned_avoids_shuffle_and_preserves_session_state(
    spark, capsys
):
    df = spark.range(90).selectExpr("int(id % 3) as part").repartitionById(3, "part")
    counts_df = runtime.materialize_partitioned(df).groupBy("part").count()
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "AdaptiveSparkPlan" in plan
    assert dict(counts_df.collect()) == {0: 30, 1: 30, 2: 30}
    assert counts_df.sparkSession is spark and not spark.catalog.listTables(
        "global_temp", "rows_*"
    )
    assert (
        counts_df.rdd.toDF().sparkSession.conf.get("spark.sql.adaptive.enabled")
        == "true"
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    df = runtime.create_small_table(spark, [["a"], [None], ["b"]], "name string")
    lookup_df = runtime.create_small_table(
        spark, [("a", 1), (None, 2)], "name string, value int"
    )
    joined_df = join_lookup(df, lookup_df, ["name"], "left")
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert dict(joined_df.collect()) == {"a": 1, None: 2, "b": None}


def test_report_table_does_not_truncate_rows_or_values(spark, caplog):
    with caplog.at_level(logging.INFO, "rarescreen"):
        report_table(
            "numbers", spark.range(500).selectExpr("repeat('x', 60) || id as name")
        )
    assert "numbers" in caplog.text and "x" * 60 + "499" in caplog.text
