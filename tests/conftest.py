import os
from dataclasses import replace

import pytest

from rarescreen.models import boosting, fitting
from rarescreen.models.learners import Forest
from rarescreen.runtime import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rarescreen-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered_spark(spark):
    """Configure Spark to treat small tables as large, with many splits, partitions and shuffles."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def few_trees(monkeypatch):
    """Train each model with 1/25 of its trees, for tests that do not check model quality."""
    original_estimator = Forest.estimator

    def reduce_trees(learner):
        return replace(learner, n_estimators=max(learner.n_estimators // 25, 1))

    def boost(jobs):
        return boosting.boost(
            [job._replace(learner=reduce_trees(job.learner)) for job in jobs]
        )

    monkeypatch.setattr(fitting, "boost", boost)
    monkeypatch.setattr(
        Forest, "estimator", lambda forest: original_estimator(reduce_trees(forest))
    )


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_tables, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def applications(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/applications.parquet")
