"""Sessions, shared scratch space, size-checked broadcasts and concurrent jobs."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 << 20
MAX_CONCURRENT_JOBS = 8
METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# Recommended Spark configuration. None of these settings affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which wide projections can exceed.
    METHOD_LIMIT_KEY: "8000",
    # Avoid the extra calls that every column expression makes to capture its call site.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because streaming deduplication state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    name: str = "rarescreen", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``, applying ``settings`` as overrides."""
    config = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def with_method_limit(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a job on wide rows to set ``METHOD_LIMIT_KEY``, however the session was configured."""

    @wraps(job)
    def wrapper(applications: DataFrame, *args, **kwargs) -> Result:
        spark = applications.sparkSession
        with session_setting(
            spark, METHOD_LIMIT_KEY, SESSION_SETTINGS[METHOD_LIMIT_KEY]
        ):
            return job(applications, *args, **kwargs)

    return wrapper


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder, visible to every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="rarescreen-")
    if current_dir is None or urlparse(root).path not in current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root for temporary output."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_partitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, keeping partitioning and ordering to avoid another shuffle or sort.

    Checkpointing an adaptive plan loses both. The checkpoint therefore runs in a separate session,
    where adaptive query execution (AQE) can be disabled without affecting concurrent jobs.
    """
    spark = frame.sparkSession
    get_checkpoint_root(spark)
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    # PySpark binds RDD.toDF to the latest session object; rebind it to the default session.
    SparkSession(spark.sparkContext)
    # Rename the columns, or the partitioning would be lost when joining back to the source.
    renamed_df = _rebind_to_session(non_aqe_session, frame).toDF(
        *(f"stored_{name}" for name in frame.columns)
    )
    return _rebind_to_session(spark, renamed_df.checkpoint()).toDF(*frame.columns)


def _rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    view_name = f"rows_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


@cache
def expect_short_tasks() -> None:
    """Exclude a Python worker's existing objects from garbage collection, once per worker.

    Spark workers run GC after every task, and traversing all imported modules takes longer than
    a short task itself. This is a no-op outside a task.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def broadcast_if_small(frame: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if the size is within ``BROADCAST_BYTES``, else a sort-merge join."""
    return (
        F.broadcast(frame) if size_in_bytes <= BROADCAST_BYTES else frame.hint("merge")
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that short stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, jobs: dict[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently and return their results keyed by job name."""
    return dict(zip(jobs, map_concurrently(spark, lambda job: job(), jobs.values())))
