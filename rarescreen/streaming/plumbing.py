"""Sources, stateful deduplication and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rarescreen.functions.columns import quoted
from rarescreen.layout import FEED_SCHEMA, ID, SCORE_LOG_SCHEMA
from rarescreen.sources.versions import publish_version

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read incoming applications from Parquet files as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_score_log(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read logged scores from Parquet files as a stream."""
    reader = spark.readStream.schema(SCORE_LOG_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def deduplicate_applications(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate applications by ID and return the ID and ``columns``.

    No watermark is set, because it would drop an application whose first delivery is late. State
    therefore grows with every application, but stores only the ID. Spark's streaming deduplication
    has no map-side step, so each Arrow batch is deduplicated before the shuffle; otherwise all rows
    for a hot key would be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[ID]), value_set=batch[ID]))

    # Select columns first, because Spark cannot prune them through mapInArrow.
    feed = feed.select(ID, *map(quoted, columns))
    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([ID])


def append_to_table(
    df: DataFrame, output_path: str, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append to a Parquet table whose commit log hides files from uncommitted batches."""
    writer = df.writeStream.format("parquet").option("path", output_path)
    return _start_query(writer, checkpoint_path, trigger_interval)


def publish_totals(
    totals: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Publish running totals for ``versions.read_current``. Replaying a batch is idempotent."""

    def write_batch(batch: DataFrame, _: int) -> None:
        publish_version(
            batch.sparkSession, output_path, batch.hint("rebalance").write.parquet
        )

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start_query(writer, checkpoint_path, trigger_interval)


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
