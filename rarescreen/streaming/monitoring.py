"""Daily monitoring metrics for incoming applications and the models that score them.

Late rows are counted under their event date, however late they arrive. The aggregates have one row
per day and feature or model, so keeping all of them in state is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarescreen.operators.confusion import (
    class_metrics,
    confusion_counts,
    false_positive_rate,
)
from rarescreen.operators.reshape import melt_numeric, name_features
from rarescreen.operators.roles import infer_type_roles
from rarescreen.streaming.plumbing import deduplicate_applications, publish_totals

_MICROSECONDS_PER_DAY = 86_400_000_000


def daily_profile(applications: DataFrame) -> DataFrame:
    """Compute missing and negative counts, range and mean by numeric feature and submission day."""
    dated_df = applications.withColumn("submitted_day", _utc_day("submitted_at"))
    numeric_cols = infer_type_roles(applications).numbers
    # Key the state by feature name so it stays valid if a column is added to the feed.
    return (
        name_features(
            melt_numeric(dated_df, numeric_cols, ["submitted_day"]), numeric_cols
        )
        .groupBy("submitted_day", "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.count_if(F.col("value") < 0).alias("negative_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def daily_confusion(scores: DataFrame) -> DataFrame:
    """Compute confusion counts, recall and false-positive rate by model and scoring day."""
    group_cols = ["model_name", "scored_day"]
    counts = confusion_counts(
        scores.withColumn("scored_day", _utc_day("scored_at")), group_cols
    )
    rates = [
        class_metrics(1)["recall"].alias("recall"),
        false_positive_rate().alias("fpr"),
    ]
    return counts.select(*group_cols, "tp", "fp", "fn", "tn", *rates)


def track_profile(
    feed: DataFrame, output_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that deduplicates applications and publishes ``daily_profile``."""
    deduped_df = deduplicate_applications(
        feed, ["submitted_at", *infer_type_roles(feed).numbers]
    )
    return publish_totals(
        daily_profile(deduped_df), output_path, checkpoint_path, every
    )


def track_confusion(
    scores: DataFrame, output_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that publishes ``daily_confusion``."""
    return publish_totals(daily_confusion(scores), output_path, checkpoint_path, every)


def _utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = F.unix_micros(timestamp_col)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))
