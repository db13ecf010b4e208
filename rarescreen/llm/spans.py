"""Merge byte ranges and remove them from their documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import DOC_KEY, nest_rows, stored, text_or_empty

SPAN_SCHEMA = "doc bigint, version bigint, span bigint"


def pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each half-open range into a single integer that sorts by start offset."""
    return starts.astype(np.int64) << 32 | ends


def merge_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent packed spans into runs and return their starts and ends."""
    sorted_spans = np.sort(spans)
    starts = sorted_spans >> 32
    ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def merge_spans_by_document(spans: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge each document's ``SPAN_SCHEMA`` rows into ``runs`` with total length ``covered``.

    Runs shorter than ``min_length`` are dropped. The data collected per document is bounded by the
    document's length.
    """

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merge_span_lists(span_lists: pa.Array) -> pa.Array:
        runs = [
            np.stack(merge_spans(packed.values.to_numpy())) for packed in span_lists
        ]
        runs = [run[:, run[1] - run[0] >= min_length] for run in runs]
        offsets = np.cumsum([0] + [run.shape[1] for run in runs], dtype=np.int32)
        flat_runs = pa.StructArray.from_arrays(list(np.hstack(runs)), ["start", "end"])
        return pa.ListArray.from_arrays(offsets, flat_runs)

    covered = F.expr("aggregate(runs, 0L, (total, run) -> total + run.end - run.start)")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(F.collect_set("span").alias("spans"))
    return spans_by_doc.select(
        *DOC_KEY, merge_span_lists("spans").alias("runs")
    ).withColumn("covered", covered)


def remove_runs(
    docs: DataFrame, runs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return each row as a struct, with its ``runs``, their length ``covered`` and the bytes ``kept``.

    If ids are unique, ``runs`` may omit the ``version`` column.
    """

    @F.arrow_udf("binary")
    def remove_ranges(texts: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, boundaries in zip(texts, boundary_lists):
            data, offsets = text.as_py(), [
                0,
                *boundaries.values.to_numpy().tolist(),
                None,
            ]
            cleaned_texts.append(
                b"".join(data[a:b] for a, b in zip(offsets[0::2], offsets[1::2]))
            )
        return pa.array(cleaned_texts, pa.binary())

    runs = stored(runs, "runs").filter("covered > 0")
    join_keys = [name for name in DOC_KEY if name in runs.columns]
    joined = nest_rows(docs, id_col, text_col).join(runs, join_keys, "left")
    joined = joined.withColumns(
        {"runs": F.coalesce("runs", F.array()), "covered": F.zeroifnull("covered")}
    )
    text = text_or_empty(F.col("row")[text_col]).cast("binary")
    has_runs = F.col("covered") > 0
    # Most texts have nothing to remove, so keep them in the JVM instead of sending them to the UDF.
    cleaned_text = remove_ranges(
        F.when(has_runs, text).otherwise(F.lit(b"")),
        F.expr("flatten(transform(runs, run -> array(run.start, run.end)))"),
    )
    return joined.withColumn("kept", F.when(has_runs, cleaned_text).otherwise(text))
