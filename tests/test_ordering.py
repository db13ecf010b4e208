import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rarescreen.operators import ordering
from rarescreen.operators.ordering import (
    RANGE_POSITION_COL,
    RANGE_ID_COL,
    partition_by_range,
    with_running_totals,
    with_rank,
)
from rarescreen.runtime import create_small_table
from tests.support import assert_same_rows


@pytest.fixture
def rows(scattered_spark):
    """Return skewed data: one group with half the rows, a null-key group and many small groups."""
    return scattered_spark.range(3000).selectExpr(
        "case when id % 2 = 0 then 0 when id % 5 = 0 then null else id % 41 end as team",
        "xxhash64(id) as key",
        "id % 7 as amount",
    )


def test_running_totals_match_window_functions(rows):
    partitioned_df = partition_by_range(rows, ["team", F.desc("key")])
    assert partitioned_df.filter("team = 0").select(RANGE_ID_COL).distinct().count() > 2
    window = Window.partitionBy("team").orderBy(F.desc("key"))
    expected_df = rows.withColumns(
        {
            "amount_so_far": F.sum("amount").over(window),
            "amount_total": F.sum("amount").over(Window.partitionBy("team")),
            "amount_next": F.lead("amount").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(partitioned_df, ["team"], ["amount"]).drop(
            RANGE_ID_COL, RANGE_POSITION_COL
        ),
        expected_df,
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_ranks_match_window_row_number(rows, groups):
    window = Window.partitionBy(*groups).orderBy("amount", "key")
    expected_df = rows.withColumn("rank_no", F.row_number().over(window))
    assert_same_rows(with_rank(rows, ["amount", "key"], groups), expected_df)
    assert with_rank(rows.limit(0), ["key"], groups).count() == 0


def test_range_partition_count_scales_with_row_count(rows, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    partition_sizes = dict(
        partition_by_range(rows, ["team", "key"])
        .groupBy(RANGE_ID_COL)
        .count()
        .collect()
    )
    assert len(partition_sizes) == 30 and max(partition_sizes.values()) < 150
    window = Window.partitionBy("team").orderBy("key")
    expected_df = rows.withColumn("rank_no", F.row_number().over(window))
    assert_same_rows(with_rank(rows, ["key"], ["team"]), expected_df)
