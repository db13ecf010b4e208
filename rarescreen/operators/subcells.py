"""Split oversized neighbour-search cells using k-d trees that stay on the executors."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.functions.columns import quoted
from rarescreen.functions.draws import random_int_below, random_uniform
from rarescreen.functions.vectors import to_matrix
from rarescreen.layout import FEATURES, SEED
from rarescreen.operators.boxtree import KDTree
from rarescreen.runtime import materialize, create_small_table

_TREE = "_cell int, axis array<bigint>, cut array<double>, left array<bigint>"


class Subcells:
    """A table of k-d trees, one per oversized cell, whose leaves define the subcells.

    ``sampling_params`` maps each oversized cell to the fraction of rows sampled to build its tree
    and the number of sampled rows per subcell. A task applies a tree to about ``rows_per_task`` rows.
    """

    def __init__(
        self,
        base: DataFrame,
        sampling_params: Mapping[int, tuple[float, int]],
        width: int,
        rows_per_task: int,
        id_col: str,
    ):
        self._width = width
        self._task_rows = rows_per_task
        self._id = id_col
        sampling_plan = ((cell, *params) for cell, params in sampling_params.items())
        # Safe to broadcast: at most one row per leaf of the cell tree, whose size is validated.
        sampling_plan = create_small_table(
            base.sparkSession, sampling_plan, "_cell int, _share double, _per_part int"
        )
        self._cells = F.broadcast(sampling_plan.select("_cell"))

        def build_tree(sample: pa.Table) -> pa.Table:
            points = to_matrix(sample.sort_by(id_col)[FEATURES], width)
            tree, _ = KDTree.grow(points, sample["_per_part"][0].as_py())
            nodes = {"axis": [tree.axis], "cut": [tree.cut], "left": [tree.left]}
            return pa.table({"_cell": sample["_cell"][:1], **nodes})

        sample_df = base.select("_cell", id_col, FEATURES).join(
            F.broadcast(sampling_plan), "_cell"
        )
        sample_df = sample_df.filter(
            random_uniform(SEED, "parts", id_col) < F.col("_share")
        )
        self._trees = materialize(
            sample_df.groupBy("_cell").applyInArrow(build_tree, _TREE)
        )

    def assign(self, df: DataFrame, slack: float = 0.0) -> DataFrame:
        """Add ``_part``, each row's subcell within its ``_cell``, or 0 if the cell is not split.

        Rows with a ``_radius`` are instead emitted once per subcell within that radius.
        """
        width, input_cols = self._width, df.columns

        def assign_subcells(batch: pa.Table, nodes: pa.Table) -> pa.Table:
            tree = KDTree(
                *(nodes[name][0].as_py() for name in ("axis", "cut", "left")), width
            )
            points = to_matrix(batch[FEATURES], width)
            if "_radius" not in input_cols or not len(points):
                return batch.select(input_cols).append_column(
                    "_part", pa.array(tree.locate(points))
                )
            tree.open_boxes()
            with np.errstate(over="ignore", invalid="ignore"):
                matches = dict(
                    tree.reach(
                        points, batch["_radius"].fill_null(np.inf).to_numpy(), slack
                    )
                )
            subcell_ids = np.repeat(
                np.array([*matches], np.int32),
                [len(indices) for indices in matches.values()],
            )
            matched_rows = batch.select(input_cols).take(
                np.concatenate([*matches.values()])
            )
            return matched_rows.append_column("_part", pa.array(subcell_ids))

        unsplit_df = df.join(self._cells, "_cell", "anti")
        unsplit_df = unsplit_df.select(
            *map(quoted, input_cols), F.lit(0).alias("_part")
        )
        oversized_df = df.join(self._cells, "_cell", "semi")
        salt_counts = F.ceil(F.count("*") / self._task_rows).alias("_lanes")
        salt_counts = materialize(oversized_df.groupBy("_cell").agg(salt_counts))
        salted_df = oversized_df.join(F.broadcast(salt_counts), "_cell").withColumn(
            "_lane", random_int_below(F.col("_lanes"), SEED, "lane", self._id)
        )
        trees_df = self._trees.join(F.broadcast(salt_counts), "_cell").withColumn(
            "_lane", F.explode(F.expr("sequence(0, _lanes - 1)"))
        )
        assigned_df = (
            salted_df.groupBy("_cell", "_lane")
            .cogroup(trees_df.toDF(*trees_df.columns).groupBy("_cell", "_lane"))
            .applyInArrow(assign_subcells, unsplit_df.schema.toNullable())
        )
        return materialize(unsplit_df.unionByName(assigned_df))
