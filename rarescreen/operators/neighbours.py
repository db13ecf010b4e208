"""Nearest neighbour search by Euclidean distance, implemented as a spatial join.

The base rows are partitioned into cells of bounded size. The first pass searches each query's own
cell to get a search radius. The second pass searches only the other cells whose bounding box lies
within that radius. No cell that could contain a nearer row is skipped, so the result is exact. The
cells are shuffled once and materialized; each search routes its queries to them.

With ``slack``, the search prunes boxes that could improve a distance by less than a factor of
``1 + slack`` (Arya et al. 1998). Returned distances then exceed the true ones by at most that
factor, and the cost per query barely grows with table size.

Skew is handled on both sides of the join: duplicate vectors are limited to those that can win a
tie-break, an oversized cell is split into subcells by its own tree, and the queries for a hot cell
are spread over several tasks. Only the cell tree, whose size is capped, is sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from rarescreen.functions.columns import quoted
from rarescreen.functions.draws import random_int_below, random_uniform
from rarescreen.functions.vectors import to_list_array, to_matrix
from rarescreen.layout import FEATURES, ID, SEED
from rarescreen.operators.boxtree import KDTree, NearestNeighbourSearch
from rarescreen.operators.subcells import Subcells
from rarescreen.runtime import (
    broadcast_if_small,
    materialize,
    materialize_partitioned,
    create_small_table,
    task_slots,
)

NEIGHBOURS = "neighbours"
# With this slack, about 99% of the returned neighbours are true nearest neighbours.
APPROXIMATE_SLACK = 0.5

# Sizes in vector elements: each side of the join per task, and the sample used to build the tree.
VALUES_PER_CELL = 2_000_000
_SAMPLE_VALUES = 4_000_000
_MOST_TREE_BYTES = 8 << 20
_SAMPLE_ROWS_PER_CELL = 64
_MIN_SAMPLE_ROWS_PER_CELL = 8
_MIN_QUERIES_PER_TASK = 2_000
# Replicate a cell for parallelism only if its queries amount to this fraction of a full cell.
_MIN_QUERY_FRACTION_PER_REPLICA = 0.1
_MAX_TASKS = 200_000
_VALUES_PER_REPLICA = 100_000
_PARTITION_KEYS = ["_cell", "_part"]


class NeighbourIndex:
    """A spatial index over base rows for ``k``-nearest neighbour search.

    Base and queries need a unique bigint id and equal-length ``features`` arrays of finite values.
    The base columns in ``payload_cols`` are returned with each neighbour, so callers can avoid a
    join on the neighbour id, which may be heavily skewed.
    """

    def __init__(
        self,
        base: DataFrame,
        k: int,
        payload_cols: Sequence[str] = (),
        id_col: str = ID,
        cell_values: int | None = None,
    ):
        self._k, self._id = k, id_col
        # Pack the columns into one struct: Spark's constraint propagation time doubles with each
        # renamed column that feeds the vector.
        payload = F.struct(id_col, *map(quoted, payload_cols)).alias("_carried")
        base = base.select(id_col, FEATURES, payload)
        num_rows, width = base.agg(F.count("*"), F.max(F.size(FEATURES))).first()
        self._width = width or 1
        self._cell_rows = max((cell_values or VALUES_PER_CELL) // self._width, 1)
        self._tree = self._subcells = self._shelves = None
        self._overfull, self._shelf_count = {}, 0
        self._base = self._in_parts(base.withColumn("_cell", F.lit(0)))
        if num_rows > self._cell_rows:
            self._cut_into_cells(base, num_rows)
            self._store_parts(num_rows)

    def search(self, queries: DataFrame, slack: float = 0.0) -> DataFrame:
        """Add ``neighbours`` to ``queries``: structs of ``distance``, id and the payload columns.

        Neighbours are ordered by distance, then by id. A row is never its own neighbour.
        """
        assigned_df = queries.withColumn("_cell", self._cell_of(F.col(FEATURES)))
        if self._tree is None:
            return self._meet(assigned_df, slack).drop("_further_cells")

        first_pass_df = materialize(
            self._meet(materialize(assigned_df), slack, self._tree)
        )
        probes_df = first_pass_df.select(
            self._id,
            FEATURES,
            F.get(NEIGHBOURS, self._k - 1)["distance"].alias("_radius"),
            F.explode("_further_cells").alias("_cell"),
        )
        second_pass_df = (
            self._meet(probes_df, slack, keep=[self._id])
            .where(F.size(NEIGHBOURS) > 0)
            .groupBy(self._id)
            .agg(F.flatten(F.collect_list(NEIGHBOURS)).alias("_elsewhere"))
        )
        # Deduplicate: in a split cell, both passes search the query's own subcell.
        nearest = F.slice(
            F.sort_array(F.concat(NEIGHBOURS, "_elsewhere")), 1, 2 * self._k
        )
        merged = F.slice(F.array_distinct(nearest), 1, self._k)
        return (
            first_pass_df.join(second_pass_df, self._id, "left")
            .withColumn(NEIGHBOURS, F.coalesce(merged, NEIGHBOURS))
            .select(*map(quoted, queries.columns), NEIGHBOURS)
        )

    def _cut_into_cells(self, base: DataFrame, num_rows: int) -> None:
        fraction, leaf_size = self._sample_of(num_rows)
        is_sampled = random_uniform(SEED, "cells", self._id) < fraction
        # Only duplicates of sampled vectors are pruned up front, which covers the large groups.
        # The sample size is bounded regardless of the row count.
        hashed_df = base.withColumn("_hash", F.xxhash64(FEATURES))
        sample_hashes_df = F.broadcast(
            materialize(hashed_df.where(is_sampled).select("_hash"))
        )
        pruned_df = materialize(
            self._contenders(hashed_df.join(sample_hashes_df, "_hash", "semi"))
        )
        base = (
            hashed_df.join(sample_hashes_df, "_hash", "anti")
            .union(pruned_df)
            .drop("_hash")
        )
        sample = (
            pruned_df.where(is_sampled)
            .select(self._id, FEATURES)
            .toArrow()
            .sort_by(self._id)
        )
        while self._tree is None or 2 * self._tree.low.nbytes > _MOST_TREE_BYTES:
            self._tree, _ = KDTree.grow(
                to_matrix(sample[FEATURES], self._width), leaf_size
            )
            leaf_size *= 2
        self._base = materialize(
            base.withColumn("_cell", self._cell_of(F.col(FEATURES)))
        )

        # Collects one row per dimension and leaf of the size-capped tree.
        bounds = (
            self._base.select("_cell", F.posexplode(FEATURES).alias("slot", "value"))
            .groupBy("_cell", "slot")
            .agg(F.min("value"), F.max("value"), F.count("*"))
            .toArrow()
        )
        cell, dim, low, high, size = (column.to_numpy() for column in bounds.columns)
        self._tree.low[cell, dim], self._tree.high[cell, dim] = low, high
        self._tree.close_boxes()
        if oversized_cells := np.unique(cell[size > 2 * self._cell_rows]).tolist():
            self._relieve(oversized_cells)

    def _contenders(self, df: DataFrame, *groups: str) -> DataFrame:
        """Keep the ``k + 1`` lowest ids per distinct vector, as no others can be a neighbour.

        If this needs a shuffle, Spark also applies the limit before it, so a large group of
        duplicates never ends up in one task.
        """
        window = Window.partitionBy(*groups, F.xxhash64(FEATURES), FEATURES).orderBy(
            self._id
        )
        ranked_df = df.withColumn("_copy", F.row_number().over(window))
        return ranked_df.where(F.col("_copy") <= self._k + 1).drop("_copy")

    def _relieve(self, oversized_cells: list[int]) -> None:
        """Prune duplicates in cells too large for one task, then split any still oversized."""
        is_oversized = F.col("_cell").isin(oversized_cells)
        pruned_df = materialize(self._contenders(self._base.where(is_oversized)))
        self._base = self._base.where(~is_oversized).union(pruned_df)
        sizes_df = pruned_df.groupBy("_cell").count()
        self._overfull = dict(
            sizes_df.where(F.col("count") > 2 * self._cell_rows).collect()
        )
        if sampling := {
            cell: self._sample_of(size) for cell, size in self._overfull.items()
        }:
            self._subcells = Subcells(
                pruned_df, sampling, self._width, self._cell_rows, self._id
            )

    def _store_parts(self, num_rows: int) -> None:
        """Materialize each base subcell as a partition (``_shelf``) that queries are routed to."""
        parts_df = self._in_parts(self._base)
        layout, self._shelf_count, _ = self._block_layout(parts_df, batch_rows=num_rows)
        self._shelves = layout.select(
            *_PARTITION_KEYS, F.col("_first").cast("int").alias("_shelf")
        )
        # Duplicates share a partition, so pruning them here needs no extra shuffle.
        self._base = materialize_partitioned(
            self._contenders(self._on_shelves(parts_df), "_shelf")
        )

    def _on_shelves(self, df: DataFrame) -> DataFrame:
        return _repartition_by_id(
            df.join(self._shelves, _PARTITION_KEYS), self._shelf_count, "_shelf"
        )

    def _sample_of(self, count: int) -> tuple[float, int]:
        """Return the sampling rate and leaf size for partitioning ``count`` rows into cells."""
        rate = min(
            _SAMPLE_ROWS_PER_CELL / self._cell_rows,
            _SAMPLE_VALUES / self._width / count,
            1,
        )
        return rate, max(round(rate * self._cell_rows), _MIN_SAMPLE_ROWS_PER_CELL)

    def _in_parts(self, df: DataFrame, slack: float = 0.0) -> DataFrame:
        if self._subcells is None:
            return df.withColumn("_part", F.lit(0))
        return self._subcells.assign(df, slack)

    def _cell_of(self, vector: Column) -> Column:
        tree, width = self._tree, self._width
        if tree is None:
            return F.lit(0)
        return F.arrow_udf(lambda v: pa.array(tree.locate(to_matrix(v, width))), "int")(
            vector
        )

    def _meet(
        self,
        queries: DataFrame,
        slack: float,
        cells: KDTree | None = None,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Search the cell given by each query's ``_cell``, returning a row per query and subcell.

        Passing ``cells`` marks the first pass. It searches only the query's own subcell, which is
        enough to get a radius, and lists the cells that remain to be searched.

        A subcell's first batch of queries is routed to its materialized partition. Base rows are
        replicated only for additional batches.
        """
        keep = keep or [name for name in queries.columns if name != "_cell"]
        queries = self._in_parts(queries, slack)
        layout, num_blocks, num_probed_parts = self._block_layout(queries)
        batch_id = random_int_below(F.col("_batches"), SEED, "batch", self._id)
        batched_df = queries.join(layout, _PARTITION_KEYS).withColumn(
            "_batch", batch_id
        )
        base_df = self._base.join(layout, _PARTITION_KEYS)
        replicas_df = base_df.withColumn(
            "_batch", F.explode(F.expr("sequence(0, _batches - 1)"))
        )

        def group_by_block(df: DataFrame) -> GroupedData:
            df = df.withColumn("_block", F.expr("int(_first + _batch)")).drop("_shelf")
            return _group_for_cogroup(
                _repartition_by_id(df, num_blocks, "_block"), "_block"
            )

        fields = [
            StructField("distance", DoubleType()),
            *self._base.schema["_carried"].dataType,
        ]
        schema = (
            StructType([queries.schema[name] for name in keep])
            .add(NEIGHBOURS, ArrayType(StructType(fields)))
            .add("_further_cells", ArrayType(IntegerType()))
            .toNullable()
        )
        search = partial(
            _search_block,
            self._k,
            self._width,
            self._id,
            slack,
            cells,
            to_arrow_schema(schema),
        )

        def run_search(
            query_groups: GroupedData, base_groups: GroupedData
        ) -> DataFrame:
            return query_groups.cogroup(base_groups).applyInArrow(
                lambda a, b: search(a, b), schema
            )

        if self._tree is None:
            return run_search(group_by_block(batched_df), group_by_block(replicas_df))
        first_batch_df = self._on_shelves(batched_df.where("_batch = 0"))
        result_df = run_search(
            _group_for_cogroup(first_batch_df, "_shelf"),
            _group_for_cogroup(base_df, "_shelf"),
        )
        if num_blocks == num_probed_parts:
            return result_df
        extra_batches = (
            group_by_block(df.where("_batch > 0")) for df in (batched_df, replicas_df)
        )
        return result_df.union(run_search(*extra_batches))

    def _block_layout(
        self, df: DataFrame, batch_rows: int = 0
    ) -> tuple[DataFrame, int, int]:
        """Return the block layout, the number of blocks and the number of non-empty subcells.

        The layout holds the first block id and the batch count of each non-empty subcell.
        """
        spark = df.sparkSession
        counts_df = df.groupBy(*_PARTITION_KEYS).count()
        cell_stats = sorted(
            counts_df.groupBy("_cell").agg(F.sum("count"), F.count("*")).collect()
        )
        rows_per_task = math.ceil(
            sum(count for _, count, _ in cell_stats) / task_slots(spark)
        )
        if self._tree is not None:
            rows_per_task = max(
                rows_per_task, int(_MIN_QUERY_FRACTION_PER_REPLICA * self._cell_rows)
            )
        batch_rows = batch_rows or min(
            max(rows_per_task, _MIN_QUERIES_PER_TASK), self._cell_rows
        )
        layout_rows, num_blocks = [], 0
        for cell, count, parts in cell_stats:
            batches = math.ceil(count / batch_rows) + parts - 1
            layout_rows.append((cell, 0, num_blocks, batches, cell in self._overfull))
            num_blocks += batches
        schema = "_cell int, _part int, _first int, _batches int, _is_split boolean"
        layout = create_small_table(spark, layout_rows, schema)
        if self._subcells:
            batches = F.ceil(F.col("count") / batch_rows)
            offset = (
                F.sum(batches).over(Window.partitionBy("_cell").orderBy("_part"))
                - batches
            )
            parts = counts_df.join(layout.drop("_part"), "_cell")
            block_cols = {"_batches": batches, "_first": F.col("_first") + offset}
            layout = materialize(parts.withColumns(block_cols).drop("count"))
        return (
            broadcast_if_small(layout, 48 * num_blocks),
            num_blocks,
            sum(parts for *_, parts in cell_stats),
        )


def explode_neighbours(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Return one row per query and ``neighbour``, with a 1-based ``rank_no``."""
    pairs_df = df.select(id_col, F.posexplode(NEIGHBOURS).alias("rank_no", "neighbour"))
    return pairs_df.withColumn("rank_no", F.col("rank_no") + 1)


def _repartition_by_id(
    df: DataFrame, num_partitions: int, partition_col: str
) -> DataFrame:
    return df.repartitionById(min(max(num_partitions, 1), _MAX_TASKS), partition_col)


def _group_for_cogroup(df: DataFrame, group_col: str) -> GroupedData:
    df = df.drop("_part", "_first", "_batches", "_batch")
    # Both sides share lineage; toDF assigns new attribute ids to avoid ambiguous columns.
    return df.toDF(*df.columns).groupBy(group_col)


def _search_block(
    k: int,
    width: int,
    id_col: str,
    slack: float,
    cells: KDTree | None,
    schema: pa.Schema,
    queries: pa.Table,
    base: pa.Table,
) -> pa.Table:
    """Search one subcell for a query batch and, given ``cells``, list the cells left to search."""
    base_ids = base[id_col].to_numpy()
    by_id = np.argsort(base_ids, kind="stable")
    radius = np.full(queries.num_rows, np.inf)
    if "_radius" in queries.column_names:
        radius = queries["_radius"].fill_null(np.inf).to_numpy()
    points = _build_matrix(queries[FEATURES], np.arange(queries.num_rows), width)
    with np.errstate(over="ignore", invalid="ignore"):
        knn = NearestNeighbourSearch(points, queries[id_col].to_numpy(), radius, k).run(
            _build_matrix(base[FEATURES], np.argsort(by_id), width),
            base_ids[by_id],
            slack,
        )
        visited = np.where(
            queries["_is_split"].to_numpy(), -1, queries["_cell"].to_numpy()
        )
        candidate_cells = _find_candidate_cells(
            cells, points, visited, knn.radius, slack
        )

    is_valid = knn.positions >= 0
    positions = by_id[knn.positions[is_valid]]
    distances = knn.distances[is_valid]
    del knn, points
    payload = base["_carried"].combine_chunks().take(positions)
    structs = pa.StructArray.from_arrays(
        [pa.array(distances), *payload.flatten()], ["distance", *payload.type.names]
    )
    result = queries.append_column(
        NEIGHBOURS, to_list_array(structs, is_valid.sum(axis=1))
    )
    return (
        result.append_column("_further_cells", candidate_cells)
        .select(schema.names)
        .cast(schema)
    )


def _build_matrix(
    vectors: pa.ChunkedArray, row_indices: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with the vectors at ``row_indices``, in chunks to avoid a second full copy."""
    matrix = np.empty((len(vectors), width))
    step = max(_VALUES_PER_REPLICA // width, 1)
    for start in range(0, len(vectors), step):
        matrix[row_indices[start : start + step]] = to_matrix(
            vectors.slice(start, step), width
        )
    return matrix


def _find_candidate_cells(
    cells: KDTree | None,
    points: np.ndarray,
    visited: np.ndarray,
    radius: np.ndarray,
    slack: float,
) -> pa.ListArray:
    """Return, for each point, the unvisited cells that may contain a row within its radius."""
    point_chunks = [np.empty(0, int)]
    cell_chunks = [np.empty(0, np.int32)]
    for cell, rows in cells.reach(points, radius, slack) if cells else ():
        point_chunks.append(rows[visited[rows] != cell])
        cell_chunks.append(np.full(len(point_chunks[-1]), cell, np.int32))
    point_idx = np.concatenate(point_chunks)
    cells_by_point = np.concatenate(cell_chunks)[np.argsort(point_idx, kind="stable")]
    return to_list_array(cells_by_point, np.bincount(point_idx, minlength=len(points)))
