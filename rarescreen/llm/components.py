"""Distributed connected components using only DataFrame operations.

Each iteration assigns every node its smallest neighbour as parent, redirects its parent edge to
the grandparent, and replaces the endpoints of every other edge with their parents (connect,
shortcut and alter; Liu and Tarjan 2019). The edge count never grows and path lengths halve, until
every component is a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import stored

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored. Parents are found with partial aggregation, and adaptive
    query execution handles join skew at high-degree nodes, so components can be of any size.
    """
    edges = stored(
        _orient_edges(edges.toDF("one", "other").dropna()).distinct(), "links"
    )
    while True:
        num_partitions = edges.count() // EDGES_PER_TASK + 1
        parents = edges.groupBy("high").agg(
            F.min("low").alias("parent"), (F.count("*") > 1).alias("forks")
        )
        parents = stored(parents.coalesce(num_partitions), "parents")
        low_parents = parents.select(
            F.col("high").alias("low"), F.col("parent").alias("above")
        )
        if (
            parents.filter("forks").isEmpty()
            and edges.join(low_parents, "low", "semi").isEmpty()
        ):
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        # High-degree nodes are on the left of the outer join, where AQE can split skewed keys.
        updated_edges = (
            edges.join(low_parents, "low", "left")
            .join(parents, "high")
            .select(
                F.expr("if(low = parent, high, parent)").alias("one"),
                F.coalesce("above", "low").alias("other"),
            )
        )
        edges = stored(
            _orient_edges(updated_edges).distinct().coalesce(num_partitions), "links"
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("one != other").select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
