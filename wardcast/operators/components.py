"""Connected components of a graph given as an edge list.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) shorten paths geometrically, so the number of iterations grows sublinearly with path length.
Between iterations, each task also runs union-find on the edges in its partition.

Throughout this module, an edge points from a ``node`` to a ``parent`` with a smaller id.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.aggregates import count_where
from wardcast.sources.workspace import coalesce_partitions, materialize_coalesced

# Arrow batches merged at a time: two million edges at Spark's default batch size.
_BATCHES_IN_MEMORY = 200


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest id that it is connected to.

    The smallest node of each component is omitted from the result. A larger
    ``edges_per_partition`` merges more edges locally, so fewer iterations are needed.
    """
    num_partitions = df.count() // edges_per_partition + 1
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = materialize_coalesced(
            _merge_within_partitions(edges.distinct().coalesce(num_partitions)), "edges"
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(materialize_coalesced(_large_star(edges), "edges"))


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent.

    The result is materialized so that joining it back reshuffles both sides, which lets Spark split
    the skewed partitions of high-degree nodes.
    """
    return materialize_coalesced(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "parents"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and attach its other parents to that parent."""
    is_min_parent = F.col("parent") == F.col("lowest")
    return edges.join(_find_min_parents(edges), "node").select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("lowest").alias("parent"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has one parent and no parent has a parent of its own."""
    degrees = (
        edges.unpivot([], ["node", "parent"], "role", "id")
        .groupBy("id")
        .agg(
            count_where(F.col("role") == "node").alias("parents"),
            count_where(F.col("role") == "parent").alias("children"),
        )
    )
    return (
        coalesce_partitions(
            degrees.filter("parents > 1 OR (parents = 1 AND children > 0)")
        ).count()
        == 0
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Run union-find per partition, pointing each node at the smallest locally reachable id."""

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.concat_batches(buffered_batches).columns
            ids = pc.unique(pa.concat_arrays(endpoints)).sort()
            src, dst = (pc.index_in(endpoint, ids).to_numpy() for endpoint in endpoints)
            root = np.arange(len(ids))
            while (src != dst).any():
                np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
                while (root != root[root]).any():
                    root = root[root]
                src, dst = root[src], root[dst]
            nodes = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch(
                {"node": ids.take(nodes), "parent": ids.take(root[nodes])}
            )

    return edges.mapInArrow(merge_edges, edges.schema.toNullable())
