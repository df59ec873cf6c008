"""LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash signatures.

Each tree labels a node with a slice of its signature, starting at a different offset. Sorting by
label yields the leaves of that prefix tree in order, so a leaf shares its longest prefix with an
adjacent leaf. Leaves with the same first ``REGION_DEPTH`` digits form a region (an LSH bucket).

Leaves are range-partitioned evenly, so a skewed region is spread over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.shingles import DIGIT
from wardcast.sources.workspace import coalesce_partitions

# Four digits fill 64 bits, so regions of different trees do not collide and can share one sort.
REGION_DEPTH = 4
MAX_DEPTH = 12


def build_sorted_leaves(nodes: DataFrame, num_trees: int) -> DataFrame:
    """Build the sorted leaves of all trees from ``node`` and ``signature`` rows.

    Each leaf has its ``region``, its ``neighbour`` (the preceding leaf) and ``depth``, the common
    prefix length of their labels. Leaves known to be in a singleton region are dropped.
    """
    first_byte = F.col("tree") * (REGION_DEPTH * DIGIT.itemsize) + 1
    label = F.substring(
        F.concat("signature", "signature"), first_byte, MAX_DEPTH * DIGIT.itemsize
    )
    leaves = nodes.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    )
    sort_keys = ["label", F.hash("label", "node")]
    sorted_leaves = (
        leaves.select("node", label.alias("label"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range", F.spark_partition_id())
    )
    output_schema = "region long, node long, neighbour long, depth long"
    return coalesce_partitions(sorted_leaves).mapInArrow(
        _compare_adjacent, output_schema
    )


def rank_candidate_pairs(leaves: DataFrame) -> DataFrame:
    """Pair each node (``high``) with every smaller node (``low``) adjacent to it in some region.

    A node has at most two such neighbours per tree. ``rank`` orders them as a synchronous bottom-up
    traversal of all trees would. The search depth therefore adapts: top-ranked neighbours share a
    long prefix where many texts are similar, and only the region prefix where few are.
    """
    pairs = (
        leaves.filter(F.col("depth") >= REGION_DEPTH)
        .groupBy(
            F.greatest("node", "neighbour").alias("high"),
            F.least("node", "neighbour").alias("low"),
        )
        .agg(F.max("depth").alias("depth"), F.count("*").alias("trees"))
    )
    rank_window = Window.partitionBy("high").orderBy(
        F.desc("depth"), F.desc("trees"), "low"
    )
    return pairs.select("high", "low", F.row_number().over(rank_window).alias("rank"))


def _compare_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = batch["label"].cast(pa.binary(MAX_DEPTH * DIGIT.itemsize)).buffers()[1]
        labels = np.frombuffer(buffer, DIGIT, batch.num_rows * MAX_DEPTH).reshape(
            -1, MAX_DEPTH
        )
        prefix_lengths = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1)
        # Keep leaves at batch and partition boundaries, since their region may continue past them.
        at_boundary = np.diff(batch["range"].to_numpy()) != 0
        may_share_region = np.r_[
            True, (prefix_lengths >= REGION_DEPTH) | at_boundary, True
        ]
        leaves = {
            "region": labels[:, :REGION_DEPTH].copy().view(np.int64).ravel(),
            "node": batch["node"],
            "neighbour": np.roll(batch["node"].to_numpy(), 1),
            "depth": np.r_[0, prefix_lengths],
        }
        yield pa.record_batch(leaves).filter(
            may_share_region[:-1] | may_share_region[1:]
        )
