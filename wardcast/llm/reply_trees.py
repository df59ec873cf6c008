"""Select conversations from reply trees.

A message is a row of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Paths are found by pointer doubling: self-joins on ids that double the ancestor distance each round.
A thread of a million replies takes twenty joins in each direction, and no row stores an ancestor
list. Each thread participates only in the joins its depth requires, and text is joined last.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.documents import broadcast_if_small, materialize_lookup_table
from wardcast.llm.expressions import null_to_empty
from wardcast.operators.membership import bloom_filter_by_keys
from wardcast.operators.ordering import with_global_row_number
from wardcast.sources.workspace import materialize_coalesced


def thread_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    All rows are preserved, including duplicates. Null turns sort last, ties are broken by role and
    then text, and a null role or text becomes an empty string.
    """
    messages = _with_message_ids(turns)
    sort_keys = [
        "node.conv_id",
        F.asc_nulls_last("node.message_id.turn"),
        "node.message_id.tie",
    ]
    ids = with_global_row_number(
        messages.select(_node_key("message_id").alias("node")), sort_keys, "number"
    )
    previous_ids = ids.selectExpr("number + 1 AS number", "node AS above")
    # Grouping tells Spark that nodes are unique, so it can drop the join when parent_id is unused.
    parents = (
        ids.join(previous_ids, "number")
        .filter("node.conv_id <=> above.conv_id")
        .groupBy("node")
        .agg(F.first("above.message_id").alias("parent_id"))
    )
    threaded = messages.join(parents, _node_key("message_id") == F.col("node"), "left")
    return threaded.drop("node").withColumn("score", F.lit(0.0))


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of the top ``branches`` root-to-leaf paths in each conversation.

    Returns ``conv_id``, ``branch`` (1 is best), ``branch_score``, the path's ``n_turns``,
    ``position`` (0 at the root), ``role`` and ``text``. Paths are ranked by mean message score,
    treating null and NaN as 0. Ties go to the longer path and then to the smaller leaf id.

    A message whose parent is null or missing from its conversation is a root. Replies that form a
    cycle are excluded. Rows with the same ids are deduplicated, keeping the highest score. Null is
    a valid conversation or message id.
    """
    if branches < 1:
        raise ValueError("branches must be at least 1")
    nodes = messages.select(
        _node_key("message_id").alias("node"),
        F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0)).alias("score"),
        F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias("above"),
        "role",
        "text",
    )
    edges = materialize_coalesced(
        _deduplicate_nodes(nodes, "score", "above"), "replies"
    )
    ancestor_tables = _build_ancestor_tables(edges)
    leaves = _rank_leaves(edges, _get_complete_paths(ancestor_tables)).filter(
        F.col("branch") <= branches
    )
    paths = _expand_paths(materialize_coalesced(leaves, "leaves"), ancestor_tables)
    turns = _resolve_node_contents(nodes, edges).join(
        materialize_lookup_table(paths), "node"
    )
    return turns.select(
        "node.conv_id", "branch", "branch_score", "n_turns", "position", "role", "text"
    )


def _with_message_ids(turns: DataFrame) -> DataFrame:
    """Assign ids made of ``turn`` and a tiebreaker ``tie``. Only rows sharing a turn are sorted."""
    turn_key = F.struct("conv_id", "turn").alias("place")
    keyed_turns = turns.select(
        turn_key, *[null_to_empty(c).alias(c) for c in ("role", "text")]
    )
    duplicate_keys = materialize_lookup_table(
        keyed_turns.groupBy("place").count().filter("count > 1").select("place")
    )
    tied_turns = with_global_row_number(
        keyed_turns.join(duplicate_keys, "place", "left_semi"),
        keyed_turns.columns,
        "tie",
    )
    unique_turns = keyed_turns.join(duplicate_keys, "place", "left_anti").withColumn(
        "tie", F.lit(0).cast("long")
    )
    message_id = F.struct("place.turn", "tie").alias("message_id")
    return unique_turns.unionByName(tied_turns).select(
        "place.conv_id", message_id, "role", "text"
    )


def _node_key(id_col: str) -> Column:
    return F.struct("conv_id", F.col(id_col).alias("message_id"))


def _deduplicate_nodes(nodes: DataFrame, *columns: str) -> DataFrame:
    best_version = F.max(F.struct(*columns)).alias("best")
    grouped = nodes.groupBy("node").agg(best_version, F.count("*").alias("versions"))
    return grouped.select("node", "best.*", "versions")


def _resolve_node_contents(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``role`` and ``text``, aggregating only nodes with multiple versions."""
    duplicate_keys = broadcast_if_small(edges.filter("versions > 1").select("node"))
    if not duplicate_keys.isEmpty():
        versions = nodes.join(duplicate_keys, "node", "left_semi")
        deduplicated = _deduplicate_nodes(
            versions, "score", "above", "role", "text"
        ).drop("versions")
        nodes = nodes.join(duplicate_keys, "node", "left_anti").unionByName(
            deduplicated
        )
    return nodes.select("node", "role", "text")


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build one table per level k with each node's 2**k-th ancestor ``above`` (null past the root).

    ``length`` and ``score`` are totals from the node up to, but excluding, that ancestor. Nodes
    whose path is complete are omitted from later levels.
    """
    ancestor_tables = [edges.selectExpr("node", "above", "score", "1L AS length")]
    previous_count = None
    while True:
        active_nodes = ancestor_tables[-1].filter("above IS NOT NULL")
        # In a tree, each round completes at least one path, so an unchanged count means cycles.
        if (active_count := active_nodes.count()) in (0, previous_count):
            return ancestor_tables
        previous_count = active_count
        candidates = _get_complete_paths(ancestor_tables).unionByName(active_nodes)
        ancestors = bloom_filter_by_keys(
            candidates, active_nodes.selectExpr("above AS node")
        )
        next_level = (
            active_nodes.alias("low")
            .join(
                ancestors.alias("high"),
                F.col("low.above") == F.col("high.node"),
                "left",
            )
            .selectExpr(
                "low.node",
                "high.above",
                "low.score + zeroifnull(high.score) AS score",
                "low.length + zeroifnull(high.length) AS length",
            )
        )
        ancestor_tables.append(materialize_coalesced(next_level, "replies"))


def _get_complete_paths(ancestor_tables: Sequence[DataFrame]) -> DataFrame:
    """Return the nodes whose path to the root is fully aggregated."""
    return reduce(DataFrame.unionByName, ancestor_tables).filter("above IS NULL")


def _rank_leaves(edges: DataFrame, complete_paths: DataFrame) -> DataFrame:
    parents = edges.select(F.col("above").alias("node")).distinct()
    leaves = complete_paths.join(parents, "node", "left_anti").selectExpr(
        "node",
        "score / length AS branch_score",
        "length AS n_turns",
        "length - 1 AS position",
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("branch_score"), F.desc("position"), "node.message_id"
    )
    return leaves.withColumn("branch", F.row_number().over(rank_window))


def _expand_paths(leaves: DataFrame, ancestor_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf into its path's turns, starting at the highest level its depth allows."""
    paths = leaves.limit(0)
    for level in reversed(range(len(ancestor_tables) - 1)):
        distance = 2**level
        level_leaves = leaves.filter(
            F.col("position").between(distance, 2 * distance - 1)
        )
        paths = _add_ancestors(
            paths.unionByName(level_leaves), ancestor_tables[level], distance
        )
    return paths.unionByName(leaves.filter("position = 0"))


def _add_ancestors(
    paths: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """For each turn in ``paths``, add the ancestor ``distance`` positions before it, if any."""
    ancestors = ancestor_table.filter("above IS NOT NULL").select("node", "above")
    stack_expr = (
        f"stack(2, node, position, above, position - {distance}) AS (node, position)"
    )
    return (
        paths.join(ancestors, "node", "left")
        .selectExpr("branch", "branch_score", "n_turns", stack_expr)
        .filter("position >= 0")
    )
