"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are collapsed into a single node.
2. An LSH forest generates each node's nearest-neighbour candidates. Pairs verified against the full
   sets become edges, which define connected components. Lower-ranked candidates are then verified
   only if they span two components.
3. In forest regions that still contain several components, exact prefix filtering finds every
   remaining pair that could merge them, so the choice of neighbours never affects recall.

An edge can only be missed if its texts do not share a region in any tree. With the default
settings, the false negative rate is five in a million pairs at the threshold, and five in 100
million at 80% similarity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm import lsh_forest
from wardcast.llm.documents import (
    broadcast_if_small,
    document_key,
    materialize_lookup_table,
    exclude_documents,
    deduplicate_documents,
)
from wardcast.llm.prefix_filter import find_cross_component_candidates
from wardcast.llm.shingles import with_shingles, with_signatures
from wardcast.operators.components import connected_components
from wardcast.sources.workspace import (
    coalesce_partitions,
    materialize,
    materialize_coalesced,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of at
    least ``min_percent``. A lower threshold needs more ``trees``. ``neighbours``, the number of
    candidates verified per node in the first pass, only affects performance.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 32
    neighbours: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.min_percent <= 100:
            raise ValueError("min_percent must be between 1 and 100")
        if min(self.shingle_words, self.neighbours) < 1 or self.trees < 2:
            raise ValueError(
                "there must be a word per shingle, a neighbour and two trees"
            )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and the row with that id
    is kept. Null texts and texts without words match nothing. Rows that share an id are compared
    independently. A row with a null id is kept only if all ids in its component are null.
    """
    texts = docs.select(document_key(docs).alias("key"), "text")
    signature_length = settings.trees * lsh_forest.REGION_DEPTH
    sketches = with_signatures(
        texts, settings.shingle_words, signature_length, settings.seed
    )
    sketches = materialize(sketches, "signatures")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("first_id"),
            F.first("signature").alias("signature"),
        )
    )
    nodes = materialize_coalesced(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = _with_components(nodes, _cluster_nodes(nodes, texts, settings))
    members = materialize_coalesced(
        members.select("fingerprint", "component", "first_id"), "members"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    labelled_members = members.join(
        materialize_lookup_table(component_ids), "component"
    )
    component_id = F.coalesce("smallest_id", "key.doc_id")
    return sketches.join(labelled_members, "fingerprint", "left").select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near duplicates, preserving all columns. Rows with equal id and text collapse to one."""
    groups = materialize_coalesced(group_near_duplicates(docs, settings), "groups")
    return deduplicate_documents(
        exclude_documents(docs, groups.filter("NOT kept")), groups.filter("kept")
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a near duplicate in the forest."""
    leaves = materialize(
        lsh_forest.build_sorted_leaves(nodes, settings.trees), "leaves"
    )
    candidate_keys = nodes.join(leaves.select("node").distinct(), "node").select(
        "key", "node"
    )
    candidates = (
        texts.join(materialize_lookup_table(candidate_keys), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        with_shingles(coalesce_partitions(candidates), settings.shingle_words), "sets"
    )

    pairs = materialize_coalesced(lsh_forest.rank_candidate_pairs(leaves), "pairs")
    is_nearest = F.col("rank") <= settings.neighbours
    edges = _verify_candidate_pairs(pairs.filter(is_nearest), shingle_sets, settings)
    remaining_pairs = _filter_cross_component_pairs(
        pairs.filter(~is_nearest), _compute_components(edges)
    )
    edges = edges.union(
        _verify_candidate_pairs(remaining_pairs, shingle_sets, settings)
    )
    components = _compute_components(edges)

    unresolved_sets = shingle_sets.join(
        materialize_lookup_table(_find_mixed_region_nodes(leaves, components)), "node"
    )
    new_edges = _verify_candidate_pairs(
        find_cross_component_candidates(unresolved_sets, settings.min_percent),
        shingle_sets,
        settings,
    )
    return (
        components
        if new_edges.isEmpty()
        else _compute_components(edges.union(new_edges))
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(connected_components(edges, "high", "low"))


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("high", "low"):
        pairs = pairs.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    return pairs.filter("nvl(high_component, high) != nvl(low_component, low)")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    with_high_set = materialize_lookup_table(pairs.select("high", "low")).join(
        shingle_sets.toDF("high", "a"), "high"
    )
    with_both_sets = with_high_set.join(shingle_sets.toDF("low", "b"), "low")
    min_percent = settings.min_percent
    is_similar = f"{100 + min_percent}L * size(array_intersect(a, b)) >= {min_percent}L * (size(a) + size(b))"
    return materialize_coalesced(
        with_both_sets.filter(is_similar).select("high", "low"), "links"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_mixed_region_nodes(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes in regions that contain multiple components."""
    members = _with_components(leaves.select("region", "node"), components)
    regions = members.groupBy("region").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_regions = materialize_lookup_table(regions.filter("mixed").select("region"))
    return members.join(mixed_regions, "region").select("node", "component").distinct()
