"""Generate cross-component candidate pairs for a set similarity join, using exact bounds.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008. With all sets in one global order, rarest shingle first, the overlap of
two sets is bounded by the length of each suffix starting at their first common shingle. Shingles
that occur in only one component cannot be shared across components, which prunes most sets before
any pair is generated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.documents import materialize_lookup_table
from wardcast.sources.workspace import materialize_coalesced


def find_cross_component_candidates(
    shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Find (``high``, ``low``) candidates among rows of ``node``, ``component`` and ``shingles``.

    The result includes every cross-component pair whose Jaccard similarity is at least
    ``min_percent``. The component in which a shingle is most frequent is never self-joined, so the
    cost of a large cluster of near duplicates is linear in its size.
    """
    prefixes = materialize_coalesced(
        _extract_prefixes(shingle_sets, min_percent), "prefixes"
    )
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.max_by("component", "sets").alias("dominant"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    shingle_stats = materialize_lookup_table(shingle_stats.filter("components > 1"))
    size_filter = "reach >= least_size AND size <= most_reach"
    candidates = materialize_coalesced(
        prefixes.join(shingle_stats, "shingle").filter(size_filter), "prefixes"
    )
    return (
        candidates.filter("component != dominant")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
        .filter(
            "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        )
        .selectExpr("greatest(a.node, b.node) AS high", "least(a.node, b.node) AS low")
        .distinct()
    )


def _extract_prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set.

    ``reach`` is the maximum size of the other set at which the remaining shingles can still meet
    the threshold.
    """
    exploded = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("sets"),
            (F.min("component") < F.max("component")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    return (
        exploded.join(materialize_lookup_table(shared_shingles), "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * remaining >= {min_percent}L * size")
        .withColumn(
            "reach", F.expr(f"remaining * {100 + min_percent} DIV {min_percent} - size")
        )
        .select("shingle", "node", "component", "size", "reach")
    )
