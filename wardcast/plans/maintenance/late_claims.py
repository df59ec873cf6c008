"""Refresh and diff the claim features affected by late-arriving claims.

Distinct counts are not additive, so each affected member-year is recomputed from all its claims.
A Bloom filter drops nearly all other claims during the scan, so no unaggregated claim is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.encoding import feature_array, name_at
from wardcast.operators.membership import bloom_filter_by_keys
from wardcast.operators.summaries import summarize
from wardcast.plans.features.claims import (
    CLAIM_FEATURES,
    MEMBER_SPECS,
    decode_claims,
    summarize_claims,
)
from wardcast.plans.maintenance.feed import (
    ClaimStore,
    get_current_claims,
    union_late_claims,
)
from wardcast.schemas import MEMBER_YEAR
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.workspace import cached, materialize

# Differences up to this size are floating-point error from summation order, not data changes.
CHANGE_TOLERANCE = 1e-6


def refresh_features(
    features: KeyedTable, store: ClaimStore, claims: DataFrame, feed: DataFrame
) -> None:
    """Merge the feed into the store and incrementally update the stored features of ``claims``.

    Only member-years that gain or lose a claim are recomputed, so replayed messages trigger no
    recomputation. The feature table shares the store's batch IDs, which makes it possible to detect
    a refresh that was interrupted between the two writes.
    """
    if store.last_batch() > features.last_batch():
        _apply_last_batch(features, store, claims)
    store.merge(feed, max(store.last_batch(), features.last_batch()) + 1)
    _apply_last_batch(features, store, claims)


def _apply_last_batch(
    features: KeyedTable, store: ClaimStore, claims: DataFrame
) -> None:
    batch_id = store.last_batch()
    with cached(
        store.changes(batch_id).select(*MEMBER_YEAR).distinct()
    ) as changed_keys:
        if not changed_keys.isEmpty():
            affected = bloom_filter_by_keys(
                union_late_claims(claims, store.current()), changed_keys
            )
            features.replace(changed_keys, summarize_claims(affected), batch_id)


def diff_features(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the old and new value of each feature changed by the feed's claims.

    Old values are all null for member-years that appear only in the feed.
    """
    late_claims = materialize(get_current_claims(feed), "late")
    affected = union_late_claims(
        bloom_filter_by_keys(claims, late_claims.select(*MEMBER_YEAR)), late_claims
    )

    # Duplicate the extract's claims so one aggregation computes both the old and new features.
    version_flags = F.when(F.col("claim_id").isNull(), F.lit([False, True])).otherwise(
        F.lit([True])
    )
    tagged = decode_claims(affected).withColumn("is_new", F.explode(version_flags))
    features = summarize(tagged, [*MEMBER_YEAR, "is_new"], MEMBER_SPECS)
    pivoted = (
        features.withColumn("values", feature_array(CLAIM_FEATURES))
        .groupBy(*MEMBER_YEAR)
        .agg(
            F.any_value(F.when(~F.col("is_new"), F.col("values")), True).alias("old"),
            F.any_value(F.when(F.col("is_new"), F.col("values")), True).alias("new"),
        )
    )
    exploded = pivoted.select(
        "*", F.posexplode("new").alias("position", "new_value")
    ).select(
        *MEMBER_YEAR,
        name_at(CLAIM_FEATURES, F.col("position")).alias("feature"),
        F.col("old")[F.col("position")].alias("old_value"),
        "new_value",
    )
    old, new = F.col("old_value"), F.col("new_value")
    return exploded.filter(
        (old.isNull() != new.isNull()) | (F.abs(new - old) > CHANGE_TOLERANCE)
    )
