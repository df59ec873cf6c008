"""Provider reports: billing groups, continuity of care and risk-adjusted physician outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.codes import YEARS
from wardcast.models.additive_effects import compute_adjusted_means
from wardcast.operators.assembly import all_not_null, union_all
from wardcast.operators.components import connected_components
from wardcast.operators.selection import get_mode_per_key
from wardcast.plans.features.claims import decode_claims
from wardcast.plans.outcomes.rates import (
    CONDITION_COL,
    get_training_year_claims,
    aggregate_outcomes,
)
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables
from wardcast.sources.workspace import materialize

# The estimate for a panel with this many outcomes is shrunk about halfway toward the mean.
EFFECT_PENALTY = 20.0


def assign_billing_groups(claims: DataFrame) -> DataFrame:
    """Group providers into connected components linked by shared billing vendors.

    Each vendor's providers are linked to one anchor (the minimum provider ID) instead of pairwise,
    so there are no more edges than provider-vendor pairs. Aggregates are materialized before being
    joined back, which lets Spark split a skewed vendor or group across tasks.
    """
    grouped_claims = claims.filter(F.col("providerid").isNotNull()).groupBy(
        "providerid", "vendor"
    )
    pairs = materialize(grouped_claims.agg(F.count("*").alias("claims")), "billing")
    anchors = pairs.dropna().groupBy("vendor").agg(F.min("providerid").alias("anchor"))
    anchors = materialize(anchors, "anchors")
    components = connected_components(
        pairs.join(anchors, "vendor"), "providerid", "anchor"
    )

    provider_records = union_all(
        [
            pairs.select("providerid", "claims"),
            anchors.withColumnRenamed("anchor", "providerid"),
            components.withColumnRenamed("node", "providerid"),
        ]
    )
    providers = provider_records.groupBy("providerid").agg(
        F.coalesce(F.min("component"), "providerid").alias("group_id"),
        F.count("vendor").alias("anchored_vendors"),
        F.sum("claims").alias("claims"),
    )
    providers = materialize(providers, "providers")
    group_totals = providers.groupBy("group_id").agg(
        F.count("*").alias("group_providers"),
        F.sum("anchored_vendors").alias("group_vendors"),
        F.sum("claims").alias("group_claims"),
    )
    joined = providers.join(materialize(group_totals, "groups"), "group_id")
    return joined.select("providerid", *group_totals.columns)


def count_practices(claims: DataFrame) -> DataFrame:
    """Count distinct providers and billing groups per member-year."""
    member_providers = claims.select(*MEMBER_YEAR, "providerid").distinct()
    groups = assign_billing_groups(claims).select("providerid", "group_id")
    return (
        member_providers.join(groups, "providerid", "left")
        .groupBy(*MEMBER_YEAR)
        .agg(
            F.count("providerid").alias("no_providers"),
            F.count_distinct("group_id").alias("no_practices"),
        )
    )


def compute_care_continuity(claims: DataFrame) -> DataFrame:
    """Compute continuity of care metrics per member-year.

    ``continuity_index`` (Bice and Boxerman, 1977) is the probability that two claims share a
    provider, and is null for a single claim. Claims with a null member or provider are excluded.
    """
    valid_claims = claims.filter(
        all_not_null([MEMBER_COL, "providerid"]) & F.col(YEAR_COL).isin(*YEARS)
    )
    per_provider = valid_claims.groupBy(*MEMBER_YEAR, "providerid").agg(
        F.count("*").alias("claims")
    )
    n = F.col("claims").cast("double")
    return per_provider.groupBy(*MEMBER_YEAR).agg(
        F.sum("claims").alias("claim_count"),
        F.count("*").alias("provider_count"),
        (F.max(n) / F.sum(n)).alias("usual_provider_share"),
        F.try_divide(F.sum(n * (n - 1)), F.sum(n) * (F.sum(n) - 1)).alias(
            "continuity_index"
        ),
    )


def compute_adjusted_physician_means(
    tables: Tables, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Compute raw and risk-adjusted mean log hospital days per physician.

    Each member-year is attributed to the most frequent physician on its claims. The adjustment
    controls for its most frequent condition and its maximum comorbidity score.
    """
    join_keys = list(MEMBER_YEAR)
    claims = decode_claims(get_training_year_claims(tables))
    member_years = (
        aggregate_outcomes(tables)
        .join(
            get_mode_per_key(claims, join_keys, "pcp").select(*join_keys, "pcp"),
            join_keys,
        )
        .join(
            get_mode_per_key(claims, join_keys, CONDITION_COL).select(
                *join_keys, CONDITION_COL
            ),
            join_keys,
        )
        .join(
            claims.groupBy(join_keys).agg(F.max("charlsonindexi").alias("comorbidity")),
            join_keys,
        )
        .filter(F.col("pcp").isNotNull())
    )
    return compute_adjusted_means(
        member_years,
        factor="pcp",
        controls=[CONDITION_COL, "comorbidity"],
        count="outcome_count",
        total="total_log_days",
        penalty=penalty,
    )
