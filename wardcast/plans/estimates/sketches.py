"""Estimate distinct counts and quantiles with mergeable sketches.

Distinct counts use theta sketches, which retain the smallest hashes of a set. They are exact for
small sets and are unaffected by duplicates, row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.codes import YEARS
from wardcast.operators.assembly import all_not_null
from wardcast.plans.features.claims import PROVIDER_YEAR, decode_claims
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL

# A sketch retains 2**13 hashes (at most 64 KB), with a 1.1% standard error above that cardinality.
SKETCH_SIZE_LOG2 = 13

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_IDS = {"no_providers": "providerid", "no_vendors": "vendor", "no_pcps": "pcp"}


def estimate_distinct_ids(claims: DataFrame) -> DataFrame:
    """Count claims and estimate distinct providers, vendors and physicians per member-year."""
    return claims.groupBy(*MEMBER_YEAR).agg(
        F.count("*").alias("no_claims"),
        *[
            F.theta_sketch_estimate(_sketch_agg(id_col)).alias(name)
            for name, id_col in _DISTINCT_IDS.items()
        ],
    )


def build_yearly_reach_sketches(claims: DataFrame) -> DataFrame:
    """Count claims and build a theta sketch of member IDs per provider and year."""
    valid_claims = claims.filter(
        all_not_null(["providerid", MEMBER_COL]) & F.col(YEAR_COL).isin(*YEARS)
    )
    return valid_claims.groupBy(*PROVIDER_YEAR).agg(
        F.count("*").alias("claim_count"), _sketch_agg(MEMBER_COL).alias("members")
    )


def estimate_reach(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate each provider's distinct members per year and over ``all`` years from sketches."""
    all_years = yearly_sketches.groupBy("providerid", F.lit("all").alias(YEAR_COL)).agg(
        F.sum("claim_count").alias("claim_count"),
        F.theta_union_agg("members", SKETCH_SIZE_LOG2).alias("members"),
    )
    return yearly_sketches.unionByName(all_years).select(
        "providerid",
        F.col(YEAR_COL).alias("period"),
        "claim_count",
        F.theta_sketch_estimate("members").alias("member_estimate"),
    )


def estimate_delay_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of parseable pay delays per vendor and year."""
    delays = decode_claims(claims).filter(F.col("paydelayi").isNotNull())
    quantiles = F.percentile_approx(
        "paydelayi", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delays.groupBy("vendor", YEAR_COL).agg(
        F.count("*").alias("delay_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )


def _sketch_agg(column: str) -> Column:
    """Build a theta sketch of non-null values, hashed first because sketches skip empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_agg(hashed, SKETCH_SIZE_LOG2)
