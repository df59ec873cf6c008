"""Decode claims and aggregate them by member-year or provider-year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.parsing import decode_buckets, parse_integer, parse_top_coded
from wardcast.operators.summaries import (
    CategoryCounts,
    DistinctCount,
    FeatureSpec,
    MissingnessCounts,
    RowCount,
    Statistics,
    feature_names,
    summarize,
)
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL

PROVIDER_YEAR = ("providerid", YEAR_COL)


def _feature_groups(
    counterparty_count: DistinctCount,
) -> dict[str, tuple[FeatureSpec, ...]]:
    """Return claim feature specs by group. ``counterparty_count`` counts providers or members."""
    return {
        "claim_counts": (
            RowCount("no_claims"),
            counterparty_count,
            DistinctCount("no_vendors", "vendor"),
            DistinctCount("no_pcps", "pcp"),
            DistinctCount("no_placesvcs", "placesvc"),
            DistinctCount("no_specialities", "specialty"),
            DistinctCount("no_primaryconditiongroups", "primaryconditiongroup"),
            DistinctCount("no_proceduregroups", "proceduregroup"),
        ),
        "paydelay_stats": (
            Statistics("paydelay", "paydelayi", ("max", "min", "ave", "stdev")),
        ),
        "los_stats": (
            Statistics("los", "lengthofstayi", ("max", "min", "ave", "stdev")),
            MissingnessCounts(
                column="lengthofstay",
                suppression_flag="suplos",
                unknown="los_tot_unknown",
                suppressed="los_tot_supressed",
                known="los_tot_known",
            ),
        ),
        "dsfs_stats": (
            Statistics("dsfs", "dsfsi", ("max", "min", "range", "ave", "stdev")),
        ),
        "charlsonindexi_stats": (
            Statistics(
                "charlsonindexi",
                "charlsonindexi",
                ("max", "min", "ave", "range", "stdev"),
            ),
        ),
        **{
            vocabulary.prefix: (CategoryCounts(vocabulary),)
            for vocabulary in codes.VOCABULARIES
        },
    }


MEMBER_FEATURE_GROUPS = _feature_groups(DistinctCount("no_providers", "providerid"))
PROVIDER_FEATURE_GROUPS = _feature_groups(DistinctCount("no_members", MEMBER_COL))
MEMBER_SPECS = tuple(spec for group in MEMBER_FEATURE_GROUPS.values() for spec in group)
PROVIDER_SPECS = tuple(
    spec for group in PROVIDER_FEATURE_GROUPS.values() for spec in group
)
CLAIM_FEATURES = feature_names(MEMBER_SPECS)


def decode_claims(claims: DataFrame) -> DataFrame:
    """Cast the suppression flag and add numeric pay delay, month, comorbidity and length of stay.

    Unparseable values become null. Accepts raw, staged or streaming claims.
    """
    return claims.withColumns(
        {
            "suplos": parse_integer(F.col("suplos").cast("string"), "smallint"),
            "paydelayi": parse_top_coded(F.col("paydelay"), codes.PAY_DELAY_CAP),
            "dsfsi": decode_buckets(F.col("dsfs"), codes.SERVICE_MONTHS),
            "charlsonindexi": decode_buckets(
                F.col("charlsonindex"), codes.COMORBIDITY_SCORES
            ),
            "lengthofstayi": decode_buckets(F.col("lengthofstay"), codes.STAY_DAYS),
        }
    )


def summarize_claims(claims: DataFrame, keep_null_keys: bool = True) -> DataFrame:
    """Compute the 115 claim features per member-year as flat columns."""
    return summarize(decode_claims(claims), MEMBER_YEAR, MEMBER_SPECS, keep_null_keys)


def summarize_providers(claims: DataFrame) -> DataFrame:
    """Compute the claim features per provider-year, counting members instead of providers."""
    return summarize(decode_claims(claims), PROVIDER_YEAR, PROVIDER_SPECS)
