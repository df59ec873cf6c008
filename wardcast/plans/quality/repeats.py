"""Duplicate claim metrics. Features do not deduplicate claims, so duplicates inflate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.grouping import aggregate_by_key
from wardcast.schemas import CLAIMS, MEMBER_COL, YEAR_COL


def count_duplicates_by_vendor(claims: DataFrame) -> DataFrame:
    """Count extra copies of claims per vendor and year, comparing all columns null-safely."""
    distinct_claims = aggregate_by_key(
        claims, CLAIMS.names, lambda df: df.groupBy(*CLAIMS.names).count()
    )
    occurrences = F.col("count")
    return distinct_claims.groupBy("vendor", YEAR_COL).agg(
        F.sum(occurrences).alias("claim_count"),
        F.sum(occurrences - 1).alias("repeat_count"),
        F.count_distinct(F.when(occurrences > 1, F.col(MEMBER_COL))).alias(
            "members_affected"
        ),
        (F.sum(occurrences - 1) / F.sum(occurrences)).alias("repeat_share"),
    )
