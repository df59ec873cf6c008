"""Validate claims against the allowed values and the members table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.parsing import parse_integer, parse_top_coded
from wardcast.operators.grouping import aggregate_by_key
from wardcast.schemas import CLAIMS, MEMBER_COL, YEAR_COL
from wardcast.sources.filesystem import require_replaceable
from wardcast.sources.parquet import stage
from wardcast.sources.workspace import materialize, materialize_coalesced


def with_validation_errors(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of invalid columns that is empty for valid claims."""
    # There are far fewer unknown IDs than known ones. Materialize them first so the join can either
    # broadcast them to avoid shuffling the claims, or split a skewed member ID across tasks.
    member_ids = aggregate_by_key(
        claims.select(MEMBER_COL), [MEMBER_COL], lambda df: df.distinct()
    )
    unknown_ids = materialize_coalesced(
        member_ids.join(members, MEMBER_COL, "anti"), "unknown-members"
    )
    joined = claims.join(
        unknown_ids.withColumn("_unknown", F.lit(True)), MEMBER_COL, "left"
    )
    rules = _validation_rules()
    error_exprs = [
        F.when(rules[name], None).otherwise(name)
        for name in CLAIMS.names
        if name in rules
    ]
    return joined.select(*CLAIMS.names, F.concat_ws(",", *error_exprs).alias("faults"))


def quarantine_claims(
    claims: DataFrame, members: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write claims to ``status=quarantined`` and ``status=accepted``, and return both partitions.

    Every input row goes to exactly one partition. Validation runs once, and each directory is
    written separately because a partitioned write would first sort all claims within each task.
    """
    require_replaceable(claims.sparkSession, path)
    validated = materialize(with_validation_errors(claims, members), "judged-claims")
    return (
        stage(validated.filter("faults <> ''"), f"{path}/status=quarantined"),
        stage(validated.filter("faults = ''"), f"{path}/status=accepted").drop(
            "faults"
        ),
    )


def _validation_rules() -> dict[str, Column]:
    """Return a validity predicate per checked column. Only member ID and year must be non-null."""
    delay = parse_top_coded(F.col("paydelay"), codes.PAY_DELAY_CAP)
    nullable_rules = {
        **{
            name: F.col(name).isin(*labels)
            for name, labels in codes.CLAIM_LABELS.items()
        },
        "paydelay": delay.between(0, codes.PAY_DELAY_CAP),
        "suplos": parse_integer(F.col("suplos").cast("string")).isin(0, 1),
    }
    return {
        MEMBER_COL: F.col(MEMBER_COL).isNotNull() & F.col("_unknown").isNull(),
        YEAR_COL: F.col(YEAR_COL).isin(*codes.YEARS),
        **{name: F.col(name).isNull() | rule for name, rule in nullable_rules.items()},
    }
