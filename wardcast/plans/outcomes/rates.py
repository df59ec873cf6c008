"""Next year's admissions and hospital days, by condition, physician and demographics.

An outcome is an outcome table row with a parseable, non-negative day count. Outcomes and claims
are both aggregated to member-years before joining to avoid skewed join keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.aggregates import count_where
from wardcast.functions.literals import literal_array
from wardcast.operators.pairwise import compute_cooccurrence
from wardcast.operators.selection import get_mode_per_key
from wardcast.plans.features.labels import (
    DAYS_COL,
    build_spine,
    is_labelled,
    known_outcomes,
    log_days,
)
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables

CONDITION_COL = codes.CONDITIONS.column
_TOTAL_COLUMNS = ("outcome_count", "admitted_count", "total_days")


def aggregate_outcomes(tables: Tables) -> DataFrame:
    """Count outcomes and admissions, and sum days and log days, per member and claim year."""
    return (
        known_outcomes(tables)
        .groupBy(*MEMBER_YEAR)
        .agg(
            F.count("*").alias("outcome_count"),
            count_where(F.col(DAYS_COL) > 0).alias("admitted_count"),
            F.sum(DAYS_COL).alias("total_days"),
            F.sum(log_days()).alias("total_log_days"),
        )
    )


def get_training_year_claims(tables: Tables) -> DataFrame:
    """Return training-year claims with a non-null member ID; only these can match an outcome."""
    return tables["claims"].filter(
        F.col(MEMBER_COL).isNotNull() & F.col(YEAR_COL).isin(*codes.TRAINING_YEARS)
    )


def compute_rates_by_condition(tables: Tables) -> DataFrame:
    """Aggregate outcomes per condition in the lookup table, with lift over the overall mean."""
    totals = aggregate_outcomes(tables)
    condition_lookup = tables["condition_groups"]
    claims = get_training_year_claims(tables).join(
        condition_lookup, CONDITION_COL, "semi"
    )
    diagnoses = claims.select(*MEMBER_YEAR, CONDITION_COL).distinct()
    rates = (
        diagnoses.join(totals, list(MEMBER_YEAR))
        .groupBy(CONDITION_COL)
        .agg(*_rate_aggregates())
    )
    overall_mean = known_outcomes(tables).select(F.avg(DAYS_COL)).scalar()
    report = condition_lookup.join(rates, CONDITION_COL, "left").fillna(
        0, ["outcome_count", "admitted_count"]
    )
    return report.withColumn("lift", F.try_divide("mean_days", overall_mean))


def compute_rates_by_condition_pair(tables: Tables) -> DataFrame:
    """Aggregate outcomes for each pair of conditions that co-occur in a member-year."""
    conditions = sorted(codes.CONDITIONS.labels)
    claims = get_training_year_claims(tables).filter(
        F.col(CONDITION_COL).isin(conditions)
    )
    bit_index = (
        F.array_position(literal_array(conditions), F.col(CONDITION_COL)) - 1
    ).cast("int")
    bitmasks = (
        claims.withColumn("bit", bit_index)
        .groupBy(*MEMBER_YEAR)
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS conditions"))
    )
    with_outcomes = bitmasks.join(aggregate_outcomes(tables), list(MEMBER_YEAR))
    return compute_cooccurrence(
        with_outcomes, "conditions", conditions, _TOTAL_COLUMNS
    ).select(
        F.col("item_a").alias("condition_a"),
        F.col("item_b").alias("condition_b"),
        "outcome_count",
        "admitted_count",
        (F.col("total_days") / F.col("outcome_count")).alias("mean_days"),
        F.col("lift").alias("cooccurrence_lift"),
    )


def compute_rates_by_physician(tables: Tables) -> DataFrame:
    """Aggregate outcomes by physician and year, attributing members to their most frequent PCP."""
    panels = get_mode_per_key(
        get_training_year_claims(tables), MEMBER_YEAR, "pcp"
    ).dropna(subset="pcp")
    mean_claims = F.expr("sum(double(row_count) * outcome_count) / sum(outcome_count)")
    return (
        panels.join(aggregate_outcomes(tables), list(MEMBER_YEAR))
        .groupBy("pcp", YEAR_COL)
        .agg(*_rate_aggregates(), mean_claims.alias("mean_claims"))
    )


def compute_rates_by_demographics(tables: Tables) -> DataFrame:
    """Aggregate outcomes by age band, sex and year, with all subtotals.

    ``total_level`` is the grouping ID: it adds 4, 2 and 1 when age, sex and year respectively are
    rolled up. As in the matrix, an outcome is counted once per matching row in the members table.
    """
    dimensions = ["ageatfirstclaim", "sex", YEAR_COL]
    member_counts = (
        tables["members"].groupBy(MEMBER_COL, "ageatfirstclaim", "sex").count()
    )
    weight = F.coalesce("count", F.lit(1))
    cells = (
        aggregate_outcomes(tables)
        .join(member_counts, MEMBER_COL, "left")
        .groupBy(*dimensions)
        .agg(*[F.sum(F.col(name) * weight).alias(name) for name in _TOTAL_COLUMNS])
    )
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("total_days").alias("total_days"),
        *_rate_aggregates(),
    )
    return cube.select("total_level", *dimensions, *_TOTAL_COLUMNS, "mean_days")


def transitions(tables: Tables) -> DataFrame:
    """Count members by their hospital days in two consecutive years. Unknown days are null."""
    days_y2, days_y3 = (
        F.when(is_labelled() & (F.col(YEAR_COL) == y), F.col(DAYS_COL))
        for y in codes.TRAINING_YEARS
    )
    spine = build_spine(tables, codes.TRAINING_YEARS).filter(
        F.col(MEMBER_COL).isNotNull()
    )
    members = spine.groupBy(MEMBER_COL).agg(
        F.max(days_y2).alias("days_y2"), F.max(days_y3).alias("days_y3")
    )
    transition_counts = members.groupBy("days_y2", "days_y3").agg(
        F.count("*").alias("member_count")
    )
    origin_total = F.sum("member_count").over(Window.partitionBy("days_y2"))
    return transition_counts.withColumn("share", F.col("member_count") / origin_total)


def _rate_aggregates() -> list[Column]:
    return [
        F.sum("outcome_count").alias("outcome_count"),
        F.sum("admitted_count").alias("admitted_count"),
        (F.sum("total_days") / F.sum("outcome_count")).alias("mean_days"),
    ]
