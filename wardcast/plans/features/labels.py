"""Build labels by aligning each year's hospital days with the preceding claim year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.aggregates import clamp
from wardcast.functions.parsing import parse_integer
from wardcast.operators.assembly import tagged_union
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables

DAYS_COL = "daysinhospital"

# Column names for the member ID and claim year in the feature matrix and model output.
MATRIX_KEY_NAMES = {MEMBER_COL: "memberid_mm", YEAR_COL: "year_mm"}
MATRIX_KEYS = tuple(MATRIX_KEY_NAMES.values())


def build_spine(tables: Tables, years: Sequence[str] = codes.YEARS) -> DataFrame:
    """Union the outcome tables for ``years``, tagging rows with the claim year that predicts them.

    ``trainset`` is 1 for years with known outcomes. Hospital days are always null for the target
    year, regardless of any placeholder values in its table.
    """
    outcomes_by_year = {year: tables[codes.MEMBER_TABLES[year]] for year in years}
    outcomes = tagged_union(
        (df, {YEAR_COL: year, "trainset": int(year in codes.TRAINING_YEARS)})
        for year, df in outcomes_by_year.items()
    )
    return outcomes.select(
        *MEMBER_YEAR,
        parse_integer(F.col("claimstruncated"), "smallint").alias("claimstruncated"),
        F.when(
            F.col("trainset") == 1, parse_integer(F.col(DAYS_COL), "smallint")
        ).alias(DAYS_COL),
        "trainset",
    )


def known_outcomes(tables: Tables) -> DataFrame:
    """Return member ID, claim year and next year's hospital days where days are non-negative."""
    spine = build_spine(tables, codes.TRAINING_YEARS)
    return spine.filter(is_labelled()).select(*MEMBER_YEAR, DAYS_COL)


def is_labelled() -> Column:
    """Return a predicate for spine or matrix rows with a valid training label."""
    return (F.col("trainset") == 1) & (F.col(DAYS_COL) >= 0)


def log_days() -> Column:
    """Return the log-transformed training label, ln(1 + days)."""
    return F.log1p(DAYS_COL)


def days_from_log(prediction: Column) -> Column:
    """Convert a log-scale prediction to days, clamped to the range of the outcome tables."""
    return clamp(F.expm1(prediction), 0.0, float(codes.MAX_HOSPITAL_DAYS))
