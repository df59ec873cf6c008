"""The feature matrix: every listed member-year with its outcome and its 139 features."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.encoding import MISSING_SENTINEL, feature_array
from wardcast.operators.assembly import left_join_skewed, join_summaries
from wardcast.plans.features.claims import summarize_claims
from wardcast.plans.features.labels import (
    MATRIX_KEY_NAMES,
    MATRIX_KEYS,
    build_spine,
    is_labelled,
    log_days,
)
from wardcast.plans.features.layout import MATRIX_COLUMNS, MODEL_FEATURES
from wardcast.plans.features.members import encode_members
from wardcast.plans.features.monthly_counts import DRUGS, LABS, missing_flags
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables

# Builders for the intermediate tables joined into the matrix. They are independent of each other.
BLOCKS: dict[str, Callable[[Tables], DataFrame]] = {
    "claim_features": lambda tables: summarize_claims(tables["claims"]),
    "member_features": lambda tables: encode_members(tables["members"]),
    "drug_summary": lambda tables: DRUGS.summarize(tables[DRUGS.table]),
    "lab_summary": lambda tables: LABS.summarize(tables[LABS.table]),
    "label_spine": build_spine,
}


def build_matrix(tables: Tables, years: Sequence[str] = codes.YEARS) -> DataFrame:
    """Build the flat 143-column matrix for the given claim years.

    Events from other years or with a null member ID cannot match the spine, so scans skip them.
    """
    year_filter = F.col(YEAR_COL).isin(*years)
    return assemble_matrix(
        build_spine(tables, years),
        encode_members(tables["members"]),
        summarize_claims(tables["claims"].filter(year_filter), keep_null_keys=False),
        DRUGS.summarize(tables[DRUGS.table].filter(year_filter), keep_null_keys=False),
        LABS.summarize(tables[LABS.table].filter(year_filter), keep_null_keys=False),
    )


def build_training_matrix(tables: Tables) -> DataFrame:
    """Build the matrix rows where ``trainset`` is 1, without computing the target year."""
    return build_matrix(tables, codes.TRAINING_YEARS)


def assemble_matrix(
    label_spine: DataFrame,
    member_features: DataFrame,
    claim_features: DataFrame,
    drug_summary: DataFrame,
    lab_summary: DataFrame,
) -> DataFrame:
    """Left join the four feature blocks onto the spine.

    Every spine row is preserved, and duplicate member records fan it out. An unmatched block is
    null in all its columns, which distinguishes missing data from a count of 0.
    """
    with_members = left_join_skewed(label_spine, member_features, [MEMBER_COL])
    joined = join_summaries(
        with_members, [claim_features, drug_summary, lab_summary], MEMBER_YEAR
    )
    renamed = joined.withColumns(missing_flags()).withColumnsRenamed(MATRIX_KEY_NAMES)
    return renamed.selectExpr(*MATRIX_COLUMNS)


def build_matrix_spine(tables: Tables, years: Sequence[str] = codes.YEARS) -> DataFrame:
    """Build the matrix rows with only the five spine columns, without reading event tables."""
    spine = left_join_skewed(
        build_spine(tables, years), tables["members"].select(MEMBER_COL), [MEMBER_COL]
    )
    return spine.withColumnsRenamed(MATRIX_KEY_NAMES)


def count_matrix_rows_by(
    tables: Tables, column: str, years: Sequence[str] = codes.YEARS
) -> DataFrame:
    """Count matrix ``rows`` per value of a spine column, without building the matrix.

    Both sides are pre-aggregated by member, so heavily duplicated members cause no join fan-out
    or skew.
    """
    spine_counts = (
        build_spine(tables, years)
        .groupBy(MEMBER_COL, column)
        .agg(F.count("*").alias("listed"))
    )
    member_counts = (
        tables["members"].groupBy(MEMBER_COL).agg(F.count("*").alias("registered"))
    )
    row_count = F.col("listed") * F.coalesce("registered", F.lit(1))
    return (
        spine_counts.join(member_counts, MEMBER_COL, "left")
        .groupBy(column)
        .agg(F.sum(row_count).alias("rows"))
    )


def count_matrix_rows(tables: Tables) -> DataFrame:
    """Return a single row with the matrix's total and training row counts."""
    return count_matrix_rows_by(tables, "trainset").agg(
        F.zeroifnull(F.sum("rows")).alias("matrix_rows"),
        F.zeroifnull(F.sum(F.col("rows") * F.col("trainset"))).alias("training_rows"),
    )


def with_model_features(
    matrix: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add a ``features`` array column, filling missing values with the sentinel."""
    return matrix.withColumn(
        "features", feature_array(feature_cols, fill=MISSING_SENTINEL)
    )


def build_labelled_examples(matrix: DataFrame) -> DataFrame:
    """Return the keys, log-scale label and feature array of the labelled matrix rows."""
    labelled = with_model_features(matrix.filter(is_labelled()))
    return labelled.select(*MATRIX_KEYS, log_days().alias("label"), "features")


def build_model_rows(matrix: DataFrame, *extra_cols: str) -> DataFrame:
    """Return keys, ``trainset``, label (null if unknown), features and ``extra_cols`` per row."""
    label = F.when(is_labelled(), log_days()).alias("label")
    return with_model_features(matrix).select(
        *MATRIX_KEYS, "trainset", label, "features", *extra_cols
    )
