"""Detect raw values that the feature build parses as null or cannot map to a category."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.parsing import parse_integer, parse_top_coded
from wardcast.operators.assembly import tagged_union
from wardcast.plans.features.labels import DAYS_COL
from wardcast.plans.features.monthly_counts import DRUGS, LABS
from wardcast.schemas import YEAR_COL
from wardcast.sources.parquet import Tables


def find_unparseable_values(tables: Tables) -> DataFrame:
    """Return each distinct unparseable value with its table, column and row count."""
    unparseable_df = tagged_union(
        (_find_unparseable_cells(tables[table], checks), {"table_name": table})
        for table, checks in _parse_checks().items()
    )
    return unparseable_df.groupBy("table_name", "column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def _find_unparseable_cells(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    invalid_values = [
        F.when(~is_valid, F.col(name).cast("string")).alias(name)
        for name, is_valid in checks.items()
    ]
    unpivoted_df = df.select(invalid_values).selectExpr(
        f"stack({len(checks)}, {', '.join(f'{name!r}, {name}' for name in checks)})"
    )
    return unpivoted_df.toDF("column_name", "raw_value").filter(
        F.col("raw_value").isNotNull()
    )


def _parse_checks() -> dict[str, dict[str, Column]]:
    """Return the predicates that valid values must satisfy, keyed by table and column."""
    year_check = _allowed_values_check(YEAR_COL, codes.YEARS)
    claim_checks = (
        year_check
        | _top_coded_count_check("paydelay", codes.PAY_DELAY_CAP)
        | _smallint_check("suplos")
    )
    for name, labels in codes.CLAIM_LABELS.items():
        claim_checks |= _allowed_values_check(name, labels)
    age_check = _allowed_values_check("ageatfirstclaim", codes.AGE_INDICATORS.values())
    truncation_check = _smallint_check("claimstruncated")
    return {
        "claims": claim_checks,
        "members": age_check
        | _allowed_values_check("sex", codes.SEX_INDICATORS.values()),
        **{
            spec.table: year_check | _top_coded_count_check(spec.column, spec.cap)
            for spec in (DRUGS, LABS)
        },
        **{
            table: truncation_check | _smallint_check(DAYS_COL)
            for table in codes.LABEL_TABLES.values()
        },
        codes.TARGET_TABLE: truncation_check,
    }


def _allowed_values_check(
    col_name: str, labels: Iterable[str | None]
) -> dict[str, Column]:
    return {
        col_name: F.col(col_name).isin([label for label in labels if label is not None])
    }


def _top_coded_count_check(col_name: str, cap: int) -> dict[str, Column]:
    return {col_name: parse_top_coded(F.col(col_name), cap).isNotNull()}


def _smallint_check(col_name: str) -> dict[str, Column]:
    return {
        col_name: parse_integer(F.col(col_name).cast("string"), "smallint").isNotNull()
    }
