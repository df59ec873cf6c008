"""Audits of member IDs, the join key used throughout the feature matrix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.aggregates import count_where
from wardcast.operators.assembly import fill_missing_keys, tagged_union
from wardcast.schemas import EXTRACTS, MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables

EVENT_BLOCKS = ("claims", "drug_counts", "lab_counts")
BLOCKS = ("members", *EVENT_BLOCKS)


def audit_keys(tables: Tables) -> DataFrame:
    """Count null, duplicate and unknown member IDs, and duplicate rows, in each extract."""
    distinct_rows = tagged_union(
        (_count_row_occurrences(tables[table]), {"table_name": table})
        for table in EXTRACTS
    )
    per_id = distinct_rows.groupBy("table_name", MEMBER_COL).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows")
    )
    # Each ID now has at most one row per table, so use a window instead of a second scan.
    is_known_member = F.max(F.col("table_name") == "members").over(
        Window.partitionBy(MEMBER_COL)
    )
    has_id = F.col(MEMBER_COL).isNotNull()
    row_count = F.col("rows")
    audit = (
        per_id.withColumn("registered", is_known_member)
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(~has_id, row_count)).alias("null_id_rows"),
            F.count(MEMBER_COL).alias("distinct_ids"),
            count_where(has_id & (row_count > 1)).alias("repeated_ids"),
            F.max(F.when(has_id, row_count)).alias("max_rows_per_id"),
            F.sum(row_count - F.col("distinct_rows")).alias("surplus_rows"),
            F.sum(F.when(has_id & ~F.col("registered"), row_count)).alias(
                "unknown_member_rows"
            ),
        )
    )
    return fill_missing_keys(audit, "table_name", EXTRACTS).fillna(0)


def compute_join_coverage(tables: Tables) -> DataFrame:
    """Count members without features and rows dropped from the matrix, per feature block and year.

    All seven tables are counted per member-year in a single aggregation to avoid joining them.
    """
    exploded_years = F.explode(F.lit(list(codes.YEARS))).alias(YEAR_COL)
    tagged_keys = tagged_union(
        [
            (
                tables["members"].select(MEMBER_COL, exploded_years),
                {"source": "members"},
            ),
            *[
                (tables[block].select(*MEMBER_YEAR), {"source": block})
                for block in EVENT_BLOCKS
            ],
            *[
                (tables[table].select(MEMBER_COL), {"source": "lists", YEAR_COL: year})
                for year, table in codes.MEMBER_TABLES.items()
            ],
        ]
    ).filter(F.col(YEAR_COL).isin(*codes.YEARS))
    per_member = tagged_keys.groupBy(*MEMBER_YEAR).agg(
        *[
            count_where(F.col("source") == source).alias(source)
            for source in ("lists", *BLOCKS)
        ]
    )
    per_year = per_member.groupBy(F.col(YEAR_COL).alias("year_mm")).agg(
        *map(_coverage_aggregates, BLOCKS)
    )
    per_block = fill_missing_keys(per_year, "year_mm", codes.YEARS).unpivot(
        "year_mm", list(BLOCKS), "block", "counts"
    )
    return per_block.select("block", "year_mm", "counts.*").fillna(0)


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .select(MEMBER_COL, "copies")
    )


def _coverage_aggregates(block: str) -> Column:
    has_id = F.col(MEMBER_COL).isNotNull()
    has_rows = F.col(block) > 0
    in_spine = has_id & (F.col("lists") > 0)
    return F.struct(
        count_where(in_spine).alias("listed_members"),
        count_where(in_spine & has_rows).alias("matched_members"),
        count_where(in_spine & ~has_rows).alias("missing_members"),
        count_where(has_id & has_rows & ~in_spine).alias("dropped_members"),
        F.sum(F.when(~in_spine, F.col(block))).alias("dropped_rows"),
    ).alias(block)
