"""Care utilization reports: monthly activity, prior-year history and top utilizers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.parsing import decode_buckets
from wardcast.operators.assembly import all_not_null, join_summaries, union_all
from wardcast.operators.selection import get_top_n_per_key
from wardcast.operators.grouping import aggregate_by_key
from wardcast.plans.features.claims import decode_claims
from wardcast.plans.features.labels import DAYS_COL, MATRIX_KEY_NAMES, build_spine
from wardcast.plans.features.monthly_counts import DRUGS, LABS
from wardcast.schemas import MEMBER_COL, MEMBER_YEAR, YEAR_COL
from wardcast.sources.parquet import Tables

MONTHS = tuple(codes.SERVICE_MONTHS.values())
RECENT_MONTHS = 3


def build_monthly_panel(tables: Tables) -> DataFrame:
    """Build 12 rows per active member-year with claim, drug, lab and running claim counts.

    Months are aggregated in wide format and then unpivoted, which fills in missing months and
    computes running counts with a single shuffle and no window function.
    """
    events = union_all(
        [
            tables["claims"].select(*MEMBER_YEAR, "dsfs", F.lit(1).alias("claim")),
            *[
                tables[spec.table].withColumn(spec.source, spec.value())
                for spec in (DRUGS, LABS)
            ],
        ]
    )
    valid_events = events.filter(
        all_not_null(MEMBER_YEAR) & F.col("dsfs").isin(*codes.SERVICE_MONTHS)
    )
    valid_events = valid_events.withColumn(
        "month_no", decode_buckets(F.col("dsfs"), codes.SERVICE_MONTHS)
    )
    agg_exprs = [
        F.expr(
            f"zeroifnull(sum(if(month_no = {month}, {source}, NULL))) AS {source}{month}"
        )
        for source in ("claim", DRUGS.source, LABS.source)
        for month in MONTHS
    ]
    wide_df = aggregate_by_key(
        valid_events, MEMBER_YEAR, lambda df: df.groupBy(*MEMBER_YEAR).agg(*agg_exprs)
    )

    def build_rolling_sum(end_month: int, num_months: int) -> str:
        return " + ".join(
            f"claim{month}"
            for month in MONTHS
            if end_month - num_months < month <= end_month
        )

    month_structs = [
        f"struct({month} AS month_no, claim{month} AS claim_count, drug{month} AS drug_total, "
        f"lab{month} AS lab_total, {build_rolling_sum(month, len(MONTHS))} AS claims_to_date, "
        f"{build_rolling_sum(month, RECENT_MONTHS)} AS claims_last_{RECENT_MONTHS})"
        for month in MONTHS
    ]
    return wide_df.selectExpr(
        *MEMBER_YEAR, f"inline(array({', '.join(month_structs)}))"
    )


def build_history_features(tables: Tables) -> DataFrame:
    """Join prior-year utilization features and lagged hospital days onto the spine.

    ``known_days`` is the prior year's label, i.e. the days spent in hospital during the feature
    year. There is no target leakage: no feature depends on a row's own label or on a later year.
    """
    claims = decode_claims(tables["claims"]).filter(F.col(MEMBER_COL).isNotNull())
    current_year_df = claims.groupBy(*MEMBER_YEAR).agg(F.count("*").alias("no_claims"))
    events = union_all(
        [
            claims.select(
                *MEMBER_YEAR, "charlsonindexi", "lengthofstay", F.lit(1).alias("claim")
            ),
            *[
                tables[spec.table].select(*MEMBER_YEAR, F.lit(1).alias(spec.source))
                for spec in (DRUGS, LABS)
            ],
            build_spine(tables, codes.TRAINING_YEARS).select(*MEMBER_YEAR, DAYS_COL),
        ]
    )
    prior_years = list(codes.YEARS[:-1])
    next_years = list(codes.YEARS[1:])
    next_year = F.map_from_arrays(F.lit(prior_years), F.lit(next_years))[
        F.col(YEAR_COL)
    ]
    known_stay_flag = F.col("claim") * F.col("lengthofstay").isNotNull().cast("int")
    prior_year_df = (
        events.filter(F.col(MEMBER_COL).isNotNull() & F.col(YEAR_COL).isin(prior_years))
        .groupBy(MEMBER_COL, next_year.alias(YEAR_COL))
        .agg(
            F.sum("claim").alias("prev_no_claims"),
            F.max("charlsonindexi").alias("prev_charlsonindexi_max"),
            F.sum(known_stay_flag).alias("prev_los_tot_known"),
            F.sum(DRUGS.source).alias("prev_drugcount_months"),
            F.sum(LABS.source).alias("prev_labcount_months"),
            F.max(DAYS_COL).alias("known_days"),
        )
    )
    joined = join_summaries(
        build_spine(tables), [current_year_df, prior_year_df], MEMBER_YEAR
    )
    return joined.select(
        *MEMBER_YEAR,
        DAYS_COL,
        "no_claims",
        "prev_no_claims",
        (F.col("no_claims") - F.col("prev_no_claims")).alias("claims_change"),
        "prev_charlsonindexi_max",
        "prev_los_tot_known",
        "prev_drugcount_months",
        "prev_labcount_months",
        "known_days",
    ).withColumnsRenamed(MATRIX_KEY_NAMES)


def find_top_utilizers(claims: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each year's top members by claim count, with their share, providers and stay days.

    The more expensive aggregates are computed only for the top members. There are at most
    ``top_n`` of them per year, so they are safe to broadcast.
    """
    claims = decode_claims(claims).filter(F.col(YEAR_COL).isin(*codes.YEARS))
    member_claims = claims.filter(F.col(MEMBER_COL).isNotNull())
    counts = member_claims.groupBy(*MEMBER_YEAR).agg(F.count("*").alias("claim_count"))
    top_members = get_top_n_per_key(
        counts, [YEAR_COL], [F.desc("claim_count"), MEMBER_COL], top_n, "member_rank"
    )
    details = (
        member_claims.join(F.broadcast(top_members), list(MEMBER_YEAR))
        .groupBy(*top_members.columns)
        .agg(
            F.count_distinct("providerid").alias("provider_count"),
            F.zeroifnull(F.sum("lengthofstayi")).alias("stay_days"),
        )
    )
    year_totals = claims.groupBy(YEAR_COL).agg(F.count("*").alias("year_claims"))
    return details.join(F.broadcast(year_totals), YEAR_COL).select(
        YEAR_COL,
        "member_rank",
        MEMBER_COL,
        "claim_count",
        (F.col("claim_count") / F.col("year_claims")).alias("claim_share"),
        "provider_count",
        "stay_days",
    )
