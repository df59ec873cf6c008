"""Compare the categories observed in claims with the fixed feature slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.codes import VOCABULARIES
from wardcast.operators.grouping import aggregate_by_key
from wardcast.operators.ordering import with_global_row_number
from wardcast.schemas import MEMBER_COL


def rank_observed_categories(claims: DataFrame) -> DataFrame:
    """Rank the values of each of the four categorical columns, including null, by claim count.

    ``fixed_slot`` is null for out-of-vocabulary categories. Dirty data can contain any number of
    these, so the ranking does not assume that a column's categories fit in a single task.
    """
    columns = [vocabulary.column for vocabulary in VOCABULARIES]

    def count_per_member(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            MEMBER_COL, F.posexplode(F.array(*columns)).alias("position", "category")
        )
        return exploded_df.groupBy(MEMBER_COL, "position", "category").count()

    counts_df = (
        aggregate_by_key(claims, [MEMBER_COL], count_per_member)
        .groupBy("position", "category")
        .agg(
            F.sum("count").alias("claim_count"),
            F.count(MEMBER_COL).alias("member_count"),
        )
    )
    sort_cols = ["position", F.desc("claim_count"), F.asc_nulls_last("category")]
    numbered_df = with_global_row_number(counts_df, sort_cols, "number")
    # Safe to broadcast: one row per categorical column.
    offsets_df = F.broadcast(
        numbered_df.groupBy("position").agg(F.min("number").alias("start"))
    )
    slots = F.array(
        *[vocabulary.slot_of(F.col("category")) for vocabulary in VOCABULARIES]
    )
    return numbered_df.join(offsets_df, "position").select(
        F.lit(columns)[F.col("position")].alias("column_name"),
        (F.col("number") - F.col("start") + 1).cast("int").alias("frequency_rank"),
        "category",
        "claim_count",
        "member_count",
        F.nullifzero(slots[F.col("position")]).alias("fixed_slot"),
    )
