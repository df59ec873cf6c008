"""Union DataFrames and join feature tables onto a spine (the rows required in the result)."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import literal_array


def all_not_null(keys: Sequence[str]) -> Column:
    """Return true where no key is null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return reduce(lambda a, b: a & b, (F.col(key).isNotNull() for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def tagged_union(
    tagged_dfs: Iterable[tuple[DataFrame, Mapping[str, object]]],
) -> DataFrame:
    """Union DataFrames after adding each one's tags as literal columns."""
    return union_all(
        df.withColumns({name: F.lit(value) for name, value in tags.items()})
        for df, tags in tagged_dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    return joined.drop(*right_keys.values())


def left_join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two DataFrames when the join keys may be skewed on both sides.

    Adaptive query execution splits a hot key on either side of an inner join, but only on the left
    side of a left join. So ``right`` is padded with one all-null row per unmatched key and an inner
    join is used instead. As in any left join, a null key matches nothing.
    """
    right = right.filter(all_not_null(keys))
    tagged_keys = tagged_union(
        [
            (left.select(*keys), {"_in_block": False}),
            (right.select(*keys), {"_in_block": True}),
        ]
    )
    key_presence = tagged_keys.groupBy(*keys).agg(F.max("_in_block").alias("_in_block"))
    padded = union_all([right, key_presence.filter(~F.col("_in_block")).select(*keys)])
    return join_null_safe(left, padded, keys, "inner")


def join_summaries(
    spine: DataFrame, summaries: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join summaries with at most one row per key onto the spine, with nulls where unmatched.

    The summaries are merged first, narrowest to widest. That leaves a single join with the spine,
    where adaptive query execution can split hot keys; it cannot in a chain of co-partitioned joins.
    Each summary is packed into one struct, which joins copy in bulk rather than field by field.
    """
    packed = {}
    for i, summary in enumerate(sorted(summaries, key=lambda df: len(df.columns))):
        name = f"_block{i}"
        fields = ", ".join(
            f"`{column}`" for column in summary.columns if column not in keys
        )
        packed[name] = summary.select(*keys, F.expr(f"struct({fields}) AS {name}"))
    merged = reduce(lambda a, b: a.join(b, list(keys), "full"), packed.values())
    joined = spine.join(merged, list(keys), "left")
    return joined.select(*spine.columns, *[f"{name}.*" for name in packed])


def fill_missing_keys(report: DataFrame, key: str, values: Iterable[str]) -> DataFrame:
    """Reindex a report to a fixed list of keys, adding an all-null row for each missing key."""
    single_row_df = report.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.explode(literal_array(values)).alias(key)).join(
        report, key, "left"
    )
