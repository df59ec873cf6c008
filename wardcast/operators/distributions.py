"""Compute statistics for many numeric columns in a single pass, with results keyed by ``feature``.

Columns are unpivoted to (position, value) and partially aggregated within each task, so only
partial aggregates are shuffled, never the unpivoted rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.aggregates import correlation, count_where
from wardcast.functions.encoding import feature_array, name_at, fast_round
from wardcast.operators.assembly import fill_missing_keys
from wardcast.operators.ordering import with_running_totals
from wardcast.sources.workspace import materialize

# Lower bound on a bin's share, which keeps the stability index finite when a bin is empty.
MIN_BIN_SHARE = 0.0001


def profile_columns(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's non-null and null counts, mean, sample stddev, min and max."""
    profile = (
        _unpivot_features(df, features, *by)
        .groupBy("position", *by)
        .agg(
            F.count("value").alias("value_count"),
            count_where(F.col("value").isNull()).alias("null_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stdev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return _with_feature_names(profile, features)


def correlate_with(df: DataFrame, features: Sequence[str], target: Column) -> DataFrame:
    """Compute each feature's Pearson correlation with ``target`` where both are non-null."""
    pairs = _unpivot_features(
        df.withColumn("target", target), features, "target"
    ).dropna()
    result = pairs.groupBy("position").agg(
        F.count("*").alias("row_count"),
        correlation(F.col("value"), F.col("target")).alias("correlation"),
    )
    return fill_missing_keys(
        _with_feature_names(result, features), "feature", features
    ).fillna({"row_count": 0})


def compute_quantile_cuts(
    df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute ``num_bins - 1`` quantile cut points for each feature that has non-null values.

    Cut points are observed values from a histogram rounded to six decimals, which bounds the error.
    """
    values = _unpivot_features(df, features).filter(F.col("value").isNotNull())
    histogram = values.groupBy(
        "position", fast_round(F.col("value")).alias("level")
    ).agg(F.count("*").alias("rows"), F.max("value").alias("cut_value"))
    cumulative = with_running_totals(
        materialize(histogram, "histogram"), "position", "level", ["rows"]
    )
    first_cut = F.expr(f"(rows_to_here - rows) * {num_bins} DIV rows_in_all + 1")
    last_cut = F.expr(
        f"least(rows_to_here * {num_bins} DIV rows_in_all, {num_bins - 1})"
    )
    cuts = cumulative.filter(first_cut <= last_cut).select(
        "position",
        F.explode(F.sequence(first_cut.cast("int"), last_cut.cast("int"))).alias(
            "cut_no"
        ),
        F.col("rows_in_all").alias("value_count"),
        "cut_value",
    )
    return _with_feature_names(cuts, features)


def compute_population_stability(
    df: DataFrame, features: Sequence[str], is_baseline: Column, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between baseline and other rows.

    Values are rounded to six decimals and binned at the baseline's exact quantiles, with a separate
    bin for nulls. PSI sums ``(q - p) * ln(q / p)`` over the two populations' bin shares. A metric
    is null if a population it depends on is empty.
    """
    values = _unpivot_features(
        df.withColumn("is_baseline", is_baseline), features, "is_baseline"
    )
    histogram = values.groupBy(
        "position", fast_round(F.col("value")).alias("level")
    ).agg(
        count_where(F.col("is_baseline")).alias("baseline"),
        count_where(~F.col("is_baseline")).alias("other"),
    )
    histogram = materialize(histogram, "histogram")
    is_null = F.col("level").isNull()
    cumulative = with_running_totals(
        histogram.filter(~is_null), "position", "level", ["baseline"]
    )
    # Cut point k is strictly below a value if and only if at least k / num_bins of the baseline is.
    cuts_below = (
        f"(baseline_to_here - baseline) * {num_bins} DIV greatest(baseline_in_all, 1)"
    )
    binned = cumulative.withColumn(
        "bin", F.expr(f"least({cuts_below}, {num_bins - 1})")
    )
    binned = binned.unionByName(histogram.filter(is_null), allowMissingColumns=True)

    groups = ("baseline", "other")
    counts = binned.groupBy("position", "bin").agg(
        *[F.sum(group).alias(group) for group in groups]
    )
    feature_window = Window.partitionBy("position")
    shares = counts.withColumns(
        {g: F.try_divide(g, F.sum(g).over(feature_window)) for g in groups}
    )
    p, q = (
        F.when(F.col(g) < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(F.col(g))
        for g in groups
    )
    in_null_bin = F.col("bin").isNull().cast("int")
    result = shares.groupBy("position").agg(
        F.sum((q - p) * F.log(q / p)).alias("stability_index"),
        *[
            F.sum(F.col(group) * in_null_bin).alias(f"{group}_null_share")
            for group in groups
        ],
    )
    return fill_missing_keys(_with_feature_names(result, features), "feature", features)


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    return df.select(
        *id_cols, F.posexplode(feature_array(features)).alias("position", "value")
    )


def _with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    named_df = df.select(name_at(features, F.col("position")).alias("feature"), "*")
    return named_df.drop("position")
