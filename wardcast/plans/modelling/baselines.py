"""Naive baseline predictors for benchmarking models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.codes import TRAINING_YEARS
from wardcast.plans.features.labels import known_outcomes, log_days
from wardcast.schemas import MEMBER_COL, YEAR_COL
from wardcast.sources.parquet import Tables


def evaluate_baselines(tables: Tables) -> DataFrame:
    """Compute the log-scale RMSE of three baselines on the later training year.

    The baselines predict 0, the prior year's overall mean, or the member's own prior-year mean.
    Labels are aggregated to a count, mean and variance per member. These are sufficient to compute
    the squared error of any per-member prediction, which avoids joining the two years.
    """
    prior_label, test_label = (
        F.when(F.col(YEAR_COL) == year, log_days()) for year in TRAINING_YEARS
    )
    outcomes = known_outcomes(tables)
    member_stats = outcomes.groupBy(MEMBER_COL).agg(
        F.avg(F.when(F.col(MEMBER_COL).isNotNull(), prior_label)).alias("own_past"),
        F.count(test_label).alias("n"),
        F.avg(test_label).alias("mean"),
        F.var_pop(test_label).alias("variance"),
    )
    member_stats = member_stats.withColumn(
        "past_mean", outcomes.select(F.zeroifnull(F.avg(prior_label))).scalar()
    )

    def compute_rmse(prediction: Column) -> Column:
        member_mse = F.col("variance") + (F.col("mean") - prediction) ** 2
        return F.sqrt(F.try_divide(F.sum(F.col("n") * member_mse), F.sum("n")))

    metrics = member_stats.agg(
        F.zeroifnull(F.sum("n")).alias("test_rows"),
        compute_rmse(F.lit(0.0)).alias("zero"),
        compute_rmse(F.col("past_mean")).alias("mean"),
        compute_rmse(F.coalesce("own_past", "past_mean")).alias("previous_year"),
    )
    return metrics.unpivot("test_rows", None, "predictor", "rmse").select(
        "predictor", "test_rows", "rmse"
    )
