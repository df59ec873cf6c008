"""Summary statistics for the training label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.codes import TRAINING_YEARS
from wardcast.plans.features.labels import DAYS_COL
from wardcast.plans.features.matrix import count_matrix_rows_by
from wardcast.sources.parquet import Tables


def profile_days(tables: Tables) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of parseable days in training rows.

    Sums use exact, zero-scale decimals to avoid losing precision as the row count grows.
    """
    histogram = count_matrix_rows_by(tables, DAYS_COL, TRAINING_YEARS).filter(
        F.col(DAYS_COL).isNotNull()
    )
    frequency = F.col("rows").cast("decimal(20, 0)")
    days = F.col(DAYS_COL)
    count = F.sum(frequency)
    total = F.sum(frequency * days)
    sum_squares = F.sum(frequency * days * days)
    variance_numerator = (count * sum_squares - total * total).cast("double")
    return histogram.agg(
        F.zeroifnull(F.sum("rows")).alias("value_count"),
        (total.cast("double") / count).alias("days_mean"),
        F.sqrt(F.try_divide(variance_numerator, count * (count - 1))).alias(
            "days_stdev"
        ),
        F.min(DAYS_COL).alias("days_min"),
        F.max(DAYS_COL).alias("days_max"),
    )
