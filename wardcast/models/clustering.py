"""K-means segmentation, with segments numbered in descending order of size."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.sampling import DEFAULT_SEED
from wardcast.models.training_set import VECTOR_COL, choose_partition_count, to_vector
from wardcast.sources.workspace import checkpoint, materialize


def assign_segments(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_segments: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``segment`` column with up to ``num_segments`` clusters, where 1 is the largest.

    Points are deduplicated and weighted by frequency, which greatly reduces the size of count data.
    """
    df = materialize(df, "points")
    distinct_df = df.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    num_points = distinct_df.count()
    if num_points == 0:
        return df.withColumn("segment", F.lit(1))
    vector = to_vector(F.array(*feature_cols))
    partitioned_df = distinct_df.repartition(
        choose_partition_count(num_points), F.xxhash64(*feature_cols)
    )
    points = checkpoint(
        partitioned_df.sortWithinPartitions(*feature_cols).select(vector, "weight")
    )
    model = KMeans(
        featuresCol=VECTOR_COL,
        weightCol="weight",
        predictionCol="_cluster",
        k=num_segments,
        maxIter=100,
        tol=1e-3,
        seed=seed,
    ).fit(points)

    sizes = dict(model.transform(points).groupBy("_cluster").sum("weight").collect())
    clusters_by_size = sorted(sizes, key=lambda cluster: (-sizes[cluster], cluster))
    segment = F.array_position(F.lit(clusters_by_size), F.col("_cluster")).cast("int")
    return model.transform(df.select("*", vector)).select(
        *df.columns, segment.alias("segment")
    )
