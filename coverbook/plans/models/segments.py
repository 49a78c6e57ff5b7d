"""Segment workers by their months of social, unemployment and health insurance coverage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.operators.cleaning import drop_null_rows
from coverbook.plans.masters.cleaning import clean_masters, standardize
from coverbook.plans.models.linear import feature_vector
from coverbook.sources.scratch import materialize

PROFILE_COLUMNS = ("social_months", "unemployment_months", "health_months")


def segment_masters(masters: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a k-means ``segment`` to masters with a full profile; 0 has the shortest coverage.

    Centroids are fitted on the distinct profiles, weighted by master count. The number of distinct
    profiles levels off as the data grows, which bounds the cost per iteration.
    """
    profiles = drop_null_rows(standardize(masters), PROFILE_COLUMNS).select(
        "id", *PROFILE_COLUMNS
    )
    profiles = materialize(profiles, "profiles")
    profile_counts = materialize(
        profiles.groupBy(*PROFILE_COLUMNS).count(), "distinct-profiles"
    )
    centroids = profile_counts.select(*PROFILE_COLUMNS).take(num_segments + 1)
    if not centroids:
        return profiles.withColumn("segment", F.lit(0))
    if len(centroids) > num_segments:
        kmeans = KMeans(k=num_segments, weightCol="count", seed=0, tol=0.5)
        centroids = kmeans.fit(
            profile_counts.select("count", feature_vector(PROFILE_COLUMNS))
        ).clusterCenters()
    nearest_cluster = _nearest(centroids)
    mean_coverage = F.sum(
        F.col(PROFILE_COLUMNS[0]).cast("double") * F.col("count")
    ) / F.sum("count")
    clusters = (
        profile_counts.groupBy(nearest_cluster.alias("cluster"))
        .agg(mean_coverage.alias("cover"))
        .collect()
    )
    sorted_cluster_ids = [
        row.cluster
        for row in sorted(clusters, key=lambda row: (row.cover, row.cluster))
    ]
    segment = F.array_position(F.lit(sorted_cluster_ids), nearest_cluster) - 1
    return profiles.withColumn("segment", segment.cast("int"))


def cluster_coverage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's masters into five segments by coverage duration."""
    return segment_masters(clean_masters(spark, data_dir))


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        diffs = [
            F.col(name) - float(coord)
            for name, coord in zip(PROFILE_COLUMNS, centroid, strict=True)
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(cluster_id).alias("cluster")
            )
        )
    return F.array_min(F.array(*candidates))["cluster"]
