"""K-means clustering of substances by their mass distribution across transfer classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, SUBSTANCE, filter_positive_amounts
from wastetrail.functions.numbers import to_decimal_kg, safe_divide
from wastetrail.models.common import collect_classes
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.workspace import Workspace

TABLE = "models/cluster_profiles"
NUM_CLUSTERS = 8


def cluster_substances(
    facts: DataFrame, workspace: Workspace, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each substance's k-means cluster and its Euclidean distance to the centroid.

    A profile is the share of a substance's mass in each class, so large and small flows have equal
    weight. Also publishes the centroids (each cluster's mean profile).
    """
    class_totals = filter_positive_amounts(facts, SUBSTANCE, CLASS).groupBy(
        SUBSTANCE, CLASS
    )
    class_totals = snapshot(class_totals.agg(F.sum(to_decimal_kg()).alias("kg"))).rows
    classes = [
        name for (name,) in collect_classes(class_totals.select(CLASS).distinct())
    ]
    profiles = snapshot(_build_profiles(class_totals, classes)).rows
    assignments = _assign_clusters(profiles, num_clusters)

    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(classes)))
    )
    centroid_map = F.map_from_arrays(F.lit(classes), centroid).cast(
        "map<string,double>"
    )
    centroids = workspace.publish(
        TABLE,
        assignments.groupBy("cluster_no").agg(
            F.count("*").alias("substances"), centroid_map.alias("mean_profile")
        ),
    )
    squared_diffs = F.zip_with(
        "profile", F.map_values("mean_profile"), lambda a, b: (a - b) * (a - b)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_no").select(
        SUBSTANCE, "total_kg", "cluster_no", distance.alias("distance")
    )


def _build_profiles(class_totals: DataFrame, classes: Sequence[str]) -> DataFrame:
    shares = [
        safe_divide(
            F.sum(F.when(F.col(CLASS) == name, F.col("kg")).otherwise(0)), F.sum("kg")
        )
        for name in classes
    ]
    return class_totals.groupBy(SUBSTANCE).agg(
        F.sum("kg").cast("double").alias("total_kg"),
        F.array(*shares).cast("array<double>").alias("profile"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    # Run to full convergence, so every substance is nearest to its own cluster's centroid.
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_no", maxIter=300, tol=1e-9, seed=1
    )
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    return kmeans.fit(features_df).transform(features_df).drop("features")
