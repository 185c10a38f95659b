"""Tone profiles: clusters and principal components of the seven standardised lexicon shares."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    col,
    count,
    lit,
    max_by,
    sqrt,
    when,
)

from filingtone.layout import CATEGORIES
from filingtone.models.scaling import standardize_features
from filingtone.operators.results import SECTION_RESULT_KEYS
from filingtone.sources.tables import create_small_table
from filingtone.workspace import materialize


class Profiles(NamedTuple):
    """Per-section results and a small summary table of the fitted clusters or components."""

    sections: DataFrame
    summary: DataFrame


def _coordinates() -> list[Column]:
    return [col("point")[axis] for axis in range(len(CATEGORIES))]


def _compute_centroids(clustered_df: DataFrame) -> DataFrame:
    means = (
        avg(value).alias(name)
        for name, value in zip(CATEGORIES, _coordinates(), strict=True)
    )
    has_distinct_points = (F.min("point") != F.max("point")).alias("mixed")
    return materialize(
        clustered_df.groupBy("cluster").agg(
            count("*").alias("n_sections"), *means, has_distinct_points
        )
    )


def _with_centroid_distance(clustered_df: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_diffs = (
        (value - col(name)) ** 2
        for name, value in zip(CATEGORIES, _coordinates(), strict=True)
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of sections.
    return clustered_df.join(broadcast(centroids), "cluster").withColumn(
        "distance", sqrt(sum(squared_diffs))
    )


def cluster_profiles(
    results: DataFrame, n_clusters: int = 8, seed: int = 1
) -> Profiles:
    """Cluster the sections with k-means. No cluster is left empty while another contains distinct points."""
    scaled_df = standardize_features(results, CATEGORIES, SECTION_RESULT_KEYS)
    clustered_df = scaled_df.withColumn("cluster", lit(0))
    # k-means needs two distinct points. If all points are identical, standardisation maps them to the origin.
    if not scaled_df.filter(array_max("point") > 0).isEmpty():
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster"
        )
        clustered_df = k_means.fit(scaled_df).transform(scaled_df)
    centroids = _compute_centroids(clustered_df)

    # k-means can return fewer clusters than requested. Reseed each empty one with the point farthest from its centroid.
    non_empty_clusters = {row.cluster for row in centroids.select("cluster").collect()}
    for empty_cluster in sorted(set(range(n_clusters)) - non_empty_clusters):
        outlier = (
            _with_centroid_distance(clustered_df, centroids)
            .filter("mixed")
            .agg(max_by("point", "distance"))
            .first()[0]
        )
        if outlier is None:
            break
        new_assignment = when(col("point") == lit(outlier), empty_cluster).otherwise(
            col("cluster")
        )
        clustered_df = clustered_df.withColumn("cluster", new_assignment)
        centroids = _compute_centroids(clustered_df)
    sections = _with_centroid_distance(clustered_df, centroids).select(
        *SECTION_RESULT_KEYS, "cluster", "distance"
    )
    return Profiles(sections, centroids.drop("mixed"))


def _project_onto_axis(axis: Sequence[float]) -> Column:
    return sum(
        value * loading for value, loading in zip(_coordinates(), axis, strict=True)
    )


def principal_components(results: DataFrame, n_components: int = 2) -> Profiles:
    """Project section tone onto its principal components, each signed so its largest-magnitude loading is positive.

    Both tables are empty unless there are more sections than components.
    """
    scaled_df = standardize_features(results, CATEGORIES, SECTION_RESULT_KEYS)
    pc_names = [f"pc{number + 1}" for number in range(n_components)]
    schema = ", ".join(
        [
            "component string",
            "variance_share double",
            *(f"{c} double" for c in CATEGORIES),
        ]
    )
    if scaled_df.count() <= n_components:
        empty_df = scaled_df.filter(lit(False)).select(
            *SECTION_RESULT_KEYS, *(lit(0.0).alias(name) for name in pc_names)
        )
        return Profiles(empty_df, create_small_table(results.sparkSession, [], schema))

    model = PCA(k=n_components, inputCol="features").fit(scaled_df)
    axes = [
        (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
        for axis in model.pc.toArray().T
    ]
    loadings = [
        (name, variance_share, *axis)
        for name, variance_share, axis in zip(
            pc_names, model.explainedVariance, axes, strict=True
        )
    ]
    scores = (
        _project_onto_axis(axis).alias(name)
        for name, axis in zip(pc_names, axes, strict=True)
    )
    return Profiles(
        scaled_df.select(*SECTION_RESULT_KEYS, *scores),
        create_small_table(results.sparkSession, loadings, schema),
    )
