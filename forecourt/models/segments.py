"""Market segmentation using k-means over standardised year, distance and log price.

MLlib's k-means initialisation depends on partitioning, and it may leave a cluster empty. This
implementation samples initial centroids from all distinct points by hashing their values, runs
one aggregation per iteration of Lloyd's algorithm, and reinitialises empty clusters.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    lit,
    log,
    stddev_pop,
    when,
)

from forecourt.functions.columns import constant
from forecourt.functions.draws import hash_to_uniform
from forecourt.operators import encoding
from forecourt.sources.tables import create_small_table
from forecourt.storage.scratch import checkpoint, stage

CLUSTER_FEATURES = ("year", "kms_driven", "log_price")

# Stop iterating once at most this fraction of listings would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

_SCALED_COLUMNS = tuple(f"z_{feature}" for feature in CLUSTER_FEATURES)
_AVERAGED_COLUMNS = ("price", "year", "kms_driven", *_SCALED_COLUMNS)
_PROFILE_SCHEMA = {
    "segment": "int",
    "listings": "bigint",
    **{f"mean_{n}": "double" for n in _AVERAGED_COLUMNS},
}


@dataclass(frozen=True)
class Segmentation:
    """Listings labelled by `segment`, per-segment counts and means, and the iteration count."""

    listings: DataFrame
    profiles: DataFrame
    passes: int


def segment_market(
    listings: DataFrame, segments: int = 8, seed: int = 0
) -> Segmentation:
    """Cluster listings with positive prices. Segments are numbered from 1 by mean price."""
    scaled_df = _standardise_features(encoding.log_target(stage(listings)))
    totals = (
        F.sum(col(name).cast("double")).alias(f"sum_{name}")
        for name in _AVERAGED_COLUMNS
    )
    points = checkpoint(
        scaled_df.groupBy(*_SCALED_COLUMNS).agg(F.count("*").alias("listings"), *totals)
    )

    centroids = _seeds(points, segments, seed)
    clusters = []
    iterations = 0
    if len(centroids):
        centroids, clusters, iterations = _run_kmeans(points, centroids)

    clusters_by_price = sorted(
        clusters, key=lambda cluster: cluster["sum_price"] / cluster["listings"]
    )
    ranked_ids = constant(
        [cluster["cluster"] for cluster in clusters_by_price], "array<int>"
    )
    profiles = [
        (
            segment,
            cluster["listings"],
            *(cluster[f"sum_{n}"] / cluster["listings"] for n in _AVERAGED_COLUMNS),
        )
        for segment, cluster in enumerate(clusters_by_price, start=1)
    ]
    segment = (
        array_position(ranked_ids, _nearest_centroid(centroids))
        .cast("int")
        .alias("segment")
    )
    return Segmentation(
        scaled_df.select(*listings.columns, segment),
        create_small_table(listings.sparkSession, _PROFILE_SCHEMA, profiles),
        iterations,
    )


def _standardise_features(rows: DataFrame) -> DataFrame:
    stddevs = (
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in CLUSTER_FEATURES
    )
    means, scales = rows.agg(
        array(*map(avg, CLUSTER_FEATURES)), array(*stddevs)
    ).collect()[0]
    return rows.withColumns(
        {
            f"z_{feature}": (col(feature) - mean) / scale if scale else lit(0.0)
            for feature, mean, scale in zip(
                CLUSTER_FEATURES, means, scales, strict=True
            )
        }
    )


def _seeds(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Choose distinct initial centroids with k-means++, scanning all points once per centroid.

    A point's weight is its listing count times its squared distance to the nearest chosen centroid.
    Taking the lowest ratio of an exponential variate to weight samples in proportion to weight.
    """
    hash_cols = [col(f"sum_{name}") for name in ("year", "kms_driven", "price")]
    centroids = np.empty((0, len(CLUSTER_FEATURES)))
    while len(centroids) < count:
        distance = coalesce(array_min(_squared_distances(centroids)), lit(1.0))
        exp_variate = -log(hash_to_uniform(lit(f"{seed}:{len(centroids)}"), *hash_cols))
        candidates_df = points.where(distance > 0).orderBy(
            exp_variate / (col("listings") * distance), *_SCALED_COLUMNS
        )
        next_centroid = candidates_df.select(*_SCALED_COLUMNS).first()
        if next_centroid is None:
            break
        centroids = np.vstack([centroids, next_centroid])
    return centroids


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, list[Row], int]:
    """Run Lloyd's algorithm and return the final centroids, their clusters and the iteration count.

    Every iteration that reassigns a point lowers the sum of squared distances, so the loop terminates.
    """
    clusters = _aggregate_clusters(points, centroids, centroids)
    for iterations in itertools.count(1):
        new_centroids = np.array(
            [
                [c[f"sum_{name}"] / c["listings"] for name in _SCALED_COLUMNS]
                for c in clusters
            ]
        )
        all_nonempty = len(new_centroids) == len(centroids)
        while len(new_centroids) < len(centroids):
            distance_desc = array_min(_squared_distances(new_centroids)).desc()
            new_centroids = np.vstack(
                [
                    new_centroids,
                    points.orderBy(distance_desc, *_SCALED_COLUMNS)
                    .select(*_SCALED_COLUMNS)
                    .first(),
                ]
            )
        new_clusters = _aggregate_clusters(points, new_centroids, centroids)
        num_reassigned = sum(cluster["moved"] for cluster in new_clusters)
        if all_nonempty and num_reassigned <= _CONVERGENCE_TOLERANCE * sum(
            cluster["listings"] for cluster in clusters
        ):
            return centroids, clusters, iterations
        centroids, clusters = new_centroids, new_clusters


def _aggregate_clusters(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> list[Row]:
    """Collect per-cluster totals, including the listings reassigned since `previous_centroids`."""
    reassigned = when(
        col("cluster") != _nearest_centroid(previous_centroids), col("listings")
    ).otherwise(0)
    totals = (
        F.sum(name).alias(name)
        for name in ("listings", *(f"sum_{n}" for n in _AVERAGED_COLUMNS))
    )
    assigned_df = points.withColumn("cluster", _nearest_centroid(centroids))
    return sorted(
        assigned_df.groupBy("cluster")
        .agg(*totals, F.sum(reassigned).alias("moved"))
        .collect()
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from the row to each centroid."""
    distances = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(distances)})").cast("array<double>")
