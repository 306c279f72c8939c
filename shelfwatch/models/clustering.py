"""K-means clustering of price trajectories (the rows of the heatmap)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfwatch.functions.numbers import pct_change
from shelfwatch.operators.growth import change_from_baseline
from shelfwatch.operators.series import (
    WeeklySeries,
    fill_forward,
    collect_in_week_order,
)
from shelfwatch.session import run_concurrently, materialize

CLUSTER_COUNT = 5
SEEDS = (1, 2, 3, 4)
PARTITIONS = 8


def build_trajectories(series: WeeklySeries) -> DataFrame:
    """For each key with a positive baseline, return the percent change in each later week. Gaps are forward-filled."""
    calendar = series.calendar
    changes = collect_in_week_order(pct_change("filled_median", "baseline"))
    return (
        change_from_baseline(series, fill_forward(series))
        .filter("baseline > 0")
        .groupBy(*series.keys, "baseline")
        .agg(
            F.slice(changes, calendar.baseline_weeks + 1, calendar.week_count).alias(
                "trajectory"
            )
        )
    )


def cluster_trajectories(
    series: WeeklySeries,
    cluster_count: int = CLUSTER_COUNT,
    partition_count: int = PARTITIONS,
) -> DataFrame:
    """Return each key's `cluster` and the Euclidean `distance` from its trajectory to the cluster centroid.

    K-means can converge to a poor local optimum, especially with outliers, so the best fit of several seeds is used.
    """
    keys = series.keys
    trajectories = materialize(build_trajectories(series))
    if (
        trajectories.isEmpty()
        or series.calendar.week_count <= series.calendar.baseline_weeks
    ):
        return trajectories.selectExpr(
            *keys, "baseline", "0 AS cluster", "0D AS distance"
        )

    # K-means initialisation depends on partitioning and row order, so pin both regardless of the row count.
    partitioned = trajectories.repartition(partition_count, *keys).sortWithinPartitions(
        *keys
    )
    points = materialize(
        partitioned.withColumn("features", array_to_vector("trajectory"))
    )
    # The block solver fails if there are fewer distinct points than clusters.
    fit_tasks = (
        partial(
            KMeans(
                k=cluster_count, seed=seed, solver="row", predictionCol="cluster"
            ).fit,
            points,
        )
        for seed in SEEDS
    )
    model = min(
        run_concurrently(trajectories.sparkSession, *fit_tasks),
        key=lambda fit: float(f"{fit.summary.trainingCost:.9g}"),
    )

    assignments = model.transform(points)
    centroids = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = "zip_with(trajectory, mean, (a, b) -> (a - b) * (a - b))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    # There is one centroid per cluster, so the broadcast does not grow with the number of keys.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        *keys, "baseline", "cluster", distance
    )
