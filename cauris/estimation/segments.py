"""K-means clustering of transfers by amount and fee percentage."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.errors import ConvergenceError
from cauris.functions.stats import log_bin
from cauris.functions.transfers import AMOUNT, FEE, unrounded_fee_pct
from cauris.plans.staging import filter_paid_transfers
from cauris.session import register_pickle_by_value
from cauris.settings import SEED

register_pickle_by_value(__name__)

Centroids = list[tuple[float, float]]

_RESTARTS = 16
_CONVERGENCE_THRESHOLD = 0.998


def segment_transfers(
    transfers: DataFrame, num_segments: int = 5, seed: int = SEED, max_passes: int = 50
) -> DataFrame:
    """Assign each paid transfer to a segment, with segments numbered by ascending amount.

    The features are log(amount) and log1p(fee percentage), both standardised. K-means is sensitive
    to initialisation, so multiple restarts run on a binned summary of the points. The best result
    is then refined on the full data until almost no assignments change. Raises `ConvergenceError`
    if that takes more than `max_passes`.
    """
    valid_df = (
        filter_paid_transfers(transfers)
        .where(F.col(FEE) >= 0)
        .select("transfert_id", AMOUNT, FEE)
    )
    points = _standardise(
        valid_df, x=F.log(F.col(AMOUNT).cast("double")), y=F.log1p(unrounded_fee_pct())
    )
    centroids = _init_centroids(points, num_segments, seed)
    if not centroids:
        return valid_df.withColumn("segment", F.lit(1))

    means, _ = _update_centroids(points, centroids, centroids, num_segments)
    for _ in range(max_passes):
        next_means, unchanged_ratio = _update_centroids(
            points, means, centroids, num_segments
        )
        if unchanged_ratio >= _CONVERGENCE_THRESHOLD and len(centroids) == len(means):
            break
        centroids, means = means, next_means
    else:
        raise ConvergenceError(
            f"the segments have not settled after {max_passes} passes"
        )
    segment_ids = (
        np.argsort(np.argsort([x for x, _ in means[: len(centroids)]], kind="stable"))
        + 1
    )
    segment = F.lit(segment_ids.tolist())[_nearest_centroid(centroids)]
    return points.select(*valid_df.columns, segment.alias("segment"))


def _standardise(df: DataFrame, **features: Column) -> DataFrame:
    features_df = df.withColumns(features)
    stat_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    )
    feature_stats = zip(features, features_df.agg(*stat_exprs).first())
    return features_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in feature_stats
        }
    )


def _squared_distances(centroids: Centroids) -> Column:
    offsets = ((F.col("x") - x, F.col("y") - y) for x, y in centroids)
    return F.array(*(dx * dx + dy * dy for dx, dy in offsets))


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centroids(
    points: DataFrame,
    centroids: Centroids,
    previous_centroids: Centroids,
    num_segments: int,
) -> tuple[Centroids, float]:
    """Run one k-means iteration, returning the cluster means and the share of unchanged points.

    Assignments are compared with those under `previous_centroids`. If there are fewer than
    `num_segments` centroids, the point farthest from its centroid seeds a new cluster.
    """
    distance_struct = F.struct(
        F.array_min(_squared_distances(centroids)).alias("distance"), "x", "y"
    )
    clusters = (
        points.withColumn("centre", _nearest_centroid(centroids))
        .groupBy("centre")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.count("*").alias("members"),
            F.count_if(F.col("centre") == _nearest_centroid(previous_centroids)).alias(
                "stayed"
            ),
            (
                F.max(distance_struct) if len(centroids) < num_segments else F.lit(None)
            ).alias("farthest"),
        )
        .collect()
    )
    means = [(row.x, row.y) for row in sorted(clusters)]
    farthest = max((row.farthest for row in clusters if row.farthest), default=None)
    if farthest and farthest.distance > 1e-24:
        means.append((farthest.x, farthest.y))
    return means, sum(row.stayed for row in clusters) / sum(
        row.members for row in clusters
    )


def _init_centroids(points: DataFrame, num_segments: int, seed: int) -> Centroids:
    """Return the best centroids from parallel k-means restarts on a grid of bounded size."""

    def run_kmeans(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["column", "row"])
        rng = np.random.default_rng([seed, int(key[0])])
        centroids, error = _weighted_kmeans(
            cells[["x", "y"]].to_numpy(), cells["weight"].to_numpy(), num_segments, rng
        )
        return pd.DataFrame(
            {"error": [error], "restart": key[0], "centres": [centroids.tolist()]}
        )

    best_run = (
        points.groupBy(log_bin("x", 16).alias("column"), log_bin("y", 16).alias("row"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight"))
        .withColumn("restart", F.explode(F.sequence(F.lit(1), F.lit(_RESTARTS))))
        .groupBy("restart")
        .applyInPandas(
            run_kmeans, "error float, restart int, centres array<array<double>>"
        )
        .orderBy("error", "restart")
        .first()
    )
    return [tuple(centroid) for centroid in best_run.centres] if best_run else []


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm with k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights.astype(float)
    while len(centroids) < num_segments and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(200):
        labels = squared_distances(centroids).argmin(axis=1)
        counts, *sums = (
            np.bincount(labels, weights * value) for value in (1, *points.T)
        )
        means = np.column_stack(sums)[counts > 0] / counts[counts > 0, None]
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids, np.average(
        squared_distances(centroids).min(axis=1), weights=weights
    )
