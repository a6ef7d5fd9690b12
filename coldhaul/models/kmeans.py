"""K-means for low-dimensional data, with cluster assignment as a column expression."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
)

from coldhaul.session import map_concurrently
from coldhaul.sources.scratch import materialize

SEEDS = range(4)

Centre = tuple[float, ...]


class Cluster(NamedTuple):
    """A cluster's centre, point count and sum of squared distances to the centre."""

    centre: Centre
    points: int
    cost: float


def fit_clusters(points: DataFrame, k: int, tolerance: float) -> list[Cluster]:
    """Fit `k` non-empty clusters to a table of coordinates, or one per distinct point if fewer.

    Clusters are sorted by centre, and each centre is within `tolerance` of its points' mean.
    K-means runs with several seeds on points pre-aggregated into grid cells. The full `points`
    table, which should be materialized, is rescanned only to refine the best result.
    """
    centres = _centres_from_grid(points, k, cell_width=2 * tolerance)
    while centres:
        centres = sorted(set(centres))
        stats = _run_lloyd_iteration(points, centres)
        means = [tuple(row.mean) for row in stats]
        if len(stats) < k and any(row.cost for row in stats):
            centres = [centres[row.cluster] for row in stats] + [
                _find_farthest_point(points, centres)
            ]
        elif (
            len(stats) < len(centres) or max(map(math.dist, centres, means)) > tolerance
        ):
            centres = means
        else:
            return [Cluster(c, row.points, row.cost) for c, row in zip(centres, stats)]
    return []


def nearest_centre(coordinates: Sequence[Column], centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its `cluster` index."""
    candidates = [
        struct(
            sum(F.pow(x - c, 2) for x, c in zip(coordinates, centre)).alias("distance"),
            lit(index).alias("cluster"),
        )
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _centres_from_grid(points: DataFrame, k: int, cell_width: float) -> list[Centre]:
    cells = materialize(
        points.groupBy(*(floor(col(axis) / cell_width) for axis in points.columns))
        .agg(array(*map(avg, points.columns)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return [tuple(cell.mean) for cell in first_cells]

    vectors = cells.select(array_to_vector(col("mean")).alias("features"), "weight")
    models = map_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, weightCol="weight", tol=cell_width / 4).fit(
            vectors
        ),
        SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _run_lloyd_iteration(points: DataFrame, centres: Sequence[Centre]) -> list:
    """Run one iteration of Lloyd's algorithm and return a summary row per non-empty cluster."""
    nearest = nearest_centre([col(axis) for axis in points.columns], centres)
    stats = (
        points.select("*", inline(array(nearest)))
        .groupBy("cluster")
        .agg(
            count("*").alias("points"),
            F.sum("distance").alias("cost"),
            array(*map(avg, points.columns)).alias("mean"),
        )
    )
    return sorted(stats.collect())


def _find_farthest_point(points: DataFrame, centres: Sequence[Centre]) -> Centre:
    """Return the point farthest from its nearest centre, used to seed a missing cluster."""
    nearest = nearest_centre([col(axis) for axis in points.columns], centres)
    return tuple(points.orderBy(nearest["distance"].desc(), *points.columns).first())
