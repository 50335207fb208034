"""Driver profiles from k-means clustering of finishing rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.scoring import PODIUM_PLACES, SCORED_PLACES, finished_within
from gridlake.storage import materialize, staged

RATE_COLUMNS = ("podium_rate", "top_ten_rate", "unclassified_rate")

# K-means can leave a cluster empty; if so, it is retried with random initialization.
_INIT_MODES = ("k-means||", *["random"] * 9)


def finishing_rates(results: DataFrame, min_entries: int) -> DataFrame:
    """Return podium, top-ten and unclassified rates for drivers with at least `min_entries` entries."""
    outcomes = (
        finished_within(PODIUM_PLACES),
        finished_within(SCORED_PLACES),
        F.isnull("position"),
    )
    rates = [
        F.avg(outcome.cast("int")).alias(name)
        for name, outcome in zip(RATE_COLUMNS, outcomes)
    ]
    drivers = results.groupBy("driver_id").agg(F.expr("count(*) AS entries"), *rates)
    return drivers.filter(f"entries >= {min_entries}")


def cluster_drivers(
    results: DataFrame, num_clusters: int = 4, min_entries: int = 10
) -> DataFrame:
    """Cluster drivers by finishing rates. Clusters are numbered from 0 by descending podium rate."""
    drivers = materialize(finishing_rates(results, min_entries))
    centroids = sorted(_fit_centroids(drivers, num_clusters), reverse=True)
    distance_exprs = [
        " + ".join(
            f"pow({rate} - {value!r}D, 2)"
            for rate, value in zip(RATE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    with_distances = drivers.withColumn(
        "distances", F.expr(f"array({', '.join(distance_exprs) or '0D'})")
    )
    return with_distances.selectExpr(
        *drivers.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )


def _fit_centroids(drivers: DataFrame, num_clusters: int) -> list[tuple[float, ...]]:
    """Run k-means on the distinct points, weighted by driver count, and return the centroids."""
    points = drivers.groupBy(*RATE_COLUMNS).agg(F.expr("double(count(*)) AS weight"))
    with staged(
        points.withColumn("features", array_to_vector(F.array(*RATE_COLUMNS)))
    ) as points:
        sample = points.select(*RATE_COLUMNS).take(num_clusters + 1)
        if len(sample) <= num_clusters:
            return [tuple(point) for point in sample]
        for seed, init_mode in enumerate(_INIT_MODES):
            kmeans = KMeans(
                k=num_clusters, initMode=init_mode, seed=seed, weightCol="weight"
            )
            model = kmeans.setMaxIter(200).setTol(1e-6).fit(points)
            if all(model.summary.clusterSizes):
                return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {len(_INIT_MODES)} starts"
    )
