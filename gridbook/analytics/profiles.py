"""Clustering of municipalities by the size distribution of their solar units."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.workspace import materialize

# Balcony, household, commercial and large units.
SIZE_CLASSES = {
    "share_tiny": "gross_kw < 2",
    "share_small": "gross_kw >= 2 AND gross_kw < 15",
    "share_medium": "gross_kw >= 15 AND gross_kw < 100",
    "share_large": "gross_kw >= 100",
}
SHARE_COLUMNS = list(SIZE_CLASSES)


def compute_size_distribution(solar: DataFrame) -> DataFrame:
    """Compute each municipality's unit count and the share of units in each size class."""
    shares = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in SIZE_CLASSES.items()
    )
    valid_units = solar.where("municipality_key IS NOT NULL AND gross_kw > 0")
    return valid_units.groupBy("municipality_key").agg(
        F.expr("count(*) AS units"), *shares
    )


def cluster_size_distributions(
    distributions: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster_no`` with no empty clusters. With at most ``k`` distinct points, each gets its own."""
    distributions = materialize(distributions)
    centroids = [
        list(row)
        for row in distributions.select(*SHARE_COLUMNS)
        .distinct()
        .orderBy(*SHARE_COLUMNS)
        .take(k + 1)
    ]
    if len(centroids) <= k:
        return _assign_clusters(distributions, centroids).drop("distance")

    vectors = distributions.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    )
    centroids = [
        centroid.tolist()
        for centroid in KMeans(k=k, seed=seed, tol=0.01).fit(vectors).clusterCenters()
    ]
    while True:
        assigned = _assign_clusters(distributions, centroids)
        farthest = dict(
            assigned.groupBy("cluster_no")
            .agg(F.max(F.struct("distance", *SHARE_COLUMNS)))
            .collect()
        )
        if len(farthest) == k:
            return assigned.drop("distance")
        # K-means can leave a cluster empty. Reseed it with the point farthest from its assigned centroid.
        centroids = [
            *(centroids[cluster_no] for cluster_no in sorted(farthest)),
            list(max(farthest.values())[1:]),
        ]


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the municipality count and mean size distribution of each cluster."""
    return clustered.groupBy("cluster_no").agg(
        F.expr("count(*) AS municipalities"),
        *(F.avg(s).alias(s) for s in SHARE_COLUMNS),
    )


def _assign_clusters(
    distributions: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return distributions.selectExpr(
        "*",
        f"CAST(array({', '.join(squared_distances)}) AS array<double>) AS distances",
    ).selectExpr(
        *distributions.columns,
        "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS cluster_no",
        "array_min(distances) AS distance",
    )
