"""Cluster communes into housing market segments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from deedworks.operators.medians import compute_exact_medians
from deedworks.operators.staging import stage, stage_with_metrics

_PROFILE_COLUMNS = ("codinsee", "n_sales", "median_price_m2", "flat_share")

# Price comes first so that sorting the centroids numbers the segments in ascending price order.
_FEATURE_EXPRS = {
    "price": "ln(median_price_m2)",
    "activity": "ln(n_sales)",
    "flats": "flat_share",
}

# k-means|| samples its initial centroids per partition, so fixed partitioning keeps results reproducible.
_NUM_PARTITIONS = 4

_MAX_ATTEMPTS = 20


def cluster_communes(
    dwellings: DataFrame, num_segments: int = 5, min_sales: int = 5
) -> DataFrame:
    """Cluster communes with at least ``min_sales`` sales by price, sales volume and share of flats."""
    profiles = compute_exact_medians(
        stage(dwellings.select("codinsee", "kind", "price_m2"), "sales"),
        ["codinsee"],
        "price_m2",
        "median_price_m2",
        n_sales="count(*)",
        flat_share="count_if(kind = 'flat') / count(*)",
    )
    points = _standardise_features(profiles.filter(f"n_sales >= {min_sales}"))
    num_segments = points.select("features").distinct().limit(num_segments).count()
    if num_segments < 2:
        return points.selectExpr(*_PROFILE_COLUMNS, "1 AS segment")
    model = _fit_kmeans(points, num_segments)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid) + 1) for centroid in centroids
    )
    return model.transform(points).selectExpr(
        *_PROFILE_COLUMNS, f"array({segment_ids})[prediction] AS segment"
    )


def _standardise_features(communes: DataFrame) -> DataFrame:
    """Add a ``features`` vector scaled to zero mean and unit variance; constant features become 0.

    The means and standard deviations are rounded so that they don't depend on task completion order.
    """
    stat_exprs = {
        name: f"array(round(avg({expr}), 12), round(stddev_pop({expr}), 12))"
        for name, expr in _FEATURE_EXPRS.items()
    }
    communes, stats = stage_with_metrics(communes, "communes", **stat_exprs)
    scaled_features = []
    for name, expr in _FEATURE_EXPRS.items():
        mean, stddev = stats[name]
        scaled_features.append((F.expr(expr) - mean) / stddev if stddev else lit(0.0))
    return communes.withColumn("features", array_to_vector(array(*scaled_features)))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    points = points.repartition(_NUM_PARTITIONS, "codinsee").sortWithinPartitions(
        "codinsee"
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=attempt, initSteps=3 + attempt, maxIter=200
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )
