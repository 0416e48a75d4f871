"""K-means clustering on numeric columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import materialize

_MAX_ATTEMPTS = 10
# Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
_NO_ITERATION_LIMIT = 2**31 - 1


def with_clusters(
    df: DataFrame, columns: Sequence[str], n_clusters: int, seed: int = 18
) -> DataFrame:
    """Add ``cluster_id`` from k-means on the unscaled ``columns``. ``df`` is scanned twice.

    The model is fitted on distinct points, weighted by row count. If a cluster ends up empty despite there being
    enough distinct points, the fit is retried with a new initialization. Raise RuntimeError if all attempts fail.
    """
    vector = array_to_vector(F.array(*columns)).alias("features")
    points = materialize(
        df.groupBy(*columns).count().sortWithinPartitions(*columns)
    ).select(vector, "count")
    k = min(n_clusters, points.count())
    if k < 2:
        return df.withColumn("cluster_id", F.lit(0))
    estimator = KMeans(
        k=k,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=_NO_ITERATION_LIMIT,
        tol=1e-3,
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            estimator.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(df.select("*", vector)).drop("features")
    raise RuntimeError(
        f"None of {_MAX_ATTEMPTS} starts of k-means used all {k} clusters."
    )
