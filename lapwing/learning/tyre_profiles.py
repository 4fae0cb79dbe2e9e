"""Cluster driver-seasons by their use of dry compounds in races."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from lapwing.domain import DRIVER_SEASON_KEY, DRY_COMPOUNDS
from lapwing.functions.columns import alias_columns, safe_divide
from lapwing.models.timing import Source, Timing
from lapwing.registry import job
from lapwing.sources.scratch import materialize

NUM_PROFILES = 4
SHARE_COLUMNS = {
    f"{name.lower()}_share": f"{name.lower()}_lap_count" for name in DRY_COMPOUNDS
}

_POINTS_PER_TASK = 1_000_000
_KMEANS_PARAMS = {"initSteps": 3, "maxIter": 100, "tol": 1e-3}


def assign_clusters(
    df: DataFrame, feature_columns: list[str], num_clusters: int
) -> DataFrame:
    """Add a k-means `cluster` column based on `feature_columns`. Reads `df` twice."""
    features = array_to_vector(array(*feature_columns)).alias("features")
    points = materialize(df.groupBy(*feature_columns).count())
    num_points = points.count()
    if num_points == 0:
        return df.withColumn("cluster", lit(0))
    # K-means initialisation draws random numbers per partition. Partition and sort by the features
    # so that it is deterministic regardless of the input layout.
    partitioned = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), *feature_columns
    )
    partitioned = partitioned.sortWithinPartitions(*feature_columns).select(
        features, "count"
    )
    model = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        seed=0,
        **_KMEANS_PARAMS,
    ).fit(partitioned)
    return model.transform(df.select("*", features)).drop("features")


@job
def cluster_tyre_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster driver-seasons into four profiles by their shares of soft, medium and hard laps."""
    seasons = (
        Timing.of(spark, source).season_stats("compound").where("total_race_laps > 0")
    )
    shares = {
        share: safe_divide(laps, "total_race_laps")
        for share, laps in SHARE_COLUMNS.items()
    }
    profiles = materialize(seasons.select(*DRIVER_SEASON_KEY, *alias_columns(**shares)))
    return assign_clusters(profiles, list(SHARE_COLUMNS), NUM_PROFILES)
