"""Spark sessions configured to exercise code paths that normally require large inputs."""

from pyspark.sql import SparkSession

from lapwing.settings import SKEW_THRESHOLD_ROWS, SMALL_INPUT_BYTES


def create_session_with_conf(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session with no small-input fast path, no broadcasts and a low skew threshold.

    It also uses an unusual time zone, which must not affect results.
    """
    settings = {
        SMALL_INPUT_BYTES.name: 0,
        SKEW_THRESHOLD_ROWS.name: 22,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return create_session_with_conf(spark, settings)
