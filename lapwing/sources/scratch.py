"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local Spark property, inherited by the threads that `run_concurrently` starts.
_SCOPE_PROPERTY = "lapwing.scratchScope"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _is_local_master(sc.master):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lapwing-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/lapwing-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` for reuse or to truncate a long lineage.

    The result is written as Parquet, which gives downstream steps column pruning and accurate
    size statistics for join planning. The directory created here is deleted when the enclosing
    `scratch_scope` exits, or on application exit if there is no active scope.
    """
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    output_dir = (
        f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "scratch")
    )
    rows.write.parquet(output_dir)
    if not scope_dir:
        fs, path = resolve_hadoop_path(spark, output_dir)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. Results must be saved before the block ends."""
    sc = spark.sparkContext
    scope_dir = new_folder(spark, "scratch")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        fs, path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a location on any storage Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching `pattern`, fetched as one string to avoid a Py4J call per path."""
    fs, path = resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
    if paths is None:
        return []
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")
