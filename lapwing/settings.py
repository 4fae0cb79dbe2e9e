"""Spark session settings that tune job execution without affecting results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Approximate row count at which an ordered group is treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = Setting("spark.lapwing.crowdedGroupRows", 500_000)

# Target number of rows per task for steps that hold their rows in memory.
TASK_ROWS = Setting("spark.lapwing.taskRows", 500_000)

# Session, event and response inputs below this file size use plans that rely on broadcast joins.
SMALL_INPUT_BYTES = Setting("spark.lapwing.smallInputBytes", 16 * 1024 * 1024)

# Maximum total size of new files per micro-batch. A batch always includes at least one file.
STREAM_BATCH_BYTES = Setting("spark.lapwing.streamBatchBytes", 256 * 1024**3)
