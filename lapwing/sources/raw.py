"""Raw table readers. A source directory has one ``<table>.parquet`` file or directory per table."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from lapwing.domain import SESSION_KEY
from lapwing.operators.skew import SkewCondition, detect_skewed_groups, join_lookup
from lapwing.settings import STREAM_BATCH_BYTES
from lapwing.sources.schemas import SOURCE_SCHEMAS, to_ddl
from lapwing.sources.tables import build_pushdown_filter, table_path


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
        table_path(source, name)
    )


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table as a streaming file source."""
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    pattern = table_path(source, name).removesuffix("parquet") + "{parquet}"
    return (
        spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[name]))
        .option("maxBytesPerTrigger", STREAM_BATCH_BYTES.get(spark))
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


class RawTables:
    """Input tables from any source, accessed by name and loaded lazily.

    In addition to its record fields, each raw table has a `row_id` of any sortable type. Later
    rows have higher IDs, and rows with the same ID are duplicates.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "RawTables":
        return cls(lambda name: read_table(spark, source, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def where(self, condition: Column) -> "RawTables":
        """Filter every table by `condition`."""
        return RawTables(lambda name: self[name].where(condition))

    def of_sessions(self, keys: DataFrame) -> "RawTables":
        """Filter to the sessions in `keys`, which is read repeatedly and should be materialized."""
        pruned = self.where(build_pushdown_filter(keys, "session_key"))
        return RawTables(
            lambda name: join_lookup(pruned[name], keys, SESSION_KEY, "left_semi")
        )

    def crowded(self, group_columns: Sequence[str], *table_names: str) -> SkewCondition:
        """Run `detect_skewed_groups` across the named tables combined."""
        return detect_skewed_groups(
            group_columns, *(self[name] for name in table_names)
        )
