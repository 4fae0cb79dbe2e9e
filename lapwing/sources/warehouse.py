"""Warehouse storage layout: one directory per layer under a root path."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapwing.session import run_concurrently
from lapwing.sources.scratch import new_folder
from lapwing.sources.tables import GrowingTable, ExportTarget, Table


def gold_table(published_name: str) -> str:
    """Return the gold-layer table name for the consumer-facing `published_name`."""
    return f"gold.gold_{published_name}"


class Warehouse:
    """Tables named ``<layer>.<table>``, stored at ``<root>/<layer>/<table>``.

    The root defaults to a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def release(self, name: str) -> ExportTarget:
        return ExportTarget(self.spark, self.path(name))

    def growing_table(
        self, name: str, columns: Mapping[str, str], key: Sequence[str] = ()
    ) -> GrowingTable:
        return GrowingTable(self.spark, self.path(name), columns, key)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a `Table` or `GrowingTable`."""
        latest_df = self.table(name).read()
        is_incremental = "_commit" in latest_df.columns
        return (
            GrowingTable.open(self.spark, self.path(name)).read()
            if is_incremental
            else latest_df
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the written data."""
        return self.table(name).replace(rows, partition_by)

    def replace_each(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Replace independent tables concurrently and return the written data."""
        writes = (
            partial(self.replace, name, df, partition_by) for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def register_layer(self, layer: str) -> None:
        """Create a database with the layer's exact name in the session catalog, if missing."""
        location = _to_sql_literal(self.path(layer))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {location}")

    def register_table(self, name: str) -> None:
        """Create or update the catalog's external table to point to the current snapshot."""
        location = _to_sql_literal(self.table(name).location())
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {location}")

    def register_view(self, name: str, parquet_path: str) -> None:
        """Create or replace a catalog view over all rows and columns at `parquet_path`."""
        escaped_path = parquet_path.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{escaped_path}`"
        )


def _to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
