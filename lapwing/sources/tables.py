"""Parquet tables with atomic writes.

Each write goes to a new versioned directory under the table path and becomes visible only once
its ``_SUCCESS`` marker exists. Nothing is overwritten or deleted, so a job can read the table it
is replacing, and an interrupted job leaves the previous version intact. Concurrent writes to the
same table are not supported.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, width_bucket

from lapwing.operators.frames import create_literal_df, union_all
from lapwing.operators.sieve import split_by_bloom_filter
from lapwing.operators.skew import is_small, join_lookup
from lapwing.session import run_concurrently
from lapwing.sources.schemas import to_ddl
from lapwing.sources.scratch import glob, resolve_hadoop_path

# False for tombstones: rows that only mark their key as deleted.
PRESENT_COLUMN = "_present"

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+(?:-batch-(\d+)-of-(.+))?")
_SUCCESS_MARKER = "_SUCCESS"
_MAX_LISTED_KEYS = 200
_NUM_KEY_RANGES = 32


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its streaming query ID and its batch ID within that query."""

    query: str
    number: int


class _CommitFolder(NamedTuple):
    """A committed directory (a "part") covering versions `first` through `last`."""

    first: int
    last: int
    path: str
    batch: MicroBatch | None = None


class _CommitLog:
    """The versioned commit directories under a table path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def exists(self) -> bool:
        return bool(self._current())

    def next_number(self) -> int:
        return max((part.last for part in self._current()), default=-1) + 1

    def superseded(self) -> list[str]:
        """List directories that new readers no longer use, for a retention job to delete."""
        active_parts = self._current()
        return [part.path for part in self._complete() if part not in active_parts]

    def _new_folder(
        self, first: int, last: int, batch: MicroBatch | None = None
    ) -> str:
        batch_suffix = f"-batch-{batch.number}-of-{batch.query}" if batch else ""
        return (
            f"{self.path}/{first:06d}-{last:06d}-{uuid.uuid4().hex[:12]}{batch_suffix}"
        )

    def _current(self, before: int | None = None) -> list[_CommitFolder]:
        """Return the committed parts that have not been superseded, oldest first."""
        active_parts: list[_CommitFolder] = []
        for part in self._complete():
            if before is None or part.last < before:
                active_parts.append(part)
                before = part.first
        return active_parts[::-1]

    def _complete(self) -> list[_CommitFolder]:
        parts = []
        for marker in glob(self.spark, f"{self.path}/*/{_SUCCESS_MARKER}"):
            name = marker.split("/")[-2]
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                batch = match[3] and MicroBatch(match[4], int(match[3]))
                parts.append(
                    _CommitFolder(
                        int(match[1]), int(match[2]), f"{self.path}/{name}", batch
                    )
                )
        return sorted(parts, key=lambda part: (-part.last, part.first, part.path))


class Table(_CommitLog):
    """A table where each write replaces the full snapshot."""

    def location(self) -> str:
        """Return the plain Parquet directory that holds the current snapshot."""
        parts = self._current()
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return parts[-1].path

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location())

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `rows` and return the written data."""
        return _write(rows, self._new_folder(0, self.next_number()), partition_by)


class ExportTarget:
    """Tables exported to fixed ``<path>/<name>.parquet`` paths, readable without this library.

    New data is fully staged under ``_incoming`` before being renamed into place. The previous
    version is archived under ``_earlier`` so that a release can be rolled back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.path, name))

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish `tables`, replacing their previous versions, and return the written data."""
        release_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_dir, archive_dir = (
            f"{self.path}/{subdir}/{release_id}" for subdir in ("_incoming", "_earlier")
        )
        run_concurrently(
            self.spark,
            *(
                partial(_write, df, table_path(staging_dir, name))
                for name, df in tables.items()
            ),
        )
        for name in tables:
            self._move(name, self.path, archive_dir)
            self._move(name, staging_dir, self.path)
        return {
            name: self.spark.read.schema(df.schema).parquet(table_path(self.path, name))
            for name, df in tables.items()
        }

    def _move(self, name: str, src_dir: str, dst_dir: str) -> None:
        fs, src_path = resolve_hadoop_path(self.spark, table_path(src_dir, name))
        _, dst_path = resolve_hadoop_path(self.spark, table_path(dst_dir, name))
        if fs.exists(src_path):
            fs.mkdirs(dst_path.getParent())
            if not fs.rename(src_path, dst_path):
                raise OSError(f"could not rename {src_path} to {dst_path}")


class GrowingTable(_CommitLog):
    """An incremental, merge-on-read table where each commit writes only its own rows.

    With a `key`, a commit is an upsert: its rows replace all earlier rows with the same key,
    compared using null-safe equality. Without one, rows are appended. A commit tagged with its
    `MicroBatch` is idempotent, so replaying that batch is a no-op.
    """

    # Compaction fan-in: this many adjacent parts covering the same number of commits are merged
    # into one. A row is therefore rewritten once each time the history grows by this factor.
    FOLDED_PARTS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.columns = dict(columns)
        self.key = list(key)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "GrowingTable":
        """Open an existing table using its stored schema and key."""
        *fields, _, commit_field = Table(spark, path).read().schema
        columns = {field.name: field.dataType.simpleString() for field in fields}
        return cls(spark, path, columns, commit_field.metadata["key"].split())

    def read(
        self, before: MicroBatch | None = None, with_cleared: bool = False
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot from `before` the given batch committed."""
        return self._shown(self._merged(self._parts_before(before)), with_cleared)

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str],
        before: MicroBatch | None = None,
        with_cleared: bool = False,
    ) -> DataFrame:
        """Return rows matching `keys_df`, using its ``on[0]`` values for data skipping."""
        parts = self._parts_before(before)
        if not parts:
            return self._shown(self._scan([]))
        pushdown_filter = build_pushdown_filter(keys_df, on[0])
        if self.key and on[0] not in self.key and len(parts) > 1:
            # Filter on the table key, since a newer version of a row may differ in all other columns.
            candidates = self._scan(parts).where(pushdown_filter)
            pushdown_filter = build_pushdown_filter(candidates, self.key[0]) | isnull(
                self.key[0]
            )
        rows = self._shown(self._merged(parts, pushdown_filter), with_cleared)
        if not is_small(self._scan(parts)):
            rows = split_by_bloom_filter(rows, keys_df, on[:1])[0].select(*self.columns)
        return join_lookup(rows, keys_df.select(*on).distinct(), on, "left_semi")

    def changes_from(self, number: int) -> DataFrame | None:
        """Return the keys changed in or after version `number`, an earlier `next_number` value.

        The result may also include keys from older commits. Return None if the table has since
        been replaced, because any key may have changed.
        """
        parts = [part for part in self._current() if part.last >= number]
        if parts and parts[0].first == 0 < number:
            return None
        return self._scan(parts).select(*self.key)

    def commit(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        cleared: DataFrame | None = None,
        with_cleared: bool = False,
    ) -> DataFrame:
        """Commit `rows` and return the written data. Missing columns are filled with null.

        Existing rows for the keys in `cleared` are deleted even if no new row replaces them.
        """
        part = self._made_by(batch)
        if not part:
            self._fold_equals()
            changes = [_with_present_flag(rows)]
            if cleared is not None and self.exists():
                changes.append(
                    cleared.selectExpr(*self.key, f"false AS {PRESENT_COLUMN}")
                )
            version = self.next_number()
            part = self._store(union_all(changes), version, version, batch)
        return self._shown(self._scan([part]), with_cleared)

    def replace(self, rows: DataFrame) -> None:
        self._store(_with_present_flag(rows), 0, self.next_number())

    def compact(self) -> None:
        """Compact all commits into one part so that reads no longer need a join."""
        parts = self._current()
        if len(parts) > 1:
            self._fold(parts)

    def _made_by(self, batch: MicroBatch | None) -> _CommitFolder | None:
        for part in self._complete() if batch else []:
            if part.batch and part.batch.query == batch.query:
                if part.batch.number > batch.number:
                    raise ValueError(
                        f"{self.path} is past {batch}; was a checkpoint reset?"
                    )
                return part if part.batch == batch else None
        return None

    def _parts_before(self, batch: MicroBatch | None) -> list[_CommitFolder]:
        batch_part = self._made_by(batch)
        return self._current(batch_part.first if batch_part else None)

    def _fold_equals(self) -> None:
        # Skip the base part, which is usually a full load. Only `compact` rewrites it.
        while (
            len(recent_parts := self._current()[1:][-self.FOLDED_PARTS :])
            == self.FOLDED_PARTS
        ):
            if len({part.last - part.first for part in recent_parts}) > 1:
                return
            self._fold(recent_parts)

    def _fold(self, parts: Sequence[_CommitFolder]) -> None:
        # Sort by the lookup columns so that data skipping stays effective after compaction.
        rows = self._merged(parts).orderBy(*self.key or list(self.columns)[:1])
        self._store(rows, parts[0].first, parts[-1].last)

    def _store(
        self, rows: DataFrame, first: int, last: int, batch: MicroBatch | None = None
    ) -> _CommitFolder:
        input_columns = set(rows.columns)
        cast_exprs = (
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        versioned_df = rows.selectExpr(
            *cast_exprs, PRESENT_COLUMN, f"bigint({last}) AS _commit"
        )
        part = _CommitFolder(first, last, self._new_folder(first, last, batch), batch)
        _write(
            versioned_df.withMetadata("_commit", {"key": " ".join(self.key)}), part.path
        )
        return part

    def _merged(
        self, parts: Sequence[_CommitFolder], keys: Column | str = "true"
    ) -> DataFrame:
        """Merge `parts`, keeping the latest rows for each key that matches the `keys` predicate."""
        if not self.key or len(parts) < 2:
            return self._scan(parts).where(keys)
        # The base part is the large one, so it is only anti-joined against the delta keys.
        base_df, delta_df = (
            self._scan(subset).where(keys) for subset in (parts[:1], parts[1:])
        )
        latest_commits = delta_df.groupBy(
            *(col(name).alias(f"_{name}") for name in self.key)
        ).agg(F.max("_commit").alias("_newest"))
        join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        unchanged_dfs = []
        if not is_small(base_df):
            base_df, unmatched_df = split_by_bloom_filter(
                base_df, delta_df, self.key[:1]
            )
            unchanged_dfs.append(unmatched_df)
        if len(parts) > 2:
            delta_df = delta_df.join(
                latest_commits,
                [*join_conditions, expr("_commit = _newest")],
                "left_semi",
            )
        return union_all(
            [
                *unchanged_dfs,
                base_df.join(latest_commits, join_conditions, "left_anti"),
                delta_df,
            ]
        )

    def _shown(self, rows: DataFrame, with_cleared: bool = False) -> DataFrame:
        # Treat null as present: the base part may be a plain table without the flag column.
        visible_df = (
            rows if with_cleared else rows.where(f"{PRESENT_COLUMN} IS NOT false")
        )
        return visible_df.select(*self.columns)

    def _scan(self, parts: Sequence[_CommitFolder]) -> DataFrame:
        schema = to_ddl(
            {**self.columns, PRESENT_COLUMN: "boolean", "_commit": "bigint"}
        )
        if not parts:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*(part.path for part in parts))


def build_pushdown_filter(keys_df: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate covering the values of an integer column in `keys_df`.

    Uses an IN list when there are few distinct values. Otherwise uses several ranges, since the
    latest keys of different series are far apart.
    """
    values = keys_df.select(name).dropna()
    literals = [str(row[0]) for row in values.distinct().take(_MAX_LISTED_KEYS + 1)]
    if len(literals) <= _MAX_LISTED_KEYS:
        return expr(f"{name} IN ({', '.join(literals) or 'NULL'})")
    bounds = (F.min(name), F.max(name))
    bucket = width_bucket(name, *map(lit, values.agg(*bounds).first()), _NUM_KEY_RANGES)
    ranges = values.groupBy(bucket).agg(*bounds).collect()
    return expr(
        " OR ".join(f"{name} >= {low} AND {name} <= {high}" for _, low, high in ranges)
    )


def _with_present_flag(rows: DataFrame) -> DataFrame:
    return (
        rows
        if PRESENT_COLUMN in rows.columns
        else rows.withColumn(PRESENT_COLUMN, lit(True))
    )


def _write(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
