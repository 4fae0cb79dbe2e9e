"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

Row overhead would dominate the shuffle of an operator that emits one record per word. Instead, the
records that a task sends to one cell (bucket) are packed into one row as a compressed Arrow table.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lapwing.llm.arrays import find_run_bounds
from lapwing.llm.memory import release_unused
from lapwing.settings import SHUFFLE_PARTITIONS, Setting

# Maps column names to arrays of equal length.
Records = Mapping[str, np.ndarray]

PAYLOAD_SCHEMA = "address int, parcel binary"

# Target number of records per cell. A task holds one cell in memory at a time.
CELL_RECORDS = Setting("spark.lapwing.llm.cellRecords", 1_000_000)

# Maximum number of payloads per batch of records. Higher cell counts use multiple shuffle hops,
# so payloads stay large enough to compress at any data size.
FAN_OUT = Setting("spark.lapwing.llm.fanOut", 512)

_CELLS_PER_CORE = 4


class Cells(NamedTuple):
    """Shuffle buckets numbered 0 to ``count - 1``, selected by each record's `cell` column."""

    count: int
    tasks: int
    # Number of adjacent cells that share an address range after each hop; 1 after the last hop.
    strides: tuple[int, ...]

    def pack(self, records: Records, hop: int = 0) -> pa.RecordBatch:
        """Serialize `records` into `PAYLOAD_SCHEMA` rows. Must be called inside a Spark task."""
        stride = self.strides[hop]
        range_ids = (records["cell"] // stride).astype(np.min_scalar_type(self.count))
        order = np.argsort(range_ids, kind="stable")
        batch = pa.record_batch(
            {name: values[order] for name, values in records.items()}
        )
        bounds = find_run_bounds(range_ids[order])
        first_cells = range_ids[order[bounds[:-1]]].astype(np.int32) * stride
        payloads = [
            _serialize_batch(batch.slice(start, end - start))
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "address": first_cells + TaskContext.get().partitionId() % stride,
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def apply(
        self,
        payloads: DataFrame,
        func: Callable[[Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to the records of each cell. Record order is not guaranteed."""
        for hop in range(1, len(self.strides)):
            payloads = self._per_address(
                payloads, partial(self.pack, hop=hop), PAYLOAD_SCHEMA
            )
        return self._per_address(payloads, func, schema)

    def _per_address(
        self,
        payloads: DataFrame,
        func: Callable[[Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            result = func(_unpack_records(group["parcel"]))
            release_unused()
            return pa.Table.from_batches([result])

        # Assign addresses round-robin; hash partitioning would heavily skew the load across tasks.
        partitioned = payloads.repartitionById(self.tasks, "address")
        return partitioned.groupBy("address").applyInArrow(process_group, schema)


def plan_cells(spark: SparkSession, expected_records: int) -> Cells:
    """Plan enough cells to hold `expected_records` and keep all cores busy."""
    num_cores = spark.sparkContext.defaultParallelism
    num_cells = max(
        _CELLS_PER_CORE * num_cores,
        math.ceil(expected_records / CELL_RECORDS.get(spark)),
    )
    num_hops = math.ceil(math.log(num_cells, FAN_OUT.get(spark)))
    fan_out = math.ceil(num_cells ** (1 / num_hops))
    num_tasks = min(num_cells, SHUFFLE_PARTITIONS.get(spark))
    return Cells(
        num_cells, num_tasks, tuple(fan_out**hop for hop in reversed(range(num_hops)))
    )


def _unpack_records(payloads: pa.ChunkedArray) -> Records:
    table = pa.concat_tables(map(_deserialize_payload, payloads))
    return {name: table[name].to_numpy() for name in table.column_names}


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_payload(parcel: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()
