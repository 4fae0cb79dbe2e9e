"""Packing tokenized documents into training sequences with little padding and few cuts.

`cut_into_pieces` tokenizes, `pack` gives every piece its place, and `assemble` joins the sequences.
Ids are held as bytes, four to an id, unsigned and little-endian.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from lapwing.functions.columns import alias_columns
from lapwing.llm.arrays import sizes_to_bounds, concat_ranges
from lapwing.llm.documents import stage_to_storage, unwrap_rows
from lapwing.llm.packing_plan import (
    Combination,
    plan_sequences,
    drop_underfilled_sequences,
)
from lapwing.llm.sieve import selective_inner_join
from lapwing.llm.text import text_blocks
from lapwing.llm.tokens import Encoder
from lapwing.operators.frames import create_literal_df
from lapwing.operators.ordered import Ordered, row_number, so_far

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_BLOCK_BYTES = 2**22
_PIECE_ORDER = ["doc_id", "start", "piece"]
_SLOT_SCHEMA = (
    "size int, first_rank bigint, first_sequence bigint, repeats bigint, places int"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """The ids of every `text`, followed by `end_id`, cut only where they overflow a sequence.

    Returns `doc_id`, the `start` and `length` of each piece among the document's `doc_tokens`, its
    `ids` and their `ids_crc32`. A null or empty text is `end_id` alone. Every row is a document,
    whatever its id. The tokenizer's file need only exist where the job is submitted.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or Encoder(definition.value)
            ids, bounds = encoder.encode(block["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            totals = np.diff(bounds) + 1
            counts = (totals - 1) // sequence_tokens + 1
            rows = np.repeat(np.arange(block.num_rows), counts)
            starts = concat_ranges(0, counts) * sequence_tokens
            lengths = np.minimum(totals[rows] - starts, sequence_tokens)
            offsets = (sizes_to_bounds(lengths) * _ID_BYTES).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": totals[rows],
                    "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
                }
            )

    pieces = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    sizes: int = 256,
    depth: int = 3,
    max_padding: float = 0.01,
    keep_ids: bool = True,
) -> DataFrame:
    """`pieces` with the `sequence_id` and `offset` at which each lies, without gaps from 0.

    Every `length` must be from 1 to `sequence_tokens`. Lengths are rounded up to one of `sizes`
    equal steps, and only their histogram is collected and planned on. The pieces of a size are
    numbered by `doc_id` and `start`, in slices if they are many, and take its places in turn.

    Some lengths fill no sequence in any combination. Where padding would exceed `max_padding` of
    the tokens, the pieces of the emptiest sequences are laid end to end instead, and those that
    overflow a sequence are cut in two. Without `keep_ids` the result has no `ids`, which spares
    storing them unless such cuts are needed. No pieces give no rows.
    """
    if sequence_tokens % sizes:
        raise ValueError("the number of sizes must divide the sequence length")
    step = sequence_tokens // sizes
    stored = _stage_pieces(pieces if keep_ids else pieces.drop("ids"), step)
    histogram, mean_lengths = _compute_size_histogram(stored, sizes)
    shares = mean_lengths / sequence_tokens
    plan = drop_underfilled_sequences(
        plan_sequences(histogram, depth), shares, max_padding
    )
    planned = np.zeros_like(histogram)
    for combination, repeats in plan.items():
        np.add.at(planned, list(combination), repeats)
    needs_cuts = (planned < histogram).any()
    if needs_cuts and not keep_ids:
        stored = _stage_pieces(pieces, step)

    sized = stored.select("piece", "size", "row.doc_id", "row.start", "row.length")
    ranked = Ordered(["size"], _PIECE_ORDER).add(sized, rank=row_number())
    packed = _pack_planned_pieces(stored, ranked, plan)
    if needs_cuts:
        loose = ranked.where(col("rank") > lit(planned)[col("size")])
        packed = packed.unionByName(
            _pack_by_concatenation(stored, loose, plan.total(), sequence_tokens)
        )
    return packed if keep_ids else packed.drop("ids")


def assemble_sequences(
    packed: DataFrame, padding_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per sequence: its padded `ids`, `n_tokens` before padding, and its pieces' `offsets`.

    A trainer needs the offsets to keep attention from crossing between documents.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    joined = aggregate("parts.ids", lit(b""), lambda so_far, ids: concat(so_far, ids))
    padding = lit(padding_id.to_bytes(_ID_BYTES, "little"))
    padded = call_function("rpad", joined, lit(sequence_tokens * _ID_BYTES), padding)
    return (
        packed.groupBy("sequence_id")
        .agg(*alias_columns(parts=parts, n_tokens=F.sum("length")))
        .select(
            "sequence_id",
            *alias_columns(ids=padded, n_tokens="n_tokens", offsets="parts.offset"),
        )
    )


def _stage_pieces(pieces: DataFrame, step: int) -> DataFrame:
    """Each piece as a `row`, with a unique `piece` number and its `size` in steps."""
    size = ceil(col("length") / step).cast("int")
    return stage_to_storage(
        pieces.select(
            *alias_columns(
                piece=monotonically_increasing_id(), size=size, row=struct("*")
            )
        )
    )


def _compute_size_histogram(
    stored: DataFrame, sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per size, the number of pieces and their mean length."""
    counts = np.zeros(sizes + 1, np.int64)
    mean_lengths = np.zeros(sizes + 1)
    per_size = stored.groupBy("size").agg(F.count("*"), F.sum("row.length"))
    for size, count, tokens in per_size.take(sizes + 1):
        if size is None or not 1 <= size <= sizes:
            raise ValueError("a piece's length must be from 1 to that of a sequence")
        counts[size], mean_lengths[size] = count, tokens / count
    return counts, mean_lengths


def _pack_planned_pieces(
    stored: DataFrame, ranked: DataFrame, plan: Counter[Combination]
) -> DataFrame:
    """The pieces that the plan has a place for, whole."""
    # The plan's size is bounded by the number of sizes.
    slots = broadcast(
        create_literal_df(stored.sparkSession, _generate_slots(plan), _SLOT_SCHEMA)
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    places = (
        ranked.join(slots, "size")
        .where("rank >= first_rank AND rank < first_rank + repeats * places")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) % repeats")
        )
        .withColumn("offset", F.sum("length").over(in_sequence) - col("length"))
        .select("piece", "sequence_id", "offset")
    )
    return unwrap_rows(
        stored.join(places, "piece"), sequence_id="sequence_id", offset="offset"
    )


def _generate_slots(plan: Counter[Combination]) -> Iterator[dict[str, int]]:
    """For each planned combination and size in it, the ranks and sequences that it takes."""
    taken, next_sequence = Counter(), 0
    for combination, repeats in plan.items():
        for size in sorted(set(combination)):
            places = combination.count(size)
            yield {
                "size": size,
                "first_rank": taken[size] + 1,
                "first_sequence": next_sequence,
                "repeats": repeats,
                "places": places,
            }
            taken[size] += repeats * places
        next_sequence += repeats


def _pack_by_concatenation(
    stored: DataFrame, loose: DataFrame, first_sequence: int, sequence_tokens: int
) -> DataFrame:
    """The `loose` pieces in one line from `first_sequence` on, cut wherever a sequence ends."""
    ends = Ordered([], _PIECE_ORDER).add(loose, end=so_far(F.sum, "length"))
    sequences = expr(
        f"sequence(head div {sequence_tokens}, (end - 1) div {sequence_tokens})"
    )
    parts = (
        selective_inner_join(
            stored, stage_to_storage(ends.select("piece", "end")), ["piece"]
        )
        .withColumn("head", col("end") - col("row.length"))
        .withColumn("sequence", explode(sequences))
    )
    opening = col("sequence") * sequence_tokens
    first = greatest("head", opening)
    skipped = first - col("head")
    length = least("end", opening + sequence_tokens) - first
    ids = substring("row.ids", skipped * _ID_BYTES + 1, length * _ID_BYTES)
    return unwrap_rows(
        parts,
        start=col("row.start") + skipped,
        length=length,
        ids=ids,
        ids_crc32=crc32(ids),
        sequence_id=col("sequence") + first_sequence,
        offset=first - opening,
    )
