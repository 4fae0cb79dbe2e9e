"""Detect passages that repeat across documents by iteratively doubling the window length.

A window of words can only repeat if all shorter windows inside it do. So every short window is
matched once using a 32-bit fingerprint, and only the spans in which they repeat are matched again
at twice the length, and so on. 64-bit fingerprints are used only for the remaining candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, size

from lapwing.functions.columns import coalesce_zero
from lapwing.llm.arrays import mix64, reduce_per_run, concat_ranges, find_run_bounds
from lapwing.llm.cells import PAYLOAD_SCHEMA, Cells, Records, plan_cells
from lapwing.llm.documents import (
    DOCUMENT_KEY,
    select_texts_with_id,
    wrap_with_key,
    stage_to_storage,
    count_text_bytes,
)
from lapwing.llm.sieve import selective_inner_join
from lapwing.llm.text import Words, text_blocks
from lapwing.operators.frames import union_all

_SPANS_SCHEMA = "doc_id bigint, variant int, spans array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 6
_BLOCK_BYTES = 2**22


class _Level(NamedTuple):
    """One matching pass, defined by its window `length` in words and its `fingerprint` dtype.

    Windows are partitioned into cells of bounded size using separate hash bits, so a narrow
    fingerprint produces few false positives regardless of corpus size.
    """

    length: int
    fingerprint: type = np.uint64
    # If true, a window counts as a repeat only when it also occurs in an earlier document.
    later_only: bool = False

    def survives(self, doc_ids: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of repeated windows, given their doc ids and the runs of equal windows."""
        latest_ids = (
            doc_ids
            if self.later_only
            else reduce_per_run(np.maximum, doc_ids, run_bounds)
        )
        return latest_ids > reduce_per_run(np.minimum, doc_ids, run_bounds)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in an earlier document.

    Earlier means a smaller `doc_id`, and windows are matched against the original input. Lengths
    double from `first_length` until no candidates remain or `window` is reached. Longer repeats
    consist of such windows, so checking them would remove nothing more.

    Returns one row per input row: `doc_id`, `text` without the removed words and their trailing
    whitespace, the input's `n_words` and `n_removed`. Null texts, texts shorter than a window and
    rows without an id are unchanged. Rows sharing an id are never deduplicated against each other.
    """
    shorter_lengths = takewhile(
        lambda length: length < window, _doubling_lengths(first_length)
    )
    levels = [
        *(_Level(length, np.uint32) for length in shorter_lengths),
        _Level(window, later_only=True),
    ]
    *_, (_, repeated_spans) = _find_repeated_spans(select_texts_with_id(docs), levels)
    return (
        wrap_with_key(docs)
        .select(*DOCUMENT_KEY, "row.text")
        .join(_filter_spans_by_length(repeated_spans, window), DOCUMENT_KEY, "left")
        .mapInArrow(
            _remove_spans,
            "doc_id bigint, text string, n_words bigint, n_removed bigint",
        )
    )


def find_longest_repeats(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Estimate the longest passage each document shares with another, to within a factor of two.

    Returns one row per input row: `doc_id` and `shared_words`, the largest window length with a
    repeat, doubling from `first_length`. It is 0 for rows with no repeated window or no id.
    """
    levels = map(_Level, _doubling_lengths(first_length))
    matched_lengths = union_all(
        spans.select(*DOCUMENT_KEY, lit(level.length).alias("length"))
        for level, spans in _find_repeated_spans(select_texts_with_id(docs), levels)
    )
    max_lengths = matched_lengths.groupBy(*DOCUMENT_KEY).agg(
        F.max("length").alias("length")
    )
    joined = (
        wrap_with_key(docs)
        .select(*DOCUMENT_KEY)
        .join(max_lengths, DOCUMENT_KEY, "left")
    )
    return joined.select("doc_id", coalesce_zero("length").alias("shared_words"))


def _doubling_lengths(first_length: int) -> Iterator[int]:
    if first_length < 1:
        raise ValueError("a window needs at least one word")
    return (first_length * 2**step for step in count())


def _find_repeated_spans(
    texts: DataFrame, levels: Iterable[_Level]
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level with the word spans whose windows all repeat, until no candidates remain."""
    spans = None
    for level in levels:
        if spans is None:
            candidates = texts
            expected_windows = count_text_bytes(texts) // _BYTES_PER_WORD
        else:
            spans = _filter_spans_by_length(spans, level.length)
            expected_windows = (
                spans.select(inline("spans")).selectExpr("sum(end - start)").first()[0]
            )
            if not expected_windows:
                return
            candidates = selective_inner_join(texts, spans, DOCUMENT_KEY)
        cells = plan_cells(texts.sparkSession, expected_windows)
        # Sort so that a retried task produces the same blocks.
        windows = candidates.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
            partial(_route_windows_by_hash, level, cells), PAYLOAD_SCHEMA
        )
        repeats = cells.apply(
            windows, partial(_route_repeats_by_document, level, cells), PAYLOAD_SCHEMA
        )
        spans = stage_to_storage(
            cells.apply(repeats, partial(_merge_into_spans, level), _SPANS_SCHEMA)
        )
        yield level, spans


def _filter_spans_by_length(spans: DataFrame, min_length: int) -> DataFrame:
    long_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= min_length
    )
    return spans.withColumn("spans", long_spans).where(size("spans") > 0)


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = (values.to_numpy() for values in spans.flatten().flatten())
    return pc.list_parent_indices(spans).to_numpy(), starts, ends


def _deduplicate_sorted_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row of each document. The partition must be sorted by `DOCUMENT_KEY`."""
    previous_key = None
    for batch in batches:
        keys = [batch[name].to_numpy() for name in DOCUMENT_KEY]
        first_rows = find_run_bounds(*keys)[:-1]
        if [values[0] for values in keys] == previous_key:
            first_rows = first_rows[1:]
        previous_key = [values[-1] for values in keys]
        if len(first_rows):
            yield batch if len(first_rows) == batch.num_rows else batch.take(first_rows)


def _route_windows_by_hash(
    level: _Level, cells: Cells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition candidate windows into cells by hash.

    Among equal windows in a block, only the earliest document's are routed by window hash. The rest
    are known repeats and are routed by `doc_id`, so even a passage in every document avoids skew.
    """
    for block in text_blocks(_deduplicate_sorted_rows(batches), _BLOCK_BYTES):
        words = Words.of(block["text"])
        if "spans" in block.column_names:
            rows, starts, ends = _flatten_spans(block["spans"])
        else:
            rows = np.arange(block.num_rows)
            starts = 0
            ends = np.diff(words.bounds)
        window_counts = np.maximum(ends - starts - level.length + 1, 0)
        rows = np.repeat(rows, window_counts)
        starts = concat_ranges(starts, window_counts)
        hashes = words.window_hashes(level.length)[words.bounds[rows] + starts]
        routing_keys = hashes >> 32
        if level.fingerprint is np.uint64:
            routing_keys = words.window_hashes(level.length, seed=1)[
                words.bounds[rows] + starts
            ]
        doc_ids = block["doc_id"].to_numpy()[rows]

        order = np.argsort(hashes)
        run_bounds = find_run_bounds(hashes[order])
        sorted_ids = doc_ids[order]
        is_repeat, is_later = np.empty((2, len(order)), dtype=bool)
        is_repeat[order] = level.survives(sorted_ids, run_bounds)
        is_later[order] = sorted_ids > reduce_per_run(
            np.minimum, sorted_ids, run_bounds
        )
        hashes |= 1
        hashes[is_later], routing_keys[is_later] = 0, mix64(
            doc_ids[is_later].view(np.uint64)
        )
        yield cells.pack(
            {
                "cell": (routing_keys % cells.count).astype(np.uint32),
                "fingerprint": hashes.astype(level.fingerprint),
                "doc_id": doc_ids,
                "variant": block["variant"].to_numpy()[rows],
                "start": starts.astype(np.int32),
                "survives": is_repeat,
            }
        )


def _route_repeats_by_document(
    level: _Level, cells: Cells, windows: Records
) -> pa.RecordBatch:
    """Find the repeated windows in one cell and repartition them by `doc_id`."""
    order = np.argsort(windows["fingerprint"])
    is_repeat = windows["survives"].copy()
    run_bounds = find_run_bounds(windows["fingerprint"][order])
    is_repeat[order[level.survives(windows["doc_id"][order], run_bounds)]] = True
    repeats = {name: windows[name][is_repeat] for name in (*DOCUMENT_KEY, "start")}
    cell_ids = mix64(repeats["doc_id"].view(np.uint64)) % cells.count
    return cells.pack({"cell": cell_ids.astype(np.uint32), **repeats})


def _merge_into_spans(level: _Level, windows: Records) -> pa.RecordBatch:
    """Merge windows with consecutive start positions into word spans, one list per document."""
    sort_keys = [windows[name] for name in (*DOCUMENT_KEY, "start")]
    order = np.lexsort(sort_keys[::-1])
    # Deduplicate: a duplicated row's windows are emitted once by each task that read it.
    distinct_indices = order[
        find_run_bounds(*(values[order] for values in sort_keys))[:-1]
    ]
    doc_ids, variants, starts = (values[distinct_indices] for values in sort_keys)
    run_bounds = find_run_bounds(doc_ids, variants, starts - np.arange(len(starts)))
    first_indices = run_bounds[:-1]
    last_indices = run_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_indices], starts[last_indices] + level.length], ["start", "end"]
    )
    doc_bounds = find_run_bounds(doc_ids[first_indices], variants[first_indices])
    doc_indices = first_indices[doc_bounds[:-1]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "variant": variants[doc_indices],
            "spans": pa.ListArray.from_arrays(doc_bounds, spans),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = Words.of(block["text"])
        rows, starts, ends = _flatten_spans(block["spans"])
        removed_words = np.unique(
            concat_ranges(words.bounds[rows] + starts, ends - starts)
        )
        sizes = np.diff(words.starts, append=len(words.data))[removed_words]
        # When removing a text's last word, strip trailing whitespace only to the end of that text.
        text_ends = (
            words.byte_bounds[np.searchsorted(words.bounds, removed_words, "right")] - 1
        )
        removed_bytes = concat_ranges(
            words.starts[removed_words],
            np.minimum(sizes, text_ends - words.starts[removed_words]),
        )
        bounds = words.byte_bounds - np.searchsorted(removed_bytes, words.byte_bounds)
        data = np.delete(
            words.data, np.append(removed_bytes, words.byte_bounds[1:] - 1)
        )
        offsets = (bounds - np.arange(len(bounds))).astype(np.int32)
        texts = pa.StringArray.from_buffers(
            block.num_rows, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": pc.if_else(block["text"].is_valid(), texts, None),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(np.searchsorted(removed_words, words.bounds)),
            }
        )
