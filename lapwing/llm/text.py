"""Extract words, windows and shingles from blocks of text, directly from Arrow buffers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapwing.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    find_run_bounds,
)

# Number of low bits in a sort key that hold the hash. The high bits hold the block's row index.
HASH_BITS = 48

# Per-row overhead added to the text size, which keeps a 2 MiB block below 2**16 rows.
_ROW_BYTES = 64

_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows into blocks of about `block_bytes` to bound task memory."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds(sizes_to_bounds(row_sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of all texts, each followed by `ending`. Nulls count as empty."""
    empty = pa.scalar("", texts.type)
    separator = pa.scalar(ending, texts.type)
    terminated = pc.binary_join_element_wise(texts.fill_null(""), empty, separator)
    bounds = sizes_to_bounds(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Bags(NamedTuple):
    """One multiset per text, stored as its distinct elements, ascending, and their counts."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, elements: np.ndarray, n_rows: int) -> "Bags":
        """Count the elements in each row of a block. Elements must fit in `HASH_BITS` bits."""
        keys = np.sort(rows.astype(np.uint64) << HASH_BITS | elements)
        run_bounds = find_run_bounds(keys)
        keys = keys[run_bounds[:-1]]
        bounds = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=np.uint64) << HASH_BITS
        )
        return cls(keys & (2**HASH_BITS - 1), np.diff(run_bounds), bounds)

    def bag(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.elements[row_slice], self.weights[row_slice]


class Words(NamedTuple):
    """The words in a block: their byte offsets in `data`, and the `bounds` of each text's words."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_bounds = to_utf8_buffer(texts, ending=" ")
        edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading it in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        head_chunks = chunks[self.starts] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_chunks + sizes.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_masks = _LEADING_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        tail_chunks = chunks[self.starts[word_indices] + offsets] & tail_masks
        np.add.at(
            hashes, word_indices, mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        )
        return hashes

    def window_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash each sliding window of `length` words, including those crossing text boundaries."""
        hashes, current_length = self.hashes() + seed, 1
        while current_length < length:
            step = min(current_length, length - current_length)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            current_length += step
        return hashes

    def shingles(self, length: int) -> Bags:
        """Return each text's `length`-word shingles. A shorter text with words is one shingle."""
        word_counts = np.diff(self.bounds)
        window_counts = np.maximum(word_counts - length + 1, 0)
        rows = bounds_to_segment_ids(sizes_to_bounds(window_counts))
        hashes = self.window_hashes(length)[
            concat_ranges(self.bounds[:-1], window_counts)
        ]

        short_rows = np.flatnonzero((word_counts > 0) & (window_counts == 0))
        if len(short_rows):
            word_indices = concat_ranges(
                self.bounds[short_rows], word_counts[short_rows]
            )
            word_hashes = self._replace(
                starts=self.starts[word_indices], ends=self.ends[word_indices]
            ).hashes()
            positional_hashes = mix64(
                word_hashes + concat_ranges(0, word_counts[short_rows]).view(np.uint64)
            )
            rows = np.append(rows, short_rows)
            hashes = np.append(
                hashes,
                np.add.reduceat(
                    positional_hashes, sizes_to_bounds(word_counts[short_rows])[:-1]
                ),
            )
        return Bags.of(rows, hashes >> (64 - HASH_BITS), len(word_counts))
