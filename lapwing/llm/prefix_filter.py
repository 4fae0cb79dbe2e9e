"""Candidate filters for an exact Jaccard similarity join, applied by each task to its own sets.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008), with the bitmap bound of Sandes, Teodoro and Melo (Information Systems, 2020). The
filters never prune a pair that meets the threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lapwing.llm.arrays import (
    sizes_to_bounds,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from lapwing.llm.cells import Records
from lapwing.llm.documents import DOCUMENT_KEY
from lapwing.llm.text import HASH_BITS, Bags, Words

# Identifies a line's position in the corpus. The line with the smaller key is the earlier one.
LINE_KEY = [*DOCUMENT_KEY, "line"]

# Number of hash slots for word counts. Collisions overestimate word frequencies, which makes the
# filters slightly less selective but cannot change the result.
NUM_HASH_SLOTS = 2**22

WORD_SET_SCHEMA = (
    "doc_id bigint, variant int, line int, size int, fingerprint bigint, "
    "low_bits bigint, high_bits bigint, prefix array<bigint>"
)
CANDIDATE_SCHEMA = (
    "later struct<doc_id: bigint, variant: int, line: int>, "
    "earlier struct<doc_id: bigint, variant: int, line: int>, has_more boolean"
)

_RANK_BITS = 8
_SIZE_BITS = 64 - HASH_BITS
_PAIRS_PER_BATCH = 1_000_000


def hashes_to_slots(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & (NUM_HASH_SLOTS - 1)).view(np.int64)


def counts_to_ranks(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to a logarithmic scale that fits in one byte."""
    return np.minimum(6 * np.log2(counts), 2**_RANK_BITS - 1).astype(np.uint8)


def summarise_word_sets(
    lines: pa.RecordBatch, ranks: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Build a `WORD_SET_SCHEMA` record for each line. Every line must contain a word.

    `prefix` holds enough of a line's rarest words to overlap with the prefix of any similar line.
    `low_bits` and `high_bits` form a 128-bit bitmap of all its words.
    """
    words = Words.of(lines["text"])
    hashes = words.hashes()
    frequency_ranks = ranks[hashes_to_slots(hashes)].astype(np.uint64)
    tokens = frequency_ranks << (HASH_BITS - _RANK_BITS) | hashes >> (
        64 - HASH_BITS + _RANK_BITS
    )
    tokens, _, bounds = Bags.of(
        bounds_to_segment_ids(words.bounds), tokens, lines.num_rows
    )
    starts, sizes = bounds[:-1], np.diff(bounds)
    prefix_lengths = sizes - _ceil_fraction(threshold, sizes) + 1
    masks = np.uint64(1) << (tokens & 63)
    high_masks = masks * (tokens >> 6 & 1)
    return pa.record_batch(
        {
            **{name: lines[name] for name in LINE_KEY},
            "size": sizes.astype(np.int32),
            "fingerprint": np.add.reduceat(mix64(tokens), starts).view(np.int64),
            "low_bits": np.bitwise_xor.reduceat(masks ^ high_masks, starts).view(
                np.int64
            ),
            "high_bits": np.bitwise_xor.reduceat(high_masks, starts).view(np.int64),
            "prefix": pa.ListArray.from_arrays(
                sizes_to_bounds(prefix_lengths),
                tokens[concat_ranges(starts, prefix_lengths)].view(np.int64),
            ),
        }
    )


def build_postings(word_sets: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Explode each set's `prefix` into one posting per `token`, numbered from the set's `place`."""
    prefix_lengths = word_sets["prefix"].value_lengths().to_numpy()
    shared_columns = (name for name in word_sets.column_names if name != "prefix")
    postings = {
        name: np.repeat(word_sets[name].to_numpy(), prefix_lengths)
        for name in shared_columns
    }
    postings["place"] += concat_ranges(0, prefix_lengths)
    return postings | {"token": word_sets["prefix"].flatten().to_numpy()}


def candidates(threshold: Fraction, quota: int, postings: Records) -> pa.RecordBatch:
    """Find up to `quota` earlier lines that pass all filters for each probe posting.

    A posting is a `token` at position `place` in a line's prefix. Probe postings (`asks`) are
    matched with indexed postings (`answers`) of the same token. `has_more` is true if a probe's
    candidates were truncated at `quota`.
    """
    keys = _key(postings["token"], postings["size"])
    order = np.argsort(keys)
    probe_rows = order[postings["asks"][order]]
    indexed_rows = order[postings["answers"][order]]
    sizes = postings["size"].astype(np.int64)
    suffix_sizes = sizes - postings["place"]

    # Minimum overlap of two sets, as a fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    tokens = postings["token"][probe_rows]
    index = keys[indexed_rows]
    # The length filter sets a candidate's minimum size, and the positional filter its maximum.
    min_sizes = _ceil_fraction(threshold, sizes[probe_rows])
    max_sizes = (
        suffix_sizes[probe_rows] * overlap_ratio.denominator // overlap_ratio.numerator
        - sizes[probe_rows]
    )
    cursors = np.searchsorted(index, _key(tokens, min_sizes))
    ends = np.searchsorted(index, _key(tokens, max_sizes), "right")

    match_counts = np.zeros(len(probe_rows), np.int64)
    probe_batches = [match_counts[:0]]
    candidate_batches = [match_counts[:0]]
    scan_width = 1
    while len(active := np.flatnonzero((cursors < ends) & (match_counts <= quota))):
        scan_width = max(min(4 * scan_width, _PAIRS_PER_BATCH // len(active)), 1)
        counts = np.minimum(ends[active] - cursors[active], scan_width)
        probe_ids = np.repeat(active, counts)
        candidate_rows = indexed_rows[concat_ranges(cursors[active], counts)]
        cursors[active] += counts
        passing = _filter_candidate_pairs(
            postings, sizes, overlap_ratio, probe_rows[probe_ids], candidate_rows
        )
        probe_ids = probe_ids[passing]
        candidate_rows = candidate_rows[passing]
        within_quota = (
            match_counts[probe_ids]
            + concat_ranges(0, np.diff(find_run_bounds(probe_ids)))
            < quota
        )
        probe_batches.append(probe_ids[within_quota])
        candidate_batches.append(candidate_rows[within_quota])
        np.add.at(match_counts, probe_ids, 1)

    def get_line_keys(rows: np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [postings[name][rows] for name in LINE_KEY], LINE_KEY
        )

    probe_ids = np.concatenate(probe_batches)
    return pa.record_batch(
        {
            "later": get_line_keys(probe_rows[probe_ids]),
            "earlier": get_line_keys(np.concatenate(candidate_batches)),
            "has_more": match_counts[probe_ids] > quota,
        }
    )


def _filter_candidate_pairs(
    postings: Records,
    sizes: np.ndarray,
    overlap_ratio: Fraction,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs where `right` is earlier and the minimum overlap is possible."""
    hamming_distances = np.zeros(len(left), np.uint8)
    for name in ("low_bits", "high_bits"):
        hamming_distances += np.bitwise_count(
            (postings[name][left] ^ postings[name][right]).view(np.uint64)
        )
    total_sizes = sizes[left] + sizes[right]
    min_overlap = _ceil_fraction(overlap_ratio, total_sizes)
    passing = np.flatnonzero(hamming_distances <= total_sizes - 2 * min_overlap)
    left, right = left[passing], right[passing]

    is_earlier = np.zeros(len(passing), dtype=bool)
    for name in reversed(LINE_KEY):
        left_key = postings[name][left]
        right_key = postings[name][right]
        is_earlier = (right_key < left_key) | ((right_key == left_key) & is_earlier)
    return passing[
        is_earlier & (sizes[right] - postings["place"][right] >= min_overlap[passing])
    ]


def _ceil_fraction(fraction: Fraction, counts: np.ndarray) -> np.ndarray:
    return (
        counts * fraction.numerator + fraction.denominator - 1
    ) // fraction.denominator


def _key(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack token and size into a sort key, capping the size to fit in `_SIZE_BITS`."""
    capped = np.minimum(sizes, 2**_SIZE_BITS - 1).astype(np.uint64)
    return tokens.view(np.uint64) << _SIZE_BITS | capped
