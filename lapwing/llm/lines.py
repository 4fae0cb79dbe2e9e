"""Removal of exact and near-duplicate lines using an exact similarity join.

One earlier match is enough to remove a line, so the join never enumerates all pairs in a group.
The first round verifies a few candidates per line. Only unresolved lines move on to another round
with a higher candidate limit, until all their candidates have been checked.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.llm import prefix_filter
from lapwing.llm.arrays import mix64, concat_ranges
from lapwing.llm.cells import CELL_RECORDS, PAYLOAD_SCHEMA, Cells, Records, plan_cells
from lapwing.llm.documents import (
    DOCUMENT_KEY,
    bind,
    has_word,
    select_texts_with_id,
    wrap_with_key,
    deduplicate_by_document_key,
    stage_to_storage,
    unwrap_rows,
    words,
)
from lapwing.llm.memory import release_unused, small_batches
from lapwing.llm.prefix_filter import LINE_KEY, NUM_HASH_SLOTS
from lapwing.llm.sieve import split_by_bloom_filter
from lapwing.llm.text import Words, text_blocks
from lapwing.operators.frames import union_all
from lapwing.operators.skew import join_lookup
from lapwing.settings import SHUFFLE_PARTITIONS

_BATCHES_PER_BLOCK = 6
_SPLIT_BYTES = 2**22
_INITIAL_QUOTA = 2
_QUOTA_GROWTH = 64


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines of `text` that are similar to an earlier line anywhere in `docs`.

    Lines are split on line feeds, and are similar if their word sets have a Jaccard similarity of
    at least `threshold`. Earlier means a lower `doc_id`, or a lower line number in the same text.
    Adds `n_lines` (the original line count) and `n_removed`.

    Every row is kept, even if all its lines are removed. Lines without words, null texts and rows
    without an id are unchanged. Rows with the same id and text are treated as one document and get
    the same result; different texts with the same id are ordered by their hash.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_texts_with_id(docs)
    with small_batches(docs.sparkSession):
        word_sets = _build_distinct_word_sets(texts, exact_threshold)
        matched = union_all(
            _find_near_duplicate_lines(word_sets, texts, exact_threshold)
        )
    retained_lines = (
        union_all(
            [
                word_sets.select(*LINE_KEY),
                matched.select(*DOCUMENT_KEY, col("line").alias("matched")),
            ]
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(array_except(collect_list("line"), collect_list("matched")).alias("kept"))
    )

    def rewrite_text(lines: Column) -> Column:
        line_numbers = sequence(lit(0), array_size(lines) - 1)

        def is_eligible(line_number: Column) -> Column:
            return col("doc_id").isNotNull() & has_word(lines[line_number])

        def drop_lines(removed: Column) -> Column:
            n_lines = coalesce_zero(array_size(lines))
            n_removed = coalesce_zero(array_size(removed))
            remaining = transform(
                array_except(line_numbers, removed),
                lambda line_number: lines[line_number],
            )
            text = when(n_removed > 0, array_join(remaining, "\n")).otherwise(
                col("row.text")
            )
            return struct(
                *alias_columns(text=text, n_lines=n_lines, n_removed=n_removed)
            )

        removal_candidates = array_except(line_numbers, coalesce("kept", array()))
        return bind(F.filter(removal_candidates, is_eligible), drop_lines)

    rows = join_lookup(wrap_with_key(docs), retained_lines, DOCUMENT_KEY, "left")
    rows = rows.withColumn("new", bind(split("row.text", "\n"), rewrite_text))
    return unwrap_rows(
        rows, text="new.text", n_lines="new.n_lines", n_removed="new.n_removed"
    )


def _compute_word_ranks(texts: DataFrame) -> np.ndarray:
    """Return the frequency rank of each word hash slot across all texts."""
    spark = texts.sparkSession
    cells = plan_cells(spark, SHUFFLE_PARTITIONS.get(spark) * CELL_RECORDS.get(spark))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_SLOTS, np.uint32)
        for block in text_blocks(batches):
            slots = prefix_filter.hashes_to_slots(Words.of(block["text"]).hashes())
            np.add.at(counts, slots, np.uint32(1))
        slots = np.flatnonzero(counts)
        cell_ids = (slots * cells.count // NUM_HASH_SLOTS).astype(np.uint32)
        yield cells.pack(
            {"cell": cell_ids, "slot": slots.astype(np.int32), "count": counts[slots]}
        )

    def rank_slots(slot_counts: Records) -> pa.RecordBatch:
        first_slot = int(slot_counts["slot"].min())
        totals = np.maximum(
            np.bincount(slot_counts["slot"] - first_slot, slot_counts["count"]), 1
        )
        return pa.record_batch(
            {
                "first": [first_slot],
                "ranks": [bytes(prefix_filter.counts_to_ranks(totals))],
            }
        )

    rank_chunks = cells.apply(
        texts.mapInArrow(count_words, PAYLOAD_SCHEMA),
        rank_slots,
        "first bigint, ranks binary",
    )
    ranks = np.zeros(NUM_HASH_SLOTS, np.uint8)
    for first_slot, chunk in rank_chunks.collect():
        ranks[first_slot : first_slot + len(chunk)] = np.frombuffer(chunk, np.uint8)
    return ranks


def _extract_nonblank_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Return the `LINE_KEY` and `text` of each non-blank line in a block of documents."""
    split_texts = pc.split_pattern(texts["text"].fill_null(""), "\n")
    counts = split_texts.value_lengths().to_numpy()
    lines = split_texts.flatten()
    doc_keys = {
        name: np.repeat(texts[name].to_numpy(), counts) for name in DOCUMENT_KEY
    }
    rows = pa.record_batch(
        {**doc_keys, "line": concat_ranges(0, counts).astype(np.int32), "text": lines}
    )
    return rows.filter(pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines)))


def _build_distinct_word_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the earliest line for each distinct word set, summarised for candidate filtering."""
    ranks = texts.sparkSession.sparkContext.broadcast(
        _compute_word_ranks(texts.select("text"))
    )

    def summarise_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(
            map(_extract_nonblank_lines, text_blocks(batches, _SPLIT_BYTES))
        ):
            yield prefix_filter.summarise_word_sets(block, ranks.value, threshold)

    # Spark keeps only each task's first line per word set before this shuffle.
    word_set_window = Window.partitionBy(
        "fingerprint", "low_bits", "high_bits"
    ).orderBy(*LINE_KEY)
    return stage_to_storage(
        texts.mapInArrow(summarise_lines, prefix_filter.WORD_SET_SCHEMA)
        .withColumn("copy", row_number().over(word_set_window))
        .where("copy = 1")
        .drop("copy", "fingerprint")
    )


def _find_near_duplicate_lines(
    word_sets: DataFrame, texts: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield the lines of `word_sets` that are similar to an earlier line, one DataFrame per round.

    All postings of a token map to the same home cell. Postings of a skewed home cell are salted
    across the cells after it. In the first round a line probes only its own cell, which resolves
    nearly all of a large group of near duplicates. In later rounds it probes every salted cell.
    """
    spark = word_sets.sparkSession
    postings = word_sets.select("*", posexplode("prefix").alias("place", "token")).drop(
        "prefix"
    )
    prefix_length = floor(col("size") * float(1 - threshold)) + 1
    estimated_postings = word_sets.agg(coalesce_zero(F.sum(prefix_length))).first()[0]
    # A posting takes twice the memory of the records that a cell is sized for.
    cells = plan_cells(spark, 2 * estimated_postings)
    capacity = CELL_RECORDS.get(spark) / 2
    postings = postings.withColumn("home", col("token") % cells.count)
    salt_count = least(ceil(count("*") / capacity), lit(cells.count)).alias("spread")
    skewed_cells = stage_to_storage(
        postings.groupBy("home").agg(salt_count).where("spread > 2")
    )
    spreads = spark.sparkContext.broadcast(dict(skewed_cells.collect()))

    def route_to_cells(rows: DataFrame, asks: bool, answers: bool) -> DataFrame:
        if "token" in rows.columns:
            rows = rows.withColumn("prefix", array("token"))
        route_batches = partial(_route_postings, cells, spreads, asks, answers)
        return rows.select(*word_sets.columns, "place").mapInArrow(
            route_batches, PAYLOAD_SCHEMA
        )

    routed = route_to_cells(
        word_sets.withColumn("place", lit(0)), asks=True, answers=True
    )
    quota = _INITIAL_QUOTA
    partially_probed = [
        join_lookup(postings, skewed_cells, ["home"], "left_semi").select(*LINE_KEY)
    ]
    while True:
        find_candidates = partial(prefix_filter.candidates, threshold, quota)
        candidates = stage_to_storage(
            cells.apply(routed, find_candidates, prefix_filter.CANDIDATE_SCHEMA)
        )
        matched = _verify_candidate_pairs(
            candidates.select("later", "earlier").distinct(), texts, threshold
        )
        yield matched

        pending = union_all(
            [candidates.where("has_more").select("later.*"), *partially_probed]
        )
        unresolved = stage_to_storage(
            pending.distinct().join(matched, LINE_KEY, "left_anti")
        )
        if unresolved.isEmpty():
            return
        probe_postings = stage_to_storage(
            postings.join(unresolved, LINE_KEY, "left_semi")
        )
        index_postings = join_lookup(
            postings, probe_postings.select("token").distinct(), ["token"], "left_semi"
        )
        routed = route_to_cells(probe_postings, asks=True, answers=False)
        routed = routed.union(route_to_cells(index_postings, asks=False, answers=True))
        quota = quota * _QUOTA_GROWTH
        partially_probed = []


def _route_postings(
    cells: Cells,
    spreads: Broadcast,
    asks: bool,
    answers: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each index posting (`answers`) to one of its salted cells, and probe-only ones to all."""
    while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
        postings = prefix_filter.build_postings(pa.concat_batches(batch_group))
        home_cells = postings["token"] % cells.count
        postings["cell"] = home_cells
        if spreads.value:
            unique_cells, inverse = np.unique(home_cells, return_inverse=True)
            salt_counts = np.array(
                [spreads.value.get(home_cell, 1) for home_cell in unique_cells.tolist()]
            )[inverse]
            if answers:
                line_hashes = mix64(
                    mix64(postings["doc_id"].view(np.uint64))
                    + postings["line"].astype("u8")
                )
                postings["cell"] += line_hashes.view(np.int64) % salt_counts
            else:
                postings = {
                    name: np.repeat(values, salt_counts)
                    for name, values in postings.items()
                }
                postings["cell"] += concat_ranges(0, salt_counts)
        cell_ids = (postings["cell"] % cells.count).astype(np.uint32)
        roles = {
            "asks": np.full(len(cell_ids), asks),
            "answers": np.full(len(cell_ids), answers),
        }
        yield cells.pack({**postings, "cell": cell_ids, **roles})
    release_unused()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct later lines of pairs whose exact Jaccard similarity meets the threshold."""
    pairs = stage_to_storage(pairs)
    required_lines = stage_to_storage(
        pairs.select(inline(array("later", "earlier")))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line").alias("numbers"))
    )
    texts, _ = split_by_bloom_filter(texts, required_lines, DOCUMENT_KEY)
    lines = stage_to_storage(
        deduplicate_by_document_key(texts)
        .join(required_lines, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "numbers", split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY, "lines", explode_outer("numbers").alias("line"))
        .select(struct(*LINE_KEY), array_distinct(words(get("lines", "line"))))
        .toDF("key", "words")
    )
    for side in ("later", "earlier"):
        pairs = join_lookup(pairs, lines.toDF(side, f"{side}_words"), [side])
    overlap = size(array_intersect("later_words", "earlier_words")).cast("bigint")
    total_size = size("later_words").cast("bigint") + size("earlier_words")
    min_overlap_ratio = threshold / (1 + threshold)
    similar_pairs = pairs.where(
        overlap * min_overlap_ratio.denominator
        >= total_size * min_overlap_ratio.numerator
    )
    return stage_to_storage(similar_pairs.select("later.*").distinct())
