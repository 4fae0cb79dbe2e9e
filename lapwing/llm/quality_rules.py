"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    grouping_id,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.llm.documents import (
    bind,
    has_word,
    coalesce_empty,
    stage_to_storage,
    words,
)
from lapwing.llm.sieve import selective_anti_join
from lapwing.operators.skew import join_lookup

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


class QualityRule(NamedTuple):
    """An outlier check on a quality signal, based on its interquartile range (IQR)."""

    # Non-negative SQL expression over the fields of `compute_text_stats`.
    signal: str
    # Lower bound on the IQR, which would otherwise be 0 when most texts score 0.
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("try_divide(word_chars, n_words)", 0.4, two_sided=True),
    "symbols": QualityRule("try_divide(n_symbols, n_words)", 0.03),
    "punctuation": QualityRule("try_divide(n_punctuation, word_chars)", 0.04),
    "capitals": QualityRule("try_divide(n_capitals, word_chars)", 0.06),
    "duplicate_lines": QualityRule("try_divide(n_dup_lines, n_lines)", 0.15),
}

_GROUP_KEY = ["lang", "source"]
# Ratio between adjacent buckets of the quantile sketch.
_BUCKET_RATIO = 1.005


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null.

    `word_chars` counts code points in words, `n_lines` counts lines containing a word, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts words
    covered by five-word windows that occur more than once in the text.
    """

    def build_stats(text: Column, all_words: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(text, lit(pattern))

        stats = {
            "n_words": F.size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": F.size(lines),
            "n_punctuation": count_matches(r"\p{P}"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    text = coalesce_empty(text)
    words_and_lines = array(words(text), F.filter(split(text, "\n"), has_word))
    return bind(words_and_lines, lambda pair: build_stats(text, pair[0], pair[1]))


def evaluate_quality(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, the `compute_text_stats` counts and the rule results for each input row.

    `base_failed` flags texts that are too short (including null and empty ones) or too repetitive.
    For other texts, `failed_rules` lists the rules under which the text is an outlier within its
    `lang` and `source`; null is a regular grouping value. `kept` is true if neither check fails.
    Duplicate rows are each counted. See `_apply_rules` for the options.
    """
    return _apply_rules(docs, **options).drop("content", *_GROUP_KEY)


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = (
        _apply_rules(docs, **options)
        .where("NOT kept")
        .select("doc_id", "content")
        .distinct()
    )
    keyed_docs = docs.select(
        *alias_columns(key=struct("doc_id", _content_hash()), row=struct("*"))
    )
    rejected_keys = rejected.select(struct("*").alias("key"))
    return selective_anti_join(
        keyed_docs, stage_to_storage(rejected_keys), ["key"]
    ).select("row.*")


def _content_hash() -> Column:
    return xxhash64(to_json(struct(*_GROUP_KEY)), "text").alias("content")


def _apply_rules(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    reach: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Flag outlier rows using Tukey's fences, set `reach` times the IQR beyond the quartiles.

    Unlike a fixed percentile, fences reject nothing from a clean source. They widen for texts
    shorter than the group's median, whose ratios are noisier. A source with fewer than
    `min_group_size` texts falls back to its language's fences, and a rare language to global ones.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    nested_stats = docs.select(
        "doc_id",
        *_GROUP_KEY,
        _content_hash(),
        compute_text_stats(col("text")).alias("counts")
    )
    stats = stage_to_storage(nested_stats).select(
        "doc_id", *_GROUP_KEY, "content", "counts.*"
    )
    stats = stats.withColumn("base_failed", base_failed)

    def get_quartile(name: str, number: int) -> Column:
        return col("quartiles")[name][number - 1]

    def is_outlier(name: str, rule: QualityRule) -> Column:
        q1 = get_quartile(name, 1)
        q3 = get_quartile(name, 3)
        noise_factor = sqrt(
            greatest(try_divide(get_quartile("n_words", 2), "n_words"), lit(1))
        )
        margin = reach * noise_factor * greatest(q3 - q1, lit(rule.least_spread))
        signal = expr(rule.signal)
        return (signal > q3 + margin) | (lit(rule.two_sided) & (signal < q1 - margin))

    failed_rules = [
        when(~col("base_failed") & is_outlier(name, rule), name)
        for name, rule in rules.items()
    ]
    quartiles = _estimate_quartiles(stats, rules, min_group_size)
    return (
        join_lookup(
            stats.withColumn("group", struct(*_GROUP_KEY)), quartiles, ["group"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "quartiles")
    )


def _estimate_quartiles(
    stats: DataFrame, rules: Mapping[str, QualityRule], min_group_size: int
) -> DataFrame:
    """Estimate each signal's `quartiles` per `group`, at the finest level with enough texts.

    A sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", VLDB 2019).
    Sketches are merged by summing bucket counts, first across tasks and then across sources and
    languages. This avoids skew from a dominant source and is independent of row order.
    """
    signals = {
        "n_words": "n_words",
        **{name: rule.signal for name, rule in rules.items()},
    }
    signal_columns = (
        expr(signal).cast("double").alias(name) for name, signal in signals.items()
    )
    bucket = coalesce_zero(F.pow(_BUCKET_RATIO, F.round(log(_BUCKET_RATIO, "value"))))
    sketches = (
        stats.where("NOT base_failed")
        .select(*_GROUP_KEY, *signal_columns)
        .unpivot(_GROUP_KEY, list(signals), "signal", "value")
        .groupBy(*_GROUP_KEY, "signal", bucket.alias("value"))
        .count()
    )
    bucket_key = ["signal", "value"]
    merged = sketches.groupingSets(
        [[*bucket_key, *_GROUP_KEY[:depth]] for depth in range(len(_GROUP_KEY) + 1)],
        *bucket_key,
        *_GROUP_KEY
    ).agg(*alias_columns(level=grouping_id(), count=F.sum("count")))

    sketch_window = Window.partitionBy("level", *_GROUP_KEY, "signal")
    size, cumulative_count = (
        F.sum("count").over(window)
        for window in (sketch_window, sketch_window.orderBy("value"))
    )
    quartile_exprs = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    level_quartiles = stage_to_storage(
        merged.withColumns({"size": size, "share": cumulative_count / size})
        .groupBy("level", *_GROUP_KEY, "signal", "size")
        .agg(array(*quartile_exprs).alias("marks"))
        .groupBy("level", *_GROUP_KEY, "size")
        .agg(map_from_entries(collect_list(struct("signal", "marks"))).alias("of"))
    )
    reliable_quartiles = level_quartiles.withColumn(
        "of", when(col("size") >= min_group_size, col("of"))
    )
    language_quartiles = reliable_quartiles.where("level = 1").select(
        *alias_columns(language="lang", of_language="of")
    )
    global_quartiles = level_quartiles.where("level = 3").select("of").scalar()
    return stage_to_storage(
        reliable_quartiles.where("level = 0")
        .join(language_quartiles, col("lang").eqNullSafe(col("language")))
        .select(
            *alias_columns(
                group=struct(*_GROUP_KEY),
                quartiles=coalesce("of", "of_language", global_quartiles),
            )
        )
    )


def _count_repeated_words(all_words: Column) -> Column:
    def hash_window(start: Column) -> Column:
        return xxhash64(*(all_words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, index + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next_window(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_until_next_window), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda value, start: struct(*alias_columns(hash=value, start=start))
        )
        n_repeat_words = bind(
            bind(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        # Skip the sort when there are no duplicate windows, which is the common case.
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes), n_repeat_words
        ).otherwise(0)

    hashes = transform(sequence(lit(0), F.size(all_words) - REPEAT_WINDOW), hash_window)
    return when(
        F.size(all_words) > REPEAT_WINDOW, bind(hashes, count_repeats)
    ).otherwise(0)
