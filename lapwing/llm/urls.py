"""Rule-based URL filtering with a logistic regression fallback, using only Spark SQL functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    lit,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lapwing.functions.columns import map_lookup, alias_columns
from lapwing.llm.documents import (
    bind,
    coalesce_empty,
    stage_to_storage,
    with_struct_fields,
)
from lapwing.operators.frames import union_all

ALLOW, BLOCK = "allow", "block"

_NUM_BUCKETS = 2**14
# The intercept is the weight of an extra bucket that is set for every URL.
_INTERCEPT_INDEX = _NUM_BUCKETS
_NGRAM_LENGTHS = (3, 4, 5)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Feature vectors have unit norm, so the curvature of the loss is at most 1/4.
_LEARNING_RATE = 4.0


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 4_000,
    steps: int = 30,
    l2_penalty: float = 1e-4,
) -> list[float]:
    """Fit a logistic regression on hashed character n-grams of host and path; return its weights.

    `labelled_urls` has `url` and a boolean `blocked`. Rows with nulls and duplicates are dropped.
    Each class contributes up to half of `max_examples`, sampled by hash, and half of the loss.
    Each step of accelerated gradient descent is one aggregation. Without examples all weights are 0.
    """
    deduplicated = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = union_all(
        deduplicated.where(class_filter)
        .orderBy(xxhash64("url"))
        .limit(max_examples // 2)
        for class_filter in ("blocked", "NOT blocked")
    )
    features = bind(_parse_url(col("url")), _hash_ngrams).alias("buckets")
    # The sample is bounded, so coalesce it to one partition to avoid a shuffle on each step.
    examples = stage_to_storage(sample.select("blocked", features)).coalesce(1)
    class_counts = dict(examples.groupBy("blocked").count().collect())
    weights = lookahead_weights = [0.0] * (_NUM_BUCKETS + 1)
    for step in range(steps if class_counts else 0):
        error = _predict_probability(col("buckets"), lookahead_weights) - col(
            "blocked"
        ).cast("double")
        example_gradient = (
            error / sqrt(size("buckets")) / (2 * map_lookup(class_counts, "blocked"))
        )
        gradient = (
            examples.select("buckets", example_gradient.alias("share"))
            .select(explode("buckets").alias("bucket"), "share")
            .groupBy("bucket")
            .agg(F.sum("share").alias("slope"))
            .agg(map_from_entries(collect_list(struct("bucket", "slope"))))
            .first()[0]
        )
        updated_weights = [
            weight - _LEARNING_RATE * (gradient.get(bucket, 0.0) + l2_penalty * weight)
            for bucket, weight in enumerate(lookahead_weights)
        ]
        momentum = step / (step + 3)
        lookahead_weights = [
            new + momentum * (new - old) for new, old in zip(updated_weights, weights)
        ]
        weights = updated_weights
    return weights


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's `url`, adding `host`, `path`, `rule`, `verdict` and `block_score`.

    The longest matching rule applies, with ties going to the first. If none matches, `rule` is null
    and the page is blocked if its score exceeds `threshold`. A URL that is null or lacks ``://`` has
    an empty host and path and is allowed regardless of score. Rows are classified independently.
    """

    def classify(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]

        def match_rule(rule: UrlRule) -> Column:
            is_match = concat(lit("."), host).endswith(
                f".{rule.host}"
            ) & path.startswith(rule.path)
            return when(is_match, lit([rule.host + rule.path, rule.verdict]))

        def build_result(score: Column) -> Column:
            is_blocked = (score > threshold) & (concat(host, path) != "")
            verdict = coalesce(
                matched_rule[1], when(is_blocked, BLOCK).otherwise(ALLOW)
            )
            return struct(
                *alias_columns(
                    host=host,
                    path=path,
                    rule=matched_rule[0],
                    verdict=verdict,
                    block_score=score,
                )
            )

        longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        matched_rule = coalesce(
            *map(match_rule, longest_first), lit(None).cast("array<string>")
        )
        return bind(
            bind(
                _hash_ngrams(parts),
                lambda buckets: _predict_probability(buckets, weights),
            ),
            build_result,
        )

    return with_struct_fields(pages, bind(_parse_url(col("url")), classify))


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(
        *alias_columns(host=translate(host, _UPPER, _UPPER.lower()), path=path)
    )


def _hash_ngrams(parts: Column) -> Column:
    """Return the distinct n-gram hash buckets of host and path, each with start and end markers."""

    def hash_part(name: str) -> Column:
        padded = concat(lit("^"), parts[name], lit("$"))
        patterns = (f"(?s)(?=(.{{{length}}}))" for length in _NGRAM_LENGTHS)
        ngrams = (regexp_extract_all(padded, lit(pattern)) for pattern in patterns)
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(name), ngram), lit(_NUM_BUCKETS)),
        )

    return array_distinct(
        concat(hash_part("host"), hash_part("path"), lit([_INTERCEPT_INDEX]))
    )


def _predict_probability(buckets: Column, weights: Sequence[float]) -> Column:
    # Pass one string that Spark constant-folds into an array, instead of thousands of literals.
    weight_array = split(lit(",".join(f"{weight:.6g}" for weight in weights)), ",")
    weight_array = weight_array.cast("array<double>")
    weight_sum = aggregate(
        buckets, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
    )
    return 1 / (1 + exp(-weight_sum / sqrt(size(buckets))))
