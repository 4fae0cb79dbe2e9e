"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from lapwing.llm.arrays import sizes_to_bounds, find_run_bounds
from lapwing.llm.documents import with_struct_fields
from lapwing.llm.text import text_blocks, to_utf8_buffer

UNDETERMINED = "und"

# Together with the number of buckets, this limits the broadcast matrix to 128 MiB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_BLOCK_BYTES = 2**17


class LanguageModel(NamedTuple):
    languages: list[str]
    longest_ngram: int
    log_priors: np.ndarray
    # One row per language and one column per bucket.
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, longest_ngram: int = 3, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang` and at least one letter.

    Rows are not deduplicated. Each task pre-aggregates its counts before the shuffle, so a dominant
    language does not cause skew. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    examples = labelled_docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)
    totals = (
        examples.mapInArrow(
            partial(_count_partition_ngrams, languages, longest_ngram),
            "cell bigint, n bigint",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), _NUM_BUCKETS), smoothing)
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return LanguageModel(
        languages,
        longest_ngram,
        np.log(np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, along with its `score`.

    The score is the posterior probability; ties go to the language that sorts first. A text that
    is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    """
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    model_metadata = model._replace(log_probabilities=None)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        full_model = model_metadata._replace(
            log_probabilities=log_probs_broadcast.value
        )
        blocks = text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.concat_arrays(
            [_predict(full_model, block["text"]) for block in blocks]
        )

    return with_struct_fields(docs, predict("text"))


def _count_ngrams(
    texts: pa.Array, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse n-gram count matrix as (rows, buckets, counts), sorted by row.

    Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, _ = to_utf8_buffer(lowered, ending=" ")
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    )[code_points]
    kept_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    code_points = np.where(is_letter, code_points, _SPACE)[kept_indices]
    sizes = np.diff(
        np.searchsorted(
            kept_indices, sizes_to_bounds(pc.utf8_length(lowered).to_numpy() + 1)
        )
    )
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint32) << _BUCKET_BITS, sizes)

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(longest):
        hashes = hashes[:-1]
        hashes = ((hashes ^ hashes >> 15) + code_points[offset:]) * _HASH_MULTIPLIER
        within_text = rows[: len(hashes)] == rows[offset:]
        keys.append((rows[offset:] | hashes >> (32 - _BUCKET_BITS))[within_text])
    keys = np.sort(np.concatenate(keys))
    run_bounds = find_run_bounds(keys)
    keys = keys[run_bounds[:-1]].astype(np.int64)
    return keys >> _BUCKET_BITS, keys % _NUM_BUCKETS, np.diff(run_bounds)


def _count_partition_ngrams(
    languages: list[str], longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
    for block in text_blocks(batches, _BLOCK_BYTES):
        rows, buckets, counts = _count_ngrams(block["text"], longest)
        labels = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
        np.add.at(totals, labels[rows] * _NUM_BUCKETS + buckets, counts)
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_indices, "n": totals[nonzero_indices]})


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    rows, buckets, counts = _count_ngrams(texts, model.longest_ngram)
    if model.languages and len(rows):
        row_starts = find_run_bounds(rows)[:-1]
        terms = (log_probs[buckets] * counts for log_probs in model.log_probabilities)
        log_joint = (
            np.column_stack([np.add.reduceat(term, row_starts) for term in terms])
            + model.log_priors
        )
        predictions[rows[row_starts]] = np.array(model.languages, dtype=object)[
            log_joint.argmax(axis=1)
        ]
        scores[rows[row_starts]] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])
