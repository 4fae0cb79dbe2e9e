"""A k-nearest-neighbours document quality classifier in a latent semantic space."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from lapwing.llm.arrays import mix64, bounds_to_segment_ids
from lapwing.llm.documents import has_word
from lapwing.llm.text import Words, text_blocks

# Number of hash buckets for each feature group.
_WORD_TERMS = 1024
_SHAPE_TERMS = 512
_REPETITION_TERMS = 16
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPETITION_TERMS

_POWER_ITERATIONS = 4
_BLOCK_ROWS = 256


class NeighbourModel(NamedTuple):
    # Projects term frequencies into the latent space. Includes the IDF weights.
    projection: np.ndarray
    # Unit-length embeddings of the training examples, and their labels.
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbour_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_192, dimensions: int = 64
) -> NeighbourModel:
    """Embed up to `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has `doc_id` and a `label` of 0 or 1. Nulls and texts without words are ignored.
    Duplicate ids are resolved by taking the mean label and the maximum text. The latent space is
    spanned by the leading singular vectors of the examples' TF-IDF matrix.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("binary")
    def encode_term_frequencies(texts: pa.Array) -> pa.Array:
        matrices = (
            _compute_term_frequencies(block).astype(np.float16)
            for block in _split_into_blocks(texts)
        )
        return pa.array(
            [row.tobytes() for matrix in matrices for row in matrix], pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .where(has_word("text"))
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", encode_term_frequencies("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float16)
    matrix = matrix.reshape(-1, _NUM_TERMS).astype(np.float32)
    idf = 1 + np.log(
        (1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)), dtype="f4"
    )
    projection = idf[:, None] * _top_singular_vectors(
        _normalise_rows(matrix * idf), dimensions
    )
    return NeighbourModel(
        projection, _normalise_rows(matrix @ projection), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, n_neighbours: int = 15
) -> DataFrame:
    """Add a `score` from 0 to 1 based on the full `text`; higher means label 1 is more likely.

    The score is the mean label of the nearest examples, weighted by cosine similarity. The search
    is brute force, runs in blocks, and includes all examples tied with the k-th neighbour. Null
    texts and texts without words score 0, and texts with no similar example score 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = NeighbourModel(*broadcast_model.value)
        scores = [
            _predict_knn_scores(
                local_model, _compute_term_frequencies(block), n_neighbours
            )
            for block in _split_into_blocks(texts)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score("text"))


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    batches = pa.table({"text": texts}).to_batches(_BLOCK_ROWS)
    return [block["text"] for block in text_blocks(batches, 2**20)]


def _compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a row per text with the square roots of its term frequencies in each feature group.

    The groups are words, word shapes (last byte and length) and word trigram repeat counts, which
    a bag of words cannot capture.
    """

    def vectorise(
        bounds: np.ndarray, terms: np.ndarray, n_buckets: int, weights=None
    ) -> np.ndarray:
        flat_indices = bounds_to_segment_ids(bounds) * n_buckets + terms.astype(
            np.int64
        )
        counts = (
            np.bincount(flat_indices, weights, len(texts) * n_buckets)
            .reshape(-1, n_buckets)
            .astype(np.float32)
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    words = Words.of(texts)
    shapes = (
        np.minimum(words.ends - words.starts, 24) // 3 * 256
        + words.data[words.ends - 1]
    )
    trigrams = words.shingles(3)
    repeat_buckets = np.minimum(np.log2(trigrams.weights), _REPETITION_TERMS - 1)
    return np.hstack(
        [
            vectorise(words.bounds, words.hashes() % _WORD_TERMS, _WORD_TERMS),
            vectorise(
                words.bounds, mix64(shapes.view(np.uint64)) % _SHAPE_TERMS, _SHAPE_TERMS
            ),
            vectorise(
                trigrams.bounds, repeat_buckets, _REPETITION_TERMS, trigrams.weights
            ),
        ]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Compute an orthonormal basis of the leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis


def _predict_knn_scores(
    model: NeighbourModel, frequencies: np.ndarray, n_neighbours: int
) -> np.ndarray:
    scores = np.full(len(frequencies), 0.5)
    if len(model.labels):
        similarities = _normalise_rows(frequencies @ model.projection) @ model.vectors.T
        kth = -min(n_neighbours, len(model.labels))
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], 1e-6
        )
        rows, neighbour_ids = np.nonzero(similarities >= min_similarity)
        weights = similarities[rows, neighbour_ids]
        total_weight = np.bincount(rows, weights, len(scores))
        positive_weight = np.bincount(
            rows, weights * model.labels[neighbour_ids], len(scores)
        )
        np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
    return np.where(frequencies.any(axis=1), scores, 0.0)
