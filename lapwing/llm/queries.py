"""Queries that run each operator with its production parameters on a source directory's tables.

A source contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, where
required, ``benchmark.parquet`` (item_id, text) and ``labels.parquet`` (doc_id, quality).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from lapwing.functions.columns import alias_columns
from lapwing.llm.decontamination import find_contamination
from lapwing.llm.documents import words
from lapwing.llm.language import fit_language_model, identify_language
from lapwing.llm.lines import remove_similar_lines
from lapwing.llm.near_duplicates import cluster_near_duplicates
from lapwing.llm.packing import tokenize_into_pieces, pack
from lapwing.llm.pii import pseudonymize
from lapwing.llm.quality_classifier import fit_neighbour_model, score_quality
from lapwing.llm.quality_rules import evaluate_quality
from lapwing.llm.substrings import remove_repeated_passages
from lapwing.sources.tables import table_path

END_OF_DOCUMENT_ID = 1
QUALITY_CUTOFF = 0.7

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.lapwing.llm.pseudonymSecret"
TRIAL_KEY = "trial runs only"


def read(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read(spark, source).select("doc_id", "text", "lang", _is_held_out(0, of=5))
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(read(spark, source)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        message = "%s is not set; anyone can undo these pseudonyms"
        logging.getLogger(__name__).warning(message, PSEUDONYM_KEY_SETTING)
    return pseudonymize(read(spark, source).select("doc_id", "text"), key)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark items that each document overlaps."""
    return find_contamination(read(spark, source), read(spark, source, "benchmark"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's stats and whether it passes the rules for its language and source."""
    return evaluate_quality(read(spark, source))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    return pack(build_checksummed_pieces(read(spark, source)), keep_ids=False)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, holding out 25% of the documents from training."""
    docs = read(spark, source).select("doc_id", "text", _is_held_out(2, of=4))
    labels = read(spark, source, "labels").where(~_is_held_out(2, of=4))
    model = fit_neighbour_model(
        docs, labels.select(*alias_columns(doc_id="doc_id", label="quality"))
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", "held_out", "score", predicted)


def near_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read(spark, source))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that duplicate an earlier line from each document."""
    return remove_similar_lines(read(spark, source).select("doc_id", "text"))


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with the 50k byte-level BPE, each with a CRC-32 of its ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize_into_pieces(
        docs, os.path.join(directory, "byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
