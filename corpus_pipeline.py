"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <source folder> <target folder>

Each stage reads the previous stage's full output and is written to Parquet before the next starts.
Stages inherit edge-case row handling from their operators; see `lapwing.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from lapwing.llm.decontamination import decontaminate
from lapwing.llm.documents import has_word, unwrap_rows
from lapwing.llm.lines import remove_similar_lines
from lapwing.llm.memory import small_batches
from lapwing.llm.near_duplicates import drop_near_duplicates
from lapwing.llm.packing import pack
from lapwing.llm.quality_rules import filter_by_quality
from lapwing.llm.queries import build_checksummed_pieces, read
from lapwing.session import get_session
from lapwing.sources.scratch import scratch_scope
from lapwing.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words."""
    # Wrap the other columns in a struct so the operator's output columns cannot overwrite them.
    row_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_similar_lines(docs.select("doc_id", "text", row_struct))
    filtered_df = deduped_df.where((col("n_removed") == 0) | has_word("text"))
    return unwrap_rows(filtered_df, text="text", n_chars=length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark dataset in `sf_dir`."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID pieces and assign each a position in a training sequence."""
    with small_batches(spark):
        return pack(build_checksummed_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the packed pieces.

    Each stage writes the table ``corpus.<stage>`` to the warehouse at `target` (by default, a new
    warehouse in the cluster's shared directory). Stages whose table already exists are skipped, so
    an interrupted run resumes where it left off. Use a new target to process new documents.
    """
    warehouse = Warehouse(spark, target)
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        table = warehouse.table(f"corpus.{name}")
        if not table.exists():
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="warehouse for the result of every stage")
    folders = parser.parse_args()
    run(get_session(), folders.source, folders.target)
