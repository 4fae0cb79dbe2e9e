"""Tests for the query plan properties required to scale to a large corpus."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from lapwing.llm import documents as shared
from lapwing.llm.cells import PAYLOAD_SCHEMA, Cells, plan_cells
from lapwing.llm.decontamination import decontaminate
from lapwing.llm.lines import remove_similar_lines
from lapwing.llm.pii import pseudonymize
from lapwing.llm.quality_rules import filter_by_quality
from lapwing.llm.sieve import split_by_bloom_filter
from lapwing.llm.substrings import remove_repeated_passages
from lapwing.llm.urls import fit_url_model, classify_urls
from tests.llm.corpora import TextGenerator, documents
from tests.support.compare import plan_of, collect_sorted_rows
from tests.support.sessions import create_session_with_conf


def track_max_cell_sizes(monkeypatch) -> list[int]:
    """Patch `Cells.apply` to track the record count of the largest cell in each call."""
    sizes, original_apply = [], Cells.apply

    def count_records(records) -> pa.RecordBatch:
        return pa.record_batch({"n": [len(records["cell"])]})

    def tracking_apply(cells, payloads, func, schema):
        counts = original_apply(cells, payloads, count_records, "n long")
        sizes.append(counts.agg(F.max("n")).first()[0] or 0)
        return original_apply(cells, payloads, func, schema)

    monkeypatch.setattr(Cells, "apply", tracking_apply)
    return sizes


def test_multi_hop_shuffle_routes_records_to_their_cell(cramped):
    cells = plan_cells(cramped, 30_000)
    assert len(cells.strides) == 3

    def summarize_cell(records) -> pa.RecordBatch:
        (cell,) = set(records["cell"].tolist())
        return pa.record_batch({"cell": [cell], "n": [len(records["cell"])]})

    def pack_batches(batches):
        return (cells.pack({"cell": batch["id"].to_numpy() % 300}) for batch in batches)

    payloads = cramped.range(30_000).mapInArrow(pack_batches, PAYLOAD_SCHEMA)
    actual = collect_sorted_rows(
        cells.apply(payloads, summarize_cell, "cell long, n long")
    )
    assert actual == [(cell, 100) for cell in range(300)]


def test_window_shared_by_all_documents_does_not_skew_cells(spark, monkeypatch):
    sizes = track_max_cell_sizes(monkeypatch)
    result = remove_repeated_passages(
        documents(spark, ["a b c d e"] * 20_000), window=5
    )
    assert result.where("n_removed = 5").count() == 19_999
    assert max(sizes) < 20_000 / 2


def test_heavily_duplicated_row_emits_windows_once_per_task(spark, monkeypatch):
    small_batch_spark = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    )
    sizes = track_max_cell_sizes(monkeypatch)
    text = TextGenerator(1).text(20)
    docs = documents(small_batch_spark, [(1, text)] + [(2, text)] * 3_000, partitions=3)
    assert remove_repeated_passages(docs).where("n_removed = 20").count() == 3_000
    assert max(sizes) <= 4 * 20


def test_line_removal_uses_skew_join_for_heavily_duplicated_row(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
    }
    text = TextGenerator(1).text(20)
    docs = documents(
        create_session_with_conf(spark, settings), [(1, text)] + [(2, text)] * 3_000
    )
    result = remove_similar_lines(docs)
    assert sum(row.n_removed for row in result.collect()) == 3_000
    assert "skew=true" in plan_of(result)


def test_many_near_duplicate_lines_do_not_skew_cells(cramped, monkeypatch):
    sizes = track_max_cell_sizes(monkeypatch)
    line = TextGenerator(1).text(12)
    docs = documents(cramped, [f"{line} {number}" for number in range(2_000)])
    assert remove_similar_lines(docs).where("n_removed = 1").count() == 1_999
    assert max(sizes) < 2_000 / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys = df.where("id % 50 = 0")
    candidate_df, unmatched_df = split_by_bloom_filter(df, keys, ["id"])
    assert keys.subtract(candidate_df).isEmpty() and candidate_df.count() < 2_010
    assert candidate_df.count() + unmatched_df.count() == 100_000


def test_sql_operators_do_not_run_python_on_executors(spark, monkeypatch):
    plans, original_materialize = [], shared.materialize

    def tracking_materialize(df):
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(shared, "materialize", tracking_materialize)
    df = spark.sql(
        "SELECT id doc_id, id item_id, string(id) text, '' lang, '' source, text url, true blocked"
        " FROM range(3)"
    )
    results = [
        filter_by_quality(df),
        decontaminate(df, df),
        pseudonymize(df, "a key for tests"),
        classify_urls(df, fit_url_model(df, steps=1)),
    ]
    plans += map(plan_of, results)
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian", "".join(plans))
