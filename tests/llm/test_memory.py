"""Test that Python workers get long texts in small Arrow batches regardless of session config."""

import pytest

from lapwing.llm import lines, near_duplicates
from lapwing.llm.text import text_blocks

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    "module, name",
    [(lines, "remove_similar_lines"), (near_duplicates, "drop_near_duplicates")],
)
def test_arrow_batch_size_is_bounded(spark, monkeypatch, module, name):
    def iter_blocks_with_size_check(batches, *sizes):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from text_blocks([batch], *sizes)

    monkeypatch.setattr(module, "text_blocks", iter_blocks_with_size_check)
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id doc_id", "repeat(md5(string(id)), 2000) text"
    )
    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    assert getattr(module, name)(docs).count() == 100
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit
