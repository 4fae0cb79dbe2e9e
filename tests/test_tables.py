from pathlib import Path

import pytest

from lapwing.sources.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from lapwing.sources.tables import MicroBatch, GrowingTable, build_pushdown_filter
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopped_while_writing

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def frame(spark):
    def create_df(*rows: tuple):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(key, value)"
        )

    return create_df


def test_table_can_be_overwritten_by_query_on_itself(warehouse, frame):
    table = warehouse.table("gold.t")
    table.replace(frame((1, "a"), (2, "b")))
    original_location = table.location()
    table.replace(table.read().where("key = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert table.superseded() == [original_location]
    assert Path(original_location).exists()


def test_interrupted_write_preserves_previous_version(warehouse, frame):
    with pytest.raises(FileNotFoundError):
        warehouse.read("gold.t")
    warehouse.replace("gold.t", frame((1, "old")))
    with stopped_while_writing("gold.t"):
        warehouse.replace("gold.t", frame((1, "new")))
    assert collect_sorted_rows(warehouse.read("gold.t")) == [(1, "old")]
    warehouse.replace("gold.t", frame((1, "new")))
    assert collect_sorted_rows(warehouse.read("gold.t")) == [(1, "new")]


def test_release_replaces_tables_atomically(warehouse, frame):
    release = warehouse.release("exports")
    release.replace(dict.fromkeys("ab", frame((1, "old"))))
    with stopped_while_writing("exports", after_writes=1):
        release.replace(dict.fromkeys("ab", frame((1, "new"))))
    assert (
        collect_sorted_rows(release.read("a"))
        == collect_sorted_rows(release.read("b"))
        == [(1, "old")]
    )


def test_commit_replaces_all_rows_with_matching_keys(warehouse, frame):
    table = warehouse.growing_table("live.t", SCHEMA, ["key"])
    assert collect_sorted_rows(table.read()) == []
    table.commit(frame((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    committed = table.commit(
        frame((1, "e"), (4, "f")), MicroBatch("q", 0), cleared=frame((3, ""))
    )
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "c"), (4, "f")]
    assert collect_sorted_rows(warehouse.read("live.t")) == collect_sorted_rows(
        table.read()
    )
    assert collect_sorted_rows(committed) == [(1, "e"), (4, "f")]
    previous_version = table.lookup(frame((1, "")), ["key"], before=MicroBatch("q", 0))
    assert collect_sorted_rows(previous_version) == [(1, "a"), (1, "b")]


def test_commit_skips_replayed_batch_and_rejects_older_batch(warehouse, frame):
    table = warehouse.growing_table("live.t", SCHEMA)
    for batch_id in (0, 5, 5):
        table.commit(frame((batch_id, "a")), MicroBatch("q", batch_id))
    with pytest.raises(ValueError, match="checkpoint reset"):
        table.commit(frame((0, "a")), MicroBatch("q", 0))
    table.commit(frame((5, "b")), MicroBatch("another", 5))
    assert collect_sorted_rows(table.read()) == [(0, "a"), (5, "a"), (5, "b")]


def test_compaction_preserves_rows_and_deletes(warehouse, frame, monkeypatch):
    monkeypatch.setattr(GrowingTable, "FOLDED_PARTS", 2)
    table = warehouse.growing_table("live.t", SCHEMA, ["key"])
    table.commit(frame((1, "first"), (2, "first"), (3, "first")))
    table.commit(frame((1, "second")), cleared=frame((2, "")))
    for batch_id, value in enumerate(["third", "fourth", "fifth"], start=2):
        table.commit(frame((4, value)), MicroBatch("q", batch_id))
    expected = [(1, "second"), (3, "first"), (4, "fifth")]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(before=MicroBatch("q", 4)))[-1] == (
        4,
        "fourth",
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_compaction_rewrites_each_row_at_most_twice_in_100_commits(
    spark, warehouse, frame
):
    table = warehouse.growing_table("live.t", SCHEMA, ["key"])
    for key in range(100):
        table.commit(frame((key, "a")))
    assert table.read().count() == 100
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 12
    writes_per_key = spark.read.parquet(f"{table.path}/*").groupBy("key").count()
    assert max(collect_sorted_rows(writes_per_key, "count")) == (3,)


def test_pushdown_filter_uses_in_list_for_few_keys_and_ranges_for_many(spark):
    all_keys = spark.range(100_000)
    few_keys = spark.sql("SELECT explode(array(2L, 4L, 6L, NULL)) AS id")
    assert all_keys.where(build_pushdown_filter(few_keys, "id")).count() == 3
    assert all_keys.where(build_pushdown_filter(few_keys.limit(0), "id")).count() == 0
    many_keys = all_keys.where("id % 2 = 0 AND id % 50000 < 1000")
    matched_keys = all_keys.where(build_pushdown_filter(many_keys, "id"))
    assert many_keys.subtract(matched_keys).isEmpty()
    assert matched_keys.count() < 2 * many_keys.count()


def test_materialize_writes_to_shared_folder(spark):
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)
