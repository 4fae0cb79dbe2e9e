import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import TextGenerator, documents
from tests.support.stops import stopped_while_writing


def write_source(source_dir, docs, items: list[str]) -> str:
    docs.write.parquet(str(source_dir / "documents.parquet"))
    benchmark = docs.sparkSession.createDataFrame(
        enumerate(items), "item_id long, text string"
    )
    benchmark.write.parquet(str(source_dir / "benchmark.parquet"))
    return str(source_dir)


def test_each_stage_is_applied_exactly_once_across_restart(spark, tmp_path, warehouse):
    gen = TextGenerator(1)
    texts = ["\n".join(gen.text(30) for _ in range(3)) for _ in range(10)]
    benchmark_item = gen.text(20)
    unique_line = gen.text(40)
    texts += [
        "buy now " * 40,
        texts[0],
        texts[1].replace("\n", " "),
        f"{gen.text(30)} {gen.edited(benchmark_item, 1)}",
        f"{unique_line}\n{texts[2].splitlines()[1]}",
    ]
    docs = documents(spark, texts)
    source = write_source(tmp_path, docs, [benchmark_item])
    with stopped_while_writing("corpus.decontamination"):
        run(spark, source, warehouse.root)
    committed_location = warehouse.table("corpus.near_dedup").location()
    run(spark, source, warehouse.root)
    assert warehouse.table("corpus.near_dedup").location() == committed_location

    outputs = [warehouse.read(f"corpus.{name}") for name, _ in STAGES]
    dropped_ids = [
        set(range(len(texts))) - {row.doc_id for row in df.collect()} for df in outputs
    ]
    assert dropped_ids == [
        {10},
        {10, 11},
        {10, 11, 12},
        {10, 11, 12, 13},
        {10, 11, 12, 13},
    ]
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    assert tuple(outputs[-2].where("doc_id = 14").first()) == (
        14,
        unique_line,
        "xx",
        "web",
        len(unique_line),
    )


@pytest.mark.parametrize("rows, left", [(100, {5, None, -(2**63)}), (0, set())])
def test_handles_edge_cases_and_empty_input(
    spark, odd, tmp_path, warehouse, rows, left
):
    pieces = run(spark, write_source(tmp_path, odd.limit(rows), []), warehouse.root)
    assert {piece.doc_id for piece in pieces.collect()} == left
    assert all(
        warehouse.read(f"corpus.{name}").dtypes == odd.dtypes for name, _ in STAGES[:-1]
    )
