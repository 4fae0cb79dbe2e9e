from collections import Counter

import duckdb

from lapwing.llm.definitions import QUALITY_COUNTS_SQL
from lapwing.llm.quality_rules import filter_by_quality, evaluate_quality
from lapwing.llm.queries import quality_verdicts, read
from tests.llm.corpora import TextGenerator, documents
from tests.support.compare import assert_same_table


def compute_expected_counts(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(QUALITY_COUNTS_SQL).to_arrow_table()


def test_query_matches_reference_counts_and_quality_labels(spark, source):
    result_df = quality_verdicts(spark, source)
    expected = compute_expected_counts(read(spark, source))
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)
    rows = result_df.join(read(spark, source, "labels"), "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if row.quality == label and not row.base_failed
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_counts_match_reference_for_boundary_cases(spark):
    texts = [None, "", "a a a a a", "a a a a a a", "a b c d e x a b c d e"]
    docs = documents(spark, [*texts, "é😀\n \n \né😀\r\né😀", "<#>"])
    expected = compute_expected_counts(docs)
    assert_same_table(
        evaluate_quality(docs).select(*expected.column_names).toArrow(), expected
    )
    assert expected.sort_by("doc_id")["n_repeat_words"].to_pylist() == [
        0,
        0,
        0,
        6,
        10,
        0,
        0,
    ]


def test_thresholds_adapt_to_language_and_source(session):
    gen = TextGenerator(1)

    def make_table() -> str:
        return gen.text(80).replace(" ", " | ", 30)

    rows = [(n, gen.text(100), "xx", "news") for n in range(300)]
    rows += [(300 + n, make_table(), "xx", None) for n in range(60)]
    rows += [
        (400, make_table(), "xx", "news"),
        (401, make_table(), "xx", "rare"),
        (402, make_table(), "yy", None),
    ]
    rejected = evaluate_quality(documents(session, rows)).where("NOT kept").collect()
    assert {row.doc_id for row in rejected} == {400, 401, 402}
    assert all("symbols" in row.failed_rules for row in rejected)


def test_handles_edge_cases_and_empty_input(odd):
    results = evaluate_quality(odd).collect()
    expected_ids = Counter([5, 5, 5, None, 2**63 - 1, -(2**63)])
    assert len(results) == odd.count()
    assert Counter(row.doc_id for row in results if row.kept) == expected_ids
    filtered_df = filter_by_quality(odd)
    assert filtered_df.columns == odd.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == expected_ids
    assert filter_by_quality(odd.limit(0)).collect() == []
