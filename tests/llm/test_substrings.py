import duckdb
import pytest

from lapwing.llm.definitions import REPEATED_PASSAGES_SQL
from lapwing.llm.queries import repeated_passages
from lapwing.llm.substrings import find_longest_repeats, remove_repeated_passages
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows, split
from tests.support.compare import assert_same_table, collect_sorted_rows


def get_word_ngrams(text: str | None, length: int) -> list[tuple]:
    words = split(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for ngram in get_word_ngrams(text, length) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text, *_ in rows:
        removed = {
            start + offset
            for start, ngram in enumerate(get_word_ngrams(text, length))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(length)
        }
        remaining_words = [
            word for index, word in enumerate(split(text)) if index not in removed
        ]
        results.append((doc_id, remaining_words, len(split(text)), len(removed)))
    return sorted(results, key=str)


def outcome(df) -> list[tuple]:
    rows = [
        (row.doc_id, split(row.text), row.n_words, row.n_removed)
        for row in df.collect()
    ]
    return sorted(rows, key=str)


@pytest.mark.parametrize("name, length", [("spark", 13), ("spark", 3), ("cramped", 13)])
def test_matches_brute_force(request, name, length):
    generator = TextGenerator(1)
    passages = [generator.text(size) for size in (7, 12, 13, 14, 30)] + ["a b " * 10]
    texts = (
        " ".join(generator.choices([*passages, generator.text(3)], k=2))
        for _ in range(40)
    )
    rows = [(generator.randrange(-50, 50), text) for text in texts]
    rows += [
        (100 + n, generator.edited(passages[4], 1).replace(" ", "\n\t", 3))
        for n in range(20)
    ]
    docs = documents(request.getfixturevalue(name), rows)
    assert outcome(remove_repeated_passages(docs, length)) == brute_force(rows, length)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, ["b c d", " a\n\nb c  d\ne\t", "b c d\n", None])
    texts = collect_sorted_rows(
        remove_repeated_passages(docs, window=3), "doc_id", "text"
    )
    assert texts == [(0, "b c d"), (1, " a\n\ne\t"), (2, ""), (3, None)]


def test_handles_edge_case_rows_and_empty_input(odd):
    assert outcome(remove_repeated_passages(odd)) == brute_force(
        make_edge_case_rows(), 13
    )
    assert remove_repeated_passages(odd.limit(0)).collect() == []


def test_window_length_doubles_until_no_repeats_remain(spark):
    generator = TextGenerator(2)
    long = generator.text(37)
    short = generator.text(9)
    texts = [
        f"{long} p",
        f"q {long}",
        f"{short} r",
        f"{short} s",
        generator.text(50),
        None,
    ]
    lengths = collect_sorted_rows(find_longest_repeats(documents(spark, texts)))
    assert lengths == [(0, 32), (1, 32), (2, 8), (3, 8), (4, 0), (5, 0)]


def test_query_matches_sql_definition(spark, source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = connection.sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(repeated_passages(spark, source).toArrow(), expected)
