import re
from itertools import combinations

import pytest

from lapwing.llm.decontamination import OverlapConfig, decontaminate, find_contamination
from lapwing.llm.queries import benchmark_leaks, read
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows
from tests.support.compare import collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def is_contaminated(text: str, item: str) -> bool:
    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    min_matches = min(len(item_words), 11)
    for shift in range(-len(item_words), len(words)) if len(item_words) >= 6 else []:
        matches = [
            0 <= i < len(words) and words[i] == word
            for i, word in enumerate(item_words, shift)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(matches))
        ):
            return True
    return False


def test_matches_brute_force(session):
    gen = TextGenerator(1)
    items = [gen.text(size) for size in (5, 6, 11, 12, 13, 20, 45)]

    def make_passage() -> str:
        words = gen.edited(gen.choice(items), gen.choice([0, 0, 1, 2, 3, 8])).split()
        return ", ".join(words[gen.choice([0, 0, 1, 9]) :]).upper()

    texts = [
        f"{gen.text(n % 3 * 7)} {make_passage()}\n{make_passage()} {gen.text(n % 2)}"
        for n in range(150)
    ]
    benchmark = session.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    result_df = find_contamination(documents(session, texts), benchmark)
    expected = [
        [n for n, item in enumerate(items) if is_contaminated(text, item)]
        for text in texts
    ]
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == list(
        enumerate(expected)
    )


def test_matches_with_two_substitutions_at_any_position_but_not_three(spark):
    item = [f"w{n}" for n in range(13)]
    edit_sets = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in edits else word for n, word in enumerate(item))
        for edits in edit_sets
    ]
    benchmark = spark.createDataFrame([(0, " ".join(item))], ITEM_SCHEMA)
    result_df = find_contamination(documents(spark, texts), benchmark)
    expected = [
        (n, len(edits) == 2, 11 if len(edits) == 2 else 0)
        for n, edits in enumerate(edit_sets)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "contaminated", "matched_tokens")
        == expected
    )


def test_rejects_masks_that_could_miss_contamination():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=["######"])


def test_query_finds_all_verbatim_benchmark_items(spark, source):
    items = [row.text for row in read(spark, source, "benchmark").collect()]
    rows = benchmark_leaks(spark, source).join(read(spark, source), "doc_id").collect()
    exact_matches = [row for row in rows if any(item in row.text for item in items)]
    assert exact_matches and all(row.contaminated for row in exact_matches)
    assert all(
        is_contaminated(row.text, items[row.item_ids[0]])
        for row in rows
        if row.contaminated
    )


def test_handles_edge_cases_and_empty_input(spark, odd):
    item_text = make_edge_case_rows()[4][1]
    benchmark = spark.createDataFrame(
        [(None, item_text), (None, item_text), (1, None), (2, "")], ITEM_SCHEMA
    )
    clean_df = decontaminate(odd, benchmark)
    assert clean_df.columns == odd.columns
    expected = [row for row in make_edge_case_rows() if item_text not in (row[1] or "")]
    assert sorted((row[:4] for row in clean_df.collect()), key=str) == sorted(
        expected, key=str
    )
    uncontaminated_df = find_contamination(odd, benchmark.limit(0)).where(
        "NOT contaminated"
    )
    assert uncontaminated_df.count() == odd.count()
    assert find_contamination(odd.limit(0), benchmark).collect() == []
