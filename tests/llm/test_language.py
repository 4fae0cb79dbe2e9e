import zlib

import pytest

from lapwing.llm.language import fit_language_model, identify_language
from lapwing.llm.queries import document_languages, read
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows
from tests.support.compare import collect_sorted_rows

HILL = TextGenerator(1)
COAST = TextGenerator(2, "zu bre och wy pf dag".split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, HILL.text(30), "hill") for n in range(30)] + [
        (30, COAST.text(300), "coast")
    ]
    return fit_language_model(
        documents(spark, [*rows, (31, "zzz", None), (32, "12", "digits")])
    )


def test_predicts_language_of_held_out_documents(spark, source):
    rows = (
        document_languages(spark, source).join(read(spark, source), "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    assert model.languages == ["coast", "hill"]
    texts = [
        HILL.text(5),
        COAST.text(5).upper(),
        f"{HILL.text(3000)} {COAST.text(9000)}",
        "4 + 4",
    ]
    actual = collect_sorted_rows(
        identify_language(documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert actual == [(0, "hill"), (1, "coast"), (2, "coast"), (3, "und")]


def test_score_is_independent_of_adjacent_rows(spark, model):
    docs = documents(spark, ["a", COAST.text(9), "a", HILL.text(9), "a"], partitions=1)
    scores = {
        row.score for row in identify_language(docs, model).collect() if row.text == "a"
    }
    assert len(scores) == 1


def test_handles_edge_cases_and_empty_input(odd, model):
    rows = identify_language(odd, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert identify_language(odd.limit(0), model).collect() == []
    untrained_predictions = identify_language(odd, fit_language_model(odd.limit(0)))
    assert set(collect_sorted_rows(untrained_predictions, "lang_pred", "score")) == {
        ("und", 0.0)
    }
