import re
from datetime import date

import pytest
from pyspark.sql.functions import array, col, floor, lit

from lapwing.llm.feistel import FeistelCipher
from lapwing.llm.pii import pseudonymize, depseudonymize
from lapwing.llm.queries import TRIAL_KEY, pseudonymized_documents, read
from tests.llm.corpora import documents
from tests.support.compare import collect_sorted_rows

# The key and all PII and credentials below are synthetic test data.
KEY = "a key for tests"
VALID_PII = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "Zoé.Lark7@mail.example.org": "email",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "social_security",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    'token = "00112233445566778899aabbccddeeff"': "secret",
}
INVALID_PII = [
    "4111111111111112",
    "1983-02-29",
    "1492-10-12",
    "666-12-3456",
    "192.0.2.256",
    "10.01.2.3",
    "1.2.3.4.5",
    "version 2.0, +12 points, a@b",
    "order x4111111111111111",
    "commit 00112233445566778899aabbccddeeff",
]


def shape(text: str) -> str:
    char_classes = [("9", str.isdigit), ("a", str.islower), ("A", str.isupper)]
    return "".join(
        next((symbol for symbol, matches in char_classes if matches(c)), c)
        for c in text
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def results(spark) -> dict:
    texts = [*VALID_PII, *INVALID_PII, "; ".join([*VALID_PII, *INVALID_PII])]
    return {
        texts[row.doc_id]: row
        for row in pseudonymize(documents(spark, texts), KEY).collect()
    }


def test_replaces_valid_pii_and_preserves_format(results):
    for value, pii_type in VALID_PII.items():
        assert results[value].kinds == [pii_type]
        assert results[value].text != value and shape(results[value].text) == shape(
            value
        )


def test_leaves_invalid_pii_unchanged(results):
    assert [(results[text].text, results[text].n_replaced) for text in INVALID_PII] == [
        (text, 0) for text in INVALID_PII
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(results):
    outputs = {text: row.text for text, row in results.items()}
    assert outputs["; ".join([*VALID_PII, *INVALID_PII])] == "; ".join(
        outputs[text] for text in [*VALID_PII, *INVALID_PII]
    )
    assert digits(outputs["4111 1111 1111 1111"]) == outputs["4111111111111111"]
    assert digits(outputs["+1 (212) 555-0147"]) == "1" + digits(outputs["212-555-0147"])
    day = date.fromisoformat(outputs["1984-02-29"])
    assert (outputs["29.02.1984"], outputs["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_depseudonymize_requires_original_key(spark, results):
    text = "; ".join([*VALID_PII, *INVALID_PII])
    docs = documents(spark, [results[text].text])
    assert (
        depseudonymize(docs, KEY).first().text
        == text
        != depseudonymize(docs, "another").first().text
    )


def test_feistel_network_is_a_permutation(spark):
    radix_digits = array(col("id") % 7, floor(col("id") / 7) % 3, floor(col("id") / 21))
    permuted = FeistelCipher(KEY).permute(radix_digits, lit([7, 3, 10]), "test")
    before, after = zip(*spark.range(210).select(radix_digits, permuted).collect())
    assert sorted(after) == sorted(before)
    assert sum(old == new for old, new in zip(before, after)) < 8


def test_query_pseudonymizes_emails_and_is_reversible(spark, source):
    originals = dict(collect_sorted_rows(read(spark, source), "doc_id", "text"))
    pseudonymized_df = pseudonymized_documents(spark, source)
    assert any("example.com" in text for text in originals.values())
    for row in pseudonymized_df.collect():
        assert "example.com" not in row.text
        assert (row.text == originals[row.doc_id]) == (row.n_replaced == 0)
    assert (
        dict(
            collect_sorted_rows(
                depseudonymize(pseudonymized_df, TRIAL_KEY), "doc_id", "text"
            )
        )
        == originals
    )


def test_handles_edge_cases_and_empty_input(odd):
    result_df = pseudonymize(odd, KEY)
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        ((*row, 0, []) for row in odd.collect()), key=str
    )
    assert pseudonymize(odd.limit(0), KEY).collect() == []
