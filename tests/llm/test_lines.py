from fractions import Fraction

import pytest

from lapwing.llm.lines import remove_similar_lines
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows, split
from tests.support.compare import collect_sorted_rows


def brute_force(texts: list[str], threshold: str) -> list[tuple]:
    cutoff = Fraction(threshold)
    seen = []
    results = []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(split(line))
            if not words or all(
                len(words & other) < cutoff * len(words | other) for other in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def outcome(session, texts: list[str], threshold: str) -> list[tuple]:
    result_df = remove_similar_lines(documents(session, texts), float(threshold))
    return collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize(
    "name, threshold", [("spark", "0.8"), ("spark", "0.5"), ("cramped", "0.8")]
)
def test_matches_brute_force(request, name, threshold):
    gen = TextGenerator(3)
    originals = [gen.text(size) for size in (1, 2, 5, 9, 10, 20, 20, 45, 400)] + [
        "",
        " ",
    ]

    def make_line() -> str:
        original = gen.choice(originals)
        return gen.edited(original, gen.randint(0, 1 + len(original) // 40))

    texts = [
        "\n".join(make_line() for _ in range(gen.randint(1, 6))) for _ in range(80)
    ]
    session = request.getfixturevalue(name)
    assert outcome(session, texts, threshold) == brute_force(texts, threshold)


def test_matches_brute_force_when_every_token_is_a_hot_key(cramped):
    gen = TextGenerator(4)
    texts = [
        " ".join(gen.sample("abcdefghijklm", gen.randint(4, 10))) for _ in range(700)
    ]
    assert outcome(cramped, texts, "0.8") == brute_force(texts, "0.8")


def test_finds_match_after_many_false_positive_candidates(spark):
    # These long lines saturate the bitmap filter, and the only true match is the longest candidate.
    gen = TextGenerator(5)
    vocabulary = [f"w{n}" for n in range(1200)]
    probe_words = gen.sample(vocabulary, 900)
    extra_words = [word for word in vocabulary if word not in probe_words][:20]
    texts = [" ".join(gen.sample(vocabulary, 900)) for _ in range(30)]
    texts += [" ".join(probe_words + extra_words), " ".join(probe_words)]
    assert [row[3] for row in outcome(spark, texts, "0.8")] == [0] * 31 + [1]


def test_deduplicates_against_previously_removed_lines(spark):
    texts = ["a b c d", "a b c d e", "a b c d e f", "a b c x"]
    assert [row[3] for row in outcome(spark, texts, "0.8")] == [0, 1, 1, 0]


def test_only_ascii_whitespace_counts_as_blank(spark):
    texts = ["\n \t\n\x0b\x0c\r\n\x1c\n\x00\n\x85\n\xa0\n\u2028\na b\r\n"] * 2
    result = outcome(spark, texts, "0.8")
    assert result == brute_force(texts, "0.8")
    assert [row[3] for row in result] == [0, 6]


def test_handles_line_count_exceeding_block_size(spark):
    lines = [f"{n:x}" for n in range(70_000)]
    result = outcome(spark, ["\n".join(lines + lines[:3])], "0.8")
    assert result == [(0, "\n".join(lines), 70_003, 3)]


def test_handles_edge_cases_and_empty_input(odd):
    result_df = remove_similar_lines(odd)
    assert result_df.columns == [*odd.columns, "n_lines", "n_removed"]
    expected = [
        (row[0], "\n" if row[0] == 2**63 - 1 else row[1])
        for row in make_edge_case_rows()
    ]
    assert sorted(collect_sorted_rows(result_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
    assert remove_similar_lines(odd.limit(0)).collect() == []
