"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key variant kept score results new _repeat _word _lookup_key a.b".split()
)

_SYLLABLES = "ka lo mi ru te sa no vi é ün".split()


class TextGenerator(random.Random):
    """Generates reproducible text from a skewed vocabulary: a few common words, many rare ones."""

    def __init__(self, seed: int = 0, syllables: list[str] = _SYLLABLES):
        super().__init__(seed)
        self.syllables = syllables

    def word(self) -> str:
        return "".join(self.choices(self.syllables, k=self.randint(1, 4)))

    def text(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return `text` with up to `n_edits` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.sample(range(len(words)), min(n_edits, len(words))):
            words[index] = self.word() + "x"
        return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or tuples of the leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    complete_rows = [(*row, "xx", "web")[:4] + (len(row[1] or ""),) for row in rows]
    return spark.createDataFrame(complete_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicates, ties, extreme IDs and very long text."""
    gen = TextGenerator(7)
    duplicate_text = gen.text(40)
    other_text = gen.text(40)
    return [
        (1, None, None, None),
        (2, "", "xx", "web"),
        (3, " \t\n\r\n ", "xx", None),
        (4, "one", None, "web"),
        (5, duplicate_text, "xx", "web"),
        (5, duplicate_text, "xx", "web"),
        (5, other_text, "xx", "web"),
        (None, duplicate_text, "xx", "web"),
        (None, None, None, None),
        (2**63 - 1, f"{other_text}\n\n{duplicate_text}\n", "xx", "web"),
        (-(2**63), gen.text(30_000), "xx", "web"),
        (6, "x" * 100_000, "xx", "web"),
        (7, "𝔘𝔫𝔦\u00a0code \u3000 日本語 \x00 😀 " * 5, "xx", "web"),
    ]
