from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapwing.llm import near_duplicates
from lapwing.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lapwing.llm.probminhash import (
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows, split
from tests.support.compare import collect_sorted_rows


def shingles(text: str, length: int = 5) -> Counter:
    words = split(text)
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return Counter(tuple(words[start : start + length]) for start in starts)


def probability_jaccard(x: Counter, y: Counter) -> float:
    union = x | y
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union) for i in x & y)


def brute_force(texts: list[str]) -> list[tuple]:
    bags, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        low, high = sorted([labels[i], labels[j]])
        if low != high and probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9:
            labels = [low if label == high else label for label in labels]
    return [
        (doc, label, labels.count(label), doc == label)
        for doc, label in enumerate(labels)
    ]


def test_similarity_estimate_bound_and_exact_value_agree_with_reference():
    gen = TextGenerator(1)
    texts = [
        " ".join(gen.choices("abcdef"[: 2 + n % 5], k=1 + 4 * n)) for n in range(12)
    ]
    bags = SimilarityConfig(shingle_words=2).bags(pa.array(texts))
    signatures = compute_signatures(bags, 4096)
    indices = np.arange(len(texts))
    upper_bounds = similarity_upper_bounds(bags, indices, indices, indices)
    for i, j in combinations(indices, 2):
        expected = probability_jaccard(shingles(texts[i], 2), shingles(texts[j], 2))
        assert similarity(bags.bag(i), bags.bag(j)) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
        assert upper_bounds[i, j] >= expected - 1e-6


def test_signature_is_independent_of_other_texts_in_block():
    gen = TextGenerator(2)
    texts = pa.array([gen.text(size) for size in (3, 2000, 0, 40)])
    block_signatures = compute_signatures(SimilarityConfig().bags(texts), 64)
    for i in range(len(texts)):
        assert (
            compute_signatures(SimilarityConfig().bags(texts[i : i + 1]), 64)
            == block_signatures[i]
        ).all()


def test_matches_brute_force(session):
    gen = TextGenerator(3)
    originals = [gen.text(size) for size in (2, 60, 90, 90)] + [
        "ab cd " * 30 + gen.text(20)
    ]
    texts = [gen.edited(gen.choice(originals), gen.randint(0, 3)) for _ in range(110)]
    edit_chain = [gen.text(120)]
    for _ in range(15):
        edit_chain.append(gen.edited(edit_chain[-1], 2))
    texts += edit_chain
    gen.shuffle(texts)
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(session, texts))
    ) == brute_force(texts)


def test_clusters_variants_of_last_document_without_tiling(spark, monkeypatch):
    gen = TextGenerator(4)
    tile_counts = []
    build_tiles = near_duplicates._tiles

    def build_and_count_tiles(members):
        tile_counts.append(build_tiles(members).count())
        return build_tiles(members)

    monkeypatch.setattr(near_duplicates, "_tiles", build_and_count_tiles)
    original = gen.text(160)
    texts = [*(gen.edited(original, 3) for _ in range(2000)), original]
    assert set(
        collect_sorted_rows(
            cluster_near_duplicates(documents(spark, texts)), "cluster_id"
        )
    ) == {(0,)}
    assert tile_counts == [0]


def test_handles_edge_cases_and_empty_input(odd):
    cluster_rows = cluster_near_duplicates(odd).collect()
    assert len(cluster_rows) == len(make_edge_case_rows())
    assert all(
        row.cluster_id == row.doc_id and row.is_representative for row in cluster_rows
    )
    assert sorted(row.cluster_size for row in cluster_rows if row.doc_id == 5) == [
        1,
        2,
        2,
    ]

    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert Counter(row[:4] for row in deduped_df.collect()) == Counter(
        set(make_edge_case_rows())
    )
    assert drop_near_duplicates(odd.limit(0)).collect() == []
