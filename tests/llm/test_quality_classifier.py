import pytest

from lapwing.llm.quality_classifier import fit_neighbour_model, score_quality
from lapwing.llm.queries import quality_scores, read
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows, split
from tests.support.compare import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def test_held_out_recall_is_high_for_both_classes(spark, source):
    scored_df = quality_scores(spark, source).join(
        read(spark, source, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_neighbours_are_weighted_by_cosine_similarity(spark):
    gen = TextGenerator(1)
    clean_text, spam_text = gen.text(200), "buy ### now ### " * 50
    docs = documents(
        spark,
        [clean_text, spam_text, gen.edited(clean_text, 20), gen.edited(spam_text, 5)],
    )
    model = fit_neighbour_model(
        docs, spark.createDataFrame([(0, 1), (1, 0)], LABEL_SCHEMA)
    )
    top1_scores = collect_sorted_rows(score_quality(docs, model, 1), "doc_id", "score")
    assert top1_scores == [(0, 1), (1, 0), (2, 1), (3, 0)]
    top2_scores = dict(
        collect_sorted_rows(score_quality(docs, model, 2), "doc_id", "score")
    )
    cosine = float(model.vectors[0] @ model.vectors[1])
    assert top2_scores[0] == pytest.approx(1 / (1 + cosine), abs=1e-3)
    assert top2_scores[1] == pytest.approx(cosine / (1 + cosine), abs=1e-3)


def test_training_sample_is_capped_at_max_examples(spark):
    gen = TextGenerator(2)
    docs = documents(spark, [gen.text(20) for _ in range(50)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert len(fit_neighbour_model(docs, labels, max_examples=10).labels) == 10


def test_handles_edge_cases_and_empty_input(spark, odd):
    labels = spark.createDataFrame(
        [(5, 1), (5, 0), (4, None), (None, 1), (2, 1), (7, 0)], LABEL_SCHEMA
    )
    model = fit_neighbour_model(odd, labels)
    assert model.labels.tolist() == [0.5, 0]
    rows = score_quality(odd, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 0.5 for row in rows
    )
    assert score_quality(odd.limit(0), model).collect() == []
    untrained_predictions = score_quality(
        odd, fit_neighbour_model(odd, labels.limit(0))
    ).collect()
    assert all(
        row.score == (0.5 if split(row.text) else 0) for row in untrained_predictions
    )
