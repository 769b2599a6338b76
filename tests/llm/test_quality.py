import pytest

from loyalens.llm.quality import score_quality, train_quality_model
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"


def make_example_text(seed, min_words=120):
    """Generate synthetic text: high quality for odd seeds, low quality for even seeds."""
    text = generate_text(seed, min_words + seed % 50)
    return text if seed % 2 else "!! ".join(text.upper().split())


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, [make_example_text(seed) for seed in range(200)])


@pytest.fixture(scope="module")
def labels(spark):
    return create_df(spark, LABEL_SCHEMA, [(seed, seed % 2) for seed in range(160)])


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels)


def test_classifies_held_out_texts_with_high_confidence(docs, model):
    for row in collect_sorted_by_id(score_quality(docs.filter("doc_id >= 160"), model)):
        assert abs(row["score"] - row["doc_id"] % 2) < 0.1
        assert (row["good_bytes"] < row["bad_bytes"]) == row["doc_id"] % 2


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (170, None), (171, 7), (172, 0), (172, 1), (999, 1)],
    )
    colliding_columns_df = (
        docs.union(docs).repartition(5).selectExpr("*", "0 AS quality", "0 AS good")
    )
    assert (
        train_quality_model(
            colliding_columns_df, labels.union(labels).union(invalid_labels)
        )
        == model
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    rows = [
        (n, text, "old")
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_example_text(1, 300) + make_example_text(2, 200_000),
            ]
        )
    ]
    scored_df = score_quality(
        create_df(
            spark,
            f"{DOCUMENT_SCHEMA}, score string",
            [*rows, *[(None, make_example_text(1), None)] * 2],
        ),
        model,
    )
    *edge_case_scores, low_quality_score, high_quality_score, duplicate_score = [
        row["score"] for row in collect_sorted_by_id(scored_df)
    ]
    assert edge_case_scores[:2] == [0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert low_quality_score < 0.5 < high_quality_score == duplicate_score


def test_handles_empty_labels_single_class_and_empty_corpus(spark, docs, model):
    def train_and_score(label_rows):
        return (
            score_quality(
                docs.limit(1),
                train_quality_model(docs, create_df(spark, LABEL_SCHEMA, label_rows)),
            )
            .first()
            .score
        )

    assert train_and_score([]) == 0.5
    assert train_and_score([(seed, 1) for seed in range(12)]) > 0.7
    assert score_quality(corpus(spark, []), model).collect() == []
