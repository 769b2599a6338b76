from collections import Counter

import pytest

from loyalens.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mix,
    resample_documents,
    cyclic_weights,
    join_mix_plan,
)
from tests.support import assert_rows_equal, create_df, physical_plan, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
DOCUMENTS_PER_SOURCE = {"B": 100, "a": 1_000, "b": 8_000, "é": 900, None: 2_000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    return create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, "word", source) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights([5, 2, 1]))


def test_redistributes_excess_budget_from_capped_sources(plan):
    expected = [
        ("B", 5.0, 300.0),
        ("a", 2.0, 3_000.0),
        ("b", 1.0, 2_000.0),
        ("é", 5.0, 2_700.0),
        (None, 2.0, 4_000.0),
    ]
    assert_rows_equal(plan.select("source", "weight", "target"), expected)


def test_resampling_follows_rates_for_any_partitioning_without_python_udfs(docs, plan):
    mixed_df = resample_documents(docs, plan)
    row_counts = Counter(collect_tuples(mixed_df))
    for source, target, rate in collect_tuples(plan.select("source", "target", "rate")):
        source_row_counts = [
            count for row, count in row_counts.items() if row[2] == source
        ]
        assert (
            sum(source_row_counts) == pytest.approx(target, rel=0.06)
            and max(source_row_counts) < rate + 1
        )
    assert (
        Counter(collect_tuples(resample_documents(docs.repartition(7), plan)))
        == row_counts
    )
    assert Counter(collect_tuples(resample_documents(docs, plan, seed=1))) != row_counts
    assert "Python" not in physical_plan(mixed_df)


def test_rows_with_null_ids_are_sampled_independently(spark):
    null_id_df = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(None, f"word{n}", "small" if n < 1_000 else "large") for n in range(3_000)],
    )
    mixed_df = mix_sources(null_id_df, fixed_weights({}, default=1))
    counts_by_source = dict(collect_tuples(mixed_df.groupBy("source").count()))
    assert counts_by_source == pytest.approx({"small": 1_500, "large": 1_500}, rel=0.05)
    assert_rows_equal(
        mix_sources(null_id_df.repartition(7), fixed_weights({}, default=1)), mixed_df
    )


def test_uses_salted_join_when_plan_exceeds_broadcast_threshold(docs, plan):
    salted_df = join_mix_plan(docs, plan, "plan", max_broadcast_bytes=0)
    assert "Broadcast" not in physical_plan(salted_df)
    assert_rows_equal(salted_df, join_mix_plan(docs, plan, "plan"))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    upsampled_rows = [
        (1, "w " * 299_996, "up", 7),
        (2, None, "up", None),
        (None, "a\vb", "up", 7),
        *[(3, "x", "up", 7)] * 2,
    ]
    excluded_rows = [
        (4, "w\n" * 300_000, "unlisted", 7),
        (5, " ", "wordless", 7),
        (6, None, None, 7),
    ]
    docs = create_df(
        spark, f"{SOURCE_DOCUMENT_SCHEMA}, rate int", upsampled_rows + excluded_rows
    ).selectExpr("*", "rate AS plan", "rate AS row")
    mixed_df = mix_sources(docs, fixed_weights({"up": 1, "wordless": 1, None: 1}))
    assert mixed_df.columns == docs.columns
    assert_rows_equal(mixed_df.drop("plan", "row"), upsampled_rows * 2)


def test_handles_budget_above_all_caps_and_empty_corpus(spark, docs):
    assert_rows_equal(
        plan_mix(docs, fixed_weights({}, default=1), share=10)
        .select("rate")
        .distinct(),
        [(3.0,)],
    )
    assert (
        mix_sources(
            create_df(spark, SOURCE_DOCUMENT_SCHEMA, []), cyclic_weights([5, 2, 1])
        ).collect()
        == []
    )
