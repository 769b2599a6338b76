import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loyalens.llm.language_id import (
    ContextTree,
    LanguageScorer,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, corpus, generate_text
from tests.support import assert_rows_equal, create_df

LANG_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ung tz ä pf ei",
    "cc": "ción ñe que ra do lo",
}
TRAINING_ROWS = [
    (n, generate_text(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(8)
]


@pytest.fixture(scope="module")
def training(spark):
    return create_df(
        spark,
        LANG_DOCUMENT_SCHEMA,
        [
            *TRAINING_ROWS,
            (None, None, "aa"),
            (1, "", "bb"),
            (2, "untagged words", None),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits (escape method C with exclusion), one byte and context at a time."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\n" * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            byte_counts = context_counts[data[pos - length : pos]]
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            if byte_counts:
                bits += math.log2(total / (byte_counts[data[pos]] or len(byte_counts)))
            if data[pos] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(training, order):
    model = train_language_model(training, order)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(99, 20, SYLLABLES["bb"])]
    expected = [
        [
            reference_code_length(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text, order
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert LanguageScorer(order, model.counts).code_lengths(
        pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(training, model):
    pruned = train_language_model(training, max_grams=300)
    assert (
        sum(len(grams) for grams, _ in pruned.counts.values())
        <= 300
        < len(model.counts["bb"][0])
    )
    for fitted in (model, pruned):
        for context in (b"sch", b" ei", b"xyz"):
            bits = ContextTree(3, *fitted.counts["bb"]).bits(
                int.from_bytes(context) * 256 + np.arange(256)
            )
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    mostly_cc = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + generate_text(2, 1_000, SYLLABLES["cc"]) * 300
    )
    texts = [
        *(generate_text(50, 8, syllables) for syllables in SYLLABLES.values()),
        mostly_cc,
        None,
        "",
        "12 + 3 = ½ 🙂",
    ]
    predictions = collect_sorted_by_id(identify_language(corpus(spark, texts), model))
    assert [row["lang_pred"] for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [round(row["score"], 3) for row in predictions] == [1, 1, 1, 1, 0, 0, 0]


def test_language_filter_preserves_matching_rows(spark, model):
    valid_row = (None, generate_text(50, 30, SYLLABLES["aa"]), "own")
    rows = [
        valid_row,
        valid_row,
        (1, None, "own"),
        (2, "1 2 3", None),
        (3, "日本語のテキストです", "own"),
    ]
    docs = create_df(spark, "doc_id long, text string, score string", rows)
    assert_rows_equal(filter_by_language(docs, model), [valid_row, valid_row])
    assert_rows_equal(filter_by_language(docs, model, ["bb"]), [])


def test_breaks_ties_by_language_code(spark):
    tied_model = train_language_model(
        create_df(
            spark,
            LANG_DOCUMENT_SCHEMA,
            [(1, "same text", "zz"), (2, "same text", "yy")],
        )
    )
    assert_rows_equal(
        identify_language(corpus(spark, ["text"]), tied_model).select(
            "lang_pred", "score"
        ),
        [("yy", 0.5)],
    )


def test_empty_tables(spark, model):
    empty_model = train_language_model(create_df(spark, LANG_DOCUMENT_SCHEMA, []))
    assert_rows_equal(
        identify_language(corpus(spark, ["text"]), empty_model),
        [(0, "text", "und", 0.0, None)],
    )
    assert identify_language(corpus(spark, []), model).collect() == []
