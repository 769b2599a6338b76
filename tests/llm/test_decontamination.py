import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loyalens.llm import decontamination
from loyalens.llm.decontamination import (
    ContaminationRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
    normalise_text,
)
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_rows_equal, create_df

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    generate_text(seed, num_words) for seed, num_words in enumerate([6, 10, 16, 28, 70])
]


def apply_random_edits(text, seed, num_edits):
    """Corrupt the text with random character edits to produce synthetic test data."""
    rng, characters = random.Random(seed), list(text)
    operations = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for operation in rng.choices(operations, k=num_edits):
        pos = rng.randrange(len(characters))
        characters[pos : pos + (operation != "insert")] = (
            "" if operation == "delete" else rng.choice("xy語")
        )
    return "".join(characters)


def full_alignment(passage, text):
    """Return the minimum edit distance to any substring of the text and the end offset of the first best match."""
    columns = np.arange(len(text) + 1)
    characters = np.array(list(text), str)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (characters != character)),
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return int(costs.min()), int(costs.argmin())


def brute_force_leaks(texts, rule):
    alignments = [
        (
            doc_id,
            item_id,
            start,
            len(passage),
            *full_alignment(passage, normalise_text(text or "")),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        for start, passage in rule.passages(item)
    ]
    return [row for row in alignments if row[4] <= rule.edit_budget(row[3])]


def build_passage_index(items, rule):
    passages = [
        (n, *passage) for n, item in enumerate(items) for passage in rule.passages(item)
    ]
    return PassageIndex(
        pa.table(list(zip(*passages)), ["item_id", "item_start", "passage"]), rule
    )


def texts_near_edit_budget(count, edit_rate):
    texts = []
    for seed in range(count):
        item = BENCHMARK_ITEMS[seed % len(BENCHMARK_ITEMS)]
        quote = apply_random_edits(
            item,
            seed,
            round(len(item) * edit_rate * random.Random(seed).uniform(0.6, 1.4)),
        )
        texts.append(
            generate_text(100 + seed, seed % 7 * 4)
            + quote
            + generate_text(500 + seed, seed % 3 * 5)
        )
    return texts


@pytest.mark.parametrize(
    "rule, shard_chars",
    [
        (ContaminationRule(), 10**6),
        (ContaminationRule(passage_chars=200), 10**6),
        (ContaminationRule(0.2, q=4, passage_chars=80), 500),
    ],
)
def test_find_contamination_matches_full_alignment(spark, rule, shard_chars):
    halves = [BENCHMARK_ITEMS[3][:80], BENCHMARK_ITEMS[3][80:]]
    texts = [
        *texts_near_edit_budget(80, rule.edit_rate),
        *halves,
        BENCHMARK_ITEMS[2].upper().replace(" ", "\n "),
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_leaks(texts, rule)
    assert 30 < len({row[0] for row in expected}) < 80
    actual = find_contamination(
        corpus(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, list(enumerate(BENCHMARK_ITEMS))),
        rule,
        shard_chars,
    )
    assert_rows_equal(actual.drop("text_hash"), expected)


def test_small_batch_sizes_do_not_change_matches(monkeypatch):
    for limit, size in (
        ("_CHARS_AT_ONCE", 700),
        ("_HITS_AT_ONCE", 50),
        ("_REGIONS_AT_ONCE", 7),
        ("_MIN_SLOT_BITS", 1),
    ):
        monkeypatch.setattr(decontamination, limit, size)
    rule = ContaminationRule()
    texts = texts_near_edit_budget(40, 0.1)
    rows, matches = build_passage_index(BENCHMARK_ITEMS, rule).find(texts)
    actual = zip(rows.tolist(), *(column.to_pylist() for column in matches.values()))
    assert_rows_equal(list(actual), brute_force_leaks(texts, rule))


def test_memory_is_bounded_when_many_items_share_a_separator_line():
    items = [f"{'-' * 60} {generate_text(n, 20)}"[:100] for n in range(2_000)]
    index = build_passage_index(items, ContaminationRule())
    tracemalloc.start()
    try:
        rows, matches = index.find(["-" * 200, items[7]])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (rows.tolist(), matches["item_id"].to_pylist()) == (
        [1],
        [7],
    ) and peak_bytes < 100 << 20


def test_detects_edited_excerpts_at_any_item_offset(spark):
    item = BENCHMARK_ITEMS[4]
    excerpts = [
        apply_random_edits(item[start : start + 150], start, 8)
        for start in range(len(item) - 149)
    ]
    phrases = [item[start : start + 50] for start in range(0, len(item), 10)]
    texts = [
        f"{generate_text(1_000 + n, 30)} {quote} {generate_text(2_000 + n, 30)}"
        for n, quote in enumerate(excerpts + phrases)
    ]
    actual = find_contamination(
        corpus(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert_rows_equal(
        actual.select("doc_id").distinct(), [(n,) for n in range(len(excerpts))]
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    long_text = generate_text(9, 150_000)
    clean_rows = [
        (1, long_text, 5),
        (2, None, None),
        (3, "yes", 5),
        (3, "yes", 5),
        (None, "", 5),
    ]
    contaminated_rows = [
        (1, f"{long_text} {BENCHMARK_ITEMS[2]}", 5),
        (None, BENCHMARK_ITEMS[1], 5),
        *[(4, BENCHMARK_ITEMS[2] * 50, 5)] * 2,
    ]
    items = [
        (None, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[2]),
        (2, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "yes"),
    ]
    docs = create_df(
        spark, f"{DOCUMENT_SCHEMA}, text_hash int", clean_rows + contaminated_rows
    )
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, items)), clean_rows
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            corpus(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEMS[1])]),
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(
            corpus(spark, BENCHMARK_ITEMS[:1]), create_df(spark, BENCHMARK_SCHEMA, [])
        ),
        [(0, BENCHMARK_ITEMS[0])],
    )


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="edit rate"):
        ContaminationRule(edit_rate=0.2, q=8)
