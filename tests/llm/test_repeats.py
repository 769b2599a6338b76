import random
from itertools import groupby

import numpy as np
import pytest

from loyalens.llm.packed import RecordRouter
from loyalens.llm.repeats import remove_repeated_spans
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, create_df


def brute_force_repeats(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [{"start": span[0], "end": span[-1] + 1} for span in spans],
                cleaned_text,
            )
        )
    return results


@pytest.mark.parametrize(
    "window, options",
    [(20, {}), (7, {"group_records": 500, "fan_out_bits": 2}), (1, {})],
)
def test_anchor_based_span_removal_matches_brute_force(spark, window, options):
    rng = random.Random(window)
    source_words = generate_text(1, 3_000).split()
    passage = generate_text(2, 60)
    texts = [
        " ".join(source_words),
        # Excerpts just below, at and just above the window length, at every offset within a block.
        *(
            f"{generate_text(n, n % 11)} {' '.join(source_words[n * 41 :][: window - 1 + n % 3])} end{n}"
            for n in range(3, 70)
        ),
        *(
            f"{generate_text(n, n % 13)} {replace_random_words(passage, n, n % 3)}"
            for n in range(100, 150)
        ),
        *(" ".join(rng.choices("ab", [9, 1], k=80)) for _ in range(15)),
        *("la " * count for count in (window - 1, window, window + 1, 200)),
        *(passage.upper(), passage.replace(" ", " \n")),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    assert_rows_equal(
        remove_repeated_spans(corpus(spark, texts), window, **options),
        brute_force_repeats(texts, window),
    )


def test_handles_long_texts_null_and_duplicate_ids_and_column_name_collisions(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    passage = generate_text(3, 30)
    rows = [
        (2**62, f"{long_text} {passage}", 1),
        *[(-5, passage, 1)] * 2,
        (-5, "~ later", 1),
        (None, passage, None),
    ]
    cleaned_df = remove_repeated_spans(
        create_df(spark, f"{DOCUMENT_SCHEMA}, starts int", rows)
    ).select("doc_id", "n_removed", "text")
    assert_rows_equal(
        cleaned_df, [(2**62, 30, long_text), (-5, 0, passage), (None, 0, passage)]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words(spark, texts):
    assert_rows_equal(
        remove_repeated_spans(corpus(spark, texts)), brute_force_repeats(texts, 20)
    )


def test_pack_partitions_records_by_hash_group():
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 1_000))
    router = RecordRouter(fields=3, hash_fields=1, bits=4)
    packets = router.pack(records, origin=12_345)
    for index, group in enumerate(packets["group"].to_pylist()):
        assert np.array_equal(
            router.unpack(packets.slice(index, 1)), records[:, records[0] % 16 == group]
        )
