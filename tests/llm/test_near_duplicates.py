import random
from itertools import combinations

import numpy as np
import pytest

from loyalens.llm import near_duplicates
from loyalens.llm.components import connected_components
from loyalens.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loyalens.llm.setsketch import (
    REGISTERS,
    JointLikelihood,
    choose_band_width,
    merge,
    sketch_sets,
)
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, create_df


def build_sketches(*sets):
    return sketch_sets(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, threshold_pct):
    sets, component_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(sets[n]), label, n == label) for n, label in enumerate(component_ids)
    ]


def test_merged_sketches_match_sketch_of_union():
    elements = random_elements(0, 5_000)
    partial_sketches = build_sketches(
        elements[:1], elements[:0], elements[1:40], elements[20:]
    )
    assert np.array_equal(merge(partial_sketches), build_sketches(elements)[0])


@pytest.mark.parametrize(
    "common, only_first, only_second",
    [(850, 75, 75), (17, 0, 3), (300, 600, 100), (0, 50, 50)],
)
def test_jaccard_estimate_is_unbiased_and_retains_pairs_at_threshold(
    common, only_first, only_second
):
    union_size = common + only_first + only_second
    estimates = []
    candidate_flags = []
    for seed in range(150):
        elements = random_elements(seed, union_size)
        first, second = build_sketches(
            elements[: common + only_first], elements[only_first:]
        )
        likelihood = JointLikelihood(
            first, common + only_first, second[None], np.array([common + only_second])
        )
        estimates.append(likelihood.estimate()[0])
        candidate_flags.append(likelihood.may_reach(0.85, 1e-6)[0])
    similarity = common / union_size
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert (
        np.std(estimates)
        <= 1.2 * (similarity * (1 - similarity) / REGISTERS) ** 0.5 + 0.002
    )
    assert set(candidate_flags) == {similarity >= 0.85}


def test_chooses_widest_band_within_false_negative_rate():
    assert [choose_band_width(threshold, 1e-6) for threshold in (0.8, 0.85, 1.0)] == [
        5,
        7,
        REGISTERS,
    ]


def test_connected_components_of_path_and_star_graphs(spark, folder):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(100, 400)),
        (7, 7),
        (None, 3),
        (1_000, 1_000),
    ]
    components = connected_components(create_df(spark, "a long, b long", edges), folder)
    assert_rows_equal(
        components,
        [*((n, 0) for n in range(1, 40)), *((n, 100) for n in [*range(101, 400), 900])],
    )


def test_groups_match_brute_force_with_small_tile_and_bucket_limits(spark):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 80)
    source_words = generate_text(3, 400).split()
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)),
        *[base_text] * 20,
        *(
            f"{passage} {generate_text(seed, 5 + seed % 20)}"
            for seed in range(100, 140)
        ),
        *(" ".join(source_words[start : start + 200]) for start in range(0, 200, 12)),
        # Threshold boundary: the second text shares exactly 85 of the first text's 100 shingles; the third shares 84.
        *(
            " ".join(unique_words),
            " ".join(unique_words[:89]),
            " ".join(unique_words[16:]),
        ),
        *(
            "few words",
            "FEW\twords\n",
            "few words more",
            "École",
            "éCOLE",
            "la " * 9,
            "la " * 30,
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        corpus(spark, texts),
        NearDuplicateRule(0.85, tile_shingles=8_000, crowd_size=15),
    )
    assert_rows_equal(groups, brute_force_duplicate_groups(texts, 85))


def test_documents_sharing_only_a_passage_are_pruned_from_large_buckets(spark):
    passage = generate_text(1, 100)
    texts = [
        f"{passage} one more",
        passage,
        *(f"{passage} {generate_text(seed, 40)}" for seed in range(2, 60)),
    ]
    candidates = near_duplicates.sketch_documents(corpus(spark, texts))
    large_bucket_df = spark.range(60).selectExpr(
        "7L AS bucket", "id AS doc_id", "60L AS size", "0L AS first_id"
    )
    assert_rows_equal(
        near_duplicates._prune_bucket_members(
            large_bucket_df, candidates, NearDuplicateRule()
        ),
        [(7, 0, 2, 1), (7, 1, 2, 1)],
    )


def test_deduplication_preserves_one_row_per_group(spark):
    long_text = generate_text(4, 200_000)
    expected = [
        (1, long_text, "a"),
        (3, "first", "a"),
        (4, None, None),
        (5, None, None),
        *[(None, "first", "x")] * 2,
    ]
    duplicates = [
        (2, f"{long_text} end", "b"),
        (3, "first", "a"),
        (3, "second", "b"),
        (3, None, "c"),
        (6, "FIRST", "d"),
    ]
    docs = create_df(
        spark, f"{DOCUMENT_SCHEMA}, component_id string", expected + duplicates
    )
    assert_rows_equal(drop_near_duplicates(docs), expected)


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []
