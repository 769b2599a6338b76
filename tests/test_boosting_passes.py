"""Tests for a single boosting pass over cached rows: histograms, bytes read and worker GC overhead."""

import gc

import numpy as np
import pytest

from loyalens.ml import boosting, training
from loyalens.ml.selection import CHURN
from tests.test_boosting import parametrize_tasks, customers

SIZES = [64, 64, 1, 30, 4, 5000]
SPLITS = [(0, 0, 20, True), (1, 4, 2, False), (2, 3, 9, True), (5, 1, 40, True)]
SALT = np.uint32(77)


@pytest.fixture(autouse=True)
def unfrozen():
    yield
    gc.unfreeze()


def random_block(num_rows):
    rng = np.random.default_rng(num_rows)
    bins = np.array(
        [rng.integers(num_bins, size=num_rows, dtype=np.uint16) for num_bins in SIZES]
    )
    hashes = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    return (
        bins,
        rng.integers(2, size=num_rows, dtype=np.uint8),
        hashes,
        rng.normal(size=num_rows),
    )


def traverse_splits(row, splits):
    node = 0
    for i, (parent, column, split_bin, is_numeric) in enumerate(splits):
        if node == parent:
            node = (
                2 * i
                + 1
                + int(
                    row[column] > split_bin if is_numeric else row[column] == split_bin
                )
            )
    return node


@pytest.mark.parametrize("classifies", [False, True])
@pytest.mark.parametrize(("splits", "nodes"), [([], [0]), (SPLITS, [7, 3, 6])])
def test_bundled_histograms_match_per_column_sums(classifies, splits, nodes):
    blocks = [random_block(size) for size in (1, 333)]
    pending_trees = [(SPLITS, np.arange(9) / 7), ([], np.array([0.3]))]
    expected = np.zeros((len(nodes), 2, sum(SIZES)))
    for bins, labels, hashes, raw_scores in blocks:
        for row, label, salted_hash, raw_score in zip(
            bins.T, labels, hashes * SALT, raw_scores
        ):
            if (
                salted_hash < 0.85 * 2**32
                and (node := traverse_splits(row, splits)) in nodes
            ):
                raw_score += sum(
                    leaf_values[traverse_splits(row, tree)]
                    for tree, leaf_values in pending_trees
                )
                residual = (
                    4 * (label - 1 / (1 + np.exp(-raw_score)))
                    if classifies
                    else label - raw_score
                )
                expected[nodes.index(node)][:, np.cumsum(SIZES) - SIZES + row] += [
                    [1],
                    [residual],
                ]

    params = boosting.BoostingParams(3, 4, 64, 0.05, 0.85, classifies)
    (histograms,) = boosting._compute_histograms(
        SIZES, params, SALT, pending_trees, splits, nodes, blocks
    )
    np.testing.assert_allclose(histograms, expected, atol=1e-9)
    assert boosting._bundle_columns(SIZES) == [slice(0, 3), slice(3, 5), slice(5, 6)]


def test_pass_freezes_gc_tracked_objects():
    assert len(gc.get_objects()) > 10_000
    (histograms,) = boosting._compute_histograms(
        SIZES,
        boosting.BoostingParams(3, 4, 64, 0.05, 0.85, False),
        SALT,
        [],
        [],
        [0],
        [],
    )
    assert len(gc.get_objects()) < 1_000 and not histograms.any()


@parametrize_tasks
def test_pass_reads_21_bytes_per_row(spark, monkeypatch, task):
    training_set = training.prepare_training_set(customers(spark, 1000), task.label)
    original_summed = boosting._summed
    bytes_read = []

    def record_bytes_read(blocks, *args):
        bytes_read.append(
            sum(array.nbytes for block in blocks.collect() for array in block)
        )
        return original_summed(blocks, *args)

    monkeypatch.setattr(boosting, "_summed", record_bytes_read)
    params = boosting.BoostingParams(1, 2, 64, 0.05, 0.85, task is CHURN)
    boosting.grow_trees(
        training_set.source_rows(), training_set.size, training_set.inputs, params, 42
    )
    assert bytes_read == [21_000] * 2
