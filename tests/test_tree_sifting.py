"""Tests for bitset-based tree ensemble scoring."""

import numpy as np
import pytest

from loyalens.ml import trees
from loyalens.ml.encoding import InputFeature
from loyalens.ml.model import Model
from loyalens.ml.scoring import raw_output
from loyalens.ml.trees import Tree


def random_tree(rng, num_splits, width=3):
    nodes = [(None, None, None, None, rng.normal())]
    leaves = [0]
    for _ in range(num_splits):
        children = [len(nodes), len(nodes) + 1]
        nodes[leaves.pop(rng.integers(len(leaves)))] = (
            rng.integers(width),
            rng.integers(20),
            *children,
            None,
        )
        nodes += [(None, None, None, None, rng.normal()) for _ in children]
        leaves += children
    return Tree.from_nodes(*zip(*nodes))


@pytest.mark.parametrize("size", [0, 1, 64, 65, 20_000])
@pytest.mark.parametrize(
    "splits",
    [[0], [0, 1, 2, 15, 254, 255, 256, 1500], [3, 4096]],
    ids=["leaf", "mixed", "huge"],
)
def test_compiled_ensemble_matches_tree_traversal_exactly(size, splits):
    rng = np.random.default_rng(size)
    forest = [random_tree(rng, num_splits, width=12) for num_splits in splits]
    inputs = rng.choice([*range(20), np.nan, np.inf, -np.inf], (size, 12))
    assert (
        trees.compile_ensemble(forest)(inputs).tolist()
        == trees.sum_of_leaves(forest, inputs).tolist()
    )


def test_scoring_avoids_per_row_threshold_lookups(spark):
    class NoTakeArray(np.ndarray):
        def take(self, indices):
            raise AssertionError("Rows were walked one by one.")

    tree = random_tree(np.random.default_rng(0), 30, width=1)
    guarded_tree = tree._replace(threshold=tree.threshold.view(NoTakeArray))
    model = Model([InputFeature("num__id", "id", None, 0.0, 1.0)], trees=[guarded_tree])
    scores = [score for (score,) in spark.range(20).select(raw_output(model)).collect()]
    assert scores == trees.sum_of_leaves([tree], np.arange(20.0)[:, None]).tolist()
