import numpy as np

from loyalens.ml.trees import Tree, sum_of_leaves
from tests import brute_force


def test_traversal_skips_rows_that_reached_a_leaf():
    lookup_counts = []

    class LookupCountingArray(np.ndarray):
        def take(self, indices):
            lookup_counts.append(len(indices))
            return np.asarray(self)[indices]

        __getitem__ = take

    skewed_nodes = [
        node
        for n in range(30)
        for node in ((0, n, 2 * n + 1, 2 * n + 2, None), (None, None, None, None, n))
    ]
    tree = Tree.from_nodes(*zip(*skewed_nodes, (None, None, None, None, 30)))
    inputs = np.append(np.zeros(1000), [5, 99, np.nan])[:, None]
    actual = sum_of_leaves(
        [tree._replace(threshold=tree.threshold.view(LookupCountingArray))], inputs
    )
    assert actual.tolist() == [*brute_force.tree_output(tree, inputs[:-1]), 0]
    assert sum(lookup_counts) < 2 * len(inputs)
