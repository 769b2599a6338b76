"""Tree ensemble predictions and exact Shapley values, computed one Arrow batch at a time.

This module depends only on NumPy and is pickled by value with the tasks, so executors do not need the package
installed.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from math import comb, factorial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leaves that test up to this many features use a lookup table of contributions for every pass/fail pattern.
MAX_TABULATED_INPUTS = 10
# Intermediate array sizes, in elements: test results per row chunk, a block of leaves, and a dense input batch.
_CHUNK_ELEMENTS = 1 << 25
_BLOCK_ELEMENTS = 1 << 18
_DENSE_ELEMENTS = 1 << 22
# Trees are explained in batches of about this many nodes.
_GROUP_NODES = 1 << 17
# Minimum row count at which deduplicating rows per subtree outweighs the cost of visiting each node individually.
MIN_MERGED_ROWS = 5_000
# Low-cardinality features, such as indicators, share a bin code as long as they have at most this many combinations.
_SHARED_CODES = 32
# Maximum elements in the key table used for row deduplication (one tree's nodes x the thresholds of all trees).
_KEY_ELEMENTS = 1 << 23
# An array of this many elements fits in the CPU cache.
_CACHED_ELEMENTS = 1 << 14
# Bitset evaluation cost grows with leaves per tree and distinct tests per ensemble. Above these, use tree traversal.
MAX_SIFTED_LEAVES = 4_096
MAX_SIFTED_TESTS = 4_096
# Maximum rows per batch for bitset evaluation.
MAX_SIFTED_ROWS = 16_384


class Tree(NamedTuple):
    """A decision tree as parallel node arrays, root first. A leaf has ``input_no`` -1 and is its own child."""

    input_no: np.ndarray
    threshold: np.ndarray
    left_no: np.ndarray
    right_no: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def from_nodes(cls, input_no, threshold, left_no, right_no, leaf_value) -> "Tree":
        """Build a tree from per-node lists, where fields that do not apply to a node are None or NaN."""
        is_leaf = np.isnan(np.asarray(input_no, float))

        def fill_leaves(values, fill_value):
            return np.where(is_leaf, fill_value, np.asarray(values, float))

        node_ids = np.arange(len(is_leaf))
        return cls(
            fill_leaves(input_no, -1).astype(np.int32),
            fill_leaves(threshold, 0.0),
            fill_leaves(left_no, node_ids).astype(np.int32),
            fill_leaves(right_no, node_ids).astype(np.int32),
            np.where(is_leaf, np.asarray(leaf_value, float), 0.0),
        )


def rows_per_batch(width: int) -> int:
    """Return the batch size that ``apply_to_complete_rows`` uses for rows with ``width`` features."""
    return _DENSE_ELEMENTS // width


def apply_to_complete_rows(
    func: Callable[[np.ndarray], np.ndarray],
    indices,
    values,
    width: int,
    result_shape: tuple[int, ...] = (),
) -> np.ndarray:
    """Densify sparse vectors stored as Arrow lists and apply ``func``. Rows with a null are skipped and get NaN."""
    results = np.full((len(values), *result_shape), np.nan)
    rows = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    if len(rows):
        indices, values = (
            array.take(rows)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), -1)
            for array in (indices, values)
        )
        complete = np.flatnonzero(~np.isnan(values).any(axis=1))
        for chunk in (
            complete[batch]
            for batch in _batch_slices(len(complete), rows_per_batch(width))
        ):
            inputs = np.zeros((len(chunk), width))
            np.put_along_axis(inputs, indices[chunk], values[chunk], axis=1)
            results[rows[chunk]] = func(inputs)
    return results


def sum_of_leaves(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    """Return the sum of the leaf values reached by each row of ``inputs``.

    Most leaves of a fully grown tree are far shallower than its maximum depth, so rows that have reached a leaf
    are dropped from the traversal.
    """
    flat_inputs = inputs.T.ravel()
    all_rows = np.arange(len(inputs))
    total = np.zeros(len(inputs))
    leaf_ids = np.zeros(len(inputs), np.intp)
    for tree in trees:
        children = (
            np.column_stack([tree.left_no, tree.right_no]).ravel().astype(np.intp)
        )
        column_start = tree.input_no.astype(np.intp) * len(inputs)
        rows = all_rows
        node = np.zeros(len(inputs), np.intp)
        while len(rows):
            offsets = column_start.take(node)
            if np.count_nonzero(offsets < 0) * 3 > len(rows):
                leaf_ids[rows], active = node, np.flatnonzero(offsets >= 0)
                rows = rows.take(active)
                node = node.take(active)
                offsets = offsets.take(active)
            offsets += rows
            goes_right = flat_inputs.take(offsets) > tree.threshold.take(node)
            node += node
            node += goes_right
            node = children.take(node)
        total += tree.leaf_value.take(leaf_ids)
    return total


def compile_ensemble(trees: Sequence[Tree]) -> Callable[[np.ndarray], np.ndarray]:
    """Compile the trees into a reusable predictor whose output is bit-identical to ``sum_of_leaves``.

    Trees trained on binned features share a few hundred split tests. Each is evaluated once per row, and rows are
    then routed through the trees as bitsets, so one operation handles 64 rows.
    """
    splits = [
        np.column_stack([tree.input_no, tree.threshold])[tree.input_no >= 0]
        for tree in trees
    ]
    tests, test_no = _distinct_rows(np.vstack(splits))
    sizes = [len(tree_splits) for tree_splits in splits]
    if len(tests) > MAX_SIFTED_TESTS or max(sizes) >= MAX_SIFTED_LEAVES:
        return partial(sum_of_leaves, trees)
    return partial(
        _predict_compiled,
        tests,
        list(map(_compile_tree, trees, np.split(test_no, np.cumsum(sizes)))),
    )


# Per level, the indices of the bitsets to split and of their tests; then the leaf value of each final bitset.
_CompiledTree = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]


def _compile_tree(tree: Tree, test_no: np.ndarray) -> _CompiledTree:
    """Compile a tree to bitset splits. Rows going left keep their bitset; rows going right get a newly appended one."""
    split_no = (tree.input_no >= 0).cumsum() - 1
    bitset_nodes = np.zeros(1, np.intp)
    levels = []
    while len(bitset_ids := np.flatnonzero(tree.input_no[bitset_nodes] >= 0)):
        nodes = bitset_nodes[bitset_ids]
        levels.append((bitset_ids, test_no[split_no[nodes]]))
        bitset_nodes[bitset_ids] = tree.left_no[nodes]
        bitset_nodes = np.append(bitset_nodes, tree.right_no[nodes])
    return levels, tree.leaf_value[bitset_nodes]


def _predict_compiled(
    tests: np.ndarray, sieves: Sequence[_CompiledTree], inputs: np.ndarray
) -> np.ndarray:
    total = np.zeros(len(inputs))
    for rows in _batch_slices(len(inputs), MAX_SIFTED_ROWS):
        size = len(total[rows])
        columns = np.pad(inputs[rows].T, [(0, 0), (0, -size % 64)]).copy()
        goes_right = np.empty((len(tests), columns.shape[1] // 64), np.uint64)
        for bits, (input_no, threshold) in zip(goes_right, tests):
            bits[:] = np.packbits(columns[int(input_no)] > threshold).view(np.uint64)
        bitsets = np.empty(
            (max(len(values) for _, values in sieves), goes_right.shape[1]), np.uint64
        )
        for levels, values in sieves:
            bitsets[0], count = ~np.uint64(0), 1
            for parents, test_no in levels:
                left = bitsets.take(parents, axis=0)
                right = bitsets[count : count + len(parents)]
                goes_right.take(test_no, axis=0, out=right, mode="clip")
                right &= left
                left ^= right
                bitsets[parents], count = left, count + len(parents)
            total[rows] += values.take(_decode_bitsets(bitsets[:count])[:size])
    return total


def _decode_bitsets(bitsets: np.ndarray) -> np.ndarray:
    """Return the index of the disjoint bitset containing each row, decoded bit by bit. Overwrites ``bitsets``."""
    indices = np.zeros(64 * bitsets.shape[1], np.min_scalar_type(len(bitsets)))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(np.bitwise_or.reduce(upper).view(np.uint8))
    return indices


def _extract_leaf_conditions(tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaf values, the test count per leaf, and all tests as (feature, lower, upper) rows.

    A row reaches a leaf if lower < value <= upper holds for every feature tested on the path to it.
    """
    node = np.zeros(1, np.intp)
    paths = np.zeros((1, 0, 3))
    steps = []
    values = []
    while len(node):
        is_leaf = tree.input_no[node] < 0
        leaf_ids = np.repeat(
            sum(map(len, values)) + np.arange(is_leaf.sum()), paths.shape[1]
        )
        steps.append(np.column_stack([leaf_ids, paths[is_leaf].reshape(-1, 3)]))
        values.append(tree.leaf_value[node[is_leaf]])
        node, paths = node[~is_leaf], paths[~is_leaf]
        feature = tree.input_no[node]
        threshold = tree.threshold[node]
        unbounded = np.full(len(node), np.inf)
        branches = np.hstack(
            [[feature, -unbounded, threshold], [feature, threshold, unbounded]]
        ).T
        paths = np.hstack([np.vstack([paths, paths]), branches[:, None]])
        node = np.concatenate([tree.left_no[node], tree.right_no[node]])

    steps = np.vstack(steps)
    values = np.concatenate(values)
    leaf, feature, lower, upper = steps[np.lexsort(steps.T[1::-1])].T
    starts = np.flatnonzero(
        (np.diff(leaf, prepend=-1) != 0) | (np.diff(feature, prepend=-1) != 0)
    )
    tests = np.column_stack(
        [
            feature[starts],
            np.maximum.reduceat(lower, starts),
            np.minimum.reduceat(upper, starts),
        ]
    )
    return (
        values,
        np.bincount(leaf[starts].astype(np.intp), minlength=len(values)),
        tests,
    )


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and inverse indices, like ``np.unique(axis=0)`` but several times faster."""
    keys = np.zeros(len(rows), np.int64)
    for column in rows.T:
        distinct = np.unique(column)
        keys = keys * len(distinct) + np.searchsorted(distinct, column)
    _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return rows[unique_idx], inverse


def _batch_trees(trees: Sequence[Tree]) -> Iterator[Sequence[Tree]]:
    max_nodes = max(len(tree.input_no) for tree in trees)
    return (
        trees[batch] for batch in _batch_slices(len(trees), _GROUP_NODES // max_nodes)
    )


def _shapley_weights(size: int) -> np.ndarray:
    """Return weights where ``[a, b]`` is the probability that a player is last of ``a`` and precedes ``b`` others."""
    weights = np.zeros((size + 1, size + 1))
    for a in range(1, size + 1):
        weights[a] = [
            factorial(a - 1) * factorial(b) / factorial(a + b) for b in range(size + 1)
        ]
    return weights


class TreeShapley:
    """Exact interventional Shapley values (Lundberg et al., Nature Machine Intelligence, 2020).

    A hybrid of an input row and a background row reaches a leaf only if none of the leaf's tests fails for both.
    Features on which the background row fails then share a gain, and those on which the input row fails share a
    loss. Contributions therefore depend only on which tests a row fails. Each leaf is averaged over the background
    once per failure pattern, so explaining a row takes one lookup per leaf regardless of the background size.

    Leaf conditions are many times larger than the trees, so a task extracts them for one batch of trees at a time.

    Large inputs are delegated to ``_MergedShapley``, which gives the same result at lower cost.
    """

    def __init__(self, trees: Sequence[Tree], background: np.ndarray):
        self.trees, self.background = trees, background

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        if (
            len(inputs) >= MIN_MERGED_ROWS
            and _estimate_keyed_tree_size(self.trees, inputs.shape[1]) <= _KEY_ELEMENTS
        ):
            return _MergedShapley(inputs, self.background)(self.trees)
        attributions = np.zeros(inputs.shape)
        get_contribution_fn = cache(
            lambda size: (
                _tabulated_contributions(size)
                if size <= MAX_TABULATED_INPUTS
                else _direct_contributions
            )
        )
        for tree_batch in _batch_trees(self.trees):
            values, sizes, all_tests = map(
                np.concatenate, zip(*map(_extract_leaf_conditions, tree_batch))
            )
            tests, test_no = _distinct_rows(all_tests)
            background_fails = _failed_tests(tests, self.background)
            for rows in _batch_slices(
                len(inputs), _CHUNK_ELEMENTS // max(len(tests), 1)
            ):
                fails = _failed_tests(tests, inputs[rows])
                for leaf_tests, leaf_values in _batch_leaves(
                    values, sizes, test_no, fails.shape[1]
                ):
                    contribs = get_contribution_fn(leaf_tests.shape[1])(
                        fails[leaf_tests], background_fails[leaf_tests]
                    )
                    features = tests[leaf_tests, 0].astype(np.intp)
                    unique_features = np.unique(features)
                    values_by_feature = (
                        features[..., None] == unique_features
                    ) * leaf_values[:, None, None]
                    attributions[rows, unique_features] += np.tensordot(
                        contribs, values_by_feature, 2
                    )
        return attributions


def _batch_leaves(
    values: np.ndarray, sizes: np.ndarray, test_no: np.ndarray, rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield test indices and values for batches of leaves that have the same number of tests."""
    for size in np.unique(sizes[sizes > 0]):
        leaf_tests = test_no[np.repeat(sizes == size, sizes)].reshape(-1, size)
        leaf_values = values[sizes == size]
        for block in _batch_slices(
            len(leaf_values), _BLOCK_ELEMENTS // (size * max(rows, 256))
        ):
            yield leaf_tests[block], leaf_values[block]


def _failed_tests(tests: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    fails = np.empty((len(tests), len(inputs)), bool)
    for input_no in np.unique(tests[:, 0]):
        mask = tests[:, 0] == input_no
        values = np.nan_to_num(inputs[:, int(input_no)])
        fails[mask] = (values <= tests[mask, 1:2]) | (values > tests[mask, 2:3])
    return fails


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    batch_size = max(batch_size, 1)
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _direct_contributions(
    fails: np.ndarray, background_fails: np.ndarray
) -> np.ndarray:
    """Convert (leaf, test, row) failure masks to (row, leaf, test) contributions, as fractions of the leaf value."""
    weights = _shapley_weights(fails.shape[1])
    fg_fails = fails.transpose(0, 2, 1).astype(float)
    bg_fails = background_fails.astype(float)
    fg_count = fails.sum(axis=1)[:, :, None]
    bg_count = background_fails.sum(axis=1)[:, None]
    reachable = fg_fails @ bg_fails == 0
    gains = (reachable * weights[bg_count, fg_count]) @ bg_fails.transpose(0, 2, 1)
    losses = (reachable * weights[fg_count, bg_count]).sum(
        axis=2, keepdims=True
    ) * fg_fails
    return (gains - losses).transpose(1, 0, 2) / background_fails.shape[2]


def _tabulated_contributions(size: int):
    """Return a lookup-table version of ``_direct_contributions`` for leaves with ``size`` tests.

    The background rows that fail a test are those compatible with a failure pattern, minus those still compatible
    when the pattern also fails that test. Two sums per pattern therefore give the contributions of all tests.
    Weighting rows with no failures by harmonic numbers makes the same difference yield the loss of a failed test.
    """
    patterns = np.arange(1 << size)
    extended_patterns = patterns[:, None] | 1 << np.arange(size)
    count = np.bitwise_count(patterns).astype(np.intp)
    compatible = (patterns[:, None] & patterns) == 0
    weights = _shapley_weights(size)
    weights[0, 1:] = -np.cumsum(1 / np.arange(1, size + 1))
    base_weights, shifted_weights = (
        compatible * weights[count[:, None], count - offset] for offset in (0, 1)
    )

    def lookup_indices(fails: np.ndarray) -> np.ndarray:
        pattern = sum(fails[:, test].astype(np.uint16) << test for test in range(size))
        return pattern.T + (np.arange(len(fails)) << size)

    def compute_contributions(
        fails: np.ndarray, background_fails: np.ndarray
    ) -> np.ndarray:
        pattern_counts = np.bincount(
            lookup_indices(background_fails).ravel(), minlength=len(fails) << size
        )
        frequency = pattern_counts.reshape(len(fails), -1) / background_fails.shape[2]
        table = (frequency @ base_weights)[:, :, None] - (
            frequency @ shifted_weights
        ).take(extended_patterns, axis=1)
        return table.reshape(-1, size).take(lookup_indices(fails), axis=0)

    return compute_contributions


class _Bins(NamedTuple):
    """Rows encoded as a few bin ``codes`` each, which determine the outcome of every split in an ensemble.

    A code represents the bins of one or more features. It has one *entry* per feature, starting at ``first_entry``,
    which holds the ``input_no`` and a representative ``value`` from that bin.
    """

    codes: np.ndarray
    first_entry: np.ndarray
    input_no: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree], inputs: np.ndarray) -> "_Bins":
        features, thresholds = map(
            np.concatenate, zip(*[(tree.input_no, tree.threshold) for tree in trees])
        )
        columns = []
        for input_no in np.unique(features[features >= 0]):
            edges = np.unique(thresholds[features == input_no])
            keys = np.searchsorted(edges, inputs[:, input_no])
            cardinality = len(edges) + 1
            bundle = [input_no]
            if columns and len(columns[-1][1]) * cardinality <= _SHARED_CODES:
                previous, unique_idx, inverse = columns.pop()
                keys = inverse * cardinality + keys
                cardinality = len(unique_idx) * cardinality
                bundle = previous + bundle
            columns.append((bundle, *_factorize_keys(keys, cardinality)))

        codes, sizes, input_no, values = [], [], [], []
        for bundle, unique_idx, inverse in columns:
            codes.append(len(sizes) + inverse)
            sizes += [len(bundle)] * len(unique_idx)
            input_no += bundle * len(unique_idx)
            values.append(inputs[unique_idx][:, bundle].ravel())
        row_codes = np.column_stack(codes).astype(np.min_scalar_type(len(sizes)))
        return cls(
            row_codes,
            np.cumsum(sizes) - sizes,
            np.array(input_no),
            np.concatenate(values),
        )


def _estimate_keyed_tree_size(trees: Sequence[Tree], width: int) -> int:
    """Estimate the element count of the largest arrays needed to build a ``_KeyedTree``."""
    num_thresholds = len(np.unique(np.concatenate([tree.threshold for tree in trees])))
    return max(len(tree.input_no) for tree in trees) * (
        num_thresholds + width * _SHARED_CODES
    )


def _factorize_keys(
    keys: np.ndarray, key_range: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the inverse indices.

    Keys must be below ``key_range``. If that is too large to pack keys with their positions for sorting, every key
    is treated as distinct.
    """
    positions = np.arange(len(keys))
    bits = len(keys).bit_length()
    if key_range <= 16 * len(keys):
        slots = np.empty(int(key_range), np.int32)
        is_used = np.zeros(int(key_range), bool)
        slots[keys], is_used[keys] = positions, True
        (unique_keys,) = is_used.nonzero()
        unique_idx, slots[unique_keys] = (
            slots.take(unique_keys),
            positions[: len(unique_keys)],
        )
        return unique_idx.astype(np.intp), slots.take(keys).astype(np.intp)
    if key_range >= 1 << (63 - bits):
        return positions, positions
    packed = np.sort(keys << bits | positions)
    order = packed & ((1 << bits) - 1)
    sorted_keys = packed >> bits
    is_new = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new[1:])
    positions[order] = is_new.cumsum() - 1
    return order.compress(is_new), positions


def _compute_node_bounds(
    tree: Tree, width: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each node's lower and upper bounds on all features, and the split nodes grouped by level."""
    lower, upper = (
        np.full((len(tree.input_no), width), bound) for bound in (-np.inf, np.inf)
    )
    node, levels = np.zeros(1, np.intp), []
    while len(node := node[tree.input_no[node] >= 0]):
        feature, threshold, left, right, _ = (column[node] for column in tree)
        for bounds in (lower, upper):
            bounds[left] = bounds[right] = bounds[node]
        upper[left, feature] = np.minimum(upper[node, feature], threshold)
        lower[right, feature] = np.maximum(lower[node, feature], threshold)
        levels.append(node)
        node = np.concatenate([left, right])
    return lower, upper, levels


class _KeyedTree(NamedTuple):
    """A tree with per-node bounds and deduplication ``keys`` indexed by node and bin code.

    The keys of a row's codes sum to a mixed-radix number below the node's span, with one digit per feature. Two rows
    get the same number only if they pass and fail the same tests for every leaf under the node.
    """

    nodes: Tree
    lower: np.ndarray
    upper: np.ndarray
    keys: np.ndarray
    spans: list[float]

    @classmethod
    def of(cls, tree: Tree, bins: _Bins, width: int) -> "_KeyedTree":
        lower, upper, levels = _compute_node_bounds(tree, width)
        splits = np.concatenate(levels)
        cuts, cut_no = _distinct_rows(
            np.column_stack([tree.input_no[splits], tree.threshold[splits]])
        )
        in_subtree = np.zeros((len(lower), len(cuts) + 1), bool)
        in_subtree[splits, cut_no + 1] = True
        for node in reversed(levels):
            in_subtree[node] |= (
                in_subtree[tree.left_no[node]] | in_subtree[tree.right_no[node]]
            )
        ranks = in_subtree.T.cumsum(axis=0, dtype=np.int32).copy()

        feature = bins.input_no
        value = bins.value[:, None]
        first_cut = np.searchsorted(cuts[:, 0], np.arange(width + 1))
        next_cut = first_cut[feature] + (
            (cuts[:, 0] == feature[:, None]) & (cuts[:, 1] < value)
        ).sum(axis=1)
        radices = (
            np.diff(ranks[first_cut], axis=0)
            + 1
            + ((lower > -np.inf) | (upper < np.inf)).T
        )
        out_of_bounds = (value <= lower.T[feature]) | (value > upper.T[feature])
        digits = np.where(
            out_of_bounds,
            (radices - 1)[feature],
            ranks[next_cut] - ranks[first_cut[feature]],
        )
        strides = np.vstack([np.ones(len(lower), np.int64), radices[:-1]]).cumprod(
            axis=0
        )
        keys = np.add.reduceat(
            (digits * strides[feature]).T.copy(), bins.first_entry, axis=1
        )
        return cls(tree, lower, upper, keys, radices.prod(axis=0, dtype=float).tolist())


class _MergedShapley:
    """Compute Shapley values, deduplicating rows that are equivalent within each subtree.

    A subtree depends only on whether a feature failed a test on the path to it and, if not, which of the subtree's
    thresholds it lies between. Rows that are distinct at the root therefore collapse into fewer equivalence classes
    at each level, and a leaf evaluates one row per failure pattern regardless of the row count.
    """

    def __init__(self, inputs: np.ndarray, background: np.ndarray):
        self.inputs = np.nan_to_num(inputs)
        self.background = np.nan_to_num(background)
        self.width = inputs.shape[1]
        counts = range(self.width + 1)
        self._orderings = np.array(
            [[1 / comb(a + b, a) for b in counts] for a in counts]
        )
        # Pool buffers, since allocating one per node would take longer than filling it.
        self._spare: dict[int, list[np.ndarray]] = defaultdict(list)

    def __call__(self, trees: Sequence[Tree]) -> np.ndarray:
        trees, total = [tree for tree in trees if tree.input_no[0] >= 0], np.zeros(
            self.inputs.shape
        )
        if trees:
            bins = _Bins.of(trees, self.inputs)
            rows = np.arange(len(total))
            for tree in trees:
                self._add(
                    total,
                    *self._below(
                        _KeyedTree.of(tree, bins, self.width), 0, rows, bins.codes
                    ),
                )
        return total / len(self.background)

    def _below(
        self, tree: _KeyedTree, node: int, rows: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subtree's contributions per equivalence class of ``rows``, and each row's class index."""
        keys = np.empty(len(rows), np.int64)
        for batch in _batch_slices(len(rows), _CACHED_ELEMENTS // codes.shape[1]):
            np.einsum(
                "rc->r",
                tree.keys[node].take(codes.take(rows[batch], axis=0)),
                out=keys[batch],
            )
        unique_idx, inverse = _factorize_keys(keys, tree.spans[node])
        rows = rows.take(unique_idx)
        if tree.nodes.input_no[node] < 0:
            return (
                self._at_leaf(tree.lower[node], tree.upper[node], rows)
                * tree.nodes.leaf_value[node],
                inverse,
            )

        # Recurse into the larger child first, before this node holds a contribution buffer.
        smaller, larger = sorted(
            (tree.nodes.left_no[node], tree.nodes.right_no[node]),
            key=tree.spans.__getitem__,
        )
        child_contribs, class_ids = self._below(tree, larger, rows, codes)
        contribs = child_contribs.take(
            class_ids, axis=0, out=self._borrow(len(rows)), mode="clip"
        )
        self._give_back(child_contribs)
        self._add(contribs, *self._below(tree, smaller, rows, codes))
        return contribs, inverse

    def _at_leaf(
        self, lower: np.ndarray, upper: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        combined = np.concatenate([self.inputs.take(rows, axis=0), self.background])
        fails = ((combined <= lower) | (combined > upper)).astype(float)
        counts = np.einsum("ri->r", fails).astype(np.intp)
        normalized_fails = fails / np.maximum(counts, 1)[:, None]
        fg, bg = slice(len(rows)), slice(len(rows), None)
        weights = self._orderings.take(counts[bg], axis=1).take(counts[fg], axis=0)
        weights *= fails[fg] @ fails[bg].T == 0
        return weights @ normalized_fails[bg] - normalized_fails[fg] * weights.sum(
            axis=1, keepdims=True
        )

    def _add(
        self, total: np.ndarray, contribs: np.ndarray, class_ids: np.ndarray
    ) -> None:
        for batch in _batch_slices(len(total), _CACHED_ELEMENTS // self.width):
            total[batch] += contribs.take(class_ids[batch], axis=0)
        self._give_back(contribs)

    def _borrow(self, rows: int) -> np.ndarray:
        size = 1 << rows.bit_length()
        return (
            self._spare[size].pop()
            if self._spare[size]
            else np.empty((size, self.width))
        )[:rows]

    def _give_back(self, buffer: np.ndarray) -> None:
        if buffer.base is not None:
            self._spare[len(buffer.base)].append(buffer.base)
