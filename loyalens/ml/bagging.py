"""Random forest training for tables that are much larger than one tree's bootstrap sample.

MLlib routes every row through every tree at every level, even if the tree did not sample it. Here a single shuffle
groups the sampled rows by tree, and a task trains each tree using the same split rules. This module is pickled by
value, so executors do not need the package installed.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.ml.encoding import InputFeature, collect_feature_matrix, encode_sparse
from loyalens.ml.trees import Tree
from loyalens.runtime import get_shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum sample size for the quantiles used as split candidates, matching MLlib.
CANDIDATE_ROWS = 10_000
# With labels scaled to a range of 1, gains below this are rounding errors.
_MIN_GAIN = 1e-18


class TreeParams(NamedTuple):
    """Tree hyperparameters. If ``classifies`` is set, splits whose two leaves predict the same class are pruned."""

    depth: int
    bins: int
    leaf_rows: int
    inputs_per_split: int
    classifies: bool


def with_row_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a row hash independent of partitioning. Duplicate rows are numbered so their hashes differ."""
    numbered_df = (
        df.groupBy(df.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    return numbered_df.select(
        *df.columns, F.xxhash64(F.lit(seed), *df.columns, "copy").alias("draw")
    )


def bootstrap(
    df: DataFrame, subsampling_rate: float, num_trees: int, seed: int
) -> DataFrame:
    """Return one row per bootstrap draw, with its assigned ``tree_no`` and an identifying ``draw`` hash.

    The bootstrap is balanced: each row is sampled ``subsampling_rate * num_trees`` times, randomly rounded up or
    down, which minimises sampling variance across the forest. Each draw is assigned to a random tree, so a tree may
    get the same row twice. Duplicate rows are sampled independently. The result does not depend on partitioning.
    """
    num_draws = F.floor(
        F.shiftrightunsigned("draw", 11) / 2**53 + subsampling_rate * num_trees
    ).cast("int")
    sampled_df = with_row_hash(df, seed).select(
        *df.columns, F.posexplode(F.array_repeat("draw", num_draws))
    )
    hashed_df = sampled_df.select(*df.columns, F.xxhash64("col", "pos").alias("draw"))
    return hashed_df.withColumn("tree_no", F.pmod("draw", num_trees))


def find_split_candidates(
    df: DataFrame, inputs: Sequence[InputFeature], max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return fewer than ``max_bins`` thresholds per numeric input, each midway between adjacent sampled values."""
    sample_size = max(CANDIDATE_ROWS, max_bins**2)
    candidates = []
    for column in collect_feature_matrix(
        df.orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(sample_size),
        inputs,
        sample_size,
    ).T:
        values, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            quantiles = np.searchsorted(
                counts.cumsum(), np.arange(1, max_bins) * len(column) / max_bins
            )
            lower_idx = np.unique(np.minimum(quantiles, lower_idx[-1]))
        candidates.append((values[lower_idx] + values[lower_idx + 1]) / 2)
    return candidates


def grow_trees(
    df: DataFrame,
    inputs: Sequence[InputFeature],
    subsampling_rate: float,
    num_trees: int,
    params: TreeParams,
    seed: int,
) -> list[Tree]:
    """Train one tree per bootstrap sample to predict the weighted mean ``label``. Numeric inputs must come first."""
    numeric_inputs = [feature for feature in inputs if feature.category is None]
    num_features = len(inputs)
    candidates = find_split_candidates(df, numeric_inputs, params.bins, seed)

    def train_tree(sample: pa.Table) -> pa.Table:
        sample, tree_no = sample.sort_by("draw"), sample["tree_no"][0].as_py()
        indices, values = (
            sample[name].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
            for name in ("numbers", "values")
        )
        binned = _Binned.of(indices, values, candidates, num_features)
        rng = np.random.default_rng([seed % 2**64, tree_no])
        tree = _grow_tree(
            binned, sample["label"].to_numpy(), sample["weight"].to_numpy(), params, rng
        )
        return pa.table(
            {
                "tree_no": [tree_no],
                **{name: [column] for name, column in tree._asdict().items()},
            }
        )

    encoded_cols = [
        column.alias(name)
        for column, name in zip(encode_sparse(inputs), ("numbers", "values"))
    ]
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(df.sparkSession),
    )
    partitioned_df = bootstrap(df, subsampling_rate, num_trees, seed).repartition(
        min(num_tasks, num_trees), "tree_no"
    )
    schema = (
        "tree_no long, input_no array<int>, threshold array<double>, left_no array<int>, right_no array<int>,"
        " leaf_value array<double>"
    )
    grouped_by_tree = partitioned_df.select(
        "tree_no", "draw", "label", "weight", *encoded_cols
    ).groupBy("tree_no")
    tree_table = (
        grouped_by_tree.applyInArrow(train_tree, schema).toArrow().sort_by("tree_no")
    )
    return [
        Tree(*[tree_table[name][i].values.to_numpy() for name in Tree._fields])
        for i in range(len(tree_table))
    ]


class _Binned(NamedTuple):
    """Binned features: one bin per row and source column, plus each bin's input index and upper threshold.

    A one-hot input has a single bin, for the rows where it is 1, so cost does not grow with the number of categories.
    """

    bins: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    numeric: int

    @classmethod
    def of(
        cls,
        indices: np.ndarray,
        values: np.ndarray,
        candidates: Sequence[np.ndarray],
        num_features: int,
    ) -> "_Binned":
        sizes = np.ones(num_features, np.intp)
        sizes[: len(candidates)] += [len(edges) for edges in candidates]
        bins = (sizes.cumsum() - sizes)[indices]
        for i, edges in enumerate(candidates):
            bins[:, i] += np.searchsorted(edges, values[:, i])
        thresholds = [
            *(np.append(edges, np.inf) for edges in candidates),
            np.full(num_features - len(candidates), 0.5),
        ]
        return cls(
            bins,
            np.repeat(np.arange(num_features), sizes),
            np.concatenate(thresholds),
            len(candidates),
        )

    def goes_right(self, row_idx: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        feature_idx = self.input_no[split_bins]
        is_above = (
            self.bins[row_idx, np.minimum(feature_idx, self.numeric - 1)] > split_bins
        )
        return np.where(
            feature_idx < self.numeric,
            is_above,
            (self.bins[row_idx] == split_bins[:, None]).any(axis=1),
        )


def _find_best_splits(
    binned: _Binned,
    node_idx: np.ndarray,
    row_stats: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes to split and, for each, the bin that most reduces squared error (equivalently, Gini impurity).

    For each row, ``row_stats`` holds a count of 1, its weight, and its weighted deviation from its node's mean.
    """
    keys, cell_idx = np.unique(
        (node_idx[:, None] * len(binned.input_no) + binned.bins).ravel(),
        return_inverse=True,
    )
    split_nodes, split_bins = np.divmod(keys, len(binned.input_no))
    sums = np.array(
        [np.bincount(cell_idx, stat.repeat(binned.bins.shape[1])) for stat in row_stats]
    )
    is_group_start = (np.diff(split_nodes, prepend=-1) != 0) | (
        np.diff(binned.input_no[split_bins], prepend=-1) != 0
    )
    group_idx = is_group_start.cumsum() - 1
    cumulative_sums = sums.cumsum(axis=1)
    side_sums = cumulative_sums - (cumulative_sums - sums)[:, is_group_start].take(
        group_idx, axis=1
    )
    complement_sums = (
        np.array([np.bincount(node_idx, stat)[split_nodes] for stat in row_stats])
        - side_sums
    )

    # Features are subsampled from the full set, but only those present in the node need a random rank.
    group_nodes = split_nodes[is_group_start]
    num_present = np.bincount(group_nodes)
    num_sampled = rng.hypergeometric(
        num_present, binned.input_no[-1] + 1 - num_present, params.inputs_per_split
    )
    random_ranks = (group_nodes + rng.random(len(group_nodes)) / 2).argsort().argsort()
    is_sampled = (
        random_ranks < (num_present.cumsum() - num_present + num_sampled)[group_nodes]
    )

    valid_idx = np.flatnonzero(
        is_sampled[group_idx]
        & (np.minimum(side_sums[0], complement_sums[0]) >= params.leaf_rows)
    )
    split_nodes, split_bins = split_nodes[valid_idx], split_bins[valid_idx]
    gains = side_sums[2, valid_idx] ** 2 * (
        1 / side_sums[1, valid_idx] + 1 / complement_sums[1, valid_idx]
    )
    max_gains = np.full(len(num_present), _MIN_GAIN)
    np.maximum.at(max_gains, split_nodes, gains)
    best_idx = np.flatnonzero(gains == max_gains[split_nodes])
    nodes, first_idx = np.unique(split_nodes[best_idx], return_index=True)
    return nodes, split_bins[best_idx[first_idx]]


def _grow_tree(
    binned: _Binned,
    labels: np.ndarray,
    weights: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level by level until it reaches the maximum depth or no split reduces the error."""
    row_idx = np.arange(len(labels))
    node_idx = np.zeros(len(labels), np.intp)
    levels = []
    while len(row_idx):
        label, weight = labels[row_idx], weights[row_idx]
        means = np.bincount(
            node_idx, label * (weight / np.bincount(node_idx, weight)[node_idx])
        )
        label_min = np.full(len(means), np.inf)
        label_max = np.full(len(means), -np.inf)
        splits = np.full(len(means), -1)
        np.minimum.at(label_min, node_idx, label)
        np.maximum.at(label_max, node_idx, label)
        means = means.clip(label_min, label_max)
        if len(levels) < params.depth:
            deviation = (label - means[node_idx]) / np.where(
                label_min < label_max, label_max - label_min, 1
            )[node_idx]
            row_stats = np.array([np.ones(len(row_idx)), weight, weight * deviation])
            nodes, best_bins = _find_best_splits(
                binned._replace(bins=binned.bins[row_idx]),
                node_idx,
                row_stats,
                params,
                rng,
            )
            splits[nodes] = best_bins
        levels.append((splits, means))
        is_active = splits[node_idx] >= 0
        row_idx = row_idx[is_active]
        node_idx = node_idx[is_active]
        node_idx = 2 * ((splits >= 0).cumsum() - 1)[node_idx] + binned.goes_right(
            row_idx, splits[node_idx]
        )
    return _to_tree(binned, *map(np.concatenate, zip(*levels)), params.classifies)


def _to_tree(
    binned: _Binned, splits: np.ndarray, means: np.ndarray, is_classifier: bool
) -> Tree:
    """Build a ``Tree`` from each node's split bin (-1 for a leaf) and mean label, both in level order."""
    is_split = splits >= 0
    keep_mask = np.ones(len(splits), bool)
    left = np.where(is_split, 2 * is_split.cumsum() - 1, 0)
    right, vote = left + is_split, means > 0.5
    while (
        is_classifier
        and (
            prunable := is_split
            & ~is_split[left]
            & ~is_split[right]
            & (vote[left] == vote[right])
        ).any()
    ):
        is_split[prunable] = keep_mask[left[prunable]] = keep_mask[right[prunable]] = (
            False
        )
    new_idx = keep_mask.cumsum() - 1
    feature_idx = np.where(is_split, binned.input_no[splits], np.nan)
    columns = (
        feature_idx,
        binned.threshold[splits],
        new_idx[left],
        new_idx[right],
        means,
    )
    return Tree.from_nodes(*[column[keep_mask] for column in columns])
