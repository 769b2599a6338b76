"""Histogram-based gradient-boosted trees for large tables.

MLlib keeps several objects per row and caches new ones for every tree. Here rows are binned once and cached in blocks,
using a few bytes per row. Each tree level is one Spark job that sums residuals by bin for the smaller child of each
split; the sibling is derived by histogram subtraction. This module is pickled by value, so executors do not need the
package installed.
"""

import gc
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from loyalens.ml.bagging import find_split_candidates, with_row_hash
from loyalens.ml.blocks import FAN_IN
from loyalens.ml.encoding import InputFeature, encode_sparse
from loyalens.ml.trees import Tree
from loyalens.runtime import get_shared_dir, compute_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 4_000_000
BATCHES_PER_BLOCK = 6
# Update the cached predictions after this many trees. In between, each pass applies the newer trees on the fly.
TREES_PER_UPDATE = 5
# Each update extends the RDD lineage, so checkpoint after this many to truncate it.
UPDATES_PER_CHECKPOINT = 10
# A joint histogram with this many cells per node fits in the CPU cache.
MAX_JOINT_BINS = 4_096
# GC freeze threshold: a pass creates far fewer objects than this, while a worker's modules hold far more.
MAX_TRACKED_OBJECTS = 10_000

# (bins by source column, labels, row hashes, current predictions). Every pass reads the whole block, so labels use one
# byte each: for squared error the stored label is 0 and the prediction is initialised to the negated true label.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# (node, source column, bin, is_numeric). Rows go right if they are above the bin (numeric) or in it (categorical).
Split = tuple[int, int, int, bool]
# (splits, output of each node). The children of split n are nodes 2n + 1 and 2n + 2.
BinnedTree = tuple[list[Split], np.ndarray]


class BoostingParams(NamedTuple):
    """Boosting hyperparameters.

    ``draw_share`` is the fraction of rows sampled per tree and of inputs per split. ``classifies`` selects log loss.
    """

    trees: int
    depth: int
    bins: int
    learning_rate: float
    draw_share: float
    classifies: bool


class _BinLayout(NamedTuple):
    """Bin counts per source column: one bin per category, or one more than a numeric column's split ``candidates``."""

    sizes: list[int]
    candidates: list[np.ndarray]

    def input_numbers(self) -> np.ndarray:
        """Return the input index of each bin, across all columns."""
        num_numeric = len(self.candidates)
        one_hot_idx = num_numeric + np.arange(sum(self.sizes[num_numeric:]))
        return np.append(
            np.repeat(np.arange(num_numeric), self.sizes[:num_numeric]), one_hot_idx
        )

    def split_at(self, node: int, global_bin: int) -> Split:
        column = int(np.searchsorted(np.cumsum(self.sizes), global_bin, side="right"))
        return (
            node,
            column,
            global_bin - sum(self.sizes[:column]),
            column < len(self.candidates),
        )

    def right_sides(self, histogram: np.ndarray) -> np.ndarray:
        """Return the right child's sums for a split at each bin."""
        column_hists = np.split(histogram, np.cumsum(self.sizes)[:-1], axis=1)
        num_numeric = len(self.candidates)
        sums_above = [
            hist.sum(axis=1, keepdims=True) - hist.cumsum(axis=1)
            for hist in column_hists[:num_numeric]
        ]
        return np.hstack(sums_above + column_hists[num_numeric:])

    def as_tree(self, splits: Sequence[Split], outputs: np.ndarray) -> Tree:
        nodes = np.full((len(outputs), 4), np.nan)
        input_no = self.input_numbers()
        for i, (node, column, bin_no, is_numeric) in enumerate(splits):
            threshold = self.candidates[column][bin_no] if is_numeric else 0.5
            nodes[node] = (
                input_no[sum(self.sizes[:column]) + bin_no],
                threshold,
                2 * i + 1,
                2 * i + 2,
            )
        return Tree.from_nodes(*nodes.T, outputs)


def grow_trees(
    rows: DataFrame,
    size: int,
    inputs: Sequence[InputFeature],
    rules: BoostingParams,
    seed: int,
) -> list[Tree]:
    """Train boosted trees on ``size`` rows to predict ``label`` or its log-odds. Numeric inputs must come first.

    As in MLlib, the first tree has full weight and replaces a constant initial prediction.
    """
    candidates = find_split_candidates(
        rows,
        [feature for feature in inputs if feature.category is None],
        rules.bins,
        seed,
    )
    cardinalities = Counter(
        feature.source_column for feature in inputs if feature.category is not None
    )
    layout = _BinLayout(
        [len(edges) + 1 for edges in candidates] + list(cardinalities.values()),
        candidates,
    )
    rng = np.random.default_rng(seed % 2**64)
    get_shared_dir(rows.sparkSession)

    blocks = _pack_blocks(rows, size, inputs, layout, rules, seed).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    trees, pending_trees, stale_rdds = [], [], []
    try:
        while len(trees) < rules.trees:
            if len(pending_trees) == TREES_PER_UPDATE:
                stale_rdds.append(blocks)
                blocks, pending_trees = (
                    blocks.map(partial(_update_block, pending_trees)).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    ),
                    [],
                )
                if len(trees) % (TREES_PER_UPDATE * UPDATES_PER_CHECKPOINT) == 0:
                    blocks.checkpoint()
            salt = rng.integers(2**32, dtype=np.uint32) | 1
            build_histograms = partial(
                _summed,
                blocks,
                partial(_compute_histograms, layout.sizes, rules, salt, pending_trees),
            )
            splits, means = _grow_tree(build_histograms, layout, rules, rng)
            trees.append((splits, means * (rules.learning_rate if trees else 1)))
            pending_trees.append(trees[-1])
            while stale_rdds:
                stale_rdds.pop().unpersist()
    finally:
        for rdd in (blocks, *stale_rdds):
            rdd.unpersist()
    return [layout.as_tree(*tree) for tree in trees]


def _pack_blocks(
    rows: DataFrame,
    size: int,
    inputs: Sequence[InputFeature],
    layout: _BinLayout,
    rules: BoostingParams,
    seed: int,
) -> RDD:
    """Bin and pack rows into an RDD of blocks. With a DataFrame, query planning would take longer than each pass."""
    candidates = layout.candidates
    bin_dtype = np.min_scalar_type(max(layout.sizes))
    input_offsets = layout.input_numbers()[np.cumsum(layout.sizes) - layout.sizes]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(block_batches)
            indices, values = (
                table[name]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
                for name in ("numbers", "values")
            )
            bins = indices - input_offsets
            for i, edges in enumerate(candidates):
                bins[:, i] = np.searchsorted(edges, values[:, i])
            arrays = (
                bins.T.astype(bin_dtype),
                table["label"].to_numpy(),
                table["draw"].to_numpy().astype(np.uint32),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "labels", "hashes"]
            )

    def unpack(row: Sequence[bytes]) -> Block:
        bins, labels, hashes = map(np.frombuffer, row, (bin_dtype, float, np.uint32))
        labels, predictions = (
            (labels, np.zeros(len(labels)))
            if rules.classifies
            else (np.zeros(len(labels)), -labels)
        )
        return (
            bins.reshape(-1, len(labels)),
            labels.astype(np.uint8),
            hashes,
            predictions,
        )

    num_tasks = compute_task_count(
        size,
        MIN_ROWS_PER_TASK,
        MAX_ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = (
        with_row_hash(rows, seed)
        .repartition(num_tasks, "draw")
        .sortWithinPartitions("draw")
    )
    encoded_cols = [
        column.alias(name)
        for column, name in zip(encode_sparse(inputs), ("numbers", "values"))
    ]
    packed_df = partitioned_df.select("label", "draw", *encoded_cols).mapInArrow(
        pack, "bins binary, labels binary, hashes binary"
    )
    return packed_df.rdd.map(unpack)


def _find_leaf_indices(
    bins: np.ndarray, splits: Sequence[Split], leaves: Sequence[int | None]
) -> np.ndarray:
    """Return the index in ``leaves`` of each row's leaf node, or 0 if it is not listed.

    For shallow trees, evaluating each split on all rows is faster than gathering the node's rows. Node membership
    is tracked with bitsets.
    """
    num_rows = bins.shape[1]
    bitsets = {0: np.full(math.ceil(num_rows / 8), 255, np.uint8)}
    for i, (parent, column, bin_no, is_numeric) in enumerate(splits):
        right = bitsets[parent] & np.packbits(
            bins[column] > bin_no if is_numeric else bins[column] == bin_no
        )
        bitsets[2 * i + 1], bitsets[2 * i + 2] = bitsets[parent] ^ right, right
    leaf_idx = np.zeros(num_rows, np.min_scalar_type(len(leaves)))
    for bit in reversed(range((len(leaves) - 1).bit_length())):
        has_bit = reduce(
            np.bitwise_or,
            [bitsets[leaf] for i, leaf in enumerate(leaves) if i >> bit & 1],
        )
        leaf_idx += leaf_idx
        leaf_idx += np.unpackbits(has_bit, count=num_rows)
    return leaf_idx


def _add_tree_predictions(
    trees: Sequence[BinnedTree], bins: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    for splits, values in trees:
        leaves = sorted(set(range(len(values))) - {parent for parent, *_ in splits})
        predictions = (
            values[leaves].take(_find_leaf_indices(bins, splits, leaves), mode="clip")
            + predictions
        )
    return predictions


def _update_block(trees: Sequence[BinnedTree], block: Block) -> Block:
    bins, labels, hashes, predictions = block
    return bins, labels, hashes, _add_tree_predictions(trees, bins, predictions)


def _bundle_columns(sizes: Sequence[int]) -> list[slice]:
    """Bundle adjacent columns up to ``MAX_JOINT_BINS`` bin combinations. A larger column gets its own bundle."""
    starts = [0]
    for column in range(1, len(sizes)):
        if math.prod(sizes[starts[-1] : column + 1]) > MAX_JOINT_BINS:
            starts.append(column)
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def _freeze_worker_gc() -> None:
    """Exclude already loaded objects from garbage collection, once per process.

    A Python worker runs GC after every task, and scanning all its modules takes longer than a pass over the data.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _compute_histograms(
    sizes: Sequence[int],
    rules: BoostingParams,
    salt: np.uint32,
    newer: Sequence[BinnedTree],
    splits: Sequence[Split],
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield a partition's sampled row count and residual sum per bin, for each of ``nodes``.

    Rows are sampled by their hash and the tree's ``salt``, independently of partitioning. Each row is added once per
    column bundle to a joint histogram, as a complex number holding its residual (real) and count (imaginary).
    """
    _freeze_worker_gc()
    bundles = _bundle_columns(sizes)
    joint_hists = [
        np.zeros((1 + len(nodes), *sizes[bundle]), complex) for bundle in bundles
    ]
    index_dtype = np.min_scalar_type(max(hist.size for hist in joint_hists))
    for bins, labels, hashes, predictions in blocks:
        # Slot 0 collects the excluded rows. At the root there are too few of them to be worth filtering out.
        slots = _find_leaf_indices(bins, splits, [None, *nodes]) * (
            hashes * salt < round(rules.draw_share * 2**32)
        )
        if splits:
            row_idx = np.flatnonzero(slots > 0)
            bins, labels, predictions, slots = (
                array.take(row_idx, axis=-1, mode="clip")
                for array in (bins, labels, predictions, slots)
            )
        predictions, slots = _add_tree_predictions(
            newer, bins, predictions
        ), slots.astype(index_dtype)
        # The log-odds step is the probability residual divided by 1/4, the upper bound of the log loss Hessian.
        row_stats = (
            4 * (labels - 1 / (1 + np.exp(-predictions)))
            if rules.classifies
            else labels - predictions
        ) + 1j
        for bundle, hist in zip(bundles, joint_hists):
            cell_idx = slots
            for column, size in zip(bins[bundle], sizes[bundle]):
                cell_idx = cell_idx * size + column
            np.add.at(hist.reshape(-1), cell_idx.astype(np.intp), row_stats)

    sums = np.hstack(
        [
            np.einsum(hist, range(hist.ndim), [0, axis])
            for hist in joint_hists
            for axis in range(1, hist.ndim)
        ]
    )
    yield np.stack([sums.imag, sums.real], axis=1)[1:]


def _summed(
    blocks: RDD, statistic: Callable[..., Iterator[np.ndarray]], *arguments
) -> np.ndarray:
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    return blocks.mapPartitions(partial(statistic, *arguments)).treeAggregate(
        0, np.add, np.add, depth
    )


def _best_split(
    histogram: np.ndarray, total: np.ndarray, layout: _BinLayout, is_sampled: np.ndarray
) -> tuple[int, np.ndarray] | None:
    """Return the sampled bin that most reduces squared error and its right child's sums, or None if none reduces it."""
    right_sums = layout.right_sides(histogram)
    valid_bins = np.flatnonzero(
        is_sampled & (right_sums[0] > 0) & (right_sums[0] < total[0])
    )
    count, residuals = right_sums[:, valid_bins]
    sqrt_gains = np.abs(residuals - count * (total[1] / total[0])) * np.sqrt(
        1 / count + 1 / (total[0] - count)
    )
    # Use tolerances so that rounding error neither triggers a split nor breaks a tie.
    if not sqrt_gains.max(initial=0) * math.sqrt(total[0]) > 1e-12 * abs(total[1]):
        return None
    best_bin = valid_bins[np.argmax(sqrt_gains >= sqrt_gains.max() * (1 - 1e-9))]
    return int(best_bin), right_sums[:, best_bin]


def _grow_tree(
    build_histograms: Callable[..., np.ndarray],
    layout: _BinLayout,
    rules: BoostingParams,
    rng: np.random.Generator,
) -> BinnedTree:
    """Grow a tree that predicts mean residuals, using one pass over the data per level."""
    input_no = layout.input_numbers()
    num_features = input_no[-1] + 1
    (root_hist,) = build_histograms([], [0])
    splits, totals, level = (
        [],
        [root_hist[:, : layout.sizes[0]].sum(axis=1)],
        {0: root_hist},
    )
    for depth in range(1, rules.depth + 1):
        level_splits = []
        for node, histogram in sorted(level.items()):
            is_sampled = rng.permutation(num_features) < math.ceil(
                rules.draw_share * num_features
            )
            if best := _best_split(
                histogram, totals[node], layout, is_sampled[input_no]
            ):
                global_bin, right_sums = best
                splits.append(layout.split_at(node, global_bin))
                totals += [totals[node] - right_sums, right_sums]
                smaller, larger = sorted(
                    (len(totals) - 2, len(totals) - 1),
                    key=lambda child: totals[child][0],
                )
                level_splits.append((histogram, smaller, larger))
        if depth == rules.depth or not level_splits:
            break
        level = {}
        smaller_hists = build_histograms(
            splits, [smaller for _, smaller, _ in level_splits]
        )
        for (parent_hist, smaller, larger), histogram in zip(
            level_splits, smaller_hists
        ):
            level |= {smaller: histogram, larger: parent_hist - histogram}
    counts, residuals = np.transpose(totals)
    return splits, residuals / np.maximum(counts, 1)
