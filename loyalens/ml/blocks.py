"""Repeated aggregation over a numeric table, for iterative training algorithms.

Rows are packed once into cached matrix blocks. Each pass applies a NumPy function to the blocks on the
executors and sums the results, so only one fixed-size array per task is transferred.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from loyalens.runtime import cached, compute_task_count

# Approximate number of partial results merged by each reducer in a tree aggregation.
FAN_IN = 32
MIN_CELLS_PER_TASK = 100_000
MAX_CELLS_PER_TASK = 16_000_000

Statistic = Callable[[np.ndarray], np.ndarray]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _aggregate_blocks(
    blocks_df: DataFrame, statistic: Statistic, merge: Merge
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch[0]:
                block_result = np.ravel(statistic(np.frombuffer(block.as_buffer())))
                total = block_result if total is None else merge(total, block_result)
        if total is not None:
            yield pa.record_batch({"block": [np.asarray(total, float).tobytes()]})

    return blocks_df.mapInArrow(aggregate_partition, blocks_df.schema)


@contextmanager
def summing(
    rows: DataFrame, size: int, values: Column, width: int
) -> Iterator[Callable[..., np.ndarray]]:
    """Yield a function that sums a per-block statistic over all ``size`` rows and returns a flat array.

    ``values`` is an array of ``width`` doubles. The function's optional second argument replaces addition with
    a custom merge of two flat results. Both callbacks may use NumPy but not this package, which may not be
    installed on executors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [batch[0].flatten().to_numpy().tobytes()]})

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = compute_task_count(
        size * width, MIN_CELLS_PER_TASK, MAX_CELLS_PER_TASK, num_cores
    )
    packed_df = (
        rows.repartition(num_partitions)
        .select(values.alias("values"))
        .mapInArrow(pack, "block binary")
    )
    with cached(packed_df) as blocks_df:

        def aggregate(statistic: Statistic, merge: Merge = np.add) -> np.ndarray:
            partials_df, num_partials = (
                _aggregate_blocks(
                    blocks_df, lambda block: statistic(block.reshape(-1, width)), merge
                ),
                num_partitions,
            )
            while num_partials > FAN_IN:
                num_partials = math.ceil(num_partials / FAN_IN)
                partials_df = _aggregate_blocks(
                    partials_df.repartition(num_partials), np.asarray, merge
                )
            return reduce(
                merge, (np.frombuffer(row.block) for row in partials_df.collect())
            )

        yield aggregate
