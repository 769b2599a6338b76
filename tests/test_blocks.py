import pytest
from pyspark.sql import functions as F

from loyalens.ml import blocks


@pytest.mark.parametrize(
    ("size", "cells_per_task"),
    [(150_000, 25_000), (5, 1)],
    ids=["full", "partly empty"],
)
def test_multilevel_reduction_sums_all_partitions(
    spark, monkeypatch, size, cells_per_task
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "MAX_CELLS_PER_TASK", cells_per_task)
    with blocks.summing(
        spark.range(size), size, F.expr("array(double(id), 1D)"), 2
    ) as sum_blocks:
        assert sum_blocks(lambda block: block.sum(axis=0)).tolist() == [
            sum(range(size)),
            size,
        ]
        # Simulate executor loss: the cached blocks must be recomputed.
        spark.catalog.clearCache()
        assert sum_blocks(lambda block: block.sum(axis=0)).tolist() == [
            sum(range(size)),
            size,
        ]
