"""Tests for the number of table scans needed to compare candidate models."""

from loyalens.ml import training
from loyalens.ml.selection import compare_candidates
from loyalens.ml.training import Hyperparameters
from tests.test_boosting import parametrize_tasks, customers


@parametrize_tasks
def test_table_is_scanned_twice_for_holdout_split_and_once_for_all_candidates(
    spark, monkeypatch, task
):
    monkeypatch.setattr(training, "MLLIB_MAX_BOOSTING_ROWS", 0)
    df = customers(spark, 2000).coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    comparison = compare_candidates(
        df.mapInArrow(count_rows, df.schema),
        task,
        Hyperparameters(trees=2, forest_rows=150),
    )
    assert (comparison.train_rows, comparison.test_rows, len(comparison.models)) == (
        1500,
        500,
        3,
    )
    assert rows_read.value <= 3 * 2000
