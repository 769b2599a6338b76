import pytest
from pyspark.sql import functions as F

from loyalens.llm.corpus import BATCH_BYTES_KEY, apply_text_kernel
from loyalens.runtime import session_settings

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_setting, expected", [(None, 6 << 20), (1 << 20, 1 << 20)])
def test_text_kernel_uses_default_batch_size_unless_configured(
    spark, own_setting, expected
):
    num_rows = 100 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(num_rows).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    with session_settings(spark, {BATCH_BYTES_KEY: expected}):
        if own_setting is None:
            spark.conf.unset(BATCH_BYTES_KEY)
        batch_sizes_df = apply_text_kernel(
            docs_df,
            lambda texts: [[len(texts)] * len(texts)],
            "batch_rows long",
            1 << 30,
        )
        output_count, max_batch_rows = batch_sizes_df.agg(
            F.count("*"), F.max("batch_rows")
        ).first()
    assert output_count == num_rows and max_batch_rows * TEXT_BYTES == pytest.approx(
        expected, abs=TEXT_BYTES
    )
