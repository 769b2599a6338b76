"""Utilities for reading a corpus and applying Arrow kernels to its text column."""

import os
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loyalens.llm.arrays import SLICE_BYTES, release_memory, iter_slices
from loyalens.runtime import spread

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Arrow buffers grow by doubling and batches slightly overshoot this limit, so keep it well below a power of two.
_BATCH_BYTES = 6 << 20
_MIN_FILE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition the corpus across cores if its files are too small for Spark to split."""
    return spread(docs, _MIN_FILE_BYTES_PER_CORE)


def prepare_for_arrow(docs: DataFrame) -> DataFrame:
    """Prepare documents for Python workers: set ``BATCH_BYTES_KEY`` if unset and apply ``repartition_if_small``.

    Executors hold several off-heap copies of each task's batch, which takes hundreds of megabytes per core at
    Spark's default batch size. The setting is not restored because the result is evaluated lazily.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_KEY, None) is None:
        conf.set(BATCH_BYTES_KEY, _BATCH_BYTES)
    return repartition_if_small(docs)


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first (nulls last). All null-ID rows are kept.

    Checks for duplicate IDs first to avoid shuffling the text when there are none.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    min_row = F.min_by(row, F.struct(F.isnull("text"), "text", F.to_json(row)))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(min_row.alias("row"))
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments must be bounded in size. The object may hold caches, but no mutable state that affects results.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to Arrow arrays of complete texts and add its results as the columns in ``output_ddl``."""
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def text_results(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for rows in iter_slices(texts, slice_bytes):
            results = [
                pa.array(values, field.type)
                for values, field in zip(kernel(texts[rows]), fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(results, fields=fields))
        release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for filters on its output.
    kernel_udf = F.arrow_udf(text_results, schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = prepare_for_arrow(docs).withColumn(
        result_col, kernel_udf(text_or_empty())
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)
