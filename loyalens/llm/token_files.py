"""Parquet storage for a tokenised corpus, laid out for selective reads.

``tokens/`` has one sorted file per ``doc_id`` range, with each document's token ids in one list. Small row groups and
pages, together with Parquet page indexes, let a filter on ``doc_id`` skip nearly all of a file, and reading only
sizes or offsets never scans the ids. ``shards/`` stores each file's start offset in the global token stream.
"""

import math
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from loyalens.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from loyalens.llm.corpus import (
    WorkerSingleton,
    temp_column_name,
    count_text_bytes,
    text_or_empty,
)
from loyalens.llm.shuffles import broadcast_if_small
from loyalens.runtime import session_settings

_TOKEN_SCHEMA = "shard_offset long, n_tokens long, ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "shard",
    "shard_start",
    "shard_offset",
    "start",
    "n_tokens",
    "ids",
}
_SLICE_BYTES = 4 << 20
_MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings: token id encoding, approximate text size per file, and row group and page sizes."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1_000

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Format v2 delta-encodes integer columns that have no dictionary."""
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 128,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: bytes,
    end_id: int,
    by_word: bool = False,
    metadata: Sequence[str] = (),
    layout: FileLayout = FileLayout(),
) -> None:
    """Encode each text in full, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. With ``by_word``, each distinct word is encoded once,
    which is several times faster but requires a tokenizer that discards whitespace and encodes words independently.
    The ``metadata`` columns are stored alongside the ids, and all other columns are ignored.

    A null or empty text encodes to just ``end_id``. Duplicate rows are all written. Rows with the same id are ordered
    by a hash of their text, and null ids sort last. Identical rows from different input partitions may go to
    different files, so heavy duplication does not skew file sizes. An empty corpus produces files with no rows.
    """
    if _RESERVED_COLUMNS & {name.lower() for name in metadata}:
        raise ValueError(
            f"Metadata columns cannot be named {sorted(_RESERVED_COLUMNS)}."
        )
    if by_word:
        WordEncoder(tokenizer).check_tokenizer()
    spark = docs.sparkSession
    encoder = WorkerSingleton(spark, WordEncoder if by_word else TextEncoder, tokenizer)
    total_bytes = count_text_bytes(docs)
    min_shards = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES
    )
    num_shards = max(math.ceil(total_bytes / layout.shard_text_bytes), min_shards, 1)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    source_partition_col = temp_column_name()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *metadata,
        text_or_empty(),
        F.spark_partition_id().alias(source_partition_col),
    )
    sorted_docs = (
        texts.repartitionByRange(num_shards, *sort_keys, source_partition_col)
        .drop(source_partition_col)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs = sorted_docs.withColumn("shard", F.spark_partition_id())
    schema = StructType(
        sorted_docs.drop("text").schema.fields
        + StructType.fromDDL(_TOKEN_SCHEMA).fields
    )
    encoded = sorted_docs.mapInArrow(
        partial(_encode_shard, encoder=encoder, end_id=end_id), schema
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES}
    ):
        encoded.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    # The shard index is written last, so it also serves as a completion marker. The window has only one row per file.
    shard_stats = (
        spark.read.schema(schema)
        .parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, any metadata, ``n_tokens``, ``ids``, and ``start``, the document's global token offset.

    Filters and projections on the result are pushed down to the files.
    """
    shard_starts = spark.read.parquet(f"{folder}/shards").select("shard", "shard_start")
    tokens_df = spark.read.parquet(f"{folder}/tokens").join(
        broadcast_if_small(shard_starts), "shard"
    )
    with_start = tokens_df.withColumn(
        "start", F.col("shard_start") + F.col("shard_offset")
    )
    return with_start.drop("shard", "shard_start", "shard_offset")


def ids_checksum(ids: Column) -> Column:
    """Return the unsigned CRC-32 of a list of ids encoded as little-endian 32-bit integers."""

    def compute_checksums(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        offsets = ids.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: WorkerSingleton, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder.get().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        token_cols = {
            "shard_offset": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_list_array(ids, offsets),
        }
        yield pa.record_batch(passthrough_cols | token_cols)
        tokens_written += len(ids)
        pa.default_memory_pool().release_unused()


class TextEncoder:
    """Encodes whole texts with the tokenizer."""

    TEXTS_PER_CALL = 256

    def __init__(self, tokenizer: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(tokenizer)
        self._library.no_truncation()
        self._library.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        ids, sizes = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), self.TEXTS_PER_CALL):
            batch = (
                texts[start : start + self.TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            sizes += map(len, encoded)
        return np.concatenate(ids), sizes_to_offsets(np.array(sizes, np.int64))


class WordEncoder(TextEncoder):
    """Caches token ids per word and calls the tokenizer only for cache misses."""

    MAX_REMEMBERED_BYTES = 48 << 20
    WORDS_PER_TEXT = 32
    # A control character, which is rare in text and a single token in a byte-level vocabulary.
    DIVIDER = "\x01"

    def __init__(self, tokenizer: bytes):
        super().__init__(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._divider_ids, _ = super().encode(pa.array([self.DIVIDER]))

    def check_tokenizer(self) -> None:
        sample = pa.array([" It's one,  two\tand\r\n3 4 ́cafés ... \vnow\f"])
        if not np.array_equal(self.encode(sample)[0], super().encode(sample)[0]):
            raise ValueError(
                "This tokenizer encodes white space or looks across it, so it cannot work by word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        dict_array = words.values.dictionary_encode()
        cache_indices = self._places(dict_array.dictionary)
        sizes = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        encoded = to_list_array(
            self._ids[concat_ranges(self._offsets[cache_indices], sizes)],
            sizes_to_offsets(sizes),
        ).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        while (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self.MAX_REMEMBERED_BYTES
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]

        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + offsets[1:]
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in delimited batches, since the tokenizer's per-text overhead costs as much as encoding a word.

        Falls back to encoding words individually if the delimiter's id does not appear exactly once per word.
        """
        if len(words) and len(self._divider_ids) == 1:
            delimited = pc.binary_join_element_wise(words, self.DIVIDER, " ")
            batch_offsets = np.append(
                np.arange(0, len(words), self.WORDS_PER_TEXT), len(words)
            )
            ids, _ = super().encode(
                pc.binary_join(to_list_array(delimited, batch_offsets), " ")
            )
            ends = np.flatnonzero(ids == self._divider_ids[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        return super().encode(words)
