import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalens.llm.corpus import read_tokenizer_file
from loyalens.llm.token_files import (
    FileLayout,
    WordEncoder,
    ids_checksum,
    read_token_files,
    write_token_files,
)
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import create_df, physical_plan, collect_tuples

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_buffer(read_tokenizer_file(name))
    for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
}
SMALL_CACHE_ENCODER = WordEncoder(read_tokenizer_file(WORD_TOKENIZER))
SMALL_CACHE_ENCODER.MAX_REMEMBERED_BYTES = 2_000


def reference_token_ids(tokenizer_name, text):
    return (
        REFERENCE_TOKENIZERS[tokenizer_name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.text(" \t\n\x1c\x85 ́'sΣİe1.")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_word_level_encoding_matches_full_text_encoding(texts):
    ids, offsets = SMALL_CACHE_ENCODER.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(WORD_TOKENIZER, text) for text in texts]


@pytest.mark.parametrize(
    "last, shares_texts", [("end", True), ("a\x01", False), ("\x01", False)]
)
def test_uncached_words_are_concatenated_unless_one_contains_the_delimiter(
    last, shares_texts
):
    # The words containing a control character are synthetic test data.
    text = " ".join([*(f"Word{n}," for n in range(639)), last])
    encoder = WordEncoder(read_tokenizer_file(WORD_TOKENIZER))
    encoder._library = tokenizer_spy = Mock(wraps=encoder._library)
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        WORD_TOKENIZER, text
    )
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        == 20
    ) == shares_texts


@pytest.mark.parametrize(
    "name, encoding, stored_as",
    [
        (WORD_TOKENIZER, "dictionary", "RLE_DICTIONARY"),
        (BYTE_TOKENIZER, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_token_ids_round_trip_in_order_with_configured_file_layout(
    spark, folder, name, encoding, stored_as
):
    texts = [
        *(generate_text(n, 150) for n in range(400)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
    ]
    rows = [
        *((n - 5, text, "web") for n, text in enumerate(texts)),
        *[(900, "copy", None)] * 2,
        (None, "last", "web"),
    ]
    docs = create_df(spark, f"{DOCUMENT_SCHEMA}, source string", rows[::-1]).selectExpr(
        "*", "0 AS ids", "0 AS shard"
    )
    layout = FileLayout(
        encoding, shard_text_bytes=300_000, row_group_bytes=16_000, page_bytes=4_000
    )
    write_token_files(
        docs,
        folder,
        read_tokenizer_file(name),
        2,
        name == WORD_TOKENIZER,
        ["source"],
        layout,
    )

    ids_per_doc = [[*reference_token_ids(name, text), 2] for _, text, _ in rows]
    expected = [
        (
            doc_id,
            source,
            start,
            len(token_ids),
            token_ids,
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _, source), token_ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    tokens_df = read_token_files(spark, folder)
    columns = [
        "doc_id",
        "source",
        "start",
        "n_tokens",
        "ids",
        ids_checksum(F.col("ids")),
    ]
    assert collect_tuples(tokens_df.orderBy("start").select(columns)) == expected

    files = sorted(Path(folder, "tokens").glob("*.parquet"))
    assert [n for path in files for n in pq.read_table(path)["doc_id"].to_pylist()] == [
        row[0] for row in rows
    ]
    footer = pq.read_metadata(files[0])
    chunk = footer.row_group(0).column(footer.num_columns - 1)
    assert len(files) > 2 and footer.num_row_groups > 1
    assert (
        stored_as in chunk.encodings
        and chunk.has_offset_index
        and footer.row_group(0).column(0).has_column_index
    )

    plan = physical_plan(tokens_df.filter("doc_id = 7").select("start", "n_tokens"))
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


def test_duplicate_rows_with_hot_key_are_split_across_shards(spark, folder):
    text = generate_text(0, 20)
    duplicates_df = spark.range(0, 4_000, numPartitions=16).select(
        F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )
    layout = FileLayout(shard_text_bytes=500 * len(text))
    write_token_files(
        duplicates_df,
        folder,
        read_tokenizer_file(WORD_TOKENIZER),
        2,
        by_word=True,
        layout=layout,
    )
    assert max(pq.read_table(f"{folder}/shards")["n_docs"].to_pylist()) <= 1_000
    tokens_per_doc = len(reference_token_ids(WORD_TOKENIZER, text)) + 1
    assert sorted(collect_tuples(read_token_files(spark, folder).select("start"))) == [
        (n * tokens_per_doc,) for n in range(4_000)
    ]


def test_empty_corpus(spark, folder):
    write_token_files(corpus(spark, []), folder, read_tokenizer_file(WORD_TOKENIZER), 2)
    assert read_token_files(spark, folder).collect() == []


def test_rejects_invalid_arguments_before_writing(spark, folder):
    with pytest.raises(ValueError, match="by word"):
        write_token_files(
            corpus(spark, ["a"]),
            folder,
            read_tokenizer_file(BYTE_TOKENIZER),
            2,
            by_word=True,
        )
    with pytest.raises(ValueError, match="Metadata"):
        write_token_files(
            corpus(spark, ["a"]),
            folder,
            read_tokenizer_file(BYTE_TOKENIZER),
            2,
            metadata=["start"],
        )
    assert not list(Path(folder).iterdir())
