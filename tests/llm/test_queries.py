"""Tests for the corpus queries and pipeline against the shared tables."""

import re
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from loyalens.llm import queries, queries_sql
from loyalens.llm.corpus import read_corpus_table, read_tokenizer_file
from loyalens.llm.token_files import read_token_files
from loyalens.runtime import session_settings
from tests.llm.texts import collect_sorted_by_id, generate_text, replace_random_words
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    collect_tuples,
)

DOCUMENT_TABLE_SCHEMA = (
    "doc_id long, text string, lang string, source string, score long"
)


@pytest.fixture(scope="module")
def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def hash_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "analysis, sql",
    [
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="nearest_vectors"
        ),
        pytest.param(queries.source_mix, queries_sql.SOURCE_MIX, id="source_mix"),
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
    ],
)
def test_analysis_matches_reference_sql(spark, data_dir, analysis, sql):
    assert_matches_sql(analysis(spark, data_dir), data_dir, sql)


def test_token_counts_match_reference_tokenizer(spark, data_dir, documents):
    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.COUNTING_TOKENIZER)
    )
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(tokenizer.encode(doc["text"])))
        for doc in documents
    ]
    actual = queries.token_counts(spark, data_dir).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_rows_equal(actual, [(*row, row[2] > 4096) for row in counts])


def test_token_ids_match_reference_tokenizer(spark, data_dir, documents):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.OUTPUT_TOKENIZER))
    ids_per_doc = [
        [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in documents
    ]
    expected = [
        (
            doc["doc_id"],
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc, token_ids, start in zip(
            documents, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    assert_rows_equal(queries.token_ids(spark, data_dir), expected)


def test_identifies_language_of_held_out_documents(spark, data_dir, documents):
    predictions = collect_sorted_by_id(queries.languages(spark, data_dir))
    assert [row["held_out"] for row in predictions] == [
        hash_fold(doc["doc_id"], 5) == 0 for doc in documents
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(predictions, documents)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_quality_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.quality_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (hash_fold(doc_id, 4) == 2)
        for doc_id, row in predictions.items()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if predictions[row["doc_id"]]["held_out"]]
    assert sum(
        predictions[row["doc_id"]]["predicted"] == row["quality"] for row in labels
    ) >= 0.93 * len(labels)
    assert sum(
        (predictions[row["doc_id"]]["score"] - row["quality"]) ** 2 for row in labels
    ) <= 0.05 * len(labels)


def test_benchmark_leaks_match_substring_search(spark, data_dir, documents):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    expected = [
        (d["doc_id"], i["item_id"])
        for d in documents
        for i in items
        if i["text"].lower() in d["text"].lower()
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )


def test_finds_license_phrases_at_correct_word_offsets(spark, data_dir, documents):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    for row, doc in zip(
        collect_sorted_by_id(queries.license_labels(spark, data_dir)),
        documents,
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = [
            (start, " ".join(words[start : start + length]))
            for start in range(len(words))
            for length in (3, 4)
        ]
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))


def write_tables(folder, documents, items):
    pq.write_table(
        arrow_table(DOCUMENT_TABLE_SCHEMA, documents), f"{folder}/documents.parquet"
    )
    pq.write_table(
        arrow_table("item_id long, text string", items), f"{folder}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, folder):
    item = generate_text(99, 25)
    # The first source's only document is upsampled to the cap, so the other source is downsampled.
    clean_rows = [
        (n, generate_text(n, 200), "aa", "rare" if n == 0 else "web", n)
        for n in range(12)
    ]
    rejected_rows = [
        *(
            (20, None, None, None, None),
            (21, "", "aa", "web", 0),
            (22, "1 2 3", "aa", "web", 0),
        ),
        *(
            clean_rows[0],
            (23, clean_rows[0][1], None, "rare", 0),
            (24, replace_random_words(clean_rows[0][1], 0, 1), "aa", "rare", 0),
        ),
        (25, f"{generate_text(25, 100)} {item.upper()}", "aa", "rare", 0),
    ]
    write_tables(folder, clean_rows + rejected_rows, [(1, item)])
    with session_settings(spark, {corpus_pipeline.OUTPUT_FOLDER_KEY: f"{folder}/out"}):
        index = sorted(
            collect_tuples(
                corpus_pipeline.run(spark, folder).select("start", "doc_id", "n_tokens")
            )
        )
    assert_rows_equal(
        read_token_files(spark, f"{folder}/out").selectExpr(
            "start", "doc_id", "size(ids)"
        ),
        index,
    )
    starts, doc_ids, token_counts = map(list, zip(*index))
    assert (
        Counter(doc_ids)[0] == 3 and 7 <= len(set(doc_ids)) < 12 and max(doc_ids) < 12
    )
    assert doc_ids == sorted(doc_ids) and starts == list(
        accumulate(token_counts[:-1], initial=0)
    )


@pytest.mark.parametrize(
    "stage, staying",
    [
        (corpus_pipeline.filter_languages, [0, 1, 2, 3, 4, 7]),
        (corpus_pipeline.remove_near_duplicates, [0, 3, 4, 5, 6, 7]),
        (corpus_pipeline.remove_benchmark_leaks, [0, 1, 2, 3, 4, 5, 6]),
        (corpus_pipeline.mix, range(8)),
    ],
)
def test_stage_preserves_edge_case_rows_and_colliding_columns(
    spark, folder, stage, staying
):
    item = generate_text(99, 25)
    texts = [
        *[(1, generate_text(1, 50))] * 2,
        (2, generate_text(1, 50)),
        (3, generate_text(3, 100_000)),
        (None, generate_text(4, 50)),
    ]
    texts += [(5, None), (6, ""), (7, item)]
    rows = [
        (doc_id, text, None if doc_id == 2 else "aa", None, doc_id)
        for doc_id, text in texts
    ]
    write_tables(folder, rows, [(1, item), (None, None)])
    colliding_columns = [
        "row",
        "key",
        "count",
        "salt",
        "Lang_Pred",
        "text_hash",
        "kept",
        "rate",
        "row.text",
    ]
    docs = read_corpus_table(spark, folder).withColumns(
        {name: F.lit(name) for name in colliding_columns}
    )
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, [(*rows[index], *colliding_columns) for index in staying])


def test_pipeline_handles_empty_tables(spark, folder):
    write_tables(folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_writes_token_files_and_does_not_overwrite_existing_output(
    spark, folder, capsys
):
    write_tables(
        folder, [(n, generate_text(n, 50), "aa", "web", n) for n in range(3)], []
    )
    arguments = ["--input", folder, "--output", f"{folder}/out"]
    corpus_pipeline.main(arguments)
    assert "of 3 documents" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(arguments)
    assert read_token_files(spark, f"{folder}/out").count() == 3
