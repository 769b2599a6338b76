"""Predefined corpus queries. Each applies one operator to full tables in a data directory and returns a summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.llm.corpus import (
    in_fold,
    repartition_if_small,
    read_corpus_table,
    read_tokenizer_file,
    text_or_empty,
)
from loyalens.llm.decontamination import find_contamination
from loyalens.llm.language_id import identify_language, train_language_model
from loyalens.llm.license_templates import BASE_PHRASES
from loyalens.llm.licenses import distinct_labels, scan_licenses
from loyalens.llm.mixing import (
    sampling_key,
    plan_mix,
    resample_documents,
    cyclic_weights,
    join_mix_plan,
    word_count,
)
from loyalens.llm.near_duplicates import NearDuplicateRule, find_near_duplicate_groups
from loyalens.llm.quality import score_quality, train_quality_model
from loyalens.llm.repeats import remove_repeated_spans
from loyalens.llm.search import quantise, top_k_inner_products
from loyalens.llm.token_counts import with_token_counts
from loyalens.llm.token_files import ids_checksum, read_token_files, write_token_files
from loyalens.runtime import materialize, new_workspace_path

CONTEXT_TOKENS = 4096
GOOD_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
OUTPUT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how much of it fits."""
    with_counts = with_token_counts(
        read_corpus_table(spark, data_dir),
        read_tokenizer_file(COUNTING_TOKENIZER),
        CONTEXT_TOKENS,
    )
    return with_counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth of the corpus held out from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether the document is kept."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), NearDuplicateRule(threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, with one quarter of the labels held out from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs with their passage count and minimum edit distance."""
    leaks = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.groupBy("doc_id", "item_id").agg(
        F.count_distinct("item_start").alias("n_passages"),
        F.min("edits").alias("edits"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product after quantisation, for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = materialize(
        embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of its base license phrases."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir))
    # Resample rows that hold the precomputed size instead of the text, so words are counted only once.
    metadata_cols = {
        "row_number": F.monotonically_increasing_id(),
        "size": word_count(),
        "key": sampling_key(),
    }
    sizes = materialize(
        docs.withColumns(metadata_cols).select("doc_id", "source", *metadata_cols)
    )
    plan = plan_mix(sizes, cyclic_weights(SOURCE_WEIGHTS), size=F.col("size"))
    sampled_sizes = (
        resample_documents(sizes, plan, key=F.col("key"))
        .groupBy("row_number")
        .agg(F.sum("size").alias("taken"))
    )
    joined = join_mix_plan(sizes, plan, "plan").join(
        sampled_sizes.hint("merge"), "row_number", "left"
    )
    return joined.select(
        "doc_id", "size", "plan.source_size", "plan.target", "taken"
    ).fillna({"taken": 0})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return each document's removed word count and a hash of its remaining text."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return a summary of each document."""
    return export_tokens(
        read_corpus_table(spark, data_dir), new_workspace_path(spark, "token-files")
    )


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files to a new directory and return each document's stored offset, token count and checksum."""
    write_token_files(
        docs,
        output_dir,
        read_tokenizer_file(OUTPUT_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    stored = read_token_files(docs.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", ids_checksum(F.col("ids")).alias("ids_crc32")
    )
