"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. Stages never
truncate text, and return an empty result for empty input. All but the last pass every column through unchanged.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py --input hdfs:///raw --output hdfs:///v1
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loyalens.llm.corpus import read_corpus_table
from loyalens.llm.decontamination import drop_contaminated
from loyalens.llm.language_id import filter_by_language, train_language_model
from loyalens.llm.mixing import mix_sources, cyclic_weights
from loyalens.llm.near_duplicates import drop_near_duplicates
from loyalens.llm.queries import SOURCE_WEIGHTS, export_tokens
from loyalens.llm.shuffles import materialise
from loyalens.runtime import new_workspace_path, scratch_folder, session_settings
from loyalens.sources.files import list_names

# Spark config key for the token output directory, which must be new or empty. Defaults to the shared workspace.
OUTPUT_FOLDER_KEY = "spark.loyalens.tokens.folder"

log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that clearly match no known language.

    Texts that are null, contain no letters or tie between languages are dropped. Unlabelled rows are excluded from
    training but still classified. If no row is labelled, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster that shares 80% of its five-word shingles.

    Rows with the same id count as one document. Rows with a null id or no words are kept without comparison.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ``benchmark`` text, even partially or with up to 10% of the characters edited.

    Each row is checked independently, regardless of its id. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their ``doc_id``.

    Null is treated as its own source, null text has size 0, and duplicate rows are counted separately.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return their index, with one row per document copy.

    Null or empty text is encoded as just the end-of-document token. Rows with a null id are written last.
    """
    output_folder = spark.conf.get(OUTPUT_FOLDER_KEY, None) or new_workspace_path(
        spark, "token-files"
    )
    log.info("Writing the token files to %s.", output_folder)
    return export_tokens(docs, output_folder)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared workspace for the next stage.

    Raises ``FileExistsError`` before running any stage if the output folder is not empty.
    """
    if (output_folder := spark.conf.get(OUTPUT_FOLDER_KEY, None)) and list_names(
        spark, output_folder
    ):
        raise FileExistsError(
            f"The token files need a new folder, but {output_folder} is not empty."
        )
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as staging_folder:
        for name, stage in upstream_stages:
            docs = materialise(stage(spark, docs, sf_dir), f"{staging_folder}/{name}")
        return materialise(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    with session_settings(spark, {OUTPUT_FOLDER_KEY: args.output}):
        doc_count, token_count = (
            run(spark, args.input)
            .selectExpr("count(*)", "nvl(sum(n_tokens), 0)")
            .first()
        )
    print(f"Wrote {token_count:,} tokens of {doc_count:,} documents to {args.output}.")


if __name__ == "__main__":
    main()
