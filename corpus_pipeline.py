"""Corpus pipeline: language ID, deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return ``documents`` rows and preserve extra columns, regardless of name.
Every stage processes text without truncation and supports empty input. To run the full pipeline:

    spark-submit corpus_pipeline.py INPUTS TOKEN_FOLDER
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.language_id import filter_accepted_documents, train_languages
from tablewright.llm.mixing import resample_documents
from tablewright.llm.near_dedup import find_near_duplicate_groups
from tablewright.llm.queries import SOURCE_WEIGHTS, write_and_summarize_tokens
from tablewright.llm.tables import read_table
from tablewright.operators.lookups import broadcast_if_few_keys
from tablewright.session import build_session
from tablewright.sources.scratch import IterationCheckpointer, scratch_path

# Optional Spark config keys. By default, token files are written to a scratch directory in doc_id
# order, and the language ID models are trained on the documents' own labels.
TOKEN_FOLDER_KEY = "spark.tablewright.tokenFolder"
SHUFFLE_SEED_KEY = "spark.tablewright.shuffleSeed"
LANGUAGE_EXAMPLES_KEY = "spark.tablewright.languageExamples"


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_few_keys(excluded_docs.select("doc_id"))
    return docs.join(excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "anti")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have a null ID, contain no letters, or match no labelled language.

    Duplicate rows are kept or dropped together, and ties go to the language that sorts first. With
    no labelled text, logs a warning and keeps every document with an ID and at least one letter.
    """
    examples_path = spark.conf.get(LANGUAGE_EXAMPLES_KEY, None)
    if languages := train_languages(
        spark.read.parquet(examples_path) if examples_path else docs
    ):
        return filter_accepted_documents(docs, languages)
    logging.getLogger(__name__).warning(
        "No language is labelled. Set %s.", LANGUAGE_EXAMPLES_KEY
    )
    return docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate group.

    Rows that share an ID are kept or dropped together. Rows with a null ID, null text or no words
    are kept.
    """
    groups = find_near_duplicate_groups(docs)
    return _exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Rows with a null text or ID are kept. Rows that share an ID are kept or dropped together.
    """
    report = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, report.filter("contaminated"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero to three copies of each.

    A null source is treated as its own source, and null text counts as zero words. Duplicate rows
    get the same number of copies, and rows with a null ID are dropped.
    """
    return resample_documents(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write rows with a non-null ID to token files and return a summary read back from the files.

    Null or empty text yields only the end token. Duplicates are kept; a shuffle seed scatters them.
    """
    output_dir = spark.conf.get(TOKEN_FOLDER_KEY, None)
    seed = spark.conf.get(SHUFFLE_SEED_KEY, None)
    return write_and_summarize_tokens(
        docs, output_dir or scratch_path(spark, "tokens"), seed and int(seed)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_by_source),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet.

    Every stage supports empty input and preserves the columns it does not use.
    """
    checkpointer = IterationCheckpointer()
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(
        description="Turn documents into token files for training."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the token files")
    parser.add_argument(
        "--seed", help="write the documents in a random order with this seed"
    )
    parser.add_argument(
        "--languages", help="a Parquet table of text and lang to learn from"
    )
    args = parser.parse_args()
    settings = {
        TOKEN_FOLDER_KEY: args.target,
        SHUFFLE_SEED_KEY: args.seed,
        LANGUAGE_EXAMPLES_KEY: args.languages,
    }
    spark = build_session(
        settings={name: value for name, value in settings.items() if value}
    )
    summary = run(spark, args.inputs)
    summary.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
