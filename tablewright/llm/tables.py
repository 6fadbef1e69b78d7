"""Text table schemas, and helpers to read the tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return os.path.join(folder, name)
