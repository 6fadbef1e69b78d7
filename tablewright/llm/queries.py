"""Queries that apply each text operator to a full input table, replacing long texts with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.chat import format_conversations
from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.exact_dedup import find_exact_duplicate_groups
from tablewright.llm.language_id import identify_languages, train_languages
from tablewright.llm.lm_scoring import cross_entropy_difference
from tablewright.llm.mixing import mix_sources, round_robin_weights
from tablewright.llm.near_dedup import find_near_duplicate_groups
from tablewright.llm.packing import pack_documents
from tablewright.llm.periodic_runs import collapse_periodic_runs
from tablewright.llm.runtime import stage, stage_result
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.llm.suffix_dedup import remove_repeated_bytes
from tablewright.llm.tables import read_table, tokenizer_file
from tablewright.llm.token_alignment import (
    align_tokens,
    link_statistics,
    format_alignment_groups,
)
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.operators.lookups import broadcast_if_few_keys
from tablewright.sources.scratch import scratch_path

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PACKED_END_ID = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_RUN_FIELDS = ("start", "length", "period")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word passages and summarize each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, excluding any that are a prefix of a longer one.

    Conversations over 4,096 turns are split across rows to bound row size and task memory.
    """
    return format_conversations(
        read_table(spark, folder, "conversations"), turns_per_row=4096
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and non-toxic."""
    target_ids = (
        read_table(spark, folder, "labels")
        .filter((F.col("quality") == 1) & (F.col("toxic") == 0))
        .select("doc_id", F.lit(True).alias("wanted"))
        .distinct()
    )
    docs = read_table(spark, folder, "documents").join(
        broadcast_if_few_keys(target_ids), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("wanted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    return write_and_summarize_tokens(
        read_table(spark, folder, "documents"), scratch_path(spark, "tokens")
    )


def write_and_summarize_tokens(
    docs: DataFrame, output_path: str, seed: int | None = None
) -> DataFrame:
    """Write the documents' token files to ``output_path`` and summarize their contents."""
    write_token_files(docs, output_path, tokenizer_file(TOKENIZER), END_ID, seed=seed)
    tokens = read_token_files(docs.sparkSession, output_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize each document's remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the last in each group as kept."""
    return find_exact_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, train_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 80% four-word shingle similarity and flag each group's first as kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix the size of the corpus."""
    mix = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs, longest run (earliest on ties) and collapsed text."""
    runs = F.col("runs")
    longest_position = F.array_position(
        runs["length"], F.array_max(runs["length"])
    ).cast("int")
    lines = F.transform(
        runs,
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    report = collapse_periodic_runs(docs).withColumn(
        "longest", F.get(runs, longest_position - 1)
    )
    return stage(
        report.select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            *(f"longest.{name}" for name in _RUN_FIELDS),
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' output per document and report alignment link frequency statistics."""

    def build_report() -> DataFrame:
        docs = read_table(spark, folder, "documents")
        aligned = align_tokens(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS))
        digest = F.when(F.octet_length("groups") > 0, F.sha2("groups", 256)).otherwise(
            ""
        )
        digests = format_alignment_groups(aligned).select(
            "row", digest.alias("groups_sha256")
        )
        return link_statistics(aligned).join(digests, "row").drop("row")

    return stage_result(spark, build_report)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(TOKENIZER), PACKED_END_ID, capacity=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
