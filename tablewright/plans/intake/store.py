"""Append-only document store. Documents are never overwritten and inputs are never modified.

Documents are stored as Parquet rows partitioned by ``first_day=.../extension=...``. This avoids
the small files problem, as one file per document would overload a shared file system.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label, all_not_null
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.reshape import union_by_name
from tablewright.plans.intake.names import parse_file_names, target
from tablewright.session import run_concurrently
from tablewright.sources.folders import read_folder, with_contents, write_folder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

DOCUMENT = TableSpec(
    "document",
    """customer string NOT NULL, file_name string NOT NULL, sha256 string NOT NULL,
    content binary NOT NULL, run_no int NOT NULL, first_day string, extension string""",
    key=["first_day", "extension", "customer"],
    partition_by=["first_day", "extension"],
)

REJECTED_FILE = TableSpec(
    "rejected_file",
    "run_no int NOT NULL, file_name string NOT NULL, reason string, target string",
)

RUN_REPORT = TableSpec(
    "run_report",
    "run_no int NOT NULL, status string NOT NULL, files bigint, total_bytes bigint",
    key=["run_no", "status"],
)

# Target number of input bytes per output file within a partition.
BYTES_PER_FILE = 128 << 20

# Maximum customer name length, in UTF-8 bytes, that is safe as a file name on any file system.
MAX_NAME_BYTES = 200


class VerificationError(Exception):
    """Raised when documents read back from the store differ from their input."""


def run_intake(files: DataFrame, root: str, reset: bool = False) -> TableSet:
    """Ingest rows of unique file_name and content, and publish the store at ``root``.

    With ``reset``, the run starts from an empty store. Earlier versions remain readable.
    """
    store = TableSet(files.sparkSession, root)
    if reset:
        store.clear()
    ingest_files(store, files)
    store.publish()
    return store


def ingest_files(
    store: TableSet, files: DataFrame, skip: DataFrame | None = None
) -> None:
    """Store each valid file whose target is unused and record the rest. The caller must publish.

    If files in one run share a target, the name that sorts first is stored. New documents are
    read back and verified against their input before the run counter is incremented. Input is
    deduplicated by name, and any ``file_name`` in ``skip`` is ignored.
    """
    run_no = store.counters.get("run_no", 0) + 1
    with scratch_scope(store.spark):
        classified = materialize(_classify_files(store, files, skip)).withColumn(
            "run_no", F.lit(run_no)
        )
        status = F.col("status")
        reason = F.coalesce("problem", "status")
        rejected = classified.filter(status.isin("invalid", "collision"))
        report = classified.groupBy("run_no", "status").agg(
            F.count("*").alias("files"), F.sum("file_bytes").alias("total_bytes")
        )
        run_concurrently(
            store.spark,
            partial(_add_documents, store, files, classified, run_no),
            partial(store.append, REJECTED_FILE, rejected.withColumn("reason", reason)),
            partial(store.append, RUN_REPORT, report),
        )
    store.counters["run_no"] = run_no


def take_in_listed(store: TableSet, listing: DataFrame, folder: str) -> None:
    """Ingest the files in a folder listing that have not yet been stored or rejected.

    Only these files are read. A file whose size has changed since the listing is still being
    written, so it is deferred to a later listing. The caller must publish.
    """
    processed_names = (
        store.read_or_empty(spec).select("file_name")
        for spec in (DOCUMENT, REJECTED_FILE)
    )
    with scratch_scope(store.spark):
        new_files = apply_lookups(
            materialize(listing),
            Lookup(union_by_name(processed_names), ["file_name"], "anti"),
        )
        files = with_contents(new_files, folder).filter(
            F.length("content") == F.col("size_bytes")
        )
        ingest_files(store, materialize(files))


def compute_digests(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its length and SHA-256 digest, which is all that joins need."""
    return files.withColumns(
        {
            "file_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    ).drop("content")


def _classify_files(
    store: TableSet, files: DataFrame, skip: DataFrame | None
) -> DataFrame:
    """Add each file's status. Per target, prefer the stored document, then the first sorted name."""
    parsed_names = parse_file_names(files.select("file_name"))
    deduplicated = (
        compute_digests(files)
        .groupBy("file_name")
        .agg(F.min(F.struct("sha256", "file_bytes")))
    )
    file_metadata = parse_file_names(
        deduplicated.toDF("file_name", "digest").select("file_name", "digest.*")
    )
    stored_documents = store.read_or_empty(DOCUMENT).select(
        target().alias("target"), F.struct("file_name", "sha256").alias("holder")
    )
    min_name_per_target = parsed_names.groupBy("target").agg(
        F.min("file_name").alias("smallest")
    )
    status = first_matching_label(
        {
            "invalid": F.col("problem").isNotNull(),
            "already_stored": F.col("holder") == F.struct("file_name", "sha256"),
            "stored": F.col("holder").isNull()
            & (F.col("file_name") == F.col("smallest")),
            "collision": F.lit(True),
        }
    )
    lookups = [
        Lookup(min_name_per_target, ["target"]),
        Lookup(stored_documents, ["target"]),
    ]
    if skip is not None:
        lookups.insert(0, Lookup(skip, ["file_name"], "anti"))
    classified = apply_lookups(file_metadata, *lookups, like=parsed_names)
    return classified.withColumn("status", status).drop("holder", "smallest")


def _add_documents(
    store: TableSet, files: DataFrame, judged: DataFrame, run_no: int
) -> None:
    """Append and verify accepted files, filtering in the write task to shuffle content only once."""
    partition_columns = DOCUMENT.partition_by
    is_accepted = F.col("status") == "stored"
    accepted_files = judged.filter(is_accepted).select("file_name", "sha256")
    # Valid names allow 36,525 start dates and three extensions, which bounds the broadcast size.
    bucket_counts = (
        judged.filter(all_not_null(*partition_columns))
        .groupBy(*partition_columns)
        .agg(F.sum("file_bytes").alias("bytes"), F.bool_or(is_accepted).alias("grows"))
        .filter("grows")
        .select(
            *partition_columns,
            (F.floor(F.col("bytes") / BYTES_PER_FILE) + 1).alias("shares"),
        )
    )
    contents = files.select(
        "file_name", F.sha2("content", 256).alias("sha256"), "content"
    )
    is_accept_marker = F.col("content").isNull()
    file_window = Window.partitionBy(
        *partition_columns, "share", "file_name", "sha256"
    ).orderBy(~is_accept_marker)
    documents = (
        parse_file_names(union_by_name([contents, accepted_files]))
        .join(F.broadcast(bucket_counts), partition_columns)
        .withColumn("share", F.pmod(F.xxhash64("file_name"), F.col("shares")))
        .repartition(
            int(store.spark.conf.get("spark.sql.shuffle.partitions")),
            *partition_columns,
            "share",
        )
        .withColumn("wins", F.lag(is_accept_marker).over(file_window))
        .filter("wins")
        .withColumn("run_no", F.lit(run_no))
    )
    written_digests = compute_digests(store.append(DOCUMENT, documents))
    mismatches = accepted_files.join(
        written_digests, ["file_name", "sha256"], "anti"
    ).take(5)
    if mismatches:
        raise VerificationError(
            f"Not stored intact: {[row.file_name for row in mismatches]}"
        )


def read_stored_documents(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return each document's file name fields and the length and SHA-256 of its stored content."""
    return (
        compute_digests(store[DOCUMENT.name].drop("sha256"))
        .withColumn("target", target())
        .withColumnsRenamed({"file_bytes": "stored_bytes", "sha256": "stored_sha256"})
    )


def get_file_outcomes(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored document or rejection, with its run number and file name fields."""
    rejected = store[REJECTED_FILE.name].selectExpr(
        "run_no", "file_name", "reason AS status"
    )
    stored_documents = read_stored_documents(store).withColumn(
        "status", F.lit("stored")
    )
    return union_by_name([parse_file_names(rejected).drop("problem"), stored_documents])


def verify_files(store: Mapping[str, DataFrame], files: DataFrame) -> DataFrame:
    """Compare each valid file's listed size and content with the document at its target."""
    valid_files = compute_digests(
        parse_file_names(files).filter(F.col("problem").isNull())
    )
    stored_documents = read_stored_documents(store).select(
        "target", "stored_bytes", "stored_sha256"
    )
    return apply_lookups(valid_files, Lookup(stored_documents, ["target"])).select(
        "file_name",
        "target",
        "stored_bytes",
        F.col("stored_bytes").eqNullSafe(F.col("size_bytes")).alias("same_size"),
        F.col("stored_sha256").eqNullSafe(F.col("sha256")).alias("same_content"),
    )


def check_removable_files(store: TableSet, files: DataFrame) -> DataFrame:
    """Return each file's ``status`` in the store and whether it is ``removable`` without data loss.

    Ingestion never deletes input files, and streaming skips names it has already seen, so this
    tells the folder's owner what is safe to delete. A file is removable if its target has the same
    content: it is "stored", or a "duplicate" under another name. It is not removable if it is
    "invalid", "waiting" for a run, "changed" since ingestion, or in "collision" with another file.

    Only the store partitions relevant to these files are read, and their digests are recomputed.
    """
    file_metadata = materialize(
        compute_digests(parse_file_names(files.select("file_name", "content")))
    )
    # Valid names allow 36,525 start dates, which bounds the rows collected to the driver.
    first_days = (
        file_metadata.filter(all_not_null("target"))
        .select("first_day")
        .distinct()
        .collect()
    )
    pruned_documents = store.read_or_empty(DOCUMENT).filter(
        F.col("first_day").isin([day for (day,) in first_days])
    )
    stored_documents = read_stored_documents({DOCUMENT.name: pruned_documents}).select(
        "target", F.col("file_name").alias("stored_file"), "stored_sha256"
    )
    same_name = F.col("stored_file") == F.col("file_name")
    same_content = (F.col("stored_sha256") == F.col("sha256")).eqNullSafe(True)
    status = first_matching_label(
        {
            "invalid": F.col("problem").isNotNull(),
            "waiting": F.col("stored_file").isNull(),
            "stored": same_name & same_content,
            "duplicate": same_content,
            "changed": same_name,
            "collision": F.lit(True),
        }
    )
    return apply_lookups(file_metadata, Lookup(stored_documents, ["target"])).select(
        "file_name",
        "sha256",
        status.alias("status"),
        "stored_file",
        same_content.alias("removable"),
    )


def count_files_per_target(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return each target's stored file and the number of distinct files that mapped to it."""
    colliding_files = store[REJECTED_FILE.name].filter(F.col("reason") == "collision")
    collision_counts = colliding_files.groupBy("target").agg(
        F.count_distinct("file_name").alias("collisions")
    )
    return (
        read_stored_documents(store)
        .join(collision_counts, "target", "left")
        .select(
            "target",
            (F.zeroifnull("collisions") + 1).alias("claims"),
            F.col("file_name").alias("stored_file"),
            "stored_sha256",
        )
    )


def export_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write rows of the document table as plain files at first_day/extension/customer.

    Existing files are not overwritten, so an interrupted export can be resumed. Documents whose
    customer is not a valid file name are skipped, and their ``target`` and ``reason`` are returned.
    """
    skip_conditions = {
        "name_too_long": F.octet_length("customer") > MAX_NAME_BYTES,
        "forbidden_character": F.col("customer").rlike(r"[/:\p{Cc}]"),
    }
    classified = documents.withColumns(
        {"path": target(), "reason": first_matching_label(skip_conditions)}
    )
    write_folder(classified.filter(F.col("reason").isNull()), folder, resume=True)
    return classified.filter(all_not_null("reason")).select(
        F.col("path").alias("target"), "reason"
    )


def read_exported_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path fields, length and SHA-256 of each file in an export folder."""
    path_parts = F.split("file_name", "/")
    fields = (path_parts[index].alias(name) for index, name in enumerate(DOCUMENT.key))
    files = compute_digests(read_folder(spark, folder, depth=2))
    return files.select(
        F.col("file_name").alias("target"), *fields, "file_bytes", "sha256"
    )
