"""Intake jobs over the ``intake_files`` table in an input folder."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.intake.store import (
    DOCUMENT,
    RUN_REPORT,
    check_removable_files,
    export_documents,
    read_exported_files,
    get_file_outcomes,
    run_intake,
    verify_files,
)
from tablewright.sources.inputs import read_input
from tablewright.sources.scratch import scratch_path


def document_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files into a new store and return each file's status and stored metadata."""
    files = read_input(spark, folder, "intake_files")
    return get_file_outcomes(run_intake(files, scratch_path(spark, "documents"))).drop(
        "run_no"
    )


def verify_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files into a new store and verify each valid file against its target document."""
    files = read_input(spark, folder, "intake_files")
    return verify_files(run_intake(files, scratch_path(spark, "documents")), files)


def intake_second_run_report(
    spark: SparkSession, folder: str, first_run_on: date = date(2024, 9, 1)
) -> DataFrame:
    """Ingest files received before ``first_run_on``, then all files, and return both reports."""
    files = read_input(spark, folder, "intake_files")
    root = scratch_path(spark, "documents")
    run_intake(files.filter(F.to_date("arrived_at") < first_run_on.isoformat()), root)
    return run_intake(files, root)[RUN_REPORT.name]


def intake_clearance(
    spark: SparkSession, folder: str, last_run_on: date = date(2024, 9, 1)
) -> DataFrame:
    """Ingest files received before ``last_run_on``, then check all files for safe deletion."""
    files = read_input(spark, folder, "intake_files")
    root = scratch_path(spark, "documents")
    store = run_intake(
        files.filter(F.to_date("arrived_at") < last_run_on.isoformat()), root
    )
    return check_removable_files(store, files)


def export_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files into a new store, export it as plain files, and list the exported files."""
    store = run_intake(
        read_input(spark, folder, "intake_files"), scratch_path(spark, "documents")
    )
    export_path = scratch_path(spark, "export")
    skipped = export_documents(store[DOCUMENT.name], export_path)
    for reason, count in skipped.groupBy("reason").count().collect():
        logging.getLogger(__name__).warning(
            "%d documents were not exported: %s", count, reason
        )
    return read_exported_files(spark, export_path)
