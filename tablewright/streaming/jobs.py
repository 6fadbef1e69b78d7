"""Streaming jobs. Each returns a writer: set a trigger and start it, or pass it to ``drain``.

State is stored in the target tables, so no watermark is needed and late data is never dropped.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.conditions import all_not_null
from tablewright.operators.reshape import union_by_name
from tablewright.plans.intake.store import REJECTED_FILE, ingest_files, take_in_listed
from tablewright.plans.mart.derived import keep_monthly_revenue
from tablewright.plans.mart.facts import conform_delivered_sales
from tablewright.plans.mart.load import add_new_sales
from tablewright.plans.mart.model import MONTHLY_REVENUE
from tablewright.plans.totals.maintenance import apply_changes, apply_feeds
from tablewright.plans.visits.requests import add_visits
from tablewright.sources.folder_stream import watch_folder
from tablewright.sources.table_set import TableSet
from tablewright.streaming.sink import build_table_writer


def maintain_totals(
    changes: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update order lines and employee totals from a CDC stream."""
    return build_table_writer(changes, target, checkpoint, apply_changes)


def maintain_totals_from_feeds(
    feeds: Mapping[str, DataFrame], target: str, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update lines, products, orders and totals from streams named as in ``FEEDS``.

    The streams are unioned into one query, so the target has a single writer and each micro-batch
    commits as one version. The target may be empty or already backfilled.
    """

    def process_batch(tables: TableSet, batch_df: DataFrame) -> None:
        batches_by_feed = {
            name: batch_df.filter(all_not_null(name)).select(f"{name}.*")
            for name in feeds
        }
        apply_feeds(tables, batches_by_feed)

    combined_df = union_by_name(
        stream.select(F.struct("*").alias(name)) for name, stream in feeds.items()
    )
    return build_table_writer(combined_df, target, checkpoint, process_batch)


def store_visits(requests: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Store or reject each incoming request. The visit database at ``target`` must be loaded."""
    return build_table_writer(requests, target, checkpoint, add_visits)


def ingest_document_stream(
    files: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Ingest a stream of files. Each is stored or rejected exactly once, even if redelivered."""

    def process_batch(store: TableSet, batch_df: DataFrame) -> None:
        ingest_files(
            store, batch_df, skip=store.read_or_empty(REJECTED_FILE).select("file_name")
        )

    return build_table_writer(files, target, checkpoint, process_batch)


def ingest_watched_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    quiet_seconds: float = 0,
) -> DataStreamWriter:
    """Store or reject each regular file landing in ``folder`` exactly once. The folder is only read.

    The store tracks processed file names, so ingestion is idempotent even if the checkpoint is lost.
    """
    new_files_df = watch_folder(spark, folder, quiet_seconds)
    return build_table_writer(
        new_files_df, target, checkpoint, partial(take_in_listed, folder=folder)
    )


def stream_sales_to_mart(
    payments: DataFrame, invoice_lines: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Append incoming sales to the star schema at ``target`` and update its monthly revenue.

    Sales already in the mart are skipped, whether they came from a batch load or any stream.
    Dimensions must be loaded first. Existing facts are included in monthly revenue on the first
    micro-batch. Any existing rollup or wide table is also updated with every micro-batch.
    """

    def process_batch(mart: TableSet, sales_df: DataFrame) -> None:
        add_new_sales(mart, sales_df)
        if MONTHLY_REVENUE.name not in mart:
            keep_monthly_revenue(mart)

    return build_table_writer(
        conform_delivered_sales(payments, invoice_lines),
        target,
        checkpoint,
        process_batch,
    )
