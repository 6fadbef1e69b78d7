"""Queries that run the streaming jobs to completion by replaying the input tables in a folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.intake.store import count_files_per_target
from tablewright.plans.mart.load import replace_dimensions
from tablewright.plans.mart.model import MONTHLY_REVENUE, Sources
from tablewright.plans.totals.maintenance import FEEDS
from tablewright.plans.totals.queries import totals_over_versions
from tablewright.plans.visits.queries import load_scratch_database
from tablewright.plans.visits.reports import request_listing
from tablewright.plans.visits.requests import BY_NAME
from tablewright.session import run_concurrently
from tablewright.sources.scratch import scratch_path
from tablewright.sources.table_set import TableSet
from tablewright.streaming import jobs
from tablewright.streaming.feeds import run_replays, replay


def stream_employee_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all order-line changes and return total sales per employee."""
    changes = replay(spark, folder, "order_line_changes", "changed_at")
    target = scratch_path(spark, "totals")
    run_replays(
        jobs.maintain_totals(changes.stream, target, scratch_path(spark, "checkpoint")),
        changes,
    )
    return totals_over_versions(TableSet(spark, target))


def stream_totals_three_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Replay line, price and order changes together and return total sales per employee."""
    replay_tasks = (
        partial(replay, spark, folder, name, "changed_at") for name in FEEDS
    )
    feeds = run_concurrently(spark, *replay_tasks)
    target = scratch_path(spark, "totals")
    streams = {name: feed.stream for name, feed in zip(FEEDS, feeds, strict=True)}
    run_replays(
        jobs.maintain_totals_from_feeds(
            streams, target, scratch_path(spark, "checkpoint")
        ),
        *feeds
    )
    return totals_over_versions(TableSet(spark, target))


def stream_document_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all intake files and return each target's stored file and candidate file count."""
    files = replay(spark, folder, "intake_files", "arrived_at", months=6)
    target = scratch_path(spark, "documents")
    run_replays(
        jobs.ingest_document_stream(
            files.stream, target, scratch_path(spark, "checkpoint")
        ),
        files,
    )
    return count_files_per_target(TableSet(spark, target))


def stream_new_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all by-name requests into a new database and return the visits they added."""
    database, requests = run_concurrently(
        spark,
        lambda: load_scratch_database(spark, folder),
        lambda: replay(spark, folder, "visit_requests", "requested_at", months=2),
    )
    by_name_df = requests.stream.filter(F.col("call_kind") == BY_NAME)
    run_replays(
        jobs.store_visits(by_name_df, database.root, scratch_path(spark, "checkpoint")),
        requests,
    )
    return request_listing(TableSet(spark, database.root))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all sales into a new mart and return monthly revenue by country and source system."""
    sources = Sources.read(spark, folder)
    mart = TableSet(spark, scratch_path(spark, "mart"))
    payments, lines, _ = run_concurrently(
        spark,
        lambda: replay(spark, folder, "film_payments", "payment_date", months=36),
        lambda: replay(spark, folder, "music_invoice_lines", "invoice_date", months=36),
        lambda: replace_dimensions(mart, sources),
    )
    mart.publish()
    checkpoint = scratch_path(spark, "checkpoint")
    run_replays(
        jobs.stream_sales_to_mart(payments.stream, lines.stream, mart.root, checkpoint),
        payments,
        lines,
    )
    return TableSet(spark, mart.root)[MONTHLY_REVENUE.name]
