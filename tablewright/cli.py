"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction
from functools import partial
from importlib import import_module
from pathlib import Path
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.operators.adhoc import run_sql
from tablewright.operators.constraints import require_keys
from tablewright.operators.dependencies import discover_approximate_dependencies
from tablewright.operators.differences import diff_by_key
from tablewright.operators.inclusion import (
    unpivot_to_cells,
    discover_composite_foreign_keys,
    discover_inclusion_dependencies,
)
from tablewright.operators.lattice import minimal_dependencies
from tablewright.operators.normal_forms import Dependency
from tablewright.operators.profiling import profile_measure
from tablewright.operators.reshape import count_table_rows, union_by_name
from tablewright.operators.spelling import cluster_spellings
from tablewright.plans import decomposition, edits
from tablewright.plans.courses import catalog
from tablewright.plans.intake import store as documents
from tablewright.plans.mart import reports as mart_reports
from tablewright.plans.mart import derived, history, operational, rollups, spans, wide
from tablewright.plans.mart.corrections import correct_sales
from tablewright.plans.mart.countries import (
    find_country_corrections,
    with_corrected_countries,
)
from tablewright.plans.mart.dimensions import CONFORMED_DIMENSIONS
from tablewright.plans.mart.load import LOAD_COUNTS, load_delivery, add_sales, load_star
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    SALES_FACTS,
    TIME_ROLLUP,
    Calendar,
    Sources,
)
from tablewright.plans.mart.refresh import refresh_dimensions
from tablewright.plans.orders import customers, sales, suppliers
from tablewright.plans.orders.model import read_order_book, read_trading_book
from tablewright.plans.patients import risk, statistics
from tablewright.plans.publishing import publish_load
from tablewright.plans.totals import closing, maintenance, prices
from tablewright.plans.totals.resync import resync
from tablewright.plans.visits import reports as visit_reports
from tablewright.plans.visits import requests as visit_requests
from tablewright.plans.visits.audit import reconcile, row_differences
from tablewright.plans.visits.employment import split_servers
from tablewright.plans.visits.load import load_visit_file, read_visit_file
from tablewright.plans.visits.views import LoadedVisits
from tablewright.session import build_session
from tablewright.sources import jdbc
from tablewright.sources.catalog import Database
from tablewright.sources.clustered import write_z_ordered
from tablewright.sources.csv_files import read_csv
from tablewright.sources.folders import read_folder
from tablewright.sources.inputs import input_path, read_input
from tablewright.sources.table_set import TableSet
from tablewright.streaming import jobs
from tablewright.streaming.feeds import read_input_stream
from tablewright.streaming.sink import catch_up, drain

_Area = Literal[
    "visits",
    "mart",
    "orders",
    "totals",
    "intake",
    "courses",
    "patients",
    "films",
    "streaming",
]

_OrderReport = Literal[
    *(
        "figures",
        "customers",
        "idle-customers",
        "latest-order",
        "shippers",
        "top-country",
    ),
    *("employees", "top-employee", "spend", "spread", "most-customers", "most-units"),
    *("suppliers", "supplier-countries", "ranges", "fewest-products"),
]

_SALES_TABLES = ("film_payments", "music_invoice_lines")

_COMMANDS: list[Callable[..., DataFrame | None]] = []


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    _COMMANDS.append(function)
    return function


@_command
def query(spark: SparkSession, area: _Area, name: str, inputs: str) -> DataFrame:
    """Run the predefined query NAME from a subject AREA on the tables in INPUTS."""
    package = (
        "tablewright.streaming" if area == "streaming" else f"tablewright.plans.{area}"
    )
    return getattr(import_module(f"{package}.queries"), name)(spark, inputs)


@_command
def load_visits(
    spark: SparkSession,
    source: str,
    target: str,
    single_line: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Normalize a flat visit CSV into TARGET and reconcile the tables against the source file."""
    options = {"multiline": not single_line, "in_ranges": in_ranges}
    database = load_visit_file(spark, source, target, **options)
    return reconcile(read_visit_file(spark, source, **options), database)


@_command
def compare_visits(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Compare a flat visit CSV with a loaded DATABASE and list missing, added or changed visits."""
    return row_differences(read_visit_file(spark, source), TableSet(spark, database))


@_command
def load_staff(
    spark: SparkSession, source: str, target: str, single_line: bool = False
) -> DataFrame:
    """Normalize the servers in a flat visit CSV into person and employment tables at TARGET."""
    visits = read_visit_file(spark, source, multiline=not single_line)
    return count_table_rows(split_servers(visits, target))


@_command
def store_requests(spark: SparkSession, inputs: str, database: str) -> DataFrame:
    """Add the visit_requests from INPUTS to a loaded visit DATABASE."""
    requests = read_input(spark, inputs, "visit_requests")
    return count_table_rows(visit_requests.store_requests(requests, database))


@_command
def visit_report(
    spark: SparkSession,
    report: Literal["restaurants", "years", "trend", "quantiles", "latest"],
    database: str,
) -> DataFrame:
    """Run a report on a loaded visit DATABASE."""
    reports = {
        "restaurants": visit_reports.restaurant_revenue,
        "years": visit_reports.annual_revenue,
        "trend": visit_reports.revenue_trend,
        "quantiles": visit_reports.bill_quantiles,
        "latest": visit_reports.latest_visit,
    }
    return reports[report](LoadedVisits.of(TableSet(spark, database)))


@_command
def extract_sources(
    spark: SparkSession,
    film: str,
    music: str,
    target: str,
    native: bool = False,
    star: str = "",
) -> DataFrame:
    """Extract mart inputs from the FILM and MUSIC systems to TARGET, and optionally load --star.

    Each source is a single stacked Parquet table or, with --native, a directory of native tables.
    """

    def read_source_tables(
        path: str, schemas: dict[str, str]
    ) -> operational.SourceTables:
        if not native:
            return operational.split_stacked_tables(spark.read.parquet(path), schemas)
        tables = {name: spark.read.parquet(input_path(path, name)) for name in schemas}
        return operational.conform_native_tables(tables, schemas)

    systems = read_source_tables(film, operational.FILM_TABLES), read_source_tables(
        music, operational.MUSIC_TABLES
    )
    extracts = operational.replace_extracts(
        operational.extract_sources(*systems), target
    )
    return load_mart(spark, target, star) if star else count_table_rows(extracts)


@_command
def correct_countries(
    spark: SparkSession, inputs: str, target: str, corrections: str = ""
) -> DataFrame:
    """Copy the mart's INPUTS to TARGET with standardized country names, and list the corrections.

    Corrections are inferred or read from --corrections (Parquet with spelling and main_spelling).
    """
    sources = Sources.read(spark, inputs)
    corrections_df = (
        spark.read.parquet(corrections)
        if corrections
        else find_country_corrections(sources)
    )
    operational.replace_extracts(
        with_corrected_countries(sources, corrections_df), target
    )
    return corrections_df


@_command
def load_mart(
    spark: SparkSession,
    inputs: str,
    target: str,
    load_time: str = "",
    first_day: str = DEFAULT_CALENDAR.first_day.isoformat(),
    last_day: str = DEFAULT_CALENDAR.last_day.isoformat(),
    aggregates: bool = False,
) -> DataFrame:
    """Load the film and music extracts from INPUTS into a star schema at TARGET."""
    calendar = Calendar(date.fromisoformat(first_day), date.fromisoformat(last_day))
    load_ts = datetime.fromisoformat(load_time) if load_time else None
    return load_star(
        Sources.read(spark, inputs), target, load_ts, calendar, aggregates
    )[LOAD_COUNTS]


@_command
def add_to_mart(
    spark: SparkSession, inputs: str, star: str, sales_only: bool = False
) -> DataFrame:
    """Incrementally load new dimension members and sales from INPUTS into the mart at STAR."""
    if sales_only:
        return count_table_rows(
            add_sales(
                *(read_input(spark, inputs, name) for name in _SALES_TABLES), star
            )
        )
    return load_delivery(Sources.read(spark, inputs), star)[LOAD_COUNTS]


@_command
def correct_mart(spark: SparkSession, inputs: str, star: str) -> DataFrame:
    """Apply corrections from INPUTS (sales rows with entry_no and a withdrawn flag) to STAR."""
    corrections = (
        spark.read.parquet(input_path(inputs, name)) for name in _SALES_TABLES
    )
    return count_table_rows(correct_sales(*corrections, star))


@_command
def refresh_mart(
    spark: SparkSession, inputs: str, star: str, delivered_at: str = ""
) -> DataFrame:
    """Update dimension attributes in STAR from INPUTS and timestamp the changed members."""
    dimension_inputs = (
        None if name in _SALES_TABLES else read_input(spark, inputs, name)
        for name in Sources._fields
    )
    delivery_ts = datetime.fromisoformat(delivered_at) if delivered_at else None
    return count_table_rows(
        refresh_dimensions(Sources(*dimension_inputs), star, delivery_ts)
    )


@_command
def mart_report(
    spark: SparkSession,
    report: Literal["headline", "years", "quarters", "customers"],
    star: str,
) -> DataFrame:
    """Run a report on STAR, using its monthly revenue aggregate if available and sufficient."""
    tables = TableSet(spark, star)
    if report == "customers":
        return rollups.estimate_distinct_customers(tables[SALES_FACTS.name])
    reports = {
        "headline": mart_reports.headline,
        "years": mart_reports.revenue_by_year,
        "quarters": mart_reports.revenue_by_quarter,
    }
    return reports[report](mart_reports.get_reporting_sales(tables))


@_command
def mart_span(
    spark: SparkSession, star: str, first_day: str, last_day: str, by: str = ""
) -> DataFrame:
    """Aggregate the rollup in STAR over a date range, overall or --by "country,source_system"."""
    date_range = Calendar(date.fromisoformat(first_day), date.fromisoformat(last_day))
    return spans.summarize_spans(
        TableSet(spark, star), {f"{first_day}/{last_day}": date_range}, _split_names(by)
    )


@_command
def mart_retention(
    spark: SparkSession,
    level: Literal["month", "quarter", "year"],
    star: str,
    by: str = "",
) -> DataFrame:
    """Count new, retained, reactivated and churned customers per period from the rollup in STAR."""
    return spans.compute_customer_retention(
        TableSet(spark, star), level.upper(), _split_names(by)
    )


def _split_names(names: str) -> list[str]:
    return names.replace(",", " ").split()


@_command
def mart_history(
    spark: SparkSession, report: Literal["sales", "changes"], star: str
) -> DataFrame:
    """List sales in STAR with point-in-time dimension attributes, or list dimension changes."""
    reports = {"sales": history.sales_with_members, "changes": history.member_changes}
    return reports[report](TableSet(spark, star))


@_command
def mart_members(
    spark: SparkSession,
    role: Literal["customer", "product", "location"],
    star: str,
    at: str,
) -> DataFrame:
    """Show a dimension in STAR as of the timestamp AT."""
    dimension = next(dim for dim in CONFORMED_DIMENSIONS if dim.role == role)
    return history.get_members_as_of(
        TableSet(spark, star), dimension, datetime.fromisoformat(at)
    )


@_command
def roll_up_mart(spark: SparkSession, star: str) -> DataFrame:
    """Build the aggregate fact table in STAR. Subsequent changes update it automatically."""
    tables = TableSet(spark, star)
    derived.keep_time_rollup(tables)
    tables.publish()
    return tables[TIME_ROLLUP.name]


@_command
def flatten_mart(spark: SparkSession, star: str) -> DataFrame:
    """Rebuild the denormalized (wide) sales table in STAR."""
    tables = TableSet(spark, star)
    return wide.replace_wide_sales(tables, wide.flatten(tables))


@_command
def order_report(
    spark: SparkSession,
    report: _OrderReport,
    tables: str,
    prefix: str = "",
    countries: str = "",
    since: str = "1900-01-01",
    threshold: int = 10,
    sort_by: str = "supplier_name",
) -> DataFrame:
    """Run a report on a directory of trading database TABLES, such as Orders.parquet."""
    reports = {
        "figures": partial(customers.key_figures, product_prefix=prefix),
        "customers": customers.orders_per_customer,
        "idle-customers": partial(
            customers.without_orders_since, since=date.fromisoformat(since)
        ),
        "latest-order": customers.latest_order,
        "shippers": customers.orders_per_shipper,
        "top-country": customers.top_country,
        "employees": sales.employee_sales,
        "top-employee": sales.top_employee,
        "spend": partial(sales.spend_in_countries, countries=countries.split(",")),
        "spread": sales.spending_spread,
        "most-customers": sales.products_with_most_customers,
        "most-units": sales.products_with_most_units,
        "suppliers": partial(suppliers.listing, sort_by=sort_by),
        "supplier-countries": partial(suppliers.per_country, threshold=threshold),
        "ranges": suppliers.product_ranges,
        "fewest-products": suppliers.fewest_products,
    }
    return reports[report](read_trading_book(spark, tables))


@_command
def backfill_totals(
    spark: SparkSession, inputs: str, target: str, trading: bool = False
) -> DataFrame:
    """Backfill order lines and totals at TARGET from the order or --trading tables in INPUTS."""
    order_book = (read_trading_book if trading else read_order_book)(spark, inputs)
    return maintenance.backfill_totals(order_book, target)[
        maintenance.EMPLOYEE_TOTAL.name
    ]


@_command
def apply_changes(
    spark: SparkSession,
    inputs: str,
    target: str,
    feed: Literal[*maintenance.FEEDS] = "order_line_changes",
) -> DataFrame:
    """Merge a change feed from INPUTS into the order lines and totals at TARGET."""
    tables = TableSet(spark, target)
    maintenance.apply_feeds(tables, {feed: read_input(spark, inputs, feed)})
    tables.publish()
    return tables[maintenance.EMPLOYEE_TOTAL.name]


@_command
def resync_totals(
    spark: SparkSession,
    extract: str,
    through: int,
    target: str,
    feed: Literal[*maintenance.FEEDS] = "order_line_changes",
) -> DataFrame:
    """Resync TARGET from a full Parquet EXTRACT that includes a feed's changes up to ID THROUGH."""
    tables = TableSet(spark, target)
    corrections = resync(tables, feed, spark.read.parquet(extract), through)
    tables.publish()
    return corrections


@_command
def close_totals(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Write daily closing totals per employee to TARGET from the three change feeds in INPUTS."""
    feeds = (read_input(spark, inputs, name) for name in maintenance.FEEDS)
    return closing.replace_closing_totals(TableSet(spark, target), *feeds)


@_command
def totals_on(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Show each employee's total as of the end of DAY, using the closing totals at ROOT."""
    closing_totals = TableSet(spark, root)[closing.CLOSING_TOTAL.name]
    return closing.get_totals_as_of(closing_totals, date.fromisoformat(day))


@_command
def value_lines(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Write price validity periods from INPUTS to TARGET and use them to price each line change."""
    price_changes = read_input(spark, inputs, "product_price_changes")
    periods = prices.replace_price_periods(TableSet(spark, target), price_changes)
    return prices.with_line_values(
        read_input(spark, inputs, "order_line_changes"), periods
    )


@_command
def insert_lines(spark: SparkSession, parquet: str, target: str) -> None:
    """Insert order lines from a PARQUET table into TARGET and update the totals."""
    tables = TableSet(spark, target)
    maintenance.insert_lines(tables, spark.read.parquet(parquet))
    tables.publish()


@_command
def intake(
    spark: SparkSession, folder: str, store: str, reset: bool = False
) -> DataFrame:
    """Ingest the files in FOLDER into a document STORE and report how many were stored."""
    tables = documents.run_intake(read_folder(spark, folder), store, reset)
    return tables[documents.RUN_REPORT.name].filter(
        F.col("run_no") == tables.counters["run_no"]
    )


@_command
def check_intake(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Check which files in FOLDER are persisted in STORE, with a reason for each that is not."""
    return documents.check_removable_files(
        TableSet(spark, store), read_folder(spark, folder)
    )


@_command
def export_documents(
    spark: SparkSession, store: str, folder: str, where: str = "true"
) -> DataFrame:
    """Export STORE to FOLDER as first_day/extension/customer files, and list skipped documents."""
    selected_docs = TableSet(spark, store)[documents.DOCUMENT.name].filter(where)
    return documents.export_documents(selected_docs, folder)


@_command
def load_courses(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Normalize the course_modules from INPUTS into five related tables at TARGET."""
    modules = read_input(spark, inputs, "course_modules")
    return catalog.load_counts(catalog.load_catalog(modules, target))


@_command
def profile(
    spark: SparkSession,
    csv: str,
    column: str,
    threshold: float,
    single_line: bool = False,
) -> DataFrame:
    """Profile a COLUMN in a CSV file: row count, share of values above THRESHOLD, and maximum."""
    df = read_csv(spark, csv, f"{quoted(column)} string", multiline=not single_line)
    return profile_measure(df, column, threshold)


@_command
def patient_report(
    spark: SparkSession, report: Literal["population", "cohorts"], csv: str
) -> DataFrame:
    """Summarize a CSV file of patient records."""
    reports = {
        "population": statistics.population_summary,
        "cohorts": statistics.cohort_table,
    }
    return reports[report](statistics.read_patient_file(spark, csv))


@_command
def score_risk(
    spark: SparkSession, csv: str, model: str, fit: bool = False
) -> DataFrame:
    """Score a CSV file of patient records with a saved MODEL, or fit and save one first."""
    patients = statistics.read_patient_file(spark, csv)
    if fit:
        return risk.fit_and_score(patients, model)
    return risk.score(patients, risk.load_risk_model(model))


@_command
def stream(
    spark: SparkSession,
    job: Literal["totals", "feeds", "visits", "documents", "folder", "sales"],
    inputs: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    every: str = "",
    quiet_seconds: float = 0,
) -> None:
    """Stream new Parquet files from INPUTS into TARGET, once or on a trigger interval.

    The "totals" job consumes order line changes; "feeds" also consumes price and order changes.
    The "folder" job ingests raw files from the INPUTS directory itself into a document store.
    """

    def read_stream(name: str) -> DataFrame:
        return read_input_stream(spark, inputs, name, files_per_batch)

    if job == "totals":
        writer = jobs.maintain_totals(
            read_stream("order_line_changes"), target, checkpoint
        )
    elif job == "feeds":
        feeds = {name: read_stream(name) for name in maintenance.FEEDS}
        writer = jobs.maintain_totals_from_feeds(feeds, target, checkpoint)
    elif job == "folder":
        writer = jobs.ingest_watched_folder(
            spark, inputs, target, checkpoint, quiet_seconds
        )
    elif job == "visits":
        writer = jobs.store_visits(read_stream("visit_requests"), target, checkpoint)
    elif job == "documents":
        writer = jobs.ingest_document_stream(
            read_stream("intake_files"), target, checkpoint
        )
    else:
        writer = jobs.stream_sales_to_mart(
            *map(read_stream, _SALES_TABLES), target, checkpoint
        )
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        (catch_up if job == "folder" else drain)(writer)


def _load_database_config(connection: str) -> jdbc.Database:
    """Load JDBC settings from a JSON file, which keeps the password off the command line."""
    return jdbc.Database(**json.loads(Path(connection).read_text()))


@_command
def from_database(
    spark: SparkSession, connection: str, text: str, split_by: str
) -> DataFrame:
    """Run the SQL query TEXT over JDBC, partitioning the read on the integer column SPLIT_BY."""
    return jdbc.extract(spark, _load_database_config(connection), text, split_by)


@_command
def to_database(
    spark: SparkSession,
    connection: str,
    root: str,
    table: str,
    into: str,
    batch_size: int = 500,
) -> None:
    """Append the current TABLE at ROOT to the database table INTO, matching columns by name."""
    jdbc.append(
        TableSet(spark, root)[table],
        _load_database_config(connection),
        into,
        batch_size,
    )


@_command
def find_dependencies(
    spark: SparkSession, parquet: str, max_size: int = 3
) -> DataFrame:
    """List the minimal functional dependencies and candidate keys of a PARQUET table."""
    return minimal_dependencies(spark.read.parquet(parquet), max_size)


@_command
def find_near_dependencies(
    spark: SparkSession, parquet: str, error: str = "0.1"
) -> DataFrame:
    """List approximate functional dependencies in a PARQUET table, within the --error tolerance."""
    df = spark.read.parquet(parquet)
    return discover_approximate_dependencies(df, df.columns, Fraction(error))


@_command
def decompose(
    spark: SparkSession, parquet: str, dependencies: str, order: str, target: str
) -> DataFrame:
    """Normalize a PARQUET table by DEPENDENCIES ("a, b -> c; c -> d"); ORDER resolves conflicts."""
    parsed_deps = list(map(Dependency.parse, dependencies.split(";")))
    tables = decomposition.decompose(
        spark.read.parquet(parquet), parsed_deps, order, target
    )
    return tables[decomposition.DESIGN.name]


@_command
def find_foreign_keys(
    spark: SparkSession, root: str, orphan_share: str = "0.05"
) -> DataFrame:
    """List candidate foreign key columns in the tables at ROOT, along with their orphans."""
    tagged_dfs = (
        df.withColumn("_table", F.lit(name))
        for name, df in TableSet(spark, root).items()
    )
    cells = union_by_name(unpivot_to_cells(df, "_table") for df in tagged_dfs)
    return discover_inclusion_dependencies(cells, Fraction(orphan_share))


@_command
def find_composite_keys(
    spark: SparkSession, root: str, width: int = 2, orphan_share: str = "0.05"
) -> DataFrame:
    """List candidate composite foreign keys with --width columns in the tables at ROOT."""
    return discover_composite_foreign_keys(
        TableSet(spark, root), width, Fraction(orphan_share)
    )


@_command
def find_spellings(
    spark: SparkSession, parquet: str, column: str, edits: int = 1
) -> DataFrame:
    """Cluster spelling variants in a COLUMN of a PARQUET table by edit distance."""
    spellings = spark.read.parquet(parquet).select(F.lit(column), quoted(column))
    return cluster_spellings(spellings.toDF("scope", "spelling"), edits).drop("scope")


@_command
def z_order(spark: SparkSession, parquet: str, columns: str, target: str) -> None:
    """Copy a PARQUET table to TARGET, Z-ordered for lookups on any of COLUMNS, such as "a,b"."""
    write_z_ordered(spark.read.parquet(parquet), target, columns.split(","))


@_command
def compare_tables(spark: SparkSession, ours: str, theirs: str, key: str) -> DataFrame:
    """Compare two Parquet tables and list the KEY values whose rows differ."""
    return diff_by_key(spark.read.parquet(ours), spark.read.parquet(theirs), key)


@_command
def publish(
    spark: SparkSession, root: str, database: str, only_changed: bool = False
) -> DataFrame | None:
    """Register the current tables at ROOT under the same names in a catalog DATABASE."""
    publish_load(TableSet(spark, root), database, only_changed=only_changed)
    return list_published(spark, database)


@_command
def list_published(spark: SparkSession, database: str) -> DataFrame | None:
    """List the published tables in DATABASE with their row counts."""
    tables = Database(spark, database).tables()
    return count_table_rows(tables) if tables else None


@_command
def drop_published(spark: SparkSession, database: str) -> None:
    """Drop the published tables from DATABASE without deleting any files."""
    Database(spark, database).drop()


@_command
def sql(spark: SparkSession, root: str, text: str, parameters: str = "{}") -> DataFrame:
    """Run SQL on the tables at ROOT, binding named parameters like :name from a JSON object."""
    return run_sql(spark, text, TableSet(spark, root), json.loads(parameters))


@_command
def update(
    spark: SparkSession, root: str, table: str, where: str, column: str, value: str
) -> None:
    """Set COLUMN to the SQL expression VALUE on the rows of TABLE that match WHERE."""
    edits.update_rows(
        TableSet(spark, root), table, F.expr(where), {column: F.expr(value)}
    )


@_command
def delete(spark: SparkSession, root: str, table: str, where: str) -> None:
    """Delete the rows of TABLE that match the SQL condition WHERE."""
    edits.delete_rows(TableSet(spark, root), table, F.expr(where))


@_command
def list_tables(
    spark: SparkSession, root: str, check_keys: bool = False
) -> DataFrame | None:
    """List the tables at ROOT with their row counts."""
    tables = TableSet(spark, root)
    if check_keys:
        require_keys(tables, list(tables.specs.values()))
    return count_table_rows(tables) if tables else None


@_command
def compact(spark: SparkSession, root: str, table: str) -> None:
    """Compact a TABLE that has small files or skewed key ranges after repeated appends."""
    tables = TableSet(spark, root)
    tables.compact(table)
    tables.publish()


@_command
def unused_folders(spark: SparkSession, root: str) -> None:
    """Print the data directories under ROOT that the latest version does not reference."""
    for folder in TableSet(spark, root).unused_folders():
        print(folder)


@_command
def drop_tables(spark: SparkSession, root: str) -> None:
    """Drop all tables at ROOT by publishing an empty version. No files are deleted."""
    tables = TableSet(spark, root)
    tables.clear()
    tables.publish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for param in parameters:
            choices = get_args(param.annotation) or None
            arg_type = str if choices else param.annotation
            option = "--" + param.name.replace("_", "-")
            if param.default is param.empty:
                subparser.add_argument(param.name, type=arg_type, choices=choices)
            elif arg_type is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option, type=arg_type, choices=choices, default=param.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first 50 rows, or write the full result to ``--output``."""
    args = vars(_build_parser().parse_args(argv))
    function = args.pop("function")
    output_path = args.pop("output")
    result = function(SparkSession.getActiveSession() or build_session(), **args)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=False)
