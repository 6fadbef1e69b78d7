"""Visit jobs that run on the ``visit_rows`` and ``visit_requests`` tables in an input folder.

These reports read the source rows through ``FileVisits``. To report on an already loaded database,
pass ``LoadedVisits`` to the same report functions, as the ``visit-report`` command does.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablewright.operators.dependencies import (
    discover_dependencies,
    discover_approximate_dependencies,
)
from tablewright.operators.normal_forms import Dependency
from tablewright.operators.profiling import profile_columns
from tablewright.operators.reshape import union_by_name
from tablewright.plans.decomposition import DESIGN, decompose
from tablewright.plans.publishing import publish_load
from tablewright.plans.visits import audit, reports
from tablewright.plans.visits.cleaning import (
    clean,
    deduplicate_visits,
    rejected_rows,
    nullify_blanks,
)
from tablewright.plans.visits.employment import split_servers
from tablewright.plans.visits.load import load_visit_file, load_visits, read_visit_file
from tablewright.plans.visits.members import (
    find_all_matches,
    member_table,
    build_dimension_tables,
    with_dimension_keys,
)
from tablewright.plans.visits.model import (
    CUSTOMER,
    LOOKUPS,
    MEAL_TYPE,
    DIMENSIONS,
    NORMALIZED_TABLES,
    REJECTED_REQUEST,
    RESTAURANT,
    SERVER,
)
from tablewright.plans.visits.requests import (
    BY_KEY,
    BY_NAME,
    add_visits_by_key,
    add_visits_by_name,
    get_requested_visits,
)
from tablewright.plans.visits.views import FileVisits, LoadedVisits
from tablewright.sources.csv_files import write_csv
from tablewright.sources.inputs import VISIT_TEXT_COLUMNS, read_input
from tablewright.sources.scratch import scratch_path
from tablewright.sources.table_set import TableSet


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "visit_rows")


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "visit_requests")


def load_scratch_database(spark: SparkSession, folder: str) -> TableSet:
    """Load the folder's source rows into a new database in the scratch directory."""
    return load_visits(_rows(spark, folder), scratch_path(spark, "visits"))


def _write_scratch_csv(spark: SparkSession, folder: str) -> str:
    path = scratch_path(spark, "visits-csv")
    write_csv(_rows(spark, folder), path)
    return path


def visits_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the source rows through CSV. The only change is that empty strings become null."""
    return read_visit_file(spark, _write_scratch_csv(spark, folder))


def visits_normalize_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source rows from CSV into the eight tables, then join those back into visits."""
    database = load_visit_file(
        spark, _write_scratch_csv(spark, folder), scratch_path(spark, "visits")
    )
    return reports.visit_listing(LoadedVisits.of(database))


def visits_load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source rows, then reconcile their counts and sums against the written tables."""
    return audit.reconcile(_rows(spark, folder), load_scratch_database(spark, folder))


def visits_row_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source rows, store by-key requests, and return visits differing from the source."""
    database = load_scratch_database(spark, folder)
    add_visits_by_key(database, _read_requests(spark, folder))
    database.publish()
    return audit.row_differences(_rows(spark, folder), database)


def visits_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight tables, publish them to a new catalog database, and report from the catalog.

    The tables are published twice, so the second publish overwrites the first.
    """
    table_set = load_scratch_database(spark, folder)
    database_name = f"restaurants_{uuid4().hex}"
    table_names = [table.name for table in NORMALIZED_TABLES]
    publish_load(table_set, database_name, table_names)
    return reports.service_totals(
        publish_load(table_set, database_name, table_names).tables()
    )


def visits_derived_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the raw rows by the model's functional dependencies and union the output tables."""
    raw_df = nullify_blanks(_rows(spark, folder))
    dependencies = [
        Dependency(("visit_id",), VISIT_TEXT_COLUMNS),
        SERVER.dependency,
        CUSTOMER.dependency,
    ]
    tables = decompose(raw_df, dependencies, "visit_id", scratch_path(spark, "derived"))
    table_names = (name for name in tables if name != DESIGN.name)
    unioned = union_by_name(
        tables[name].withColumn("table_name", F.lit(name)) for name in table_names
    )
    return unioned.select("table_name", *raw_df.columns)


def store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Store by-key requests and return each one's status and, if stored, its written bill."""
    database = load_scratch_database(spark, folder)
    add_visits_by_key(database, _read_requests(spark, folder))
    database.publish()
    bills = LoadedVisits(database, get_requested_visits(database)).details()
    stored = bills.withColumn("status", F.lit("stored")).select(
        "request_id", "status", "visit_key", "billing_key", "food_bill", "alcohol_bill"
    )
    return union_by_name(
        [stored, database[REJECTED_REQUEST.name].select("request_id", "status")]
    )


def store_new_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Store by-name requests and return each one's keys and which dimension members it created."""
    database = load_scratch_database(spark, folder)
    add_visits_by_name(database, _read_requests(spark, folder))
    database.publish()
    stored = get_requested_visits(database).select(
        "request_id",
        F.lit(True).alias("stored"),
        "visit_key",
        "restaurant_key",
        "customer_key",
        "server_key",
        "new_restaurant",
        "new_customer",
        "new_server",
    )
    rejected = database[REJECTED_REQUEST.name].select(
        "request_id", F.lit(False).alias("stored")
    )
    return union_by_name([stored, rejected])


def compare_written_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Store by-name requests and count mismatches against the written tables for each field."""
    database = load_scratch_database(spark, folder)
    requests = _read_requests(spark, folder)
    add_visits_by_name(database, requests)
    database.publish()
    return audit.compare_with_requests(database, requests, BY_NAME)


def compare_keyed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Store by-key requests and count mismatches against the written tables for each field."""
    database = load_scratch_database(spark, folder)
    requests = _read_requests(spark, folder)
    add_visits_by_key(database, requests)
    database.publish()
    return audit.compare_with_requests(database, requests, BY_KEY)


def restaurant_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report visits, customers and revenue per restaurant for loyalty members."""
    return reports.restaurant_revenue(FileVisits.of(_rows(spark, folder)))


def restaurant_revenue_all_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Report visits, customers, loyalty members and revenue per restaurant for all guests."""
    return reports.restaurant_revenue(
        FileVisits.of(_rows(spark, folder)), loyalty_only=False
    )


def annual_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue, average spend per party and average party size by year."""
    return reports.annual_revenue(FileVisits.of(_rows(spark, folder)))


def restaurant_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report each restaurant's yearly revenue trend and projected revenue for the next year."""
    return reports.revenue_trend(FileVisits.of(_rows(spark, folder)))


def approx_bill_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue per visit at each restaurant."""
    return reports.bill_quantiles(FileVisits.of(_rows(spark, folder)))


def latest_visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently added visit, with its customer, server and bill."""
    return reports.latest_visit(FileVisits.of(_rows(spark, folder)))


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return all source rows with strings parsed into typed values."""
    return clean(_rows(spark, folder))


def rejected_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that a load would quarantine, each with its rejection reason."""
    return rejected_rows(_rows(spark, folder))


def distinct_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate visits and count how many times each was delivered or entered."""
    return deduplicate_visits(_rows(spark, folder))


def visit_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and union the restaurant, meal type and payment method dimensions."""
    tables = build_dimension_tables(clean(_rows(spark, folder)), LOOKUPS)
    return union_by_name(
        table.toDF("member_key", "member_name").select(
            F.lit(name).alias("lookup_name"), "*"
        )
        for name, table in tables.items()
    )


def visit_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension, with the unknown member first."""
    return member_table(clean(_rows(spark, folder)), CUSTOMER).rows


def visit_server_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the server dimension, with the unknown member first."""
    return member_table(clean(_rows(spark, folder)), SERVER).rows


def server_employment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write keyed server and employment tables, then read them back and union them."""
    tables = split_servers(_rows(spark, folder), scratch_path(spark, "staff"))
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def visit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the five dimension keys for each source row, using the first match."""
    cleaned = clean(_rows(spark, folder))
    keyed = with_dimension_keys(
        cleaned, build_dimension_tables(cleaned, DIMENSIONS), DIMENSIONS
    )
    return keyed.select("visit_id", *[dim.key for dim in DIMENSIONS])


def visit_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every matching combination of dimension keys for each source visit."""
    cleaned = clean(_rows(spark, folder))
    return find_all_matches(
        cleaned,
        build_dimension_tables(cleaned, (RESTAURANT, MEAL_TYPE, CUSTOMER, SERVER)),
    )


def visit_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that violate each constraint of the normalized tables."""
    return audit.broken_rules(_rows(spark, folder))


def visit_dependency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee ids and customer names that occur with conflicting attributes."""
    return audit.broken_dependencies(_rows(spark, folder))


def visit_dependency_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Check each ordered pair of source columns for a functional dependency."""
    return discover_dependencies(_rows(spark, folder), VISIT_TEXT_COLUMNS)


def approx_visit_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: blank count, maximum length and approximate distinct count."""
    return profile_columns(_rows(spark, folder), VISIT_TEXT_COLUMNS)
