"""Full load: normalize the flat visit file and publish a new version of the tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.constraints import require_keys
from tablewright.operators.ordered import number_rows
from tablewright.plans.visits.cleaning import (
    clean,
    filter_valid_rows,
    rejected_rows,
    with_defaults,
)
from tablewright.plans.visits.members import member_table, with_dimension_keys
from tablewright.plans.visits.model import (
    ALCOHOL_BILLING,
    BILLING,
    CUSTOMER,
    MEAL_TYPE,
    DIMENSIONS,
    NORMALIZED_TABLES,
    PAYMENT_METHOD,
    REJECTED_VISIT,
    RESTAURANT,
    SERVER,
    VISIT,
    Dimension,
)
from tablewright.session import run_concurrently
from tablewright.sources.csv_files import read_csv
from tablewright.sources.inputs import SCHEMAS
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec


def read_visit_file(spark: SparkSession, source: str, **options: bool) -> DataFrame:
    """Read a visit CSV file or a directory of them, passing ``options`` to ``read_csv``."""
    return read_csv(spark, source, SCHEMAS["visit_rows"], **options)


def load_visit_file(
    spark: SparkSession, source: str, target: str, **options: bool
) -> TableSet:
    """Load visits from CSV, staging them as Parquet so each table's job can prune columns."""
    with scratch_scope(spark):
        return load_visits(
            materialize(read_visit_file(spark, source, **options)), target
        )


def load_visits(rows: DataFrame, target: str) -> TableSet:
    """Normalize the materialized source ``rows`` and overwrite the database at ``target``.

    Each visit gets one billing row and one alcohol billing row, all sharing the same key value.
    Invalid rows are written unchanged to ``rejected_visit`` with a rejection reason. Surrogate
    keys are deterministic, so the load is idempotent. Nothing is published unless the written
    tables satisfy all primary and foreign key constraints.
    """
    spark = rows.sparkSession
    database = TableSet(spark, target)
    database.clear()
    cleaned = clean(rows)
    with scratch_scope(spark):
        visits, *_ = run_concurrently(
            spark,
            partial(_assign_visit_keys, database, rows),
            lambda: database.replace(REJECTED_VISIT, rejected_rows(rows)),
            *[partial(_write_dimension, database, cleaned, dim) for dim in DIMENSIONS],
        )

        def write_fact_table(table: TableSpec, *dimensions: Dimension) -> None:
            database.replace(table, with_dimension_keys(visits, database, dimensions))

        run_concurrently(
            spark,
            partial(write_fact_table, VISIT, RESTAURANT, MEAL_TYPE, SERVER, CUSTOMER),
            partial(write_fact_table, BILLING, PAYMENT_METHOD),
            partial(write_fact_table, ALCOHOL_BILLING),
        )
    require_keys(database, NORMALIZED_TABLES)
    database.publish()
    return database


def _write_dimension(database: TableSet, cleaned: DataFrame, member: Dimension) -> None:
    dim_table = member_table(cleaned, member)
    database.replace(member.table, dim_table.rows)
    database.counters[member.key] = dim_table.last


def _assign_visit_keys(database: TableSet, rows: DataFrame) -> DataFrame:
    """Assign visit and billing keys to the valid rows.

    Numbering scans its input twice, so it runs before parsing, with dimension details nulled out.
    """
    null_string = F.lit(None).cast("string")
    pruned = rows.withColumns(
        {name: null_string for dim in DIMENSIONS for name in dim.details}
    )
    numbered = number_rows(filter_valid_rows(pruned), ["visit_id"], "visit_key")
    database.counters["visit_key"] = numbered.last
    return with_defaults(clean(numbered.rows)).withColumn(
        "billing_key", F.col("visit_key")
    )
