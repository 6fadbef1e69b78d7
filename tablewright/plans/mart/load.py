"""Load the star schema: dimensions first, then the facts that reference them."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.constraints import require_keys
from tablewright.operators.lookups import join_null_safe, filter_by_batch_keys
from tablewright.plans.mart import audit, derived
from tablewright.plans.mart.dimensions import (
    CONFORMED_DIMENSIONS,
    Dimension,
    build_time_dimension,
    get_home_countries,
)
from tablewright.plans.mart.facts import (
    conform_delivered_sales,
    with_dimension_keys,
    with_sale_ids,
)
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    DIM_LOCATION,
    DIM_TIME,
    DROPPED_SALES,
    HOME_COUNTRY,
    SALES_FACTS,
    WITHDRAWN,
    Calendar,
    Sources,
)
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

LOAD_COUNTS = "load_counts"
REPEATED_COUNTRIES = "repeated_countries"


def load_star(
    sources: Sources,
    target: str,
    load_time: datetime | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    aggregates: bool = False,
) -> TableSet:
    """Fully reload the star schema at ``target`` and publish it with two audit reports.

    ``load_time`` is the dimension row timestamp and defaults to the current UTC time. Keys are
    deterministic, so reloading the same sources gives the same result. ``aggregates`` also builds
    the monthly revenue and time rollup tables, which all subsequent changes keep up to date.
    """
    star = TableSet(sources.films.sparkSession, target)
    replace_dimensions(star, sources, load_time, calendar)
    load_facts = partial(_append_facts, star, _get_delivered_sales(sources))
    run_concurrently(star.spark, load_facts, *build_report_jobs(star, sources))
    if aggregates:
        aggregate_jobs = (derived.keep_monthly_revenue, derived.keep_time_rollup)
        run_concurrently(star.spark, *[partial(job, star) for job in aggregate_jobs])
    star.publish()
    return star


def load_delivery(
    sources: Sources, target: str, load_time: datetime | None = None
) -> TableSet:
    """Append a delivery's new dimension members and sales to the star schema at ``target``.

    Existing members and facts are never updated, so deliveries can safely overlap or be replayed.
    """
    star = TableSet(sources.films.sparkSession, target)
    timestamp = load_time or utc_now()

    def append_new_members(dimension: Dimension) -> None:
        star.append(dimension.table, dimension.additions(star, sources, timestamp))

    def append_new_facts() -> None:
        new_facts = add_new_sales(star, _get_delivered_sales(sources))
        require_keys(
            {SALES_FACTS.name: new_facts}, [replace(SALES_FACTS, foreign_keys=())]
        )

    with scratch_scope(star.spark):
        jobs = [
            partial(append_new_members, dimension) for dimension in CONFORMED_DIMENSIONS
        ]
        run_concurrently(star.spark, *jobs, partial(note_home_countries, star, sources))
    run_concurrently(star.spark, append_new_facts, *build_report_jobs(star, sources))
    star.publish()
    return star


def add_sales(payments: DataFrame, invoice_lines: DataFrame, target: str) -> TableSet:
    """Load a sales-only delivery, looking up keys and countries in the tables at ``target``."""
    star = TableSet(payments.sparkSession, target)
    add_new_sales(star, conform_delivered_sales(payments, invoice_lines))
    star.publish()
    return star


def note_home_countries(star: TableSet, sources: Sources) -> None:
    """Upsert each incoming film customer's current country for use by subsequent sales."""
    existing = star[HOME_COUNTRY.name]
    updates = materialize(
        join_null_safe(get_home_countries(sources), existing, existing.columns, "anti")
    )
    delete_by_keys(star, HOME_COUNTRY.name, updates.select(*HOME_COUNTRY.key))
    star.append(HOME_COUNTRY, updates)


def delete_by_keys(star: TableSet, table_name: str, keys: DataFrame) -> None:
    """Delete the rows matching ``keys``, rewriting only the affected partitions."""
    rows_to_delete = star[table_name].join(keys, keys.columns, "semi")
    star.rewrite(
        table_name, rows_to_delete, lambda df: df.join(keys, keys.columns, "anti")
    )


def allocate_run_number(star: TableSet) -> int:
    """Increment and return the run number used to tag this run's facts."""
    star.counters["run_no"] = star.counters.get("run_no", 0) + 1
    return star.counters["run_no"]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the dimension timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _get_delivered_sales(sources: Sources) -> DataFrame:
    return conform_delivered_sales(sources.film_payments, sources.music_invoice_lines)


def build_report_jobs(star: TableSet, sources: Sources) -> list[Callable[[], None]]:
    """Return the jobs that overwrite the two dimension audit reports."""

    def write_report(name: str, df: DataFrame) -> None:
        star.replace(TableSpec.like(name, df), df)

    return [
        lambda: write_report(LOAD_COUNTS, audit.load_counts(star, sources)),
        lambda: write_report(
            REPEATED_COUNTRIES, audit.repeated_countries(star[DIM_LOCATION.name])
        ),
    ]


def replace_dimensions(
    star: TableSet,
    sources: Sources,
    load_time: datetime | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Clear all tables, including facts, and rebuild the four dimensions. Does not publish."""
    timestamp = load_time or utc_now()

    def write_dimension(dimension: Dimension) -> None:
        star.replace(dimension.table, dimension.build(sources, timestamp))

    star.clear()
    with scratch_scope(star.spark):
        run_concurrently(
            star.spark,
            *[
                partial(write_dimension, dimension)
                for dimension in CONFORMED_DIMENSIONS
            ],
            lambda: star.replace(DIM_TIME, build_time_dimension(star.spark, calendar)),
            lambda: star.replace(HOME_COUNTRY, get_home_countries(sources)),
        )


def add_new_sales(star: TableSet, delivered: DataFrame) -> DataFrame:
    """Append sales not yet in the fact table and return the new facts. Does not publish.

    Previously dropped sales are retried unless withdrawn, and appear in ``dropped_sales`` at most
    once. Tables derived from the facts are updated incrementally.
    """
    key_columns = list(SALES_FACTS.key)
    with scratch_scope(star.spark):
        incoming = with_sale_ids(delivered)
        existing = filter_by_batch_keys(
            star.read_or_empty(SALES_FACTS), incoming, "sales_fact_id"
        )
        withdrawn = star.read_or_empty(DROPPED_SALES).filter(
            F.col("missing_keys") == WITHDRAWN
        )
        excluded_keys = existing.select(key_columns).unionByName(
            withdrawn.select(key_columns)
        )
        new_sales = materialize(
            incoming.dropDuplicates(key_columns).join(
                excluded_keys, key_columns, "anti"
            )
        )
        if DROPPED_SALES.name in star:
            delete_by_keys(star, DROPPED_SALES.name, new_sales.select(key_columns))
        new_facts = _append_facts(star, new_sales)
    derived.update_incrementally(star, new_facts)
    return new_facts


def _append_facts(star: TableSet, delivered: DataFrame) -> DataFrame:
    """Look up keys and append facts in one write. Sales missing a key go to ``dropped_sales``."""
    with scratch_scope(star.spark):
        sales_with_keys = with_sale_ids(with_dimension_keys(delivered, star))
        sales_with_run_no = sales_with_keys.withColumn(
            "run_no", F.lit(allocate_run_number(star))
        )
        has_all_keys = F.col("missing_keys").isNull()
        new_facts, dropped_sales = star.append_where(
            SALES_FACTS, sales_with_run_no, has_all_keys
        )
    star.append(DROPPED_SALES, dropped_sales)
    return new_facts
