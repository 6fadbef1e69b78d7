"""Keep derived tables consistent with the fact table within each version of the star schema.

New facts are added incrementally to the monthly revenue, rollup and wide tables without reading
existing facts. A deleted fact cannot be subtracted from a minimum or a distinct count, so the
affected years and markets are recomputed. The wide table denormalizes every attribute, so it is
dropped when an existing fact or dimension row changes. In all cases, the caller must publish.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import semi_join_lookup, apply_lookups
from tablewright.plans.mart import rollups
from tablewright.plans.mart.model import (
    MONTHLY_REVENUE,
    ROLLUP_CUSTOMERS,
    SALES_FACTS,
    TIME_ROLLUP,
)
from tablewright.plans.mart.wide import WIDE_SALES, flatten
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.table_set import TableSet

DERIVED_TABLE_NAMES = (
    MONTHLY_REVENUE.name,
    TIME_ROLLUP.name,
    ROLLUP_CUSTOMERS.name,
    WIDE_SALES,
)

_MARKET_YEAR = ["sale_year", "country", "source_system"]


def keep_monthly_revenue(star: TableSet) -> None:
    """Build the monthly revenue table from all facts. Later writes keep it up to date."""
    _update_monthly_revenue(
        star, MONTHLY_REVENUE.empty(star.spark), star[SALES_FACTS.name]
    )


def keep_time_rollup(star: TableSet) -> None:
    """Build the time rollup from all facts. Later writes keep it up to date."""
    star.drop(ROLLUP_CUSTOMERS.name)
    _update_time_rollup(star, TIME_ROLLUP.empty(star.spark), star[SALES_FACTS.name])


def update_incrementally(star: TableSet, new_facts: DataFrame) -> None:
    """Incrementally update the existing derived tables with newly appended facts."""
    jobs = {
        MONTHLY_REVENUE.name: lambda: _update_monthly_revenue(
            star, star[MONTHLY_REVENUE.name], new_facts
        ),
        TIME_ROLLUP.name: lambda: _update_time_rollup(
            star, star[TIME_ROLLUP.name], new_facts
        ),
        WIDE_SALES: lambda: star.append(
            star.specs[WIDE_SALES], _flatten_facts(star, new_facts)
        ),
    }
    if ROLLUP_CUSTOMERS.name not in star:
        jobs[TIME_ROLLUP.name] = partial(keep_time_rollup, star)
    run_concurrently(star.spark, *(job for name, job in jobs.items() if name in star))


def recompute_aggregates(star: TableSet, changed_facts: DataFrame) -> None:
    """Recompute the aggregates for the years and markets affected by ``changed_facts``."""
    star.drop(WIDE_SALES)
    with scratch_scope(star.spark):
        stale_keys = materialize(changed_facts.select(_MARKET_YEAR).distinct())
        years = [
            year for (year,) in stale_keys.select("sale_year").distinct().collect()
        ]
        pruned_facts = star[SALES_FACTS.name].filter(F.col("sale_year").isin(years))
        affected_facts = apply_lookups(
            pruned_facts, semi_join_lookup(stale_keys, *_MARKET_YEAR)
        )

        def drop_stale_rows(
            df: DataFrame, year: Column = F.col("sale_year")
        ) -> DataFrame:
            unaffected_rows = df.withColumn("sale_year", year).join(
                stale_keys, _MARKET_YEAR, "anti"
            )
            return unaffected_rows.select(df.columns)

        def recompute_monthly_revenue() -> None:
            year = F.year("month_start")
            _update_monthly_revenue(
                star, drop_stale_rows(star[MONTHLY_REVENUE.name], year), affected_facts
            )

        def recompute_time_rollup() -> None:
            star.rewrite(ROLLUP_CUSTOMERS.name, stale_keys, drop_stale_rows)
            year = F.expr("int(time_key div 10000)")
            _update_time_rollup(
                star, drop_stale_rows(star[TIME_ROLLUP.name], year), affected_facts
            )

        jobs = {
            MONTHLY_REVENUE.name: recompute_monthly_revenue,
            TIME_ROLLUP.name: recompute_time_rollup,
        }
        if ROLLUP_CUSTOMERS.name not in star:
            jobs[TIME_ROLLUP.name] = partial(keep_time_rollup, star)
        run_concurrently(
            star.spark, *(job for name, job in jobs.items() if name in star)
        )


def _update_monthly_revenue(
    star: TableSet, monthly_revenue: DataFrame, facts: DataFrame
) -> None:
    star.replace(
        MONTHLY_REVENUE, rollups.add_to_monthly_revenue(monthly_revenue, facts)
    )


def _update_time_rollup(star: TableSet, rollup: DataFrame, facts: DataFrame) -> None:
    existing_customers = star.read_or_empty(ROLLUP_CUSTOMERS)
    new_customers = star.append(
        ROLLUP_CUSTOMERS, rollups.new_customers(existing_customers, facts)
    )
    star.replace(TIME_ROLLUP, rollups.add_to_time_rollup(rollup, facts, new_customers))


def _flatten_facts(star: TableSet, facts: DataFrame) -> DataFrame:
    return flatten(ChainMap({SALES_FACTS.name: facts}, star))
