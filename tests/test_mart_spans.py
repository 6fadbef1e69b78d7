from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.plans.mart import derived
from tablewright.plans.mart.model import Calendar
from tablewright.plans.mart.spans import (
    iter_covering_periods,
    compute_customer_retention,
    summarize_spans,
)
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec
from tests.support import make_df, get_physical_plan, tuples

SPANS = {
    "leap day": Calendar(date(2024, 2, 29), date(2024, 2, 29)),
    "across a new year": Calendar(date(2023, 11, 28), date(2024, 7, 2)),
    "everything": Calendar(date(2000, 1, 1), date(2030, 12, 31)),
    "without sales": Calendar(date(2024, 5, 1), date(2024, 5, 31)),
    "backwards": Calendar(date(2024, 3, 2), date(2024, 3, 1)),
}


def sales():
    """Generate sales with multi-country customers, one hot customer and no rows in May or June."""
    rng = Random(1)
    days = (date(2023, 10, 20) + timedelta(rng.randrange(480)) for _ in range(3000))
    customers = [*range(-70, 330), *[63] * 200]
    return [
        (day, rng.choice(customers), rng.choice("AAB"), Decimal(rng.randrange(-2, 9)))
        for day in days
        if day.month not in (5, 6)
    ]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a mart with aggregates from two batches and no fact table."""

    def make_facts_df(rows):
        schema = "transaction_date date, customer_key long, country string, amount decimal(10,2)"
        extra_columns = [
            "'FILM' AS source_system",
            "2 AS quantity",
            "year(transaction_date) AS sale_year",
        ]
        return make_df(spark, schema, rows).selectExpr("*", *extra_columns)

    tables = TableSet(spark, str(tmp_path_factory.mktemp("star")))
    first_batch_df = make_facts_df(sales()[::2])
    tables.replace(TableSpec.like("sales_facts", first_batch_df), first_batch_df)
    derived.keep_time_rollup(tables)
    tables.drop("sales_facts")
    derived.update_incrementally(tables, make_facts_df(sales()[1::2]))
    return tables


@given(st.dates(date(1999, 1, 1), date(2026, 1, 1)), st.integers(-1, 900))
def test_covering_periods_use_coarsest_grain_within_span(first_day, length):
    def iter_enclosing_periods(day):
        for level, months in {"YEAR": 12, "QUARTER": 3, "MONTH": 1}.items():
            yield level, date(day.year, day.month - (day.month - 1) % months, 1)
        yield "DAY", day

    last_day = first_day + timedelta(length)
    out_of_bounds = {
        *iter_enclosing_periods(first_day - timedelta(1)),
        *iter_enclosing_periods(last_day + timedelta(1)),
    }
    days = (first_day + timedelta(n) for n in range(length + 1))
    coarsest_periods = [
        next(p for p in iter_enclosing_periods(day) if p not in out_of_bounds)
        for day in days
    ]
    assert list(iter_covering_periods(Calendar(first_day, last_day))) == list(
        dict.fromkeys(coarsest_periods)
    )


@pytest.mark.parametrize("by", [[], ["country"]], ids=["in all", "by country"])
def test_span_summaries_match_raw_sales_aggregates(star, by):
    groups = defaultdict(list)
    for day, customer, country, amount in sales():
        for name, span in SPANS.items():
            if span.first_day <= day <= span.last_day:
                groups[name, *[country][: len(by)]].append((customer, amount))
    expected = []
    for group_key, group_sales in sorted(groups.items()):
        customers, amounts = zip(*group_sales, strict=True)
        expected.append(
            (
                *group_key,
                sum(amounts),
                min(amounts),
                len(set(customers)),
                len(group_sales),
            )
        )
    measures = ["total_revenue", "min_revenue", "customer_count", "transaction_count"]
    assert tuples(summarize_spans(star, SPANS, by), "span", *by, *measures) == expected


def test_span_summary_prunes_year_partitions_and_pushes_down_period_filter(star):
    plan = get_physical_plan(
        summarize_spans(star, {"spring": Calendar(date(2024, 4, 1), date(2024, 6, 30))})
    )
    partition_filters = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert partition_filters and all("= 2024)" in line for line in partition_filters)
    assert "EqualTo(time_level,QUARTER)" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "level, months, by", [("MONTH", 1, ["country"]), ("YEAR", 12, [])]
)
def test_retention_matches_set_based_reference(star, level, months, by):
    customers_by_group = defaultdict(lambda: defaultdict(set))
    for day, customer, country, _ in sales():
        customers_by_group[(country,)[: len(by)]][
            (12 * day.year + day.month - 1) // months
        ].add(customer)
    expected = []
    latest_period = max(map(max, customers_by_group.values()))
    for group_key, customers_by_period in customers_by_group.items():
        seen = set()
        for period in range(min(customers_by_period), latest_period + 1):
            current = customers_by_period[period]
            previous = customers_by_period[period - 1]
            year, month = divmod(period * months, 12)
            segments = [
                current,
                current - seen,
                current & previous,
                (current & seen) - previous,
                previous - current,
            ]
            if current or previous:
                expected.append(
                    (date(year, month + 1, 1), *group_key, *map(len, segments))
                )
            seen |= current
    assert tuples(compute_customer_retention(star, level, by)) == sorted(expected)


def test_rejects_missing_rollup_and_unsupported_dimension_or_level(star):
    with pytest.raises(ValueError, match="keeps no rollup"):
        summarize_spans({}, SPANS)
    with pytest.raises(ValueError, match="not kept by city"):
        summarize_spans(star, SPANS, ["city"])
    with pytest.raises(ValueError, match="level"):
        compute_customer_retention(star, "WEEK")
