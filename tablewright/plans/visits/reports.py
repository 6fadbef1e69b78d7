"""Revenue reports on visits. Revenue is food plus alcohol, excluding tips and discounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import ratio
from tablewright.operators.profiling import estimate_quantiles
from tablewright.plans.visits.model import (
    CUSTOMER,
    DIMENSIONS,
    PAYMENT_METHOD,
    RESTAURANT,
    SERVER,
    UNKNOWN,
    Dimension,
)
from tablewright.plans.visits.requests import get_requested_visits
from tablewright.plans.visits.views import LoadedVisits, VisitView, published_details

BILL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _with_revenue(view: VisitView, *dimensions: Dimension) -> DataFrame:
    revenue = F.col("food_bill") + F.zeroifnull("alcohol_bill")
    return view.details(*dimensions).withColumn("revenue", revenue)


def restaurant_revenue(view: VisitView, loyalty_only: bool = True) -> DataFrame:
    """Aggregate visits, distinct customers and revenue per restaurant, highest revenue first.

    If ``loyalty_only`` is False, anonymous visits count toward visits but not customers.
    """
    visits = _with_revenue(view, RESTAURANT, CUSTOMER)
    if loyalty_only:
        visits = visits.filter("loyalty_member")
    customer = F.when(~F.col(CUSTOMER.name).eqNullSafe(UNKNOWN), F.col(CUSTOMER.key))
    per_customer = visits.groupBy(
        "restaurant", customer.alias("customer"), "loyalty_member"
    ).agg(F.count("*").alias("visits"), F.sum("revenue").alias("revenue"))
    return (
        per_customer.groupBy("restaurant")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.count("customer").alias("unique_customers"),
            F.count_if("loyalty_member").alias("loyalty_customers"),
            F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "restaurant")
    )


def annual_revenue(view: VisitView) -> DataFrame:
    """Aggregate revenue, average spend per party and average party size by year."""
    visit_count = F.count("*")
    return (
        _with_revenue(view)
        .groupBy(F.year("visit_date").alias("visit_year"))
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"),
            ratio(F.sum("revenue"), visit_count, 2)
            .cast("decimal(20,2)")
            .alias("avg_per_party"),
            ratio(F.sum("party_size"), visit_count, 2)
            .cast("decimal(20,2)")
            .alias("avg_party_size"),
        )
        .orderBy("visit_year")
    )


def revenue_trend(view: VisitView) -> DataFrame:
    """Fit a least-squares line to each restaurant's yearly revenue and project the next year."""
    yearly_revenue = (
        _with_revenue(view, RESTAURANT)
        .groupBy("restaurant", F.year("visit_date").alias("year"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    slope = F.regr_slope("revenue", "year")
    next_year = F.max("year") + 1
    return yearly_revenue.groupBy("restaurant").agg(
        F.count("*").cast("int").alias("year_count"),
        next_year.alias("next_year"),
        slope.alias("slope"),
        (F.avg("revenue") + slope * (next_year - F.avg("year"))).alias(
            "projected_revenue"
        ),
    )


def bill_quantiles(view: VisitView) -> DataFrame:
    """Estimate the median and upper quantiles of revenue per visit at each restaurant."""
    visits = _with_revenue(view, RESTAURANT)
    estimates = estimate_quantiles(visits, "restaurant", "revenue", BILL_QUANTILES)
    return estimates.withColumnRenamed("row_count", "visits")


def latest_visit(view: VisitView) -> DataFrame:
    """Return the most recently added visit as one denormalized row."""
    return (
        view.newest()
        .details(RESTAURANT, CUSTOMER, SERVER, PAYMENT_METHOD)
        .select(
            "visit_id",
            "visit_date",
            "restaurant",
            "customer_name",
            "customer_phone",
            "customer_email",
            "server_name",
            "server_emp_id",
            "payment_method",
            "food_bill",
            "tip_amount",
            "discount_applied",
            "alcohol_bill",
        )
    )


def visit_listing(view: LoadedVisits) -> DataFrame:
    """Join all eight tables into one denormalized row per visit."""
    return view.details(*DIMENSIONS).select(
        "visit_key",
        "visit_id",
        "restaurant",
        "visit_date",
        "meal_type",
        "party_size",
        "wait_time",
        "customer_name",
        "customer_email",
        "server_name",
        "server_emp_id",
        "payment_method",
        "food_bill",
        "tip_amount",
        "discount_applied",
        "ordered_alcohol",
        "alcohol_bill",
    )


def service_totals(published_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the catalog tables by restaurant, meal type and payment method.

    Returns visit, customer and server counts along with food, alcohol and tip totals.
    """
    sums = {
        "food_total": "food_bill",
        "alcohol_total": "alcohol_bill",
        "tip_total": "tip_amount",
    }
    return (
        published_details(published_tables, *DIMENSIONS)
        .groupBy("restaurant", "meal_type", "payment_method")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("customer_name").alias("customers"),
            F.count_distinct("server_name").alias("servers"),
            *(
                F.zeroifnull(F.sum(col)).cast("decimal(38,4)").alias(name)
                for name, col in sums.items()
            ),
        )
    )


def request_listing(database: Mapping[str, DataFrame]) -> DataFrame:
    """Return the visits added by requests, with their dimension keys, names and revenue."""
    view = LoadedVisits(database, get_requested_visits(database))
    return _with_revenue(view, RESTAURANT, CUSTOMER, SERVER).select(
        "request_id",
        "visit_key",
        "restaurant_key",
        "customer_key",
        "server_key",
        F.col("restaurant").alias("restaurant_name"),
        "customer_name",
        "server_name",
        "visit_date",
        F.col("revenue").cast("decimal(19,4)"),
    )
