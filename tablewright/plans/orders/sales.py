"""Revenue and spending reports, based on order lines with a matching order and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import Lookup, semi_join_lookup, apply_lookups
from tablewright.operators.ranking import filter_extreme_rows
from tablewright.plans.orders.model import OrderBook


def to_hundredths(column_name: str) -> Column:
    """Cast a quantity or price to decimal(12,2) for exact sums. NaN and overflow become null."""
    return F.col(column_name).try_cast("decimal(12,2)")


def _sum_value(alias: str) -> Column:
    return F.sum("value").cast("decimal(38,4)").alias(alias)


def _get_order_line_values(book: OrderBook, orders: DataFrame) -> DataFrame:
    """Join lines to the given orders and product prices, adding ``value`` (quantity * price)."""
    prices = book.products.select("product_id", to_hundredths("price").alias("price"))
    lines = apply_lookups(
        book.lines,
        Lookup(orders, ["order_id"], "inner"),
        Lookup(prices, ["product_id"], "inner"),
    )
    return lines.withColumn("value", to_hundredths("quantity") * F.col("price"))


def get_priced_lines(book: OrderBook) -> DataFrame:
    """Return lines that match an order and product, with quantity and ``price`` as decimal(12,2)."""
    lines = _get_order_line_values(book, book.orders.select("order_id"))
    return lines.withColumn("quantity", to_hundredths("quantity")).drop("value")


def _aggregate_by_employee(book: OrderBook, *aggregates: Column) -> DataFrame:
    lines = _get_order_line_values(book, book.orders.select("order_id"))
    return lines.groupBy("employee_id").agg(_sum_value("total_revenue"), *aggregates)


def _with_employee_names(metrics: DataFrame, book: OrderBook) -> DataFrame:
    return book.employees.select("employee_id", "employee_name").join(
        metrics, "employee_id"
    )


def employee_sales(book: OrderBook) -> DataFrame:
    """Return revenue and distinct order count per employee with sales, highest revenue first."""
    metrics = _aggregate_by_employee(
        book, F.count_distinct("order_id").alias("total_orders")
    )
    return _with_employee_names(metrics, book).orderBy(
        F.desc("total_revenue"), "employee_id"
    )


def top_employee(book: OrderBook) -> DataFrame:
    """Return the employee with the highest revenue, breaking ties by lowest ID."""
    employee_revenue = _with_employee_names(_aggregate_by_employee(book), book)
    return employee_revenue.orderBy(F.desc("total_revenue"), "employee_id").limit(1)


def spend_in_countries(book: OrderBook, countries: Sequence[str]) -> DataFrame:
    """Return the total spend of customers in the given countries."""
    customers = book.customers.filter(F.col("country").isin(*countries))
    orders = apply_lookups(
        book.orders, semi_join_lookup(customers, "customer_id")
    ).select("order_id")
    return _get_order_line_values(book, orders).agg(_sum_value("total_spent"))


def spending_spread(book: OrderBook) -> DataFrame:
    """Return the highest and lowest total spend per country, and their difference."""
    country_lookup = Lookup(
        book.customers.select("customer_id", "country"), ["customer_id"], "inner"
    )
    orders = apply_lookups(book.orders, country_lookup).select("order_id", "country")
    by_country = _get_order_line_values(book, orders).groupBy("country")
    max_spend = F.max("spend")
    min_spend = F.min("spend")
    return by_country.agg(_sum_value("spend")).agg(
        max_spend.alias("highest_spend"),
        min_spend.alias("lowest_spend"),
        (max_spend - min_spend).alias("spending_difference"),
    )


def products_with_most_customers(book: OrderBook) -> DataFrame:
    """Group products by name and return all names tied for the most distinct customers."""
    lines = apply_lookups(
        book.lines,
        Lookup(book.orders.select("order_id", "customer_id"), ["order_id"], "inner"),
        Lookup(
            book.products.select("product_id", "product_name"), ["product_id"], "inner"
        ),
    )
    customer_count = F.count_distinct("customer_id").alias("customer_count")
    counts = lines.groupBy("product_name").agg(customer_count)
    return filter_extreme_rows(counts, F.max, "customer_count")


def products_with_most_units(book: OrderBook) -> DataFrame:
    """Return all product names tied for the most units sold.

    Lines without a matching order are included.
    """
    units = book.lines.groupBy("product_id").agg(
        F.sum(to_hundredths("quantity")).alias("units")
    )
    totals = (
        units.join(book.products, "product_id")
        .groupBy("product_name")
        .agg(F.sum("units").cast("decimal(38,2)").alias("units_sold"))
    )
    return filter_extreme_rows(totals, F.max, "units_sold")
