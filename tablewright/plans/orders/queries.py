"""Entry points that run the order reports on a folder of TPC-H style tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.constraints import find_duplicate_keys
from tablewright.plans.orders import customers, sales, suppliers
from tablewright.plans.orders.model import read_order_book
from tablewright.sources.inputs import read_input


def order_report_figures(
    spark: SparkSession, folder: str, prefix: str = "RED"
) -> DataFrame:
    """Return the order report's five summary metrics."""
    return customers.key_figures(read_order_book(spark, folder), prefix)


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders for each customer with at least one order."""
    return customers.orders_per_customer(read_order_book(spark, folder))


def orders_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders delivered by each shipper."""
    return customers.orders_per_shipper(read_order_book(spark, folder))


def top_country_by_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country with the most customers."""
    return customers.top_country(read_order_book(spark, folder))


def customers_without_orders(
    spark: SparkSession, folder: str, since: date = date(2001, 1, 1)
) -> DataFrame:
    """Return customers with no orders on or after the given date."""
    return customers.without_orders_since(read_order_book(spark, folder), since)


def latest_order_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer who placed the latest order."""
    return customers.latest_order(read_order_book(spark, folder))


def employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and distinct order count per employee."""
    return sales.employee_sales(read_order_book(spark, folder))


def top_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee with the highest revenue."""
    return sales.top_employee(read_order_book(spark, folder))


def spend_in_countries(
    spark: SparkSession,
    folder: str,
    countries: tuple[str, ...] = ("NATION_3", "NATION_24"),
) -> DataFrame:
    """Return the total spend of customers in the given countries."""
    return sales.spend_in_countries(read_order_book(spark, folder), countries)


def spending_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the difference between the highest and lowest total spend per country."""
    return sales.spending_spread(read_order_book(spark, folder))


def products_most_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product names ordered by the most distinct customers."""
    return sales.products_with_most_customers(read_order_book(spark, folder))


def products_most_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product names with the most units sold."""
    return sales.products_with_most_units(read_order_book(spark, folder))


def supplier_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return all suppliers with their country, sorted by name."""
    return suppliers.listing(read_order_book(spark, folder))


def suppliers_per_country(
    spark: SparkSession, folder: str, threshold: int = 10
) -> DataFrame:
    """Count suppliers per country, flagging countries above the threshold."""
    return suppliers.per_country(read_order_book(spark, folder), threshold)


def supplier_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product count and average product price per supplier."""
    return suppliers.product_ranges(read_order_book(spark, folder))


def suppliers_fewest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names of the suppliers that offer the fewest products."""
    return suppliers.fewest_products(read_order_book(spark, folder))


def repeated_order_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (order key, line number) pairs in the order lines."""
    return find_duplicate_keys(
        read_input(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"]
    )
