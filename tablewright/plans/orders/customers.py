"""Reports on customer order frequency and recency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.text import has_prefix
from tablewright.operators.lookups import semi_join_lookup, apply_lookups
from tablewright.plans.orders.model import OrderBook


def _get_latest_order(orders: DataFrame) -> DataFrame:
    return orders.orderBy(F.desc("order_date"), "order_id").limit(1)


def orders_per_customer(book: OrderBook) -> DataFrame:
    """Count orders for each customer with at least one order, sorted by ascending count."""
    counts = book.orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    counts_with_names = book.customers.select("customer_id", "customer_name").join(
        counts, "customer_id"
    )
    return counts_with_names.orderBy("order_count", "customer_id")


def orders_per_shipper(book: OrderBook) -> DataFrame:
    """Count the orders delivered by each shipper, sorted by shipper name."""
    by_shipper = book.orders.filter(all_not_null("shipper_name")).groupBy(
        "shipper_name"
    )
    return by_shipper.agg(F.count("*").alias("total_orders")).orderBy("shipper_name")


def top_country(book: OrderBook) -> DataFrame:
    """Return the country with the most customers. Nulls form one group, which sorts last in ties."""
    counts = book.customers.groupBy("country").agg(F.count("*").alias("num_customers"))
    return counts.orderBy(F.desc("num_customers"), F.asc_nulls_last("country")).limit(1)


def without_orders_since(book: OrderBook, since: date) -> DataFrame:
    """Return customers with no orders on or after ``since``, flagging those who never ordered."""
    recent_count = F.count_if(F.to_date("order_date") >= since.isoformat())
    activity = book.orders.groupBy("customer_id").agg(recent_count.alias("recent"))
    return (
        book.customers.join(activity, "customer_id", "left")
        .filter(F.zeroifnull("recent") == 0)
        .select(
            "customer_id",
            "customer_name",
            F.col("recent").isNull().alias("never_ordered"),
        )
    )


def latest_order(book: OrderBook) -> DataFrame:
    """Return the latest order that has a matching customer, with the customer's name and country."""
    order = _get_latest_order(
        apply_lookups(book.orders, semi_join_lookup(book.customers, "customer_id"))
    )
    return order.join(book.customers, "customer_id").select(
        "order_id", "customer_name", "country"
    )


def key_figures(book: OrderBook, product_prefix: str) -> DataFrame:
    """Return the order report's five summary metrics as a single row.

    These are the latest order ID and the counts of employees without orders, products whose name
    has the prefix (case-insensitive), countries with an order, and suppliers that offer a product.
    """
    active_employee_ids = (
        apply_lookups(book.lines, semi_join_lookup(book.orders, "order_id"))
        .select("employee_id")
        .distinct()
    )
    active_customer_ids = book.orders.select("customer_id").distinct()
    employees_without_orders = book.employees.join(
        active_employee_ids, "employee_id", "anti"
    )
    matching_products = book.products.filter(
        has_prefix(F.col("product_name"), product_prefix)
    )
    customers_with_orders = book.customers.join(
        active_customer_ids, "customer_id", "semi"
    )
    offers = apply_lookups(book.offers, semi_join_lookup(book.products, "product_id"))
    metrics = {
        "latest_order_id": _get_latest_order(book.orders).select("order_id"),
        "employees_without_orders": employees_without_orders.agg(F.count("*")),
        "prefix_products": matching_products.agg(F.count("*")),
        "countries_with_orders": customers_with_orders.agg(F.count_distinct("country")),
        "unique_suppliers": offers.agg(F.count_distinct("supplier_id")),
    }
    single_row_df = book.orders.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        [metric.scalar().alias(name) for name, metric in metrics.items()]
    )
