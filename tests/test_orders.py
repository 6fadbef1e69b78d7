from datetime import date
from decimal import Decimal

import pytest

from tablewright.cli import main
from tablewright.plans.orders import customers, duckdb_sql, queries, suppliers
from tablewright.plans.orders.model import read_trading_book
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_df,
    name_of,
    get_physical_plan,
    tuples,
)

EXPECTED_SQL = {
    queries.order_report_figures: duckdb_sql.KEY_FIGURES,
    queries.orders_per_customer: duckdb_sql.ORDERS_PER_CUSTOMER,
    queries.orders_by_shipper: duckdb_sql.ORDERS_PER_SHIPPER,
    queries.top_country_by_customers: duckdb_sql.TOP_COUNTRY,
    queries.customers_without_orders: duckdb_sql.CUSTOMERS_WITHOUT_ORDERS,
    queries.latest_order_customer: duckdb_sql.LATEST_ORDER,
    queries.employee_sales: duckdb_sql.EMPLOYEE_SALES,
    queries.top_employee: duckdb_sql.TOP_EMPLOYEE,
    queries.spend_in_countries: duckdb_sql.SPEND_IN_COUNTRIES,
    queries.spending_spread: duckdb_sql.SPENDING_SPREAD,
    queries.products_most_customers: duckdb_sql.PRODUCTS_WITH_MOST_CUSTOMERS,
    queries.products_most_units: duckdb_sql.PRODUCTS_WITH_MOST_UNITS,
    queries.supplier_listing: duckdb_sql.SUPPLIER_LISTING,
    queries.suppliers_per_country: duckdb_sql.SUPPLIERS_PER_COUNTRY,
    queries.supplier_product_report: duckdb_sql.PRODUCT_RANGES,
    queries.suppliers_fewest_products: duckdb_sql.SUPPLIERS_WITH_FEWEST_PRODUCTS,
    queries.repeated_order_line_keys: duckdb_sql.REPEATED_LINE_KEYS,
}
ORDERED_QUERIES = {
    queries.orders_per_customer,
    queries.orders_by_shipper,
    queries.employee_sales,
    queries.supplier_listing,
    queries.suppliers_per_country,
    queries.supplier_product_report,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        EXPECTED_SQL[query],
        folder,
        ordered=query in ORDERED_QUERIES,
    )


def test_report_prunes_unused_country_column(spark):
    assert "n_name" not in get_physical_plan(
        queries.orders_per_customer(spark, data_folder("sf0.001"))
    )


def test_reports_run_on_a_trading_database(spark, tmp_path):
    # All names are made up for the test.
    order_date = date(2024, 1, 1)
    tables = {
        "Customers": (
            "CustomerID int, CustomerName string, Country string",
            [(1, "Acme", "Osk")],
        ),
        "Employees": (
            "EmployeeID int, FirstName string, LastName string",
            [(1, "Kim", "Lee"), (2, "Max", "Poe")],
        ),
        "Shippers": ("ShipperID int, ShipperName string", [(1, "Swift")]),
        "Suppliers": (
            "SupplierID int, SupplierName string, ContactName string, Country string",
            [(1, "Alder", "Zoe", "Osk"), (2, "Birch", "Al", "Wen")],
        ),
        "Products": (
            "ProductID int, ProductName string, SupplierID int, Price decimal(10,2)",
            [(1, "Tea", 1, Decimal("2.50")), (2, "Teak", 2, Decimal(9))],
        ),
        "Orders": (
            "OrderID int, CustomerID int, EmployeeID int, ShipperID int, OrderDate date",
            [
                (10, 1, 1, 1, order_date),
                (11, 1, 1, 1, order_date),
                (12, 404, 404, 404, date(2023, 1, 1)),
            ],
        ),
        "OrderDetails": (
            "OrderDetailID int, OrderID int, ProductID int, Quantity int",
            [
                (1, 10, 1, 2),
                (2, 11, 1, 1),
                (3, 12, 1, 1),
                (4, 404, 1, 1),
                (5, 10, 404, 1),
            ],
        ),
    }
    for name, table in tables.items():
        make_df(spark, *table).write.parquet(f"{tmp_path}/{name}.parquet")

    def run_cli(*args):
        main([*map(str, args), "--output", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    assert tuples(run_cli("order-report", "employees", tmp_path)) == [
        (1, "Kim Lee", Decimal("7.5"), 2)
    ]
    totals_df = run_cli("backfill-totals", tmp_path, tmp_path / "totals", "--trading")
    assert tuples(totals_df, "LastName", "total_sold") == [
        ("Lee", Decimal("7.5")),
        ("Poe", 0),
    ]
    order_book = read_trading_book(spark, str(tmp_path))
    assert tuples(customers.key_figures(order_book, "tea")) == [(10, 1, 2, 1, 2)]
    assert tuples(customers.orders_per_shipper(order_book))[-1] == ("Swift", 2)
    assert tuples(suppliers.fewest_products(order_book)) == [("Alder", 1), ("Birch", 1)]
    by_contact_df = suppliers.listing(order_book, sort_by="ContactName")
    assert tuples(by_contact_df, "place", "supplier_name") == [
        (1, "Birch"),
        (2, "Alder"),
    ]
