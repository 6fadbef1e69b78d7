"""The order book data model used by the reports, with readers for two common source schemas."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.inputs import input_path, read_input

TRADING_TABLES = (
    "Customers",
    "Employees",
    "OrderDetails",
    "Orders",
    "Products",
    "Shippers",
    "Suppliers",
)


class OrderBook(NamedTuple):
    """The seven input tables of the order reports.

    The first five have a unique key in their first column. Foreign keys are not enforced.

    customers  customer_id, customer_name, country
    employees  employee_id, employee_name, and any extra columns
    suppliers  supplier_id, supplier_name, country, and any extra columns
    products   product_id, product_name, price
    orders     order_id, customer_id, order_date, shipper_name, and optionally employee_id
    lines      order_id, product_id, employee_id, quantity, and any extra columns, such as line_id
    offers     supplier_id, product_id; duplicates are ignored
    """

    customers: DataFrame
    employees: DataFrame
    suppliers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    offers: DataFrame


def read_order_book(spark: SparkSession, folder: str) -> OrderBook:
    """Read the TPC-H style tables in a folder as an order book.

    This schema has no employees or shippers, so a line's supplier is used as its employee and an
    order's priority as its shipper. A supplier's offers are derived from the parts on its lines.
    """

    def read_table(name: str, *columns: str) -> DataFrame:
        return read_input(spark, folder, name).selectExpr(*columns)

    def with_country(df: DataFrame) -> DataFrame:
        country = F.try_element_at(country_map, "nation_id")
        return df.withColumn("country", country).drop("nation_id")

    # This schema has 25 nations at any scale factor. Unlike a join, a map costs nothing when unused.
    nations = read_table("nation", "struct(n_nationkey, n_name) AS entry")
    country_map = nations.agg(F.map_from_entries(F.collect_list("entry"))).scalar()
    customers = read_table("customer", "c_custkey", "c_name", "c_nationkey")
    suppliers = read_table(
        "supplier", "s_suppkey", "s_name", "s_nationkey", "s_acctbal"
    )
    parts = read_table("part", "p_partkey", "p_name", "p_retailprice")
    orders = read_table(
        "orders", "o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"
    )
    lines = read_input(spark, folder, "lineitem").drop("l_linenumber")
    detail_columns = ("quantity", "return_flag", "line_status", "ship_date")
    return OrderBook(
        customers=with_country(
            customers.toDF("customer_id", "customer_name", "nation_id")
        ),
        employees=suppliers.toDF(
            "employee_id", "employee_name", "nation_id", "account_balance"
        ),
        suppliers=with_country(
            suppliers.drop("s_acctbal").toDF(
                "supplier_id", "supplier_name", "nation_id"
            )
        ),
        products=parts.toDF("product_id", "product_name", "price"),
        orders=orders.toDF("order_id", "customer_id", "order_date", "shipper_name"),
        lines=lines.toDF("order_id", "product_id", "employee_id", *detail_columns),
        offers=lines.selectExpr("l_suppkey AS supplier_id", "l_partkey AS product_id"),
    )


def read_trading_book(spark: SparkSession, folder: str) -> OrderBook:
    """Read one ``<Table>.parquet`` per table from a folder and apply ``build_trading_order_book``."""
    tables = {
        name: spark.read.parquet(input_path(folder, name)) for name in TRADING_TABLES
    }
    return build_trading_order_book(tables)


def build_trading_order_book(tables: Mapping[str, DataFrame]) -> OrderBook:
    """Build an order book from a trading company's normalized database.

    Expects the tables listed in ``TRADING_TABLES``. In this schema, each order has one employee
    and one shipper, and each product has one supplier.
    """
    orders = tables["Orders"]
    products = tables["Products"]
    orders_with_shippers = orders.join(tables["Shippers"], "ShipperID", "left")
    order_lines = tables["OrderDetails"].join(orders, "OrderID", "left")
    line_id_exprs = (
        ["OrderDetailID AS line_id"] if "OrderDetailID" in order_lines.columns else []
    )
    return OrderBook(
        customers=tables["Customers"].selectExpr(
            "CustomerID AS customer_id",
            "CustomerName AS customer_name",
            "Country AS country",
        ),
        employees=tables["Employees"]
        .selectExpr("*", "concat_ws(' ', FirstName, LastName) AS employee_name")
        .withColumnRenamed("EmployeeID", "employee_id"),
        suppliers=tables["Suppliers"].withColumnsRenamed(
            {
                "SupplierID": "supplier_id",
                "SupplierName": "supplier_name",
                "Country": "country",
            }
        ),
        products=products.selectExpr(
            "ProductID AS product_id", "ProductName AS product_name", "Price AS price"
        ),
        orders=orders_with_shippers.selectExpr(
            "OrderID AS order_id",
            "CustomerID AS customer_id",
            "OrderDate AS order_date",
            "ShipperName AS shipper_name",
            "EmployeeID AS employee_id",
        ),
        lines=order_lines.selectExpr(
            "OrderID AS order_id",
            "ProductID AS product_id",
            "EmployeeID AS employee_id",
            "Quantity AS quantity",
            *line_id_exprs,
        ),
        offers=products.selectExpr(
            "SupplierID AS supplier_id", "ProductID AS product_id"
        ),
    )
