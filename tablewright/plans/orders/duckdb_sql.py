"""DuckDB SQL equivalents of the order reports, using views named after the input tables."""

# Cast doubles via VARCHAR to round from their shortest decimal form, so 1.005 becomes 1.01.
_ORDER_BOOK = """
WITH quantities AS (
    SELECT *, TRY_CAST(CAST(l_quantity AS VARCHAR) AS DECIMAL(12,2)) AS quantity FROM lineitem
), lines AS (
    SELECT l_suppkey, o_orderkey, o_custkey, p_name, CAST(quantity AS DECIMAL(24,2))
           * TRY_CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(12,2)) AS value
    FROM quantities JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
), customers AS (
    SELECT c_custkey, c_name, n_name AS country
    FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey
), suppliers AS (
    SELECT s_suppkey, s_name, n_name AS country
    FROM supplier LEFT JOIN nation ON n_nationkey = s_nationkey
), ranges AS (
    SELECT s_name AS supplier_name, count(*) AS total_products,
           avg(p_retailprice) FILTER (isfinite(p_retailprice)) AS avg_price
    FROM (SELECT DISTINCT s_name, p_partkey, p_retailprice FROM lineitem
          JOIN supplier ON s_suppkey = l_suppkey JOIN part ON p_partkey = l_partkey)
    GROUP BY s_name
), employee_sales AS (
    SELECT s_suppkey AS employee_id, s_name AS employee_name, sum(value) AS total_revenue,
           count(DISTINCT o_orderkey) AS total_orders
    FROM supplier JOIN lines ON l_suppkey = s_suppkey GROUP BY ALL
)"""

KEY_FIGURES = f"""{_ORDER_BOOK}
SELECT (SELECT o_orderkey FROM orders ORDER BY o_orderdate DESC NULLS LAST, o_orderkey LIMIT 1)
           AS latest_order_id,
       (SELECT count(*) FROM supplier WHERE NOT EXISTS (
            SELECT 1 FROM lineitem JOIN orders ON o_orderkey = l_orderkey
            WHERE l_suppkey = s_suppkey)) AS employees_without_orders,
       (SELECT count(*) FROM part WHERE p_name ILIKE 'RED%') AS prefix_products,
       (SELECT count(DISTINCT country) FROM customers JOIN orders ON o_custkey = c_custkey)
           AS countries_with_orders,
       (SELECT count(DISTINCT l_suppkey) FROM lineitem JOIN part ON p_partkey = l_partkey)
           AS unique_suppliers"""

ORDERS_PER_CUSTOMER = """
SELECT c_custkey AS customer_id, c_name AS customer_name, count(*) AS order_count
FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY ALL ORDER BY order_count, customer_id"""

ORDERS_PER_SHIPPER = """
SELECT o_orderpriority AS shipper_name, count(DISTINCT o_orderkey) AS total_orders
FROM orders WHERE o_orderpriority IS NOT NULL GROUP BY ALL ORDER BY shipper_name"""

TOP_COUNTRY = f"""{_ORDER_BOOK}
SELECT country, count(*) AS num_customers
FROM customers GROUP BY country ORDER BY num_customers DESC, country NULLS LAST LIMIT 1"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT c_custkey AS customer_id, c_name AS customer_name,
       NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey) AS never_ordered
FROM customer ANTI JOIN orders ON o_custkey = c_custkey AND o_orderdate >= DATE '2001-01-01'"""

LATEST_ORDER = f"""{_ORDER_BOOK}
SELECT o_orderkey AS order_id, c_name AS customer_name, country
FROM orders JOIN customers ON c_custkey = o_custkey
ORDER BY o_orderdate DESC NULLS LAST, o_orderkey LIMIT 1"""

EMPLOYEE_SALES = f"""{_ORDER_BOOK}
SELECT * FROM employee_sales ORDER BY total_revenue DESC NULLS LAST, employee_id"""

TOP_EMPLOYEE = f"SELECT * EXCLUDE (total_orders) FROM ({EMPLOYEE_SALES} LIMIT 1)"

SPEND_IN_COUNTRIES = f"""{_ORDER_BOOK}
SELECT sum(value) AS total_spent FROM lines JOIN customers ON c_custkey = o_custkey
WHERE country IN ('NATION_3', 'NATION_24')"""

SPENDING_SPREAD = f"""{_ORDER_BOOK}
SELECT max(spend) AS highest_spend, min(spend) AS lowest_spend,
       max(spend) - min(spend) AS spending_difference
FROM (SELECT sum(value) AS spend FROM lines JOIN customers ON c_custkey = o_custkey
      GROUP BY country)"""

PRODUCTS_WITH_MOST_CUSTOMERS = f"""{_ORDER_BOOK}
SELECT p_name AS product_name, count(DISTINCT o_custkey) AS customer_count
FROM lines GROUP BY p_name QUALIFY rank() OVER (ORDER BY customer_count DESC) = 1"""

PRODUCTS_WITH_MOST_UNITS = f"""{_ORDER_BOOK}
SELECT p_name AS product_name, sum(quantity) AS units_sold
FROM quantities JOIN part ON p_partkey = l_partkey WHERE quantity IS NOT NULL
GROUP BY p_name QUALIFY rank() OVER (ORDER BY units_sold DESC) = 1"""

SUPPLIER_LISTING = f"""{_ORDER_BOOK}
SELECT row_number() OVER (ORDER BY s_name NULLS FIRST, s_suppkey) AS place,
       s_suppkey AS supplier_id, s_name AS supplier_name, country
FROM suppliers ORDER BY place"""

SUPPLIERS_PER_COUNTRY = f"""{_ORDER_BOOK}
SELECT country, count(*) AS num_suppliers, count(*) > 10 AS over_threshold
FROM suppliers GROUP BY country ORDER BY num_suppliers DESC, country NULLS FIRST"""

PRODUCT_RANGES = (
    f"{_ORDER_BOOK} SELECT * FROM ranges ORDER BY supplier_name NULLS FIRST"
)

SUPPLIERS_WITH_FEWEST_PRODUCTS = f"""{_ORDER_BOOK}
SELECT supplier_name, total_products AS product_count
FROM ranges QUALIFY rank() OVER (ORDER BY total_products) = 1"""

REPEATED_LINE_KEYS = """
SELECT l_orderkey, l_linenumber, count(*) AS occurrences
FROM lineitem WHERE l_linenumber IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
