"""DuckDB SQL queries that fully recompute the mutable-table results from the inputs."""

from tablewright.plans.orders.duckdb_sql import EMPLOYEE_SALES


def live_lines_sql(condition: str, order_by: str = "change_id DESC") -> str:
    return f"""(
    SELECT line_id, new_row.*, change_id AS last_change_id
    FROM (SELECT * FROM order_line_changes WHERE {condition}
          QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY {order_by}) = 1)
    WHERE op <> 'delete' AND new_row IS NOT NULL)"""


LIVE_LINES = f"SELECT * FROM {live_lines_sql('true')}"

BACKFILLED_TOTALS = f"""
SELECT s_suppkey AS employee_id, s_name AS employee_name, coalesce(total_revenue, 0) AS total_sold
FROM supplier LEFT JOIN ({EMPLOYEE_SALES}) ON employee_id = s_suppkey"""

TOTALS_BEFORE_AND_AFTER = f"""
WITH employees AS (
    SELECT old_row.employee_id AS id FROM order_line_changes
    UNION SELECT new_row.employee_id FROM order_line_changes
), at_start AS {live_lines_sql("op = 'snapshot'")}, at_end AS {live_lines_sql("true")}
SELECT id AS employee_id,
    (SELECT coalesce(sum(quantity * CAST(price AS DECIMAL(24,2))), 0) FROM at_start
     WHERE employee_id = id) AS total_before,
    (SELECT coalesce(sum(quantity * CAST(price AS DECIMAL(24,2))), 0) FROM at_end
     WHERE employee_id = id) AS total_sold,
    (SELECT count(*) FROM at_end WHERE employee_id = id) AS live_lines
FROM employees WHERE id IS NOT NULL"""

CURRENT_TOTALS = f"SELECT * EXCLUDE (total_before) FROM ({TOTALS_BEFORE_AND_AFTER})"

TOTALS_THROUGH_EDITS = """
WITH filled AS (
    SELECT l_suppkey, l_returnflag, l_linestatus, l_shipdate,
           TRY_CAST(CAST(l_quantity AS VARCHAR) AS DECIMAL(12,2)) AS quantity,
           CAST(TRY_CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(12,2)) AS DECIMAL(24,2)) AS price
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
), inserted AS (
    FROM filled UNION ALL
    SELECT * REPLACE (1 AS quantity) FROM filled
    WHERE l_returnflag = 'R' AND l_shipdate >= DATE '2001-01-01'
), updated AS (
    SELECT * REPLACE (CASE WHEN quantity = 1 THEN 2 ELSE quantity END AS quantity) FROM inserted
), remaining AS (FROM updated WHERE (quantity = 2 AND l_linestatus = 'F') IS NOT TRUE)
SELECT s_suppkey AS employee_id, s_name AS employee_name,
    (SELECT coalesce(sum(quantity * price), 0) FROM filled WHERE l_suppkey = s_suppkey)
        AS total_backfilled,
    (SELECT coalesce(sum(quantity * price), 0) FROM inserted WHERE l_suppkey = s_suppkey)
        AS total_after_insert,
    (SELECT coalesce(sum(quantity * price), 0) FROM updated WHERE l_suppkey = s_suppkey)
        AS total_after_update,
    (SELECT coalesce(sum(quantity * price), 0) FROM remaining WHERE l_suppkey = s_suppkey)
        AS total_sold,
    (SELECT count(*) FROM remaining WHERE l_suppkey = s_suppkey) AS live_lines
FROM supplier"""


def joined_totals_sql(num_applied_feeds: int, order_by: str = "change_id DESC") -> str:
    """Build the totals query from the first ``num_applied_feeds`` feeds in full and snapshots of the rest."""
    line_filter, product_filter, order_filter = ["true"] * num_applied_feeds + [
        "op = 'snapshot'"
    ] * (3 - num_applied_feeds)

    def live_rows_sql(feed: str, key: str, condition: str) -> str:
        return f"""(FROM {feed} WHERE {condition} QUALIFY op <> 'delete'
            AND row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""

    return f"""(
    SELECT o.employee_id, sum(quantity * CAST(p.price AS DECIMAL(24,2))) AS total, count(*) AS lines
    FROM {live_lines_sql(line_filter, order_by)} l
    JOIN {live_rows_sql("product_price_changes", "product_id", product_filter)} p USING (product_id)
    JOIN {live_rows_sql("order_header_changes", "order_id", order_filter)} o USING (order_id) GROUP BY 1)"""


TOTALS_THROUGH_THREE_FEEDS = f"""
SELECT employee_id, coalesce(a.total, 0) AS total_before, coalesce(b.total, 0) AS total_after_lines,
       coalesce(c.total, 0) AS total_after_prices, coalesce(d.total, 0) AS total_sold,
       coalesce(d.lines, 0) AS live_lines
FROM (SELECT DISTINCT employee_id FROM order_header_changes WHERE employee_id IS NOT NULL)
LEFT JOIN {joined_totals_sql(0)} a USING (employee_id)
LEFT JOIN {joined_totals_sql(1)} b USING (employee_id)
LEFT JOIN {joined_totals_sql(2)} c USING (employee_id)
LEFT JOIN {joined_totals_sql(3)} d USING (employee_id)"""

TOTALS_AFTER_THREE_FEEDS = f"""
SELECT employee_id, total_sold, live_lines FROM ({TOTALS_THROUGH_THREE_FEEDS})"""

LINES_WITH_AS_OF_PRICES = """
WITH states AS (
    SELECT product_id, changed_at, op <> 'delete' AS listed, if(listed, price, NULL) AS price
    FROM product_price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM states WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER w OR price IS DISTINCT FROM lag(price) OVER w
), periods AS (
    SELECT product_id AS id, price, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to
    FROM turns QUALIFY listed
)
SELECT DISTINCT change_id, line_id, changed_at, new_row.product_id, new_row.quantity, price,
       valid_from, valid_to, new_row.quantity * CAST(price AS DECIMAL(24,2)) AS line_value
FROM order_line_changes LEFT JOIN periods
ON id = new_row.product_id AND valid_from <= changed_at AND (changed_at < valid_to) IS NOT FALSE
WHERE op <> 'delete' AND new_row IS NOT NULL"""


def _daily_snapshot_sql(feed: str, key: str) -> str:
    return f"""(FROM {feed} JOIN days ON CAST(changed_at AS DATE) <= day QUALIFY op <> 'delete' AND
        row_number() OVER (PARTITION BY day, {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


CLOSING_TOTALS = f"""
WITH days AS (
    SELECT CAST(changed_at AS DATE) AS day FROM order_line_changes
    UNION SELECT CAST(changed_at AS DATE) FROM product_price_changes
    UNION SELECT CAST(changed_at AS DATE) FROM order_header_changes
), sold AS (
    SELECT day, employee_id, sum(quantity * CAST(price AS DECIMAL(24,2))) AS total
    FROM (SELECT day, new_row.order_id, new_row.product_id, new_row.quantity
          FROM {_daily_snapshot_sql("order_line_changes", "line_id")})
    JOIN {_daily_snapshot_sql("product_price_changes", "product_id")} USING (day, product_id)
    JOIN {_daily_snapshot_sql("order_header_changes", "order_id")} USING (day, order_id) GROUP BY ALL
), totals AS (
    SELECT employee_id, day, coalesce(total, 0) AS total_sold
    FROM (SELECT employee_id, unnest((SELECT list(day) FROM days)) AS day
          FROM (SELECT DISTINCT employee_id FROM sold WHERE employee_id IS NOT NULL))
    LEFT JOIN sold USING (employee_id, day)
)
SELECT employee_id, day,
       total_sold - lag(total_sold, 1, 0) OVER (PARTITION BY employee_id ORDER BY day) AS change,
       total_sold
FROM totals QUALIFY change <> 0"""

TOTAL_HISTORY = """
WITH states AS (
    SELECT DISTINCT change_id, op, line_id,
           CASE WHEN op <> 'delete' THEN new_row.employee_id END AS owner,
           coalesce(new_row.quantity * CAST(new_row.price AS DECIMAL(24,2)), 0) AS worth
    FROM order_line_changes
), entries AS (
    SELECT change_id, op, owner, worth FROM states
    UNION ALL
    SELECT change_id, op, lag(owner) OVER line, -lag(worth) OVER line
    FROM states WINDOW line AS (PARTITION BY line_id ORDER BY change_id)
)
SELECT change_id, owner AS employee_id, sum(worth) AS delta,
       sum(sum(worth)) OVER (PARTITION BY owner ORDER BY change_id) AS total_sold
FROM entries WHERE owner IS NOT NULL GROUP BY change_id, op, owner QUALIFY op <> 'snapshot'"""

UPDATED_LINES = """
SELECT * REPLACE (
    CASE WHEN billing_country = 'UPT' AND quantity = 1 THEN 2 ELSE quantity END AS quantity)
FROM music_invoice_lines"""

REMAINING_LINES = """
SELECT * FROM music_invoice_lines WHERE (billing_country <> 'UPT' AND quantity > 1) IS NOT TRUE"""
