"""DuckDB SQL equivalents of the visit queries, run over views named after the input tables."""

from tablewright.sources.inputs import VISIT_TEXT_COLUMNS


def _parse_date_sql(column: str) -> str:
    year = f"TRY_CAST(split_part({column}, '/', 3) AS INT)"
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
        THEN TRY_CAST(concat_ws('-', {year} + CASE WHEN {year} <= 68 THEN 2000 ELSE 1900 END,
                      split_part({column}, '/', 1), split_part({column}, '/', 2)) AS DATE) END"""


def _parse_amount_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,15}}([.][0-9]{{1,4}})?')
        THEN TRY_CAST({column} AS DECIMAL(19,4)) END"""


def _parse_integer_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,9}}')
        THEN TRY_CAST({column} AS INT) END"""


def _lookup_cte(name: str) -> str:
    return f"""{name}s AS (
        SELECT row_number() OVER (ORDER BY min(visit_id)) AS {name}_key, {name}
        FROM cleaned WHERE {name} IS NOT NULL GROUP BY {name})"""


def _mean_sql(sum_expr: str) -> str:
    """Build SQL for ``sum_expr / count(*)``, rounded half up to two places in integer arithmetic."""
    scaled = f"CAST({sum_expr} * 10000 AS HUGEINT)"
    cents = f"sign({scaled}) * ((abs({scaled}) + 50 * count(*)) // (100 * count(*)))"
    return f"CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(20,2))"


_BASE_CTES = f"""
WITH text_rows AS (
    SELECT visit_id, nullif(COLUMNS(* EXCLUDE (visit_id)), '') FROM visit_rows
), parsed AS (
    SELECT * REPLACE (
        nullif(server_name, 'N/A') AS server_name,
        {_parse_date_sql("start_date_hired")} AS start_date_hired,
        {_parse_date_sql("end_date_hired")} AS end_date_hired,
        {_parse_date_sql("server_birth_date")} AS server_birth_date,
        CASE WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND visit_date NOT LIKE '0000%'
             THEN TRY_CAST(visit_date AS DATE) ELSE {_parse_date_sql("visit_date")} END AS visit_date,
        CASE WHEN regexp_full_match(visit_time, '[0-9]{{1,2}}:[0-9]{{2}}')
             THEN strftime(try_strptime(visit_time, '%H:%M'), '%H:%M:%S') END AS visit_time,
        nullif({_parse_integer_sql("party_size")}, 99) AS party_size,
        {_parse_integer_sql("wait_time")} AS wait_time,
        lower(loyalty_member) = 'true' AS loyalty_member,
        lower(ordered_alcohol) = 'yes' AS ordered_alcohol,
        {_parse_amount_sql("hourly_rate")} AS hourly_rate,
        {_parse_amount_sql("food_bill")} AS food_bill,
        {_parse_amount_sql("tip_amount")} AS tip_amount,
        {_parse_amount_sql("discount_applied")} AS discount_applied,
        {_parse_amount_sql("alcohol_bill")} AS alcohol_bill)
    FROM text_rows
), cleaned AS (
    SELECT * REPLACE (
        CASE WHEN wait_time < 0 THEN 0 ELSE wait_time END AS wait_time,
        CASE WHEN server_birth_date > start_date_hired
             THEN CAST(server_birth_date - INTERVAL 100 YEAR AS DATE)
             ELSE server_birth_date END AS server_birth_date)
    FROM parsed
), {_lookup_cte("restaurant")}, {_lookup_cte("meal_type")}, {_lookup_cte("payment_method")},
customers AS (
    SELECT CAST(1 AS BIGINT) AS customer_key, 'Unknown' AS customer_name, NULL AS customer_phone,
           NULL AS customer_email, false AS loyalty_member
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY min(visit_id)),
           customer_name, customer_phone, customer_email, loyalty_member
    FROM cleaned WHERE customer_name IS NOT NULL GROUP BY 2, 3, 4, 5
), servers AS (
    SELECT 1 + row_number() OVER (ORDER BY min(visit_id)) AS server_key, server_emp_id,
           server_name, server_birth_date, server_tin, start_date_hired, end_date_hired, hourly_rate
    FROM cleaned WHERE server_emp_id IS NOT NULL GROUP BY 2, 3, 4, 5, 6, 7, 8
    UNION ALL
    SELECT 1, '0', 'Unknown', NULL, NULL, NULL, NULL, NULL
), keyed AS (
    SELECT cleaned.*, restaurant_key, meal_type_key, payment_method_key,
           coalesce(c.lowest, 1) AS customer_key, coalesce(s.lowest, 1) AS server_key
    FROM cleaned
    LEFT JOIN restaurants USING (restaurant)
    LEFT JOIN meal_types USING (meal_type)
    LEFT JOIN payment_methods USING (payment_method)
    LEFT JOIN (SELECT customer_name, min(customer_key) AS lowest FROM customers GROUP BY 1) c
        USING (customer_name)
    LEFT JOIN (SELECT server_name, min(server_key) AS lowest FROM servers GROUP BY 1) s
        USING (server_name)
), visits AS (
    SELECT row_number() OVER (ORDER BY visit_id) AS visit_key, visit_id, restaurant, visit_date,
           meal_type, coalesce(party_size, 1) AS party_size, coalesce(wait_time, 0) AS wait_time,
           c.customer_name, c.customer_email, s.server_name, s.server_emp_id, payment_method,
           coalesce(food_bill, 0) AS food_bill, coalesce(tip_amount, 0) AS tip_amount,
           coalesce(discount_applied, 0) AS discount_applied, ordered_alcohol,
           coalesce(alcohol_bill, 0) AS alcohol_bill, c.customer_phone, c.loyalty_member
    FROM keyed JOIN customers c USING (customer_key) JOIN servers s USING (server_key)
    WHERE restaurant IS NOT NULL AND meal_type IS NOT NULL AND payment_method IS NOT NULL
      AND ordered_alcohol IS NOT NULL AND visit_date IS NOT NULL
)"""

_REQUIRED_VALUES_PRESENT = """visit_date IS NOT NULL AND party_size IS NOT NULL AND wait_time IS NOT NULL
    AND food_bill IS NOT NULL AND tip_amount IS NOT NULL AND discount_applied IS NOT NULL
    AND ordered_alcohol IS NOT NULL AND meal_type_key IS NOT NULL
    AND payment_method_key IS NOT NULL"""


def _get_or_create_cte(dimension: str, *join_keys: str) -> str:
    join_condition = " AND ".join(
        f"m.{name} IS NOT DISTINCT FROM a.{name}" for name in join_keys
    )
    return f"""{dimension}_of AS (
        SELECT request_id, found IS NULL AND request_id = opener AS new_{dimension}, opener,
               coalesce(found, (SELECT count(*) FROM {dimension}s)
                   + dense_rank() OVER (PARTITION BY found IS NULL ORDER BY opener)) AS {dimension}_key
        FROM (SELECT request_id, (SELECT min(m.{dimension}_key) FROM {dimension}s m WHERE {join_condition}) AS found,
                     min(request_id) OVER (PARTITION BY {", ".join(join_keys)}) AS opener
              FROM accepted a))"""


_BY_NAME_REQUEST_CTES = f"""{_BASE_CTES}, named AS (
    SELECT DISTINCT nullif(restaurant_name, '') AS restaurant,
        * EXCLUDE (restaurant_key, customer_key, server_key) REPLACE (
        nullif(customer_name, '') AS customer_name, nullif(customer_phone, '') AS customer_phone,
        nullif(customer_email, '') AS customer_email, nullif(server_name, '') AS server_name,
        nullif(server_emp_id, '') AS server_emp_id)
    FROM visit_requests WHERE call_kind = 'by_name'
), accepted AS (
    SELECT *, (SELECT count(*) FROM visits) + row_number() OVER (ORDER BY request_id) AS visit_key
    FROM named
    WHERE {_REQUIRED_VALUES_PRESENT} AND restaurant IS NOT NULL AND server_emp_id IS NOT NULL
      AND wait_time >= 0 AND meal_type_key IN (SELECT meal_type_key FROM meal_types)
      AND payment_method_key IN (SELECT payment_method_key FROM payment_methods)
), {_get_or_create_cte("restaurant", "restaurant")},
{_get_or_create_cte("customer", "customer_name", "customer_phone", "customer_email")},
{_get_or_create_cte("server", "server_name")}"""

CSV_ROUND_TRIP = f"{_BASE_CTES} SELECT * FROM text_rows"

CLEAN_VISITS = f"{_BASE_CTES} SELECT * FROM cleaned"

VISIT_LISTING = (
    f"{_BASE_CTES} SELECT * EXCLUDE (customer_phone, loyalty_member) FROM visits"
)

CUSTOMER_TABLE = f"{_BASE_CTES} SELECT * FROM customers"

SERVER_TABLE = f"{_BASE_CTES} SELECT * FROM servers"


def _server_table_sql(table: str, columns: str) -> str:
    return f"""SELECT '{table}' AS table_name,
        row_number() OVER (ORDER BY min(visit_id)) AS row_key, server_emp_id, {columns}
    FROM cleaned WHERE server_emp_id IS NOT NULL GROUP BY server_emp_id, {columns}"""


SERVERS_AND_EMPLOYMENTS = f"""{_BASE_CTES}
{_server_table_sql("server", "server_name, server_birth_date, server_tin")} UNION ALL BY NAME
{_server_table_sql("server_employment", "start_date_hired, end_date_hired, hourly_rate")}"""

LOOKUP_TABLES = f"""{_BASE_CTES}
SELECT 'restaurant' AS lookup_name, restaurant_key AS member_key, restaurant AS member_name
FROM restaurants
UNION ALL SELECT 'meal_type', * FROM meal_types
UNION ALL SELECT 'payment_method', * FROM payment_methods"""

FOREIGN_KEYS = f"""{_BASE_CTES}
SELECT visit_id, restaurant_key, meal_type_key, payment_method_key, customer_key, server_key
FROM keyed"""

ALL_MATCHES = f"""{_BASE_CTES}
SELECT DISTINCT visit_id, c.customer_key, s.server_key, restaurant_key, meal_type_key
FROM keyed k
LEFT JOIN customers c ON c.customer_name = k.customer_name AND c.customer_name <> 'Unknown'
LEFT JOIN servers s ON s.server_emp_id = k.server_emp_id AND s.server_key > 1"""

REJECTED_ROWS = f"""{_BASE_CTES}, reasons AS (
    SELECT DISTINCT visit_id, CASE
        WHEN restaurant IS NULL THEN 'no_restaurant' WHEN meal_type IS NULL THEN 'no_meal_type'
        WHEN payment_method IS NULL THEN 'no_payment_method'
        WHEN ordered_alcohol IS NULL THEN 'no_ordered_alcohol'
        WHEN visit_date IS NULL THEN 'no_visit_date' END AS reason
    FROM cleaned
)
SELECT * FROM visit_rows JOIN reasons USING (visit_id) WHERE reason IS NOT NULL"""

DISTINCT_VISITS = f"""{_BASE_CTES}
SELECT min(visit_id) AS first_visit_id, restaurant, customer_name, server_emp_id, visit_date,
       visit_time, meal_type, party_size, genders, wait_time, count(*) AS copies
FROM text_rows GROUP BY ALL"""

RESTAURANT_REVENUE = f"""{_BASE_CTES}
SELECT restaurant, count(*) AS total_visits, count(DISTINCT customer_name) AS unique_customers,
       count(DISTINCT customer_name) AS loyalty_customers,
       sum(food_bill + alcohol_bill) AS total_revenue
FROM visits WHERE loyalty_member GROUP BY restaurant ORDER BY total_revenue DESC, restaurant"""

RESTAURANT_REVENUE_OF_ALL_GUESTS = f"""{_BASE_CTES}
SELECT restaurant, count(*) AS total_visits,
       count(DISTINCT nullif(customer_name, 'Unknown')) AS unique_customers,
       count(DISTINCT customer_name) FILTER (loyalty_member) AS loyalty_customers,
       sum(food_bill + alcohol_bill) AS total_revenue
FROM visits GROUP BY restaurant ORDER BY total_revenue DESC, restaurant"""

ANNUAL_REVENUE = f"""{_BASE_CTES}
SELECT CAST(year(visit_date) AS INT) AS visit_year, sum(food_bill + alcohol_bill) AS total_revenue,
       {_mean_sql("sum(food_bill + alcohol_bill)")} AS avg_per_party,
       {_mean_sql("sum(party_size)")} AS avg_party_size
FROM visits GROUP BY 1 ORDER BY 1"""

REVENUE_TREND = f"""{_BASE_CTES}, yearly AS (
    SELECT restaurant, year(visit_date) AS x, CAST(sum(food_bill + alcohol_bill) AS DOUBLE) AS y
    FROM visits GROUP BY ALL
)
SELECT restaurant, CAST(count(*) AS INT) AS year_count, CAST(max(x) + 1 AS INT) AS next_year,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) END
           AS projected_revenue
FROM yearly GROUP BY restaurant"""

LATEST_VISIT = f"""{_BASE_CTES}
SELECT visit_id, visit_date, restaurant, customer_name, customer_phone, customer_email,
       server_name, server_emp_id, payment_method, food_bill, tip_amount, discount_applied,
       alcohol_bill
FROM visits ORDER BY visit_key DESC LIMIT 1"""

RECONCILIATION = f"""{_BASE_CTES}, figures(metric, in_file, in_tables) AS (
    SELECT 'restaurants', count(DISTINCT restaurant), (SELECT count(*) FROM restaurants)
    FROM cleaned
    UNION ALL
    SELECT 'customers', count(DISTINCT nullif(customer_name, 'Unknown')),
           (SELECT count(*) FROM customers WHERE customer_name <> 'Unknown') FROM cleaned
    UNION ALL
    SELECT 'servers', count(DISTINCT nullif(server_name, 'Unknown')),
           (SELECT count(DISTINCT nullif(server_name, 'Unknown')) FROM servers) FROM cleaned
    UNION ALL SELECT 'visits', count(*), (SELECT count(*) FROM visits) FROM cleaned
    UNION ALL SELECT 'food_bill', sum(food_bill), (SELECT sum(food_bill) FROM visits) FROM cleaned
    UNION ALL
    SELECT 'alcohol_bill', sum(alcohol_bill), (SELECT sum(alcohol_bill) FROM visits) FROM cleaned
    UNION ALL
    SELECT 'tip_amount', sum(tip_amount), (SELECT sum(tip_amount) FROM visits) FROM cleaned
)
SELECT metric, CAST(coalesce(in_file, 0) AS DECIMAL(38,4)) AS file_value,
       CAST(coalesce(in_tables, 0) AS DECIMAL(38,4)) AS table_value,
       file_value = table_value AS matches
FROM figures"""

RULE_VIOLATIONS = f"""{_BASE_CTES}, verdicts AS (
    SELECT restaurant IS NULL AS "required restaurant",
           meal_type IS NULL AS "required meal_type",
           payment_method IS NULL AS "required payment_method",
           ordered_alcohol IS NULL AS "required ordered_alcohol",
           visit_date IS NULL AS "required visit_date",
           wait_time < 0 AS "not_negative wait_time",
           length(restaurant) > 255 AS "max_length restaurant",
           length(customer_name) > 255 AS "max_length customer_name",
           length(customer_email) > 255 AS "max_length customer_email",
           length(server_name) > 255 AS "max_length server_name",
           length(server_emp_id) > 255 AS "max_length server_emp_id",
           length(customer_phone) > 20 AS "max_length customer_phone",
           length(server_tin) > 20 AS "max_length server_tin",
           length(meal_type) > 50 AS "max_length meal_type",
           length(payment_method) > 50 AS "max_length payment_method",
           length(genders) > 99 AS "max_length genders"
    FROM parsed
)
SELECT split_part(rule, ' ', 1) AS rule_name, split_part(rule, ' ', 2) AS column_name, violations
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM verdicts)
      ON COLUMNS(*) INTO NAME rule VALUE violations)"""

DEPENDENCY_VIOLATIONS = f"""{_BASE_CTES}
SELECT 'server_emp_id' AS determinant, server_emp_id AS determinant_value,
       count(DISTINCT [server_name, start_date_hired, end_date_hired, hourly_rate,
                       server_birth_date, server_tin]) AS variants, count(*) AS row_count
FROM text_rows WHERE server_emp_id IS NOT NULL GROUP BY server_emp_id HAVING variants > 1
UNION ALL
SELECT 'customer_name', customer_name,
       count(DISTINCT [customer_phone, customer_email, loyalty_member]) AS variants, count(*)
FROM text_rows WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING variants > 1"""

DEPENDENCY_DISCOVERY = f"""
WITH names AS (SELECT unnest({list(VISIT_TEXT_COLUMNS)}) AS name),
cells AS (
    UNPIVOT (SELECT DISTINCT visit_id, coalesce(COLUMNS(* EXCLUDE (visit_id)), '') FROM visit_rows)
    ON COLUMNS(* EXCLUDE (visit_id)) INTO NAME name VALUE text
), spread AS (
    SELECT x.name AS determinant, y.name AS dependent, count(DISTINCT y.text) AS variants
    FROM cells x JOIN cells y USING (visit_id) WHERE x.text <> '' GROUP BY x.name, x.text, y.name
)
SELECT x.name AS determinant, y.name AS dependent, count(variants) AS determinant_values,
       count(*) FILTER (variants > 1) AS violating_values, violating_values = 0 AS holds
FROM names x JOIN names y ON x.name <> y.name
LEFT JOIN spread ON spread.determinant = x.name AND spread.dependent = y.name
GROUP BY x.name, y.name"""

NEAR_DEPENDENCIES = """
WITH cells AS (
    UNPIVOT (SELECT DISTINCT visit_id, coalesce(COLUMNS(* EXCLUDE (visit_id)), '') FROM visit_rows)
    ON COLUMNS(* EXCLUDE (visit_id)) INTO NAME name VALUE text
), variants AS (
    SELECT x.name AS determinant, y.name AS dependent, x.text, count(*) AS n
    FROM cells x JOIN cells y USING (visit_id) WHERE x.text <> '' AND x.name <> y.name
    GROUP BY x.name, y.name, x.text, y.text
), spread AS (
    SELECT determinant, dependent, sum(n) AS total, max(n) AS kept FROM variants GROUP BY 1, 2, text
)
SELECT determinant, dependent, CAST(sum(total - 1) AS BIGINT) AS repeats,
       CAST(sum(total - kept) AS BIGINT) AS stray_rows,
       count(*) FILTER (total > kept) AS violating_values
FROM spread GROUP BY 1, 2 HAVING repeats > 0 AND 10 * stray_rows <= repeats"""

STORED_BY_KEY = f"""{_BASE_CTES}, judged AS (
    SELECT DISTINCT *, CASE
        WHEN NOT ({_REQUIRED_VALUES_PRESENT}) OR restaurant_key IS NULL OR customer_key IS NULL
             OR server_key IS NULL THEN 'missing_value'
        WHEN wait_time < 0 THEN 'negative_wait'
        WHEN restaurant_key IN (SELECT restaurant_key FROM restaurants)
         AND customer_key IN (SELECT customer_key FROM customers)
         AND server_key IN (SELECT server_key FROM servers)
         AND meal_type_key IN (SELECT meal_type_key FROM meal_types)
         AND payment_method_key IN (SELECT payment_method_key FROM payment_methods) THEN 'stored'
        ELSE 'unknown_key' END AS status
    FROM visit_requests WHERE call_kind = 'by_key'
)
SELECT request_id, status,
       (SELECT count(*) FROM visits) + row_number() OVER (ORDER BY request_id) AS visit_key,
       (SELECT count(*) FROM visits) + row_number() OVER (ORDER BY request_id) AS billing_key,
       CAST(food_bill AS DECIMAL(19,4)) AS food_bill,
       CAST(CASE WHEN alcohol_bill > 0 THEN alcohol_bill END AS DECIMAL(19,4)) AS alcohol_bill
FROM judged WHERE status = 'stored'
UNION ALL SELECT request_id, status, NULL, NULL, NULL, NULL FROM judged WHERE status <> 'stored'"""

_COMPARED_COLUMNS = """restaurant customer_name customer_email server_name server_emp_id
    food_bill alcohol_bill tip_amount""".split()

ROW_DIFFERENCES = f"""{_BASE_CTES}, filed AS (
    SELECT visit_id, restaurant, coalesce(customer_name, 'Unknown') AS customer_name,
           customer_email, coalesce(server_name, 'Unknown') AS server_name,
           coalesce(server_emp_id, '0') AS server_emp_id,
           coalesce(COLUMNS('food_bill|alcohol_bill|tip_amount'), 0), count(*) AS copies
    FROM cleaned GROUP BY ALL
), loaded AS (SELECT visit_id, {", ".join(_COMPARED_COLUMNS)}, count(*) AS copies FROM visits GROUP BY ALL)
SELECT if(l.copies IS NULL, 'lost', 'changed') AS difference, visit_id AS row_id,
       f.copies AS file_rows, coalesce(l.copies, 0) AS table_rows,
       CASE WHEN table_rows > 0 THEN concat_ws(',', {
    ", ".join(f"if(f.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)" for name in _COMPARED_COLUMNS)
}) END AS changed_columns,
       coalesce(l.food_bill * table_rows, 0) - f.food_bill * file_rows AS food_gap,
       coalesce(l.alcohol_bill * table_rows, 0) - f.alcohol_bill * file_rows AS alcohol_gap,
       coalesce(l.tip_amount * table_rows, 0) - f.tip_amount * file_rows AS tip_gap
FROM filed f LEFT JOIN loaded l USING (visit_id) WHERE changed_columns IS DISTINCT FROM ''
UNION ALL
SELECT DISTINCT 'added', visit_key, 0, 1, NULL, s.food_bill, coalesce(s.alcohol_bill, 0), tip_amount
FROM ({STORED_BY_KEY}) s JOIN visit_requests USING (request_id) WHERE status = 'stored'"""

SERVICE_TOTALS = f"""{_BASE_CTES}
SELECT restaurant, meal_type, payment_method, count(*) AS visits,
       count(DISTINCT customer_name) AS customers, count(DISTINCT server_name) AS servers,
       sum(food_bill) AS food_total, sum(alcohol_bill) AS alcohol_total,
       sum(tip_amount) AS tip_total
FROM visits GROUP BY ALL"""

_SERVER_COLUMNS = """server_name, start_date_hired, end_date_hired, hourly_rate, server_birth_date,
    server_tin"""
_CUSTOMER_COLUMNS = "customer_phone, customer_email, loyalty_member"

DERIVED_TABLES = f"""{_BASE_CTES}, judged AS (
    SELECT *, [{_SERVER_COLUMNS}] IS NOT DISTINCT FROM first([{_SERVER_COLUMNS}])
                  OVER (PARTITION BY server_emp_id ORDER BY visit_id)
          AND [{_CUSTOMER_COLUMNS}] IS NOT DISTINCT FROM first([{_CUSTOMER_COLUMNS}])
                  OVER (PARTITION BY customer_name ORDER BY visit_id) AS sound
    FROM (SELECT DISTINCT * FROM text_rows)
)
SELECT 'quarantine' AS table_name, * EXCLUDE (sound) FROM judged WHERE NOT sound
UNION ALL BY NAME
SELECT 'visit_id' AS table_name, * EXCLUDE (sound, {_SERVER_COLUMNS}, {_CUSTOMER_COLUMNS})
FROM judged WHERE sound
UNION ALL BY NAME
SELECT DISTINCT 'server_emp_id' AS table_name, server_emp_id, {_SERVER_COLUMNS} FROM judged WHERE sound
UNION ALL BY NAME
SELECT DISTINCT 'customer_name' AS table_name, customer_name, {_CUSTOMER_COLUMNS}
FROM judged WHERE sound"""

KEYED_REQUEST_MISMATCHES = f"""
WITH counts AS (
    SELECT count(DISTINCT request_id) AS compared,
           count(DISTINCT request_id) FILTER (alcohol_bill < 0) AS alcohol,
           unnest(['restaurant_key', 'customer_key', 'server_key', 'visit_date', 'meal_type_key',
                   'payment_method_key', 'party_size', 'wait_time', 'food_bill', 'alcohol_bill',
                   'tip_amount', 'discount_applied', 'ordered_alcohol']) AS field_name
    FROM visit_requests
    WHERE request_id IN (SELECT request_id FROM ({STORED_BY_KEY}) WHERE status = 'stored')
)
SELECT field_name, compared, if(field_name = 'alcohol_bill', alcohol, 0) AS mismatches
FROM counts"""

STORED_BY_NAME = f"""{_BY_NAME_REQUEST_CTES}
SELECT request_id, visit_key IS NOT NULL AS stored, visit_key, restaurant_key, customer_key,
       server_key, new_restaurant, new_customer, new_server
FROM named LEFT JOIN accepted USING (request_id) LEFT JOIN restaurant_of USING (request_id)
LEFT JOIN customer_of USING (request_id) LEFT JOIN server_of USING (request_id)"""

REQUEST_MISMATCHES = f"""{_BY_NAME_REQUEST_CTES}, written AS (
    SELECT a.*,
           CASE WHEN c.customer_key IS NULL THEN first_c.loyalty_member ELSE c.loyalty_member END
               AS kept_loyalty,
           coalesce(s.server_emp_id, first_s.server_emp_id) AS kept_emp_id
    FROM accepted a
    JOIN customer_of ON customer_of.request_id = a.request_id
    JOIN server_of ON server_of.request_id = a.request_id
    JOIN accepted first_c ON first_c.request_id = customer_of.opener
    JOIN accepted first_s ON first_s.request_id = server_of.opener
    LEFT JOIN customers c ON c.customer_key = customer_of.customer_key
    LEFT JOIN servers s ON s.server_key = server_of.server_key
), counts AS (
    SELECT count(*) AS compared, count(*) FILTER (alcohol_bill < 0) AS alcohol,
           count(*) FILTER (kept_loyalty IS DISTINCT FROM loyalty_member) AS loyalty,
           count(*) FILTER (kept_emp_id <> server_emp_id) AS emp_id,
           unnest(['restaurant_name', 'customer_name', 'customer_phone', 'customer_email',
                   'loyalty_member', 'server_name', 'server_emp_id', 'visit_date', 'meal_type_key',
                   'payment_method_key', 'party_size', 'wait_time', 'food_bill', 'alcohol_bill',
                   'tip_amount', 'discount_applied', 'ordered_alcohol']) AS field_name
    FROM written
)
SELECT field_name, compared,
       CASE field_name WHEN 'loyalty_member' THEN loyalty WHEN 'server_emp_id' THEN emp_id
                       WHEN 'alcohol_bill' THEN alcohol ELSE 0 END AS mismatches
FROM counts"""
