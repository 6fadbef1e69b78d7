"""DuckDB SQL equivalents of the mart results, run against views named after the input tables."""

import re
from string import ascii_lowercase, ascii_uppercase

from tablewright.plans.mart.audit import MAX_LENGTHS
from tablewright.plans.mart.countries import COUNTRY_COLUMNS
from tablewright.plans.mart.model import MUSIC_ID_BITS
from tablewright.sources.inputs import SCHEMAS

_LOADED_AT = "TIMESTAMP '2026-01-01 00:00:00'"


def _mean_sql(column: str) -> str:
    """Return SQL for the mean, rounded half up to two decimal places using integer arithmetic."""
    scaled = f"CAST(sum({column}) * 100 AS HUGEINT)"
    cents = f"sign({scaled}) * ((2 * abs({scaled}) + count(*)) // (2 * count(*)))"
    return f"CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(12,2))"


_STAR = f"""
WITH places AS (
    SELECT 'FILM' AS source_system, address_id AS id, address, city,
           CAST(NULL AS VARCHAR) AS state_province, postal_code, country
    FROM film_customers
    QUALIFY row_number() OVER (PARTITION BY address_id, country ORDER BY customer_id) = 1
    UNION ALL
    SELECT 'MUSIC', customer_id, address, city, state_name, postal_code, country
    FROM music_customers WHERE address IS NOT NULL
), dim_location AS (
    SELECT row_number() OVER (ORDER BY source_system, id, country) AS location_key, source_system,
           CAST(id AS VARCHAR) AS source_id, address, city, state_province, postal_code, country,
           CAST(NULL AS VARCHAR) AS region, {_LOADED_AT} AS last_update
    FROM places WHERE country IS NOT NULL
), people AS (
    SELECT 'FILM' AS source_system, customer_id AS id, first_name, last_name, email,
           active <> 0 AS active, create_date
    FROM film_customers
    UNION ALL
    SELECT 'MUSIC', customer_id, first_name, last_name, email, true, {_LOADED_AT}
    FROM music_customers
), dim_customer AS (
    SELECT row_number() OVER (ORDER BY source_system, id) AS customer_key, source_system,
           CAST(id AS VARCHAR) AS source_customer_id, first_name, last_name, email, active,
           create_date, {_LOADED_AT} AS last_update
    FROM people
), goods AS (
    SELECT 'FILM' AS source_system, film_id AS id, 'FILM' AS product_type, title, category_genre,
           NULL AS artist_actor, release_year, language_name, NULL AS media_type,
           rental_rate AS unit_price, length_minutes AS duration
    FROM films LEFT JOIN (
        SELECT DISTINCT * FROM (SELECT film_id, unnest(categories) AS category_genre FROM films)
        WHERE category_genre IS NOT NULL) USING (film_id)
    UNION ALL
    SELECT 'MUSIC', track_id, 'TRACK', track_name, genre, artist, NULL, NULL, media_type,
           unit_price, milliseconds
    FROM music_tracks
), dim_product AS (
    SELECT row_number() OVER (ORDER BY source_system, id, category_genre) AS product_key,
           source_system, CAST(id AS VARCHAR) AS source_product_id,
           * EXCLUDE (source_system, id), {_LOADED_AT} AS last_update
    FROM goods
), dim_time AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS time_key, CAST(d AS DATE) AS full_date,
           dayname(d) AS day_of_week, CAST(day(d) AS INT) AS day_num_in_month,
           CAST(dayofyear(d) AS INT) AS day_num_in_year, CAST(month(d) AS INT) AS month_num,
           strftime(d, '%b') AS month_name, CAST(quarter(d) AS INT) AS quarter_num,
           CAST(year(d) AS INT) AS year_num, isodow(d) > 5 AS weekend_flag, false AS holiday_flag
    FROM generate_series(DATE '2000-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
), delivered AS (
    SELECT 'FILM' AS source_system, CAST(payment_id AS VARCHAR) AS source_transaction_id,
           CAST(payment_date AS DATE) AS transaction_date, customer_id, film_id AS product_id,
           country, 1 AS quantity, amount, rental_id IS NULL AS is_fee,
           rental_id IS NOT NULL AND film_id IS NOT NULL AND country IS NOT NULL AS is_sale
    FROM film_payments LEFT JOIN film_customers USING (customer_id)
    UNION ALL
    SELECT 'MUSIC', CAST(invoice_line_id AS VARCHAR), CAST(invoice_date AS DATE), customer_id,
           track_id, billing_country, quantity, unit_price, false, true
    FROM music_invoice_lines
), sales AS (
    SELECT * EXCLUDE (is_fee, is_sale) FROM delivered WHERE is_sale
), judged AS (
    SELECT s.*,
        (SELECT time_key FROM dim_time WHERE full_date = s.transaction_date) AS time_key,
        (SELECT min(customer_key) FROM dim_customer d WHERE d.source_system = s.source_system
            AND source_customer_id = CAST(s.customer_id AS VARCHAR)) AS customer_key,
        (SELECT min(product_key) FROM dim_product d WHERE d.source_system = s.source_system
            AND source_product_id = CAST(s.product_id AS VARCHAR)) AS product_key,
        (SELECT min(location_key) FROM dim_location d WHERE d.source_system = s.source_system
            AND d.country = s.country) AS location_key
    FROM delivered s
), keyed AS (
    SELECT * EXCLUDE (is_fee, is_sale) FROM judged WHERE is_sale
), facts AS (
    SELECT *, CAST(year(transaction_date) AS INT) AS sale_year
    FROM keyed WHERE time_key + customer_key + product_key + location_key IS NOT NULL
)"""

LOCATION_DIMENSION = f"{_STAR} SELECT * FROM dim_location"

CUSTOMER_DIMENSION = f"{_STAR} SELECT * FROM dim_customer"

PRODUCT_DIMENSION = f"{_STAR} SELECT * FROM dim_product"

TIME_DIMENSION = f"""{_STAR}
SELECT *, full_date IN (SELECT CAST(payment_date AS DATE) FROM film_payments
                        UNION SELECT CAST(invoice_date AS DATE) FROM music_invoice_lines)
          AS has_sales
FROM dim_time"""

CONFORMED_SALES = f"{_STAR} SELECT * FROM sales"

_FACT_COLUMNS = f"""
    xor(CAST(source_transaction_id AS BIGINT), if(source_system = 'MUSIC', {MUSIC_ID_BITS}, 0))
        AS sales_fact_id,
    source_system, source_transaction_id, time_key, customer_key, product_key, location_key,
    transaction_date, quantity, amount"""

SALES_FACTS = f"{_STAR} SELECT {_FACT_COLUMNS} FROM facts"

FACTS_OF_TWO_DELIVERIES = f"""{_STAR}, early AS (
    FROM film_customers WHERE create_date < DATE '2018-01-01'
), customers AS (
    SELECT source_system, id AS customer_id, late,
           row_number() OVER (ORDER BY late, source_system, id) AS customer_key
    FROM (SELECT *, source_system = 'FILM' AND id NOT IN (SELECT customer_id FROM early) AS late
          FROM people)
), locations AS (
    SELECT source_system, country, min(place) AS location_key FROM (
        SELECT *, row_number() OVER (ORDER BY late, source_system, id, country) AS place FROM (
            SELECT *, source_system = 'FILM' AND NOT EXISTS (
                FROM early WHERE address_id = id AND early.country = places.country) AS late
            FROM places WHERE country IS NOT NULL))
    GROUP BY ALL
)
SELECT {_FACT_COLUMNS}, if(late OR transaction_date >= DATE '2025-01-01', 2, 1) AS run_no
FROM (SELECT * EXCLUDE (customer_key, location_key) FROM facts)
JOIN customers USING (source_system, customer_id) JOIN locations USING (source_system, country)"""


def _film_table_sql(table: str) -> str:
    return f"(FROM filmdb_rows WHERE source_table = '{table}')"


def _music_table_sql(table: str) -> str:
    return f"(FROM musicdb_rows WHERE source_table = '{table}')"


OPERATIONAL_EXTRACTS = f"""
SELECT 'film_customers' AS input_name, r.row_id, r.row_id AS customer_id, r.first_name, r.last_name,
       r.email, r.active, r.create_date, r.address_id, a.address, t.city,
       CAST(NULL AS VARCHAR) AS state_name, a.postal_code, n.country
FROM {_film_table_sql("customer")} r LEFT JOIN {_film_table_sql("address")} a ON a.row_id = r.address_id
LEFT JOIN {_film_table_sql("city")} t ON t.row_id = a.city_id
LEFT JOIN {_film_table_sql("country")} n ON n.row_id = t.country_id
UNION ALL BY NAME
SELECT 'films' AS input_name, r.row_id, r.row_id AS film_id, r.title, r.release_year,
       l.language_name, r.rental_rate, r.length_minutes, r.rating,
       (SELECT coalesce(string_agg(DISTINCT c.category, '; ' ORDER BY c.category), '')
        FROM {_film_table_sql("film_category")} b JOIN {_film_table_sql("category")} c ON c.row_id = b.category_id
        WHERE b.film_id = r.row_id) AS categories,
       (SELECT coalesce(string_agg(entry, '; ' ORDER BY id), '') FROM (
            SELECT DISTINCT a.row_id AS id, concat_ws(' ', id, a.first_name, a.last_name) AS entry
            FROM {_film_table_sql("film_actor")} b JOIN {_film_table_sql("actor")} a ON a.row_id = b.actor_id
            WHERE b.film_id = r.row_id)) AS actors
FROM {_film_table_sql("film")} r LEFT JOIN {_film_table_sql("language")} l ON l.row_id = r.language_id
UNION ALL BY NAME
SELECT 'film_payments' AS input_name, r.row_id, r.row_id AS payment_id, r.customer_id, r.rental_id,
       i.film_id, r.amount, r.payment_date
FROM {_film_table_sql("payment")} r LEFT JOIN {_film_table_sql("rental")} l ON l.row_id = r.rental_id
LEFT JOIN {_film_table_sql("inventory")} i ON i.row_id = l.inventory_id
UNION ALL BY NAME
SELECT 'music_customers' AS input_name, row_id, row_id AS customer_id, first_name, last_name, email,
       address, city, state_name, postal_code, country
FROM {_music_table_sql("customers")}
UNION ALL BY NAME
SELECT 'music_tracks' AS input_name, r.row_id, r.row_id AS track_id, r.track_name, g.genre,
       r.album_id, a.artist, m.media_type, r.unit_price, r.milliseconds
FROM {_music_table_sql("tracks")} r LEFT JOIN {_music_table_sql("genres")} g ON g.row_id = r.genre_id
LEFT JOIN {_music_table_sql("albums")} b ON b.row_id = r.album_id
LEFT JOIN {_music_table_sql("artists")} a ON a.row_id = b.artist_id
LEFT JOIN {_music_table_sql("media_types")} m ON m.row_id = r.media_type_id
UNION ALL BY NAME
SELECT 'music_invoice_lines' AS input_name, r.row_id, r.row_id AS invoice_line_id, r.invoice_id,
       i.customer_id, i.invoice_date, i.billing_country, r.track_id, r.unit_price, r.quantity
FROM {_music_table_sql("invoice_items")} r JOIN {_music_table_sql("invoices")} i ON i.row_id = r.invoice_id"""

HEADLINE = f"""{_STAR}, span AS (
    SELECT min(sale_year) AS min_year, max(sale_year) AS latest_year,
           max(sale_year) - 1 AS previous_year,
           sum(amount) FILTER (sale_year = (SELECT max(sale_year) FROM facts)) AS latest_revenue
    FROM facts
), leaders AS (
    SELECT country, sum(amount) AS revenue,
           row_number() OVER (ORDER BY sum(amount) DESC, country) AS place
    FROM facts WHERE sale_year = (SELECT previous_year FROM span) GROUP BY country
)
SELECT span.*,
       CASE WHEN latest_revenue < 0 THEN '-$' ELSE '$' END
           || format('{{:,}}', CAST(trunc(abs(latest_revenue)) AS BIGINT))
           || right(CAST(latest_revenue AS VARCHAR), 3) AS latest_revenue_text,
       a.country AS top_country, a.revenue AS top_revenue,
       b.country AS second_country, b.revenue AS second_revenue
FROM span LEFT JOIN leaders a ON a.place = 1 LEFT JOIN leaders b ON b.place = 2"""

REVENUE_BY_YEAR = f"""{_STAR}, aged AS (
    SELECT *, max(sale_year) OVER () - sale_year AS age FROM facts
)
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, country) AS INT) AS place, country,
       coalesce(sum(amount) FILTER (age = 1), 0) AS revenue_prev_year,
       coalesce(sum(amount) FILTER (age = 0), 0) AS revenue_latest_year,
       sum(amount) AS total_revenue
FROM aged GROUP BY country ORDER BY place LIMIT 5"""

REVENUE_BY_QUARTER = f"""{_STAR}
SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, country) AS INT) AS place, country,
       coalesce(sum(amount) FILTER (quarter(transaction_date) = 1), 0) AS q1_revenue,
       coalesce(sum(amount) FILTER (quarter(transaction_date) = 2), 0) AS q2_revenue,
       coalesce(sum(amount) FILTER (quarter(transaction_date) = 3), 0) AS q3_revenue,
       coalesce(sum(amount) FILTER (quarter(transaction_date) = 4), 0) AS q4_revenue,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_revenue
FROM facts GROUP BY country ORDER BY place LIMIT 5"""

TIME_ROLLUP = f"""{_STAR}, levelled AS (
    SELECT * EXCLUDE (time_key), unnest(['DAY', 'MONTH', 'QUARTER', 'YEAR']) AS time_level
    FROM facts
)
SELECT time_level,
       CAST(strftime(date_trunc(time_level, transaction_date), '%Y%m%d') AS INT) AS time_key,
       country, source_system, sum(amount) AS total_revenue, {_mean_sql("amount")} AS avg_revenue,
       min(amount) AS min_revenue, max(amount) AS max_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units, {_mean_sql("quantity")} AS avg_units,
       min(quantity) AS min_units, max(quantity) AS max_units,
       count(DISTINCT customer_key) AS customer_count, count(*) AS transaction_count
FROM levelled GROUP BY 1, 2, 3, 4"""

MONTHLY_REVENUE = f"""{_STAR}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, country, source_system,
       sum(amount) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
       count(*) AS transaction_count
FROM facts GROUP BY ALL"""

FISCAL_YEARS = f"""{_STAR}, dated AS (
    SELECT *, sale_year - CAST(transaction_date < make_date(sale_year, 4, 6) AS INT) AS began
    FROM facts
)
SELECT concat(began, '/', began + 1) AS fiscal_year, country, sum(amount) AS total_revenue,
       {_mean_sql("amount")} AS avg_revenue, min(amount) AS min_revenue, max(amount) AS max_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units, {_mean_sql("quantity")} AS avg_units,
       min(quantity) AS min_units, max(quantity) AS max_units,
       count(DISTINCT customer_key) AS customer_count, count(*) AS transaction_count
FROM dated GROUP BY 1, 2"""

CUSTOMER_RETENTION = f"""{_STAR}, bought AS (
    SELECT *, min(period_start) OVER (PARTITION BY customer_key) AS first_start FROM (
        SELECT DISTINCT CAST(date_trunc('quarter', transaction_date) AS DATE) AS period_start,
               source_system, customer_key
        FROM facts)
), expected AS (
    SELECT CAST(period_start + INTERVAL 3 MONTH AS DATE) AS period_start, source_system,
           customer_key, true AS was_there
    FROM bought
)
SELECT period_start, source_system, count(first_start) AS customers,
       count(*) FILTER (first_start = period_start) AS new_customers,
       count(first_start) FILTER (was_there) AS retained,
       count(*) FILTER (first_start < period_start AND was_there IS NULL) AS returned,
       count(*) FILTER (first_start IS NULL) AS lost
FROM bought FULL JOIN expected USING (period_start, source_system, customer_key)
WHERE period_start <= (SELECT max(period_start) FROM bought) GROUP BY 1, 2"""

REVENUE_BY_CATEGORY = f"""{_STAR}
SELECT sale_year, f.source_system, category_genre, sum(amount) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units, count(*) AS transaction_count,
       count(DISTINCT product_key) AS products
FROM facts f JOIN dim_product USING (product_key) GROUP BY ALL"""

WIDE_SALES = f"""{_STAR}
SELECT f.source_system, source_transaction_id, transaction_date, year_num, quarter_num, month_name,
       day_of_week, weekend_flag, first_name, last_name, email, product_type, title,
       category_genre, artist_actor, media_type, unit_price AS list_price, l.country, quantity,
       amount
FROM facts f JOIN dim_time USING (time_key) JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key) JOIN dim_location l USING (location_key)"""

MISSING_KEY_COUNTS = f"""{_STAR}, arrived AS (
    SELECT 'FILM' AS source_system, count(*) AS source_rows FROM film_payments
    UNION ALL SELECT 'MUSIC', count(*) FROM music_invoice_lines
)
SELECT source_system, source_rows, count(source_transaction_id) AS extracted,
       extracted - count(customer_key) AS missing_customer,
       extracted - count(product_key) AS missing_product,
       extracted - count(location_key) AS missing_location,
       extracted - count(time_key) AS outside_calendar,
       extracted - count(time_key + customer_key + product_key + location_key) AS dropped,
       extracted - dropped AS loaded
FROM arrived LEFT JOIN keyed USING (source_system) GROUP BY source_system, source_rows"""

DROPPED_SALES = f"""{_STAR}
SELECT * EXCLUDE (time_key, customer_key, product_key, location_key, is_fee, is_sale),
       concat_ws(',', CASE WHEN is_fee THEN 'rental_id' END,
                      CASE WHEN customer_key IS NULL THEN 'customer_key' END,
                      CASE WHEN product_key IS NULL THEN 'product_key' END,
                      CASE WHEN location_key IS NULL THEN 'location_key' END,
                      CASE WHEN time_key IS NULL THEN 'time_key' END) AS missing_keys,
       CAST(year(transaction_date) AS INT) AS sale_year
FROM judged WHERE missing_keys <> ''"""

OVERLONG_VALUES = _STAR + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violations
    FROM {table} WHERE length({column}) > {max_length}"""
    for table, max_lengths in MAX_LENGTHS.items()
    for column, max_length in max_lengths.items()
)

REPEATED_COUNTRIES = f"""{_STAR}
SELECT country, count(*) AS locations FROM dim_location GROUP BY country HAVING count(*) > 1"""

LOAD_COUNTS = f"""{_STAR}
SELECT 'dim_customer' AS metric, count(*) AS total FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'film_countries', count(DISTINCT country) FROM film_customers
UNION ALL SELECT 'music_countries', count(DISTINCT country) FROM music_customers
UNION ALL SELECT 'mart_countries', count(DISTINCT country) FROM dim_location"""

ORPHAN_IDS = """
SELECT reference_name, missing_id, count(*) AS orphan_rows
FROM (
    SELECT 'film_customer' AS reference_name, customer_id AS missing_id
    FROM film_payments ANTI JOIN film_customers USING (customer_id)
    UNION ALL SELECT 'film', film_id FROM film_payments ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'music_customer', customer_id
    FROM music_invoice_lines ANTI JOIN music_customers USING (customer_id)
    UNION ALL SELECT 'track', track_id
    FROM music_invoice_lines ANTI JOIN music_tracks USING (track_id)
)
WHERE missing_id IS NOT NULL GROUP BY ALL"""

_CELLS = " UNION ALL ".join(
    f"""SELECT '{system}' AS source_system, source_table, '{column}' AS name, '{data_type}' AS kind,
        CAST({column} AS VARCHAR) AS cell FROM {system.lower()}db_rows"""
    for system in ("FILM", "MUSIC")
    for column, data_type in re.findall(
        r"(\w+) (bigint|string)", SCHEMAS[f"{system.lower()}db_rows"]
    )
    if column != "source_table"
)

FOREIGN_KEY_CANDIDATES = f"""
WITH cells AS ({_CELLS}), figures AS (
    SELECT source_system, source_table, name, count(cell) AS filled, count(DISTINCT cell) AS kinds,
           count(*) AS total
    FROM cells GROUP BY ALL
), described AS (FROM cells JOIN figures USING (source_system, source_table, name))
SELECT source_system, c.source_table AS child_table, c.name AS child_column,
       p.source_table AS parent_table, p.name AS parent_column, c.filled AS child_rows,
       c.kinds AS child_values, c.filled - count(*) AS orphan_rows,
       c.kinds - count(DISTINCT cell) AS orphan_values, p.kinds AS parent_values,
       20 * orphan_rows <= c.filled AS is_candidate
FROM described c JOIN described p USING (source_system, kind, cell)
WHERE p.kinds = p.total AND (c.source_table <> p.source_table OR c.name <> p.name)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 10"""

_VISIT_NAMES = """UNION ALL SELECT 'restaurant', restaurant FROM visit_rows
        UNION ALL SELECT 'server_name', server_name FROM visit_rows
        UNION ALL SELECT 'customer_name', customer_name FROM visit_rows"""

# Edit distance is at most 1 if removing the common prefix and suffix leaves at most one character
# in each string.
_WITHIN_ONE_EDIT = """list_bool_or([
    a.form[:i] = b.form[:i] AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:])
                                 OR a.form[i + 1:] = b.form[i + 2:])
    FOR i IN range(length(a.form) + 1)])"""

_FORM = (
    f"translate(trim(spelling, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS form"
)

SPELLING_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT *, count(*) AS occurrences, {_FORM},
           form[:length(form) // 2] AS head, form[length(form) // 2 + 1:] AS tail
    FROM (
        SELECT 'country' AS lookup_name, country AS spelling FROM film_customers
        UNION ALL SELECT 'country', country FROM music_customers
        UNION ALL SELECT 'country', billing_country FROM music_invoice_lines
        {_VISIT_NAMES})
    WHERE spelling <> '' GROUP BY lookup_name, spelling
), close AS MATERIALIZED (
    SELECT lookup_name, a.spelling AS one, b.spelling AS other
    FROM spellings a JOIN spellings b USING (lookup_name)
    WHERE CASE WHEN abs(length(a.form) - length(b.form)) <= 1
                AND (starts_with(b.form, a.head) OR ends_with(b.form, a.tail))
               THEN {_WITHIN_ONE_EDIT} END
), reached AS (
    FROM close UNION
    SELECT r.lookup_name, r.one, c.other
    FROM reached r JOIN close c ON c.lookup_name = r.lookup_name AND c.one = r.other
)
SELECT s.lookup_name, s.spelling, s.occurrences,
       first(o.spelling ORDER BY o.occurrences DESC, o.spelling) AS main_spelling,
       count(*) AS group_size
FROM reached r JOIN spellings s ON s.lookup_name = r.lookup_name AND s.spelling = r.one
JOIN spellings o ON o.lookup_name = r.lookup_name AND o.spelling = r.other
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

_CORRECTED_TABLES = ", ".join(
    f"""corrected_{table} AS (
    SELECT t.* REPLACE (coalesce(corrected_to, {column}) AS {column})
    FROM {table} t LEFT JOIN corrections ON spelling = {column})"""
    for table, column in COUNTRY_COLUMNS.items()
)

_PER_COUNTRY = (
    f"{_STAR} SELECT country, count(*) AS n, sum(amount) AS total FROM facts GROUP BY 1"
)

CORRECTED_COUNTRIES = f"""
WITH grouped AS MATERIALIZED (
    SELECT *, {_FORM} FROM ({SPELLING_GROUPS.replace(_VISIT_NAMES, "")})
), corrections AS MATERIALIZED (
    SELECT a.spelling, b.spelling AS corrected_to
    FROM grouped a JOIN grouped b ON b.spelling = a.main_spelling AND b.spelling <> a.spelling
    WHERE a.form = b.form OR 10 * a.occurrences <= b.occurrences AND {_WITHIN_ONE_EDIT}
), {_CORRECTED_TABLES}
SELECT country, coalesce(s.n, 0) AS sales_as_spelled, coalesce(s.total, 0) AS revenue_as_spelled,
       coalesce(c.n, 0) AS sales_corrected, coalesce(c.total, 0) AS revenue_corrected, corrected_to
FROM ({_PER_COUNTRY}) s
FULL JOIN ({re.sub("|".join(COUNTRY_COLUMNS), lambda match: "corrected_" + match[0], _PER_COUNTRY)}) c
USING (country) LEFT JOIN corrections ON spelling = country"""
