"""Raw input tables and their declared schemas. Each is stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# The flat visit file's columns after visit_id, in file order. All arrive as unparsed strings.
VISIT_TEXT_COLUMNS = (
    "restaurant",
    "server_emp_id",
    "server_name",
    "start_date_hired",
    "end_date_hired",
    "hourly_rate",
    "server_birth_date",
    "server_tin",
    "visit_date",
    "visit_time",
    "meal_type",
    "party_size",
    "genders",
    "wait_time",
    "customer_name",
    "customer_phone",
    "customer_email",
    "loyalty_member",
    "food_bill",
    "tip_amount",
    "discount_applied",
    "payment_method",
    "ordered_alcohol",
    "alcohol_bill",
)

_ORDER_LINE = """struct<
    order_id: bigint, employee_id: bigint, product_id: bigint, quantity: int, price: decimal(10,2)
>"""

SCHEMAS = {
    "visit_rows": "visit_id bigint, "
    + ", ".join(f"{name} string" for name in VISIT_TEXT_COLUMNS),
    "visit_requests": """
        request_id bigint, call_kind string, requested_at timestamp_ntz, restaurant_key bigint,
        customer_key bigint, server_key bigint, restaurant_name string, customer_name string,
        customer_phone string, customer_email string, loyalty_member boolean, server_name string,
        server_emp_id string, visit_date date, meal_type_key bigint, payment_method_key bigint,
        party_size int, wait_time int, food_bill decimal(10,2), alcohol_bill decimal(10,2),
        tip_amount decimal(10,2), discount_applied decimal(10,2), ordered_alcohol boolean""",
    "film_customers": """
        customer_id bigint, first_name string, last_name string, email string, active int,
        create_date timestamp_ntz, address_id bigint, address string, city string,
        postal_code string, country string""",
    "films": """
        film_id bigint, title string, release_year int, language_name string,
        rental_rate decimal(10,2), length_minutes int, rating string, categories array<string>,
        actors array<struct<actor_id: bigint, first_name: string, last_name: string>>""",
    "film_payments": """
        payment_id bigint, customer_id bigint, rental_id bigint, film_id bigint,
        amount decimal(10,2), payment_date timestamp_ntz""",
    "music_customers": """
        customer_id bigint, first_name string, last_name string, email string, address string,
        city string, state_name string, postal_code string, country string""",
    "music_tracks": """
        track_id bigint, track_name string, genre string, album_id bigint, artist string,
        media_type string, unit_price decimal(10,2), milliseconds int""",
    "music_invoice_lines": """
        invoice_line_id bigint, invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz,
        billing_country string, track_id bigint, unit_price decimal(10,2), quantity int""",
    "order_line_changes": f"""
        change_id bigint, op string, line_id bigint, changed_at timestamp_ntz,
        old_row {_ORDER_LINE}, new_row {_ORDER_LINE}""",
    "product_price_changes": """
        change_id bigint, op string, product_id bigint, changed_at timestamp_ntz,
        price decimal(10,2)""",
    "order_header_changes": """
        change_id bigint, op string, order_id bigint, changed_at timestamp_ntz,
        employee_id bigint""",
    "filmdb_rows": """
        row_id bigint, source_table string, country string, city string, country_id bigint,
        address string, city_id bigint, postal_code string, first_name string, last_name string,
        email string, active int, create_date timestamp_ntz, address_id bigint,
        language_name string, category string, title string, release_year int, language_id bigint,
        rental_rate decimal(10,2), length_minutes int, rating string, film_id bigint,
        category_id bigint, actor_id bigint, inventory_id bigint, customer_id bigint,
        rental_id bigint, amount decimal(10,2), payment_date timestamp_ntz""",
    "musicdb_rows": """
        row_id bigint, source_table string, first_name string, last_name string, email string,
        address string, city string, state_name string, postal_code string, country string,
        genre string, media_type string, artist string, artist_id bigint, track_name string,
        genre_id bigint, album_id bigint, media_type_id bigint, unit_price decimal(10,2),
        milliseconds int, customer_id bigint, invoice_date timestamp_ntz, billing_country string,
        invoice_id bigint, track_id bigint, quantity int""",
    "intake_files": "file_name string, arrived_at timestamp_ntz, size_bytes bigint, content binary",
    "patients": """
        record_id bigint, age int, sex int, bmi double, fruits int, veggies int, smoker int,
        phys_activity int, high_chol int, high_bp int, diabetes int""",
    "course_modules": """
        subject string, module_number int, title string,
        prerequisites array<struct<subject: string, module_number: int>>,
        authors array<struct<aid: string, author_name: string, per_diem_rate: int, exp_id: int>>""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "events": "event_id bigint, value double",
}


def input_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(folder, name))
