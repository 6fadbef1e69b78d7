"""Table definitions for the star schema and its source extracts."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.sources.inputs import read_input
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

FILM = "FILM"
MUSIC = "MUSIC"

WITHDRAWN = "withdrawn"

# A fact's ID is its source ID, XORed with this high-bit mask (ASCII "MUS") for music sales.
MUSIC_ID_BITS = 0x4D5553 << 40


class Sources(NamedTuple):
    """Extracts from both source systems. IDs overlap and are only meaningful within a system."""

    film_customers: DataFrame
    films: DataFrame
    film_payments: DataFrame
    music_customers: DataFrame
    music_tracks: DataFrame
    music_invoice_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read the six extracts from an input folder or table set with their declared schemas."""
        if tables := TableSet(spark, folder):
            return cls(*[tables[name] for name in cls._fields])
        return cls(*[read_input(spark, folder, name) for name in cls._fields])


class Calendar(NamedTuple):
    """Inclusive date range covered by the mart. Sales outside this range are not loaded."""

    first_day: date
    last_day: date

    def covers(self, date_col: Column) -> Column:
        """Return a boolean column indicating whether the date is within the range."""
        return date_col.between(self.first_day.isoformat(), self.last_day.isoformat())


DEFAULT_CALENDAR = Calendar(date(2000, 1, 1), date(2025, 12, 31))

DIM_LOCATION = TableSpec(
    "dim_location",
    """location_key bigint NOT NULL, source_system string NOT NULL, source_id string,
    address string, city string, state_province string, postal_code string,
    country string NOT NULL, region string, last_update timestamp_ntz""",
    key=["location_key"],
    defaults={"region": None},
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    """customer_key bigint NOT NULL, source_system string NOT NULL,
    source_customer_id string NOT NULL, first_name string NOT NULL, last_name string NOT NULL,
    email string, active boolean, create_date timestamp_ntz, last_update timestamp_ntz""",
    key=["customer_key"],
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    """product_key bigint NOT NULL, source_system string NOT NULL,
    source_product_id string NOT NULL, product_type string NOT NULL, title string NOT NULL,
    category_genre string, artist_actor string, release_year int, language_name string,
    media_type string, unit_price decimal(10,2), duration int, last_update timestamp_ntz""",
    key=["product_key"],
)

DIM_TIME = TableSpec(
    "dim_time",
    """time_key int NOT NULL, full_date date NOT NULL, day_of_week string, day_num_in_month int,
    day_num_in_year int, month_num int, month_name string, quarter_num int, year_num int,
    weekend_flag boolean, holiday_flag boolean""",
    key=["time_key"],
    defaults={"holiday_flag": False},
)

DIMENSIONS = (DIM_LOCATION, DIM_CUSTOMER, DIM_PRODUCT, DIM_TIME)

# Film sales are attributed to the customer's country, a mapping that no dimension stores.
HOME_COUNTRY = TableSpec(
    "film_customer_country",
    "customer_id bigint NOT NULL, country string",
    key=["customer_id"],
)

# Sale locations are at country grain: location_key references the country's first location.
# Denormalizing country onto the facts costs almost no storage and avoids a join in every report.
SALES_FACTS = TableSpec(
    "sales_facts",
    """sales_fact_id bigint NOT NULL, source_system string NOT NULL,
    source_transaction_id string NOT NULL, time_key int NOT NULL, customer_key bigint NOT NULL,
    product_key bigint NOT NULL, location_key bigint NOT NULL, transaction_date date NOT NULL,
    quantity int NOT NULL, amount decimal(10,2) NOT NULL, country string NOT NULL,
    run_no int NOT NULL, sale_year int""",
    key=["source_system", "source_transaction_id"],
    foreign_keys=[(dimension.key, dimension.name) for dimension in DIMENSIONS],
    partition_by=["sale_year"],
    sort_by=["sales_fact_id"],
)

# All delivered sales excluded from the facts. ``missing_keys`` is the missing keys or "withdrawn".
DROPPED_SALES = TableSpec(
    "dropped_sales",
    """source_system string, source_transaction_id string, transaction_date date,
    customer_id bigint, product_id bigint, country string, quantity int, amount decimal(10,2),
    missing_keys string NOT NULL, sale_year int""",
    partition_by=["sale_year"],
)

TIME_ROLLUP = TableSpec(
    "time_agg_facts",
    """time_level string NOT NULL, time_key int NOT NULL, country string NOT NULL,
    source_system string NOT NULL, total_revenue decimal(38,2), avg_revenue decimal(12,2),
    min_revenue decimal(10,2), max_revenue decimal(10,2), total_units bigint,
    avg_units decimal(12,2), min_units int, max_units int, customer_count bigint,
    transaction_count bigint""",
    key=["time_level", "time_key", "country", "source_system"],
)

# Customer bitmaps for each rollup row. Bit i of ``customers`` represents key 64 * block + i.
# Deliveries only add bits not already set, so a rollup row's bit counts sum to its customer count.
ROLLUP_CUSTOMERS = TableSpec(
    "time_agg_customers",
    """time_level string NOT NULL, time_key int NOT NULL, country string NOT NULL,
    source_system string NOT NULL, block bigint NOT NULL, customers bigint NOT NULL,
    sale_year int""",
    partition_by=["sale_year"],
    sort_by=["time_level", "time_key"],
)

MONTHLY_REVENUE = TableSpec(
    "monthly_revenue",
    """month_start date NOT NULL, country string NOT NULL, source_system string NOT NULL,
    total_revenue decimal(38,2), total_units bigint, transaction_count bigint""",
    key=["month_start", "country", "source_system"],
)
