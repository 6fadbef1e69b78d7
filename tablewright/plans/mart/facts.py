"""Conform payments and invoice lines to a common sales schema and look up their dimension keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.dates import to_date_key
from tablewright.operators.lookups import (
    Lookup,
    semi_join_lookup,
    first_match_lookup,
    apply_lookups,
    materialize_for_size_stats,
)
from tablewright.operators.reshape import union_by_name
from tablewright.plans.mart.model import (
    DEFAULT_CALENDAR,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FILM,
    HOME_COUNTRY,
    MUSIC,
    MUSIC_ID_BITS,
    Calendar,
    Sources,
)

DIMENSION_KEYS = ("customer_key", "product_key", "location_key", "time_key")


def _extract_film_sales(payments: DataFrame) -> DataFrame:
    """Return a single-unit sale for each payment with a rental and film id, excluding fees."""
    return _conform_film_payments(payments.filter(all_not_null("rental_id", "film_id")))


def _conform_film_payments(payments: DataFrame, *extra_exprs: str) -> DataFrame:
    return payments.selectExpr(
        f"'{FILM}' AS source_system",
        "CAST(payment_id AS string) AS source_transaction_id",
        "CAST(payment_date AS date) AS transaction_date",
        "customer_id",
        "film_id AS product_id",
        "1 AS quantity",
        "amount",
        *extra_exprs,
    )


def _extract_music_sales(invoice_lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one sale per invoice line, using its billing country.

    ``amount`` is the unit price, not the line total.
    """
    return invoice_lines.selectExpr(
        f"'{MUSIC}' AS source_system",
        "CAST(invoice_line_id AS string) AS source_transaction_id",
        "CAST(invoice_date AS date) AS transaction_date",
        "customer_id",
        "track_id AS product_id",
        "billing_country AS country",
        "quantity",
        "unit_price AS amount",
        *extra_exprs,
    )


def _build_home_country_lookup(film_customers: DataFrame, how: str = "inner") -> Lookup:
    countries = film_customers.select("customer_id", "country").filter(
        all_not_null("country")
    )
    return Lookup(countries, ["customer_id"], how)


def extract_booked_sales(sources: Sources) -> DataFrame:
    """Union the sales of both systems, leaving ``country`` null for film sales."""
    return union_by_name(
        [
            _extract_music_sales(sources.music_invoice_lines),
            _extract_film_sales(sources.film_payments),
        ]
    )


def conform_delivered_sales(
    payments: DataFrame, invoice_lines: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Conform all source rows, including non-sales, adding ``is_fee`` and ``extra_exprs``.

    Also supports streaming DataFrames.
    """
    film = _conform_film_payments(payments, "rental_id IS NULL AS is_fee", *extra_exprs)
    return union_by_name(
        [_extract_music_sales(invoice_lines, "false AS is_fee", *extra_exprs), film]
    )


def _with_film_countries(sales: DataFrame, country_lookup: Lookup) -> DataFrame:
    is_film = F.col("source_system") == FILM
    film = apply_lookups(sales.filter(is_film).drop("country"), country_lookup)
    return sales.filter(~is_film).unionByName(film)


def extract_all_sales(sources: Sources) -> DataFrame:
    """Return both systems' sales in a common schema, excluding film sales without a country."""
    return _with_film_countries(
        extract_booked_sales(sources),
        _build_home_country_lookup(sources.film_customers),
    )


def with_sale_ids(sales: DataFrame) -> DataFrame:
    """Add ``sales_fact_id``, derived from the natural key so loads need no sort or count."""
    bitmask = F.when(F.col("source_system") == MUSIC, MUSIC_ID_BITS).otherwise(0)
    source_id = F.col("source_transaction_id").cast("bigint")
    return sales.withColumn("sales_fact_id", source_id.bitwiseXOR(bitmask))


def with_dimension_keys(
    transactions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the country, sale year, four dimension keys and any ``missing_keys`` to each row.

    A film has one dimension row per category, and a country has many locations. Using the lowest
    key of each keeps one row per sale, avoiding a join fan-out that would inflate revenue.
    """
    customers = dimensions[DIM_CUSTOMER.name].selectExpr(
        "CAST(source_customer_id AS bigint) AS customer_id",
        "source_system",
        "customer_key",
    )
    products = dimensions[DIM_PRODUCT.name].selectExpr(
        "CAST(source_product_id AS bigint) AS product_id",
        "source_system",
        "product_key",
    )
    days = dimensions[DIM_TIME.name].selectExpr(
        "full_date AS transaction_date", "time_key"
    )
    locations = dimensions[DIM_LOCATION.name]
    location_lookup = first_match_lookup(
        locations, ["country", "source_system"], "location_key"
    )
    enriched = apply_lookups(
        _with_film_countries(
            transactions,
            _build_home_country_lookup(dimensions[HOME_COUNTRY.name], "left"),
        ),
        Lookup(customers, ["customer_id", "source_system"]),
        first_match_lookup(products, ["product_id", "source_system"], "product_key"),
        Lookup(materialize_for_size_stats(location_lookup.table), location_lookup.on),
        Lookup(days, ["transaction_date"]),
        like=transactions,
    )
    null_keys = [F.when(F.col(key).isNull(), key) for key in DIMENSION_KEYS]
    missing = F.nullif(
        F.concat_ws(",", F.when(F.col("is_fee"), "rental_id"), *null_keys), F.lit("")
    )
    return enriched.withColumns(
        {"missing_keys": missing, "sale_year": F.year("transaction_date")}
    )


def build_music_country_lookup(sources: Sources) -> Lookup:
    """Build a semi-join lookup that keeps music sales with a matching location.

    A sale matches if any music customer has an address in its billing country.
    """
    countries = (
        sources.music_customers.filter(all_not_null("address"))
        .select("country")
        .distinct()
    )
    return semi_join_lookup(materialize_for_size_stats(countries), "country")


def get_loadable_sales(
    sources: Sources, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the loadable facts directly from the sources, for reporting without running a load.

    ``customer_key`` and ``product_key`` hold source ids, so they are unique only within a system.
    """
    day = F.col("transaction_date")
    film = apply_lookups(
        _extract_film_sales(sources.film_payments).filter(calendar.covers(day)),
        semi_join_lookup(
            sources.films.withColumnRenamed("film_id", "product_id"), "product_id"
        ),
        _build_home_country_lookup(sources.film_customers),
    )
    music = apply_lookups(
        _extract_music_sales(sources.music_invoice_lines).filter(calendar.covers(day)),
        build_music_country_lookup(sources),
        semi_join_lookup(
            sources.music_tracks.withColumnRenamed("track_id", "product_id"),
            "product_id",
        ),
        semi_join_lookup(sources.music_customers, "customer_id"),
    )
    return (
        film.unionByName(music)
        .withColumnsRenamed(
            {"customer_id": "customer_key", "product_id": "product_key"}
        )
        .withColumns({"time_key": to_date_key(day), "sale_year": F.year(day)})
    )
