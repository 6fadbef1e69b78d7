from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.operators.constraints import require_keys
from tablewright.plans.mart import duckdb_sql, queries, reports, rollups, wide
from tablewright.plans.mart.facts import extract_all_sales, get_loadable_sales
from tablewright.plans.mart.load import (
    LOAD_COUNTS,
    REPEATED_COUNTRIES,
    load_delivery,
    load_star,
)
from tablewright.plans.mart.model import Calendar, Sources
from tablewright.plans.mart.operational import (
    FILM_TABLES,
    MUSIC_TABLES,
    extract_sources,
    conform_native_tables,
)
from tests.support import (
    assert_matches_sql,
    collect_tables,
    make_df,
    name_of,
    get_physical_plan,
    sql_rows,
    tuples,
)

EXPECTED_SQL = {
    queries.mart_load: duckdb_sql.SALES_FACTS,
    queries.mart_incremental_load: duckdb_sql.FACTS_OF_TWO_DELIVERIES,
    queries.mart_operational_extracts: duckdb_sql.OPERATIONAL_EXTRACTS,
    queries.mart_load_audit: duckdb_sql.LOAD_COUNTS,
    queries.mart_dim_location: duckdb_sql.LOCATION_DIMENSION,
    queries.mart_dim_customer: duckdb_sql.CUSTOMER_DIMENSION,
    queries.mart_dim_product: duckdb_sql.PRODUCT_DIMENSION,
    queries.mart_dim_time: duckdb_sql.TIME_DIMENSION,
    queries.conformed_sales: duckdb_sql.CONFORMED_SALES,
    queries.mart_headline_report: duckdb_sql.HEADLINE,
    queries.country_revenue_by_year: duckdb_sql.REVENUE_BY_YEAR,
    queries.country_revenue_by_quarter: duckdb_sql.REVENUE_BY_QUARTER,
    queries.mart_time_rollup: duckdb_sql.TIME_ROLLUP,
    queries.mart_fiscal_years: duckdb_sql.FISCAL_YEARS,
    queries.mart_customer_retention: duckdb_sql.CUSTOMER_RETENTION,
    queries.mart_catalog_publish: duckdb_sql.REVENUE_BY_CATEGORY,
    queries.mart_one_big_table: duckdb_sql.WIDE_SALES,
    queries.mart_missing_key_counts: duckdb_sql.MISSING_KEY_COUNTS,
    queries.mart_dropped_sales: duckdb_sql.DROPPED_SALES,
    queries.mart_overlong_values: duckdb_sql.OVERLONG_VALUES,
    queries.mart_ambiguous_countries: duckdb_sql.REPEATED_COUNTRIES,
    queries.orphan_sales_references: duckdb_sql.ORPHAN_IDS,
    queries.foreign_key_discovery: duckdb_sql.FOREIGN_KEY_CANDIDATES,
    queries.lookup_spelling_groups: duckdb_sql.SPELLING_GROUPS,
    queries.mart_corrected_countries: duckdb_sql.CORRECTED_COUNTRIES,
}
ORDERED_QUERIES = {queries.country_revenue_by_year, queries.country_revenue_by_quarter}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        EXPECTED_SQL[query],
        folder,
        ordered=query in ORDERED_QUERIES,
    )


def test_approx_customer_counts_are_within_tolerance(spark, folder):
    exact_sql = f"""SELECT time_level, time_key, country, source_system, transaction_count,
        customer_count FROM ({duckdb_sql.TIME_ROLLUP}) WHERE time_level <> 'DAY'"""
    approx_rows = tuples(queries.approx_customer_rollup(spark, folder))
    exact_rows = sorted(sql_rows(exact_sql, folder))
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:5] == exact[:5] and approx[5] == pytest.approx(
            exact[5], rel=0.03
        )


@pytest.fixture(scope="module")
def sources(spark, awkward):
    return Sources.read(spark, awkward)


@pytest.fixture(scope="module")
def star(sources, tmp_path_factory):
    return load_star(sources, str(tmp_path_factory.mktemp("star")), queries.LOAD_TIME)


def test_load_reconciles_row_counts_and_satisfies_key_constraints(
    awkward, sources, star
):
    source_count = sources.film_payments.count() + sources.music_invoice_lines.count()
    assert star["sales_facts"].count() + star["dropped_sales"].count() == source_count
    assert_matches_sql(star["dropped_sales"], duckdb_sql.DROPPED_SALES, awkward)
    assert_matches_sql(star[LOAD_COUNTS], duckdb_sql.LOAD_COUNTS, awkward)
    assert_matches_sql(star[REPEATED_COUNTRIES], duckdb_sql.REPEATED_COUNTRIES, awkward)
    require_keys(star, list(star.specs.values()))


@pytest.mark.usefixtures("as_if_large")
def test_full_reload_writes_new_version_with_identical_tables(sources, star):
    repartitioned = Sources(*[table.repartition(3) for table in sources])
    reloaded = load_star(repartitioned, star.root, queries.LOAD_TIME)
    assert reloaded.version == star.version + 1
    assert collect_tables(reloaded) == collect_tables(star)


@pytest.mark.parametrize(
    "report",
    [
        reports.headline,
        reports.revenue_by_year,
        reports.revenue_by_quarter,
        rollups.time_rollup,
    ],
    ids=name_of,
)
def test_reports_from_fact_table_match_reports_from_sources(sources, star, report):
    assert tuples(report(star["sales_facts"])) == tuples(
        report(get_loadable_sales(sources))
    )


def test_flattened_star_matches_flattened_sources(sources, star):
    preview = wide.flatten_sources(sources, queries.LOAD_TIME)
    assert get_physical_plan(preview).count("Join type: Inner") == 3
    assert tuples(wide.flatten(star)) == tuples(preview)


def test_load_delivery_is_idempotent(sources, star):
    assert collect_tables(load_delivery(sources, star.root)) == collect_tables(star)


def test_headline_returns_single_null_row_when_facts_are_empty(sources):
    calendar_before_sales = Calendar(date(1990, 1, 1), date(1990, 12, 31))
    assert tuples(
        reports.headline(get_loadable_sales(sources, calendar_before_sales))
    ) == [(None,) * 9]


def test_extracts_are_built_from_normalized_source_tables(spark):
    # All people and places in this test data are fictional.
    noon = datetime(2024, 5, 6, 12)
    price = Decimal("1.99")
    film = {
        "country": ("country_id int, country string", [(1, "Osk")]),
        "city": ("city_id int, city string, country_id int", [(2, "Vel", 1)]),
        "address": (
            "address_id int, address string, city_id int, postal_code string",
            [(3, "1 Elm", 2, "007")],
        ),
        "customer": (
            """customer_id int, first_name string, last_name string, active int, address_id int,
            email string, create_date timestamp_ntz""",
            [(4, "Kim", "Lee", 1, 3, None, noon), (5, "Al", "Roe", 1, 404, None, noon)],
        ),
        "language": ("language_id int, name string", [(1, "Oskan")]),
        "category": ("category_id int, name string", [(1, "Drama")]),
        "film_category": ("film_id int, category_id int", [(5, 1)]),
        "actor": (
            "actor_id int, first_name string, last_name string",
            [(1, "Zoe", "Ash")],
        ),
        "film_actor": ("film_id int, actor_id int", [(5, 1), (5, 1), (5, 404)]),
        "film": (
            """film_id int, title string, language_id int, length int, release_year int,
            rental_rate decimal(4,2), rating string""",
            [(5, "Tides", 1, 90, 2006, price, "G")],
        ),
        "inventory": ("inventory_id int, film_id int", [(6, 5)]),
        "rental": ("rental_id int, inventory_id int, customer_id int", [(7, 6, 4)]),
        "payment": (
            """payment_id int, customer_id int, rental_id int, amount decimal(5,2),
            payment_date timestamp_ntz""",
            [(8, 4, 7, price, noon), (9, 4, None, price, noon)],
        ),
    }
    music = {
        "artists": ("ArtistId int, Name string", [(1, "The Elms")]),
        "albums": ("AlbumId int, ArtistId int", [(2, 1)]),
        "genres": ("GenreId int, Name string", [(3, "Folk")]),
        "media_types": ("MediaTypeId int, Name string", [(4, "Tape")]),
        "tracks": (
            """TrackId int, Name string, AlbumId int, GenreId int, MediaTypeId int,
            Milliseconds int, UnitPrice decimal(5,2)""",
            [(5, "Rain", 2, 3, 4, 1000, price), (6, "Single", 404, 3, 4, 2000, price)],
        ),
        "customers": (
            """CustomerId int, FirstName string, LastName string, State string, Country string,
            Email string, Address string, City string, PostalCode string""",
            [(4, "Max", "Poe", "North", "Wen", None, None, None, None)],
        ),
        "invoices": (
            "InvoiceId int, CustomerId int, InvoiceDate timestamp_ntz, BillingCountry string",
            [(7, 4, noon, "Wen")],
        ),
        "invoice_items": (
            "InvoiceLineId int, InvoiceId int, TrackId int, UnitPrice decimal(5,2), Quantity int",
            [(8, 7, 5, price, 2), (9, 404, 5, price, 1)],
        ),
    }
    sources = extract_sources(
        film := conform_native_tables(
            {name: make_df(spark, *film[name]) for name in film}, FILM_TABLES
        ),
        music := conform_native_tables(
            {name: make_df(spark, *music[name]) for name in music}, MUSIC_TABLES
        ),
    )
    with pytest.raises(ValueError, match="film lack rating"):
        extract_sources({**film, "film": film["film"].drop("rating")}, music)
    assert tuples(extract_all_sales(sources)) == [
        ("FILM", "8", noon.date(), 4, 5, "Osk", 1, price),
        ("MUSIC", "8", noon.date(), 4, 5, "Wen", 2, price),
    ]
    films = tuples(
        sources.films, "language_name", "length_minutes", "categories", "actors"
    )
    assert films == [("Oskan", 90, ["Drama"], [(1, "Zoe", "Ash")])]
    assert tuples(sources.music_customers, "last_name", "state_name") == [
        ("Poe", "North")
    ]
    assert tuples(
        sources.music_tracks, "track_name", "genre", "artist", "media_type"
    ) == [
        ("Rain", "Folk", "The Elms", "Tape"),
        ("Single", "Folk", None, "Tape"),
    ]
