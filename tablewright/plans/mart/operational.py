"""Build the mart's six extracts from the normalized tables of the two operational systems.

Each system is a mapping of table names to DataFrames, where ``row_id`` is the primary key and every
other ``_id`` column is a foreign key to the table it is named after. ``split_stacked_tables`` and
``conform_native_tables`` build this mapping from the two supported input formats.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.plans.mart.model import Sources
from tablewright.session import run_concurrently
from tablewright.sources.csv_files import match_headings
from tablewright.sources.inputs import SCHEMAS
from tablewright.sources.table_set import TableSet
from tablewright.sources.table_spec import TableSpec

SourceTables = Mapping[str, DataFrame]

# DDL schema for each table, excluding its own ID column.
FILM_TABLES = {
    "actor": "first_name string, last_name string",
    "address": "address string, city_id bigint, postal_code string",
    "category": "category string",
    "city": "city string, country_id bigint",
    "country": "country string",
    "customer": """first_name string, last_name string, email string, active int,
        create_date timestamp_ntz, address_id bigint""",
    "film": """title string, release_year int, language_id bigint, rental_rate decimal(10,2),
        length_minutes int, rating string""",
    "film_actor": "film_id bigint, actor_id bigint",
    "film_category": "film_id bigint, category_id bigint",
    "inventory": "film_id bigint",
    "language": "language_name string",
    "payment": """customer_id bigint, rental_id bigint, amount decimal(10,2),
        payment_date timestamp_ntz""",
    "rental": "inventory_id bigint",
}

MUSIC_TABLES = {
    "albums": "artist_id bigint",
    "artists": "artist string",
    "customers": """first_name string, last_name string, email string, address string, city string,
        state_name string, postal_code string, country string""",
    "genres": "genre string",
    "invoice_items": "invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int",
    "invoices": "customer_id bigint, invoice_date timestamp_ntz, billing_country string",
    "media_types": "media_type string",
    "tracks": """track_name string, genre_id bigint, album_id bigint, media_type_id bigint,
        unit_price decimal(10,2), milliseconds int""",
}

STACKED_INPUTS = {"filmdb_rows": FILM_TABLES, "musicdb_rows": MUSIC_TABLES}

_BRIDGE_TABLES = ("film_actor", "film_category")

# Source database column names, where they differ by more than naming convention.
_NATIVE_COLUMN_NAMES = {
    "artist": "name",
    "category": "name",
    "genre": "name",
    "language_name": "name",
    "length_minutes": "length",
    "media_type": "name",
    "state_name": "state",
    "track_name": "name",
}


def _get_foreign_key_name(table: str) -> str:
    """Return the name of the foreign key column that references this table."""
    if table == "invoice_items":
        return "invoice_line_id"
    return f"{table.removesuffix('s') if table in MUSIC_TABLES else table}_id"


def _build_table_spec(table: str, columns: str) -> TableSpec:
    return TableSpec(
        table, columns if table in _BRIDGE_TABLES else f"row_id bigint, {columns}"
    )


def split_stacked_tables(df: DataFrame, schemas: Mapping[str, str]) -> SourceTables:
    """Split a union of a system's tables into separate DataFrames by ``source_table``."""
    return {name: df.filter(F.col("source_table") == name) for name in schemas}


def conform_native_tables(
    tables: SourceTables, schemas: Mapping[str, str]
) -> SourceTables:
    """Map source database columns (e.g. from ``jdbc.extract``) to their standard names."""

    def rename_columns(table: str) -> DataFrame:
        df = tables[table]
        target_columns = _build_table_spec(table, schemas[table]).schema.names
        native_names = {**_NATIVE_COLUMN_NAMES, "row_id": _get_foreign_key_name(table)}
        source_columns = [native_names.get(name, name) for name in target_columns]
        return df.select(match_headings(source_columns, df.columns)).toDF(
            *target_columns
        )

    return {name: rename_columns(name) for name in schemas}


def extract_sources(film_tables: SourceTables, music_tables: SourceTables) -> Sources:
    """Build the six extracts, raising an error if a source table is missing a column.

    A null or unmatched foreign key only nulls the columns joined through it, so the load can
    account for every row. Only invoice items without an invoice are dropped, as they have no date.
    """

    def conform_tables(
        tables: SourceTables, schemas: Mapping[str, str]
    ) -> SourceTables:
        return {
            name: _build_table_spec(name, columns)
            .conform(tables[name])
            .withColumnRenamed("row_id", _get_foreign_key_name(name))
            for name, columns in schemas.items()
        }

    extracts = _build_film_extracts(conform_tables(film_tables, FILM_TABLES))
    extracts |= _build_music_extracts(conform_tables(music_tables, MUSIC_TABLES))
    return Sources(
        *(_build_input_spec(name).conform(extracts[name]) for name in Sources._fields)
    )


def replace_extracts(sources: Sources, target: str) -> TableSet:
    """Overwrite and publish the six extracts at ``target`` for use by ``Sources.read``."""
    tables = TableSet(sources.films.sparkSession, target)
    extracts = sources._asdict().items()
    run_concurrently(
        tables.spark,
        *(
            partial(tables.replace, _build_input_spec(name), df)
            for name, df in extracts
        ),
    )
    tables.publish()
    return tables


def _build_input_spec(name: str) -> TableSpec:
    return TableSpec(name, SCHEMAS[name])


def _join_parents(df: DataFrame, *parents: DataFrame, how: str = "left") -> DataFrame:
    """Join each parent table, using its first column as the join key."""
    return apply_lookups(
        df, *(Lookup(parent, parent.columns[:1], how) for parent in parents)
    )


def _build_film_extracts(tables: SourceTables) -> dict[str, DataFrame]:
    addresses = _join_parents(
        tables["address"], _join_parents(tables["city"], tables["country"])
    )
    categories = (
        _join_parents(tables["film_category"], tables["category"])
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
    )
    actor_struct = F.struct("actor_id", "first_name", "last_name")
    actors = (
        _join_parents(tables["film_actor"], tables["actor"], how="inner")
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_set(actor_struct)).alias("actors"))
    )
    return {
        "film_customers": _join_parents(tables["customer"], addresses),
        "films": _join_parents(tables["film"], tables["language"], categories, actors),
        "film_payments": _join_parents(
            tables["payment"], _join_parents(tables["rental"], tables["inventory"])
        ),
    }


def _build_music_extracts(tables: SourceTables) -> dict[str, DataFrame]:
    albums = _join_parents(tables["albums"], tables["artists"])
    return {
        "music_customers": tables["customers"],
        "music_tracks": _join_parents(
            tables["tracks"], tables["genres"], tables["media_types"], albums
        ),
        "music_invoice_lines": _join_parents(
            tables["invoice_items"], tables["invoices"], how="inner"
        ),
    }
