"""The four dimension tables. Members of the two systems are unioned without entity resolution."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_not_null
from tablewright.functions.dates import to_date_key
from tablewright.operators.members import get_first_occurrences
from tablewright.operators.ordered import number_rows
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
    Calendar,
    Sources,
)
from tablewright.sources.table_spec import TableSpec


def _origin(system: str, id_column: str) -> list[Column]:
    return [F.lit(system).alias("source_system"), F.col(id_column).alias("natural_id")]


def location_members(sources: Sources) -> DataFrame:
    """Return film addresses, deduplicated because households share them, and music addresses."""
    attributes = ["address", "city", "postal_code"]
    film = get_first_occurrences(
        sources.film_customers, ["address_id", "country"], attributes, "customer_id"
    )
    music = sources.music_customers.filter(all_not_null("address"))
    state = F.col("state_name").alias("state_province")
    return union_by_name(
        [
            film.select(*_origin(FILM, "address_id"), *attributes, "country"),
            music.select(*_origin(MUSIC, "customer_id"), *attributes, "country", state),
        ]
    ).filter(all_not_null("country"))


def customer_members(sources: Sources) -> DataFrame:
    """Return the customers of both systems. Music customers are always active."""
    attributes = ["first_name", "last_name", "email"]
    film = sources.film_customers.withColumn("active", F.col("active") != 0)
    music = sources.music_customers.withColumn("active", F.lit(True))
    return union_by_name(
        [
            film.select(
                *_origin(FILM, "customer_id"), *attributes, "active", "create_date"
            ),
            music.select(*_origin(MUSIC, "customer_id"), *attributes, "active"),
        ]
    )


def get_home_countries(sources: Sources) -> DataFrame:
    """Return each film customer's country, which may be null."""
    return HOME_COUNTRY.conform(sources.film_customers)


def product_members(sources: Sources) -> DataFrame:
    """Return one row per track (duration in ms) and per film-category pair (in minutes)."""
    films = sources.films.select(
        *_origin(FILM, "film_id"),
        F.lit("FILM").alias("product_type"),
        "title",
        F.explode_outer(F.array_distinct(F.array_compact("categories"))).alias(
            "category_genre"
        ),
        "release_year",
        "language_name",
        F.col("rental_rate").alias("unit_price"),
        F.col("length_minutes").alias("duration"),
    )
    tracks = sources.music_tracks.select(
        *_origin(MUSIC, "track_id"),
        F.lit("TRACK").alias("product_type"),
        F.col("track_name").alias("title"),
        F.col("genre").alias("category_genre"),
        F.col("artist").alias("artist_actor"),
        "media_type",
        "unit_price",
        F.col("milliseconds").alias("duration"),
    )
    return union_by_name([films, tracks])


class Dimension(NamedTuple):
    """A conformed dimension populated from both source systems.

    ``id_column`` holds a member's natural id, and ``variants`` are SQL expressions that distinguish
    and order members with the same id.
    """

    table: TableSpec
    members: Callable[[Sources], DataFrame]
    id_column: str
    variants: Sequence[str] = ()

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.table.key[0]

    @property
    def role(self) -> str:
        """The dimension's role in the sales fact table, such as "customer"."""
        return self.table.name.removeprefix("dim_")

    @property
    def history(self) -> str:
        """The name of the history table, which exists only once a member has changed."""
        return f"{self.table.name}_history"

    @property
    def attributes(self) -> list[str]:
        """The descriptive columns, excluding keys and the update timestamp."""
        excluded = (self.key, "source_system", self.id_column, "last_update")
        return [name for name in self.table.schema.names if name not in excluded]

    def build(self, sources: Sources, load_time: datetime) -> DataFrame:
        """Build the table with surrogate keys from 1, ordered by system (film first), then id."""
        return self._keyed(self.members(sources), 0, load_time)

    def additions(
        self, star: Mapping[str, DataFrame], sources: Sources, load_time: datetime
    ) -> DataFrame:
        """Return members not yet in ``star``, assigning the next surrogate keys in ``build`` order.

        Keys of deleted members are never reused, because the history table still references them.
        """
        incoming = self.members(sources).withColumn(
            "member", self._identity("natural_id")
        )
        existing = star[self.table.name].select(
            self._identity(self.id_column).alias("member")
        )
        new = incoming.join(existing, "member", "anti").drop("member")
        tables = (
            star[name] for name in (self.table.name, self.history) if name in star
        )
        used_keys = union_by_name(table.select(self.key) for table in tables)
        return self._keyed(
            new, used_keys.agg(F.max(self.key)).first()[0] or 0, load_time
        )

    def changes(
        self, existing: DataFrame, sources: Sources, load_time: datetime
    ) -> DataFrame:
        """Return updated rows for ``existing`` members whose attributes differ in the sources."""
        natural_key = self._identity(self.id_column).alias("member")
        incoming = self.preview(sources, load_time).select("*", natural_key)
        joined = incoming.join(
            existing.select(natural_key, F.struct("*").alias("former")), "member"
        )
        previous = F.col("former")
        is_music = F.col("source_system") == MUSIC
        preserved_columns = {self.key: previous[self.key]}
        if "create_date" in existing.columns:
            create_date = F.when(is_music, previous["create_date"])
            preserved_columns["create_date"] = create_date.otherwise(
                F.col("create_date")
            )
        attributes = [name for name in existing.columns if name != "last_update"]
        has_changed = F.struct(*attributes) != previous.dropFields("last_update")
        return (
            joined.withColumns(preserved_columns)
            .filter(has_changed)
            .select(existing.columns)
        )

    def preview(self, sources: Sources, load_time: datetime | None) -> DataFrame:
        """Build the table with source ids as placeholder keys, avoiding a sort and a write."""
        members = self.members(sources).withColumn(self.key, F.col("natural_id"))
        return self._finish(members, load_time)

    def _identity(self, id_column: str) -> Column:
        natural_id = F.col(id_column).cast("bigint").alias("natural_id")
        return F.struct("source_system", natural_id, *map(F.expr, self.variants))

    def _keyed(
        self, members: DataFrame, key_offset: int, load_time: datetime
    ) -> DataFrame:
        order_by = ["source_system", "natural_id", *map(F.expr, self.variants)]
        return self._finish(
            number_rows(members, order_by, self.key, key_offset).rows, load_time
        )

    def _finish(self, members: DataFrame, load_time: datetime | None) -> DataFrame:
        load_ts = F.lit(load_time and load_time.isoformat()).cast("timestamp_ntz")
        df = members.withColumns(
            {self.id_column: F.col("natural_id"), "last_update": load_ts}
        )
        if "create_date" in df.columns:
            # The music system has no customer creation date, so use the load time.
            create_date = F.when(F.col("source_system") == MUSIC, load_ts).otherwise(
                F.col("create_date")
            )
            df = df.withColumn("create_date", create_date)
        return self.table.conform(df)


LOCATION = Dimension(DIM_LOCATION, location_members, "source_id", ["country"])
CUSTOMER = Dimension(DIM_CUSTOMER, customer_members, "source_customer_id")
# Category is part of a film's natural key, but genre is not part of a track's.
_FILM_CATEGORY = f"CASE WHEN source_system = '{FILM}' THEN category_genre END"
PRODUCT = Dimension(DIM_PRODUCT, product_members, "source_product_id", [_FILM_CATEGORY])
CONFORMED_DIMENSIONS = (LOCATION, CUSTOMER, PRODUCT)


def preview_dimensions(
    sources: Sources,
    load_time: datetime | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> dict[str, DataFrame]:
    """Return the time dimension, home countries and conformed dimension previews by table name."""
    previews = {
        dim.table.name: dim.preview(sources, load_time) for dim in CONFORMED_DIMENSIONS
    }
    previews[HOME_COUNTRY.name] = get_home_countries(sources)
    return {
        **previews,
        DIM_TIME.name: build_time_dimension(sources.films.sparkSession, calendar),
    }


def build_time_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the time dimension with one row per calendar day."""
    offsets = spark.range(
        (calendar.last_day - calendar.first_day).days + 1, numPartitions=1
    )
    first_day = F.lit(calendar.first_day.isoformat()).cast("date")
    days = offsets.select(
        F.date_add(first_day, F.col("id").cast("int")).alias("full_date")
    )
    day = F.col("full_date")
    return DIM_TIME.conform(
        days.withColumns(
            {
                "time_key": to_date_key(day),
                "day_of_week": F.date_format(day, "EEEE"),
                "day_num_in_month": F.dayofmonth(day),
                "day_num_in_year": F.dayofyear(day),
                "month_num": F.month(day),
                "month_name": F.monthname(day),
                "quarter_num": F.quarter(day),
                "year_num": F.year(day),
                "weekend_flag": F.weekday(day) >= 5,
            }
        )
    )


def mark_days_with_sales(days: DataFrame, sources: Sources) -> DataFrame:
    """Add ``has_sales``: whether either system has a transaction that day, loadable or not."""
    transaction_dates = union_by_name(
        table.select(
            F.to_date(column).alias("full_date"), F.lit(True).alias("has_sales")
        )
        for table, column in (
            (sources.film_payments, "payment_date"),
            (sources.music_invoice_lines, "invoice_date"),
        )
    )
    flagged = days.join(transaction_dates.distinct(), "full_date", "left").fillna(
        {"has_sales": False}
    )
    return flagged.select(*days.columns, "has_sales")
