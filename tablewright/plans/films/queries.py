"""Catalogue queries over the ``films`` table in an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_by_name
from tablewright.plans.films import catalogue
from tablewright.sources.inputs import read_input
from tablewright.sources.scratch import scratch_path


def films_per_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Count films per rating."""
    return catalogue.count_films_per_rating(read_input(spark, folder, "films"))


def actor_film_counts(
    spark: SparkSession, folder: str, prefix: str = "WIL"
) -> DataFrame:
    """Count films for each actor whose surname starts with ``prefix``."""
    return catalogue.count_films_per_actor(read_input(spark, folder, "films"), prefix)


def film_preview(spark: SparkSession, folder: str, num_rows: int = 3) -> DataFrame:
    """Return a few arbitrary films to confirm that the table is readable."""
    films = read_input(spark, folder, "films")
    return films.select("film_id", "title", "release_year", "rating").limit(num_rows)


def film_title_lookup(
    spark: SparkSession, folder: str, title: str = "VELVET KESTREL OF ORMUNE"
) -> DataFrame:
    """Write a copy of the films clustered by title, then look up ``title`` in it."""
    films = read_input(spark, folder, "films")
    clustered_films = catalogue.write_clustered_by_title(
        films, scratch_path(spark, "films-by-title")
    )
    return catalogue.find_by_title(clustered_films, title)


def film_title_and_id_lookup(
    spark: SparkSession,
    folder: str,
    title: str = "VELVET KESTREL OF ORMUNE",
    film_id: int = 20,
) -> DataFrame:
    """Write a Z-ordered copy of the films, then look up ``title`` and ``film_id`` in it."""
    films = read_input(spark, folder, "films")
    clustered_films = catalogue.write_clustered_by_title_and_id(
        films, scratch_path(spark, "films-by-title-and-id")
    )
    results = {
        "title": catalogue.find_by_title(clustered_films, title),
        "film_id": catalogue.find_by_id(clustered_films, film_id),
    }
    return union_by_name(
        df.select(F.lit(column).alias("found_by"), "*")
        for column, df in results.items()
    )
