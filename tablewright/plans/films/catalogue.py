"""Counts and lookups over the ``films`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import has_prefix
from tablewright.sources.clustered import write_clustered, write_z_ordered

_DETAIL_COLUMNS = ("film_id", "title", "length_minutes", "rental_rate", "release_year")


def count_films_per_rating(films: DataFrame) -> DataFrame:
    """Count films per rating. Films with a null rating form one group."""
    return (
        films.groupBy("rating").agg(F.count("*").alias("film_count")).orderBy("rating")
    )


def count_films_per_actor(films: DataFrame, surname_prefix: str) -> DataFrame:
    """Count films for each actor whose surname starts with the prefix (case-insensitive)."""
    film_actors = films.select("film_id", F.inline("actors"))
    is_matching_actor = F.col("actor_id").isNotNull() & has_prefix(
        F.col("last_name"), surname_prefix
    )
    return (
        film_actors.filter(is_matching_actor)
        .groupBy("actor_id", "first_name", "last_name")
        .agg(F.count_distinct("film_id").alias("film_count"))
        .orderBy("last_name", "first_name", "actor_id")
    )


def write_clustered_by_title(films: DataFrame, path: str) -> DataFrame:
    """Write a copy clustered by title so that ``find_by_title`` can skip unrelated pages."""
    return write_clustered(films, path, ["title", "film_id"])


def write_clustered_by_title_and_id(films: DataFrame, path: str) -> DataFrame:
    """Write a Z-ordered copy to enable data skipping in ``find_by_title`` and ``find_by_id``."""
    return write_z_ordered(films, path, ["title", "film_id"])


def find_by_id(films: DataFrame, film_id: int) -> DataFrame:
    """Return the title, length, rental rate and release year of the film with this id."""
    return films.filter(F.col("film_id") == film_id).select(*_DETAIL_COLUMNS)


def find_by_title(films: DataFrame, title: str) -> DataFrame:
    """Return the length, rental rate and release year of every film with this exact title."""
    return films.filter(F.col("title") == title).select(*_DETAIL_COLUMNS)
