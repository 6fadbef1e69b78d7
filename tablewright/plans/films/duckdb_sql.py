"""DuckDB SQL equivalents of the catalogue queries, over a view named after the input table."""

FILMS_PER_RATING = """
SELECT rating, count(*) AS film_count FROM films GROUP BY rating ORDER BY rating NULLS FIRST"""

FILMS_PER_ACTOR = """
SELECT actor.actor_id, actor.first_name, actor.last_name, count(DISTINCT film_id) AS film_count
FROM (SELECT film_id, unnest(actors) AS actor FROM films)
WHERE actor.actor_id IS NOT NULL AND regexp_matches(actor.last_name, '^[Ww][Ii][Ll]')
GROUP BY ALL ORDER BY 3, 2 NULLS FIRST, 1"""

FILMS_WITH_TITLE = """
SELECT film_id, title, length_minutes, rental_rate, release_year
FROM films WHERE title = 'VELVET KESTREL OF ORMUNE'"""

FILMS_WITH_TITLE_OR_ID = f"""
SELECT 'title' AS found_by, * FROM ({FILMS_WITH_TITLE}) UNION ALL
SELECT 'film_id', film_id, title, length_minutes, rental_rate, release_year
FROM films WHERE film_id = 20"""
