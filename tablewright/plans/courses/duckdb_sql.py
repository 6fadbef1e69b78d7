"""DuckDB reference queries for the course jobs, run on a view named after the input table."""

from itertools import permutations

_CATALOG = """
WITH RECURSIVE author_entries AS (
    SELECT subject, module_number, entry.*
    FROM (SELECT subject, module_number, unnest(authors) AS entry FROM course_modules)
    WHERE entry IS NOT NULL
), author AS (
    SELECT aid, author_name, per_diem_rate, exp_id FROM author_entries
    WHERE aid IS NOT NULL AND author_name IS NOT NULL AND per_diem_rate IS NOT NULL
      AND exp_id BETWEEN 1 AND 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY aid ORDER BY per_diem_rate DESC, author_name, exp_id)
), listed AS (
    SELECT DISTINCT subject, module_number, entry.subject AS prereq_subject,
           entry.module_number AS prereq_number
    FROM (SELECT subject, module_number, unnest(prerequisites) AS entry FROM course_modules)
    WHERE entry IS NOT NULL
), edges AS (
    SELECT * FROM listed
    SEMI JOIN course_modules m ON m.subject = prereq_subject AND m.module_number = prereq_number
)"""

# Breadth-first search: a pair is added only the first time it is reached.
_PATHS = f"""{_CATALOG}, paths(subject, module_number, prereq_subject, prereq_number, hops)
USING KEY (subject, module_number, prereq_subject, prereq_number) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.subject, p.module_number, e.prereq_subject, e.prereq_number, p.hops + 1
    FROM paths p
    JOIN edges e ON e.subject = p.prereq_subject AND e.module_number = p.prereq_number
    ANTI JOIN recurring.paths seen ON seen.subject = p.subject
        AND seen.module_number = p.module_number AND seen.prereq_subject = e.prereq_subject
        AND seen.prereq_number = e.prereq_number
)"""

LOAD_COUNTS = f"""{_CATALOG}, authorships AS (
    SELECT DISTINCT subject, module_number, aid FROM author_entries
), counts(table_name, loaded_rows, candidates) AS (
    SELECT 'experience_level', 3, 3
    UNION ALL SELECT 'module', count(*), count(*) FROM course_modules
    UNION ALL SELECT 'author', (SELECT count(*) FROM author), count(*)
    FROM (SELECT DISTINCT aid, author_name, per_diem_rate, exp_id FROM author_entries)
    UNION ALL SELECT 'module_prerequisite', (SELECT count(*) FROM edges), count(*) FROM listed
    UNION ALL SELECT 'author_module_mapping', count(author.aid), count(*)
    FROM authorships LEFT JOIN author USING (aid)
)
SELECT table_name, loaded_rows, candidates - loaded_rows AS rejected_rows FROM counts"""

AUTHORSHIPS = f"""{_CATALOG}
SELECT DISTINCT subject, module_number, title, aid, a.author_name, a.per_diem_rate,
       ['beginner', 'intermediate', 'advanced'][a.exp_id] AS level
FROM author_entries JOIN author a USING (aid) JOIN course_modules USING (subject, module_number)"""

DANGLING_PREREQUISITES = f"""{_CATALOG}
SELECT * FROM listed WHERE prereq_subject IS NOT NULL AND prereq_number IS NOT NULL
EXCEPT SELECT * FROM edges"""

ADVANCED_AUTHORS = f"{_CATALOG} SELECT * FROM author WHERE exp_id = 3"

HIGHEST_RATE_AUTHOR = (
    f"{_CATALOG} SELECT * FROM author ORDER BY per_diem_rate DESC, aid LIMIT 1"
)

PREREQUISITES_BY_SUBJECT = f"""{_CATALOG}
SELECT subject, count(prereq_subject) AS prerequisite_count,
       coalesce(string_agg(prereq_subject || ' ' || prereq_number, '; '
                           ORDER BY prereq_subject, prereq_number), '') AS prerequisite_list
FROM course_modules LEFT JOIN edges USING (subject, module_number) GROUP BY subject"""

ALL_PREREQUISITES = f"{_PATHS} SELECT * FROM paths"

STUDY_LEVELS = f"""{_PATHS}, blocked AS (
    SELECT DISTINCT p.subject, p.module_number
    FROM paths p JOIN paths cycle USING (prereq_subject, prereq_number)
    WHERE cycle.subject = cycle.prereq_subject AND cycle.module_number = cycle.prereq_number
), open_edges AS (
    SELECT * FROM edges ANTI JOIN blocked USING (subject, module_number)
), chains(subject, module_number, level) AS (
    SELECT subject, module_number, 1
    FROM course_modules ANTI JOIN blocked USING (subject, module_number)
    UNION
    SELECT e.subject, e.module_number, level + 1
    FROM chains c JOIN open_edges e
        ON e.prereq_subject = c.subject AND e.prereq_number = c.module_number
)
SELECT subject, module_number, max(level) AS study_level, max(level) IS NULL AS blocked
FROM course_modules LEFT JOIN chains USING (subject, module_number) GROUP BY ALL"""

# Source relation and columns of each unvalidated table.
_UNVALIDATED_TABLES = {
    "module": ("course_modules", "subject module_number title"),
    "listed_prerequisite": (
        "listed",
        "subject module_number prereq_subject prereq_number",
    ),
    "listed_author": (
        "author_entries",
        "subject module_number aid author_name per_diem_rate exp_id",
    ),
}

_COLUMN_PAIRS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{a},{b}' AS name, {i < j} AS in_order,
        typeof({a}) || typeof({b}) AS kind, CAST({a} AS VARCHAR) AS a, CAST({b} AS VARCHAR) AS b
    FROM {source}"""
    for table, (source, columns) in _UNVALIDATED_TABLES.items()
    for (i, a), (j, b) in permutations(enumerate(columns.split()), 2)
)

COMPOSITE_FOREIGN_KEYS = f"""{_CATALOG}, pairs AS MATERIALIZED (FROM ({_COLUMN_PAIRS})
), figures AS (
    SELECT source, name, count(a || b) AS filled,
           count(DISTINCT (a, b)) FILTER (a || b IS NOT NULL) AS kinds,
           in_order AND kinds = count(*) AND kinds > greatest(count(DISTINCT a), count(DISTINCT b))
               AS is_key
    FROM pairs GROUP BY source, name, in_order
), described AS (FROM pairs JOIN figures USING (source, name))
SELECT c.source AS child_table, c.name AS child_column, p.source AS parent_table,
       p.name AS parent_column, c.filled AS child_rows, c.kinds AS child_values,
       c.filled - count(*) AS orphan_rows, c.kinds - count(DISTINCT (a, b)) AS orphan_values,
       p.kinds AS parent_values
FROM described c JOIN described p USING (kind, a, b)
WHERE p.is_key AND (c.source <> p.source OR c.name <> p.name)
GROUP BY 1, 2, 3, 4, 5, 6, 9 HAVING 10 * orphan_rows <= c.filled"""
