"""DuckDB reference SQL that computes each text query's result directly from its definition."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_EXPR = "coalesce(text, '')"
_LOWERCASE_TEXT_EXPR = f"translate({_TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REMOVE_REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT_EXPR}, '{_WORD_PATTERN}') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), removed AS (
    SELECT doc_id, unnest(range(place, place + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words, len(list) - coalesce(n_kept, 0) AS n_removed,
       sha256({_TEXT_EXPR}) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

EXACT_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_EXPR}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT_EXPR})"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_WORD_PATTERN}') AS list FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        concat_ws(' ', list[i], list[i + 1], list[i + 2], list[i + 3])
        FOR i IN range(1, len(list) + 1) IF i = 1 OR i + 3 <= len(list)]) AS shingles
    FROM split
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}') AS list FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}') AS list FROM benchmark
), phrases AS (
    SELECT CAST(item_id AS VARCHAR) AS item, least(len(list), 13) AS size, unnest([
        array_to_string(list[i : i + 12], ' ')
        FOR i IN range(1, len(list) + 1) IF i = 1 OR i + 12 <= len(list)]) AS phrase
    FROM items
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split)
), passages AS (
    SELECT doc_id, place, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM phrases)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit
          FROM passages JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(list), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)"""
