"""DuckDB SQL equivalents of the intake queries, over a view named after the input table."""


def _parse_date_sql(expr: str) -> str:
    century = f"CASE WHEN {expr}[5:6] <= '68' THEN '20' ELSE '19' END"
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{6}}')
        THEN try_strptime({expr}[1:4] || {century} || {expr}[5:6], '%d%m%Y') END"""


_FILES = f"""
WITH split AS (
    SELECT *, string_split(file_name, '.') AS pieces, octet_length(content) AS file_bytes
    FROM intake_files WHERE NOT starts_with(file_name, '.')
), checked AS (
    SELECT *, CASE WHEN len(pieces) <> 4 THEN 'wrong_pieces'
                   WHEN pieces[4] NOT IN ('xml', 'csv', 'json') THEN 'bad_extension'
                   WHEN {_parse_date_sql("pieces[2]")} > {_parse_date_sql("pieces[3]")} THEN 'days_reversed'
                   WHEN {_parse_date_sql("pieces[2]")} <= {_parse_date_sql("pieces[3]")} THEN NULL
                   ELSE 'bad_date' END AS problem
    FROM split
), files AS (
    SELECT *, CASE WHEN problem IS NULL THEN pieces[1] END AS customer,
           CASE WHEN problem IS NULL THEN pieces[2] END AS first_day,
           CASE WHEN problem IS NULL THEN pieces[4] END AS extension,
           first_day || '/' || extension || '/' || customer AS target
    FROM checked
), documents AS (
    SELECT * FROM files WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY file_name) = 1
)"""

FILE_OUTCOMES = f"""{_FILES}
SELECT file_name,
       coalesce(f.problem, CASE WHEN d.target IS NULL THEN 'collision' ELSE 'stored' END) AS status,
       f.customer, f.first_day, f.extension, f.target, d.file_bytes AS stored_bytes,
       sha256(d.content) AS stored_sha256
FROM files f LEFT JOIN documents d USING (file_name)"""

VERIFIED_FILES = f"""{_FILES}
SELECT f.file_name, target, d.file_bytes AS stored_bytes, d.file_bytes = f.size_bytes AS same_size,
       d.content = f.content AS same_content
FROM files f JOIN documents d USING (target)"""

TWO_RUN_REPORT = f"""{_FILES}, claims AS (
    SELECT *, arrived_at < DATE '2024-09-01' AS early,
           min(file_name) FILTER (arrived_at < DATE '2024-09-01') OVER same AS first_holder,
           min(file_name) OVER same AS smallest
    FROM files WINDOW same AS (PARTITION BY target)
), runs AS (
    SELECT 1 AS run_no, file_bytes,
           CASE WHEN problem IS NOT NULL THEN 'invalid' WHEN file_name = first_holder THEN 'stored'
                ELSE 'collision' END AS status
    FROM claims WHERE early
    UNION ALL
    SELECT 2, file_bytes,
           CASE WHEN problem IS NOT NULL THEN 'invalid'
                WHEN file_name = first_holder THEN 'already_stored'
                WHEN first_holder IS NULL AND file_name = smallest THEN 'stored'
                ELSE 'collision' END
    FROM claims
)
SELECT run_no, status, count(*) AS files, CAST(sum(file_bytes) AS BIGINT) AS total_bytes
FROM runs GROUP BY ALL"""

REMOVABLE_FILES = f"""{_FILES}, holders AS (
    FROM files WHERE problem IS NULL AND arrived_at < DATE '2024-09-01'
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY file_name) = 1
)
SELECT f.file_name, sha256(f.content) AS sha256,
       CASE WHEN f.problem IS NOT NULL THEN 'invalid' WHEN h.file_name IS NULL THEN 'waiting'
            WHEN h.file_name = f.file_name THEN 'stored' WHEN h.content = f.content THEN 'duplicate'
            ELSE 'collision' END AS status,
       h.file_name AS stored_file, (h.content = f.content) IS TRUE AS removable
FROM files f LEFT JOIN holders h USING (target)"""

EXPORTED_FILES = rf"""
SELECT target, first_day, extension, customer, stored_bytes AS file_bytes, stored_sha256 AS sha256
FROM ({FILE_OUTCOMES})
WHERE status = 'stored' AND strlen(customer) <= 200
  AND NOT regexp_matches(customer, '[/:\p{{Cc}}]')"""
