-- Titles per type, role and number of distinct credited ids.
WITH t_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), t_win AS (
    SELECT p[1] AS id, max(line) AS line FROM t_lines WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), titles AS (
    SELECT id AS title_id, nullif(nullif(p[2], '\N'), '') AS title_type, nullif(nullif(p[3], '\N'), '') AS primary_title,
           nullif(nullif(p[4], '\N'), '') AS original_title, nullif(nullif(p[5], '\N'), '') AS is_adult, nullif(nullif(p[6], '\N'), '') AS start_year,
           nullif(nullif(p[7], '\N'), '') AS end_year, nullif(nullif(p[8], '\N'), '') AS runtime_minutes, CASE WHEN p[9] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[9], ','), lambda x: x <> '') END AS genres
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM t_win)
),
c_lines AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), c_win AS (
    SELECT p[1] AS id, max(line) AS line FROM c_lines WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id, CASE WHEN p[2] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors, CASE WHEN p[3] IN ('\N', '') THEN NULL ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM c_win)
)
, sized AS (
    SELECT title_id, 'director' AS role, CAST(coalesce(len(list_distinct(directors)), 0) AS INTEGER) AS crew_size FROM crew
    UNION ALL
    SELECT title_id, 'writer', CAST(coalesce(len(list_distinct(writers)), 0) AS INTEGER) FROM crew
)
SELECT t.title_type, s.role, s.crew_size, count(*) AS titles
FROM sized s JOIN titles t USING (title_id) GROUP BY t.title_type, s.role, s.crew_size
