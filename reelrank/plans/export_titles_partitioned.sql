-- Clean titles with the start decade, as written to and read back from the partitioned table.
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
)
SELECT title_id, title_type, primary_title, original_title, is_adult, start_year, end_year,
       runtime_minutes, genres,
       CASE WHEN regexp_full_match(start_year, '[0-9]{4}')
            THEN CAST(floor(CAST(start_year AS INTEGER) / 10) * 10 AS INTEGER) END AS decade
FROM titles
