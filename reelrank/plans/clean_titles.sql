-- Clean titles: valid nine-field lines, greatest line per id, \N and '' as NULL, genres split.
WITH data AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_basics
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), win AS (
    SELECT p[1] AS id, max(line) AS line FROM data WHERE len(p) = 9 AND p[1] <> '' GROUP BY p[1]
), f AS (SELECT id, string_split(line, chr(9)) AS p FROM win)
SELECT id AS title_id,
       nullif(nullif(p[2], '\N'), '') AS title_type,
       nullif(nullif(p[3], '\N'), '') AS primary_title,
       nullif(nullif(p[4], '\N'), '') AS original_title,
       nullif(nullif(p[5], '\N'), '') AS is_adult,
       nullif(nullif(p[6], '\N'), '') AS start_year,
       nullif(nullif(p[7], '\N'), '') AS end_year,
       nullif(nullif(p[8], '\N'), '') AS runtime_minutes,
       CASE WHEN p[9] IN ('\N', '') THEN NULL
            ELSE list_filter(string_split(p[9], ','), lambda x: x <> '') END AS genres
FROM f
