-- One row per credit of the clean crew lists.
WITH data AS (
    SELECT line, string_split(line, chr(9)) AS p FROM title_crew
    WHERE line <> '' AND split_part(line, chr(9), 1) NOT IN ('tconst', 'nconst')
), win AS (
    SELECT p[1] AS id, max(line) AS line FROM data WHERE len(p) = 3 AND p[1] <> '' GROUP BY p[1]
), crew AS (
    SELECT id AS title_id,
           CASE WHEN p[2] IN ('\N', '') THEN NULL
                ELSE list_filter(string_split(p[2], ','), lambda x: x <> '') END AS directors,
           CASE WHEN p[3] IN ('\N', '') THEN NULL
                ELSE list_filter(string_split(p[3], ','), lambda x: x <> '') END AS writers
    FROM (SELECT id, string_split(line, chr(9)) AS p FROM win)
)
SELECT title_id, 'director' AS role, CAST(generate_subscripts(directors, 1) AS INTEGER) AS position,
       unnest(directors) AS person_id FROM crew WHERE directors IS NOT NULL
UNION ALL
SELECT title_id, 'writer', CAST(generate_subscripts(writers, 1) AS INTEGER), unnest(writers)
FROM crew WHERE writers IS NOT NULL
